"""Salted many-to-many joins for skewed keys.

A shuffle join sends all rows of a key to one task. Adaptive query execution splits that task only
if its *input* is large, but 50,000 rows per side is a small input with billions of comparisons.

Each side of a skewed key is therefore hashed into buckets ("pieces"), and each pair of a left and
a right bucket, a *tile*, gets its own join key. Every pair of rows is joined in exactly one tile.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.scaling.scratch import materialize_with_metrics
from tapeline.scaling.sizing import broadcast_if_small

TILE_COLUMN = "_tile"
ROWS_PER_PIECE = 2000
_SAMPLES_PER_PIECE = 20
# Maximum number of buckets per side. Beyond this, the buckets get larger instead.
_MAX_PIECES = 10_000


@dataclass(frozen=True, eq=False)
class Tiles:
    """Left and right bucket counts for each skewed key. ``pieces`` is None if there is no skew."""

    keys: tuple[str, ...]
    pieces: DataFrame | None

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str], is_left: Column) -> Tiles:
        """Detect skewed keys from a sample of the rows on both sides of the join.

        The sample affects only load balancing, not results.
        """

        def estimate_buckets(side_filter: Column) -> Column:
            num_buckets = F.ceil(F.count_if(side_filter) / _SAMPLES_PER_PIECE)
            return F.least(F.greatest(num_buckets, F.lit(1)), F.lit(_MAX_PIECES))

        sample_df = rows.sample(_SAMPLES_PER_PIECE / ROWS_PER_PIECE, seed=0)
        bucket_counts_df = sample_df.groupBy(F.xxhash64(*keys).alias("_key_hash")).agg(
            estimate_buckets(is_left).alias("_left_pieces"),
            estimate_buckets(~is_left).alias("_right_pieces"),
        )
        skewed_keys_df = bucket_counts_df.filter(
            F.col("_left_pieces") * F.col("_right_pieces") > 1
        )
        materialized_df, (count,) = materialize_with_metrics(
            skewed_keys_df, [F.count("*")]
        )
        return cls(tuple(keys), broadcast_if_small(materialized_df) if count else None)

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Inner-join two DataFrames that share no column names other than the join keys."""
        if self.pieces is None:
            return left.join(right, list(self.keys))
        salted_left = self._tiled(left, "_left_pieces", "_right_pieces")
        salted_right = self._tiled(right, "_right_pieces", "_left_pieces")
        return salted_left.join(salted_right, [*self.keys, TILE_COLUMN]).drop(
            TILE_COLUMN
        )

    def _tiled(
        self, rows: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> DataFrame:
        """Hash each row into one bucket and replicate it for each bucket of the other side."""
        hashed_df = rows.withColumn("_key_hash", F.xxhash64(*self.keys))
        joined_df = hashed_df.join(self.pieces, "_key_hash", "left").fillna(
            1, [bucket_col, other_bucket_col]
        )
        salted_df = joined_df.select(
            *rows.columns,
            F.pmod(F.xxhash64(*rows.columns), bucket_col).alias(bucket_col),
            F.explode(F.sequence(F.lit(0), F.col(other_bucket_col) - 1)).alias(
                other_bucket_col
            ),
        )
        tile_id = F.col("_left_pieces") * _MAX_PIECES + F.col("_right_pieces")
        return salted_df.select(*rows.columns, tile_id.alias(TILE_COLUMN))
