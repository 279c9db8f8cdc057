"""A tiled join must match a regular join while distributing skewed keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tapeline.scaling import tiles
from tapeline.scaling.tiles import Tiles
from tapeline.session import applied_defaults
from tests.support.comparing import assert_same_rows

FORCE_SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def rows(spark, monkeypatch):
    """Build rows with one key skewed on both sides, one on the left only, a null key and rare keys."""
    monkeypatch.setattr(tiles, "ROWS_PER_PIECE", 20)
    key = "CASE WHEN id < 300 THEN -1 WHEN id < 500 THEN -2 WHEN id >= 600 THEN id % 45 END AS key"
    is_left = "id % 2 = 0 OR id BETWEEN 305 AND 499 AS is_left"
    return spark.range(700).selectExpr("id", key, is_left)


def make_join_inputs(df) -> tuple:
    left_df = df.filter("is_left")
    right_df = df.filter("NOT is_left")
    return left_df.selectExpr("key", "id AS left_id"), right_df.selectExpr(
        "key", "id AS right_id"
    )


def test_tiled_join_emits_each_matching_pair_exactly_once(rows):
    left_df, right_df = make_join_inputs(rows)
    tiling = Tiles.measure(rows, ["key"], F.col("is_left"))
    assert tiling.pieces.count() == 3
    assert_same_rows(tiling.join(left_df, right_df), left_df.join(right_df, "key"))


def test_skewed_key_is_distributed_across_partitions(spark, rows):
    joined_df = Tiles.measure(rows, ["key"], F.col("is_left")).join(
        *make_join_inputs(rows)
    )
    with applied_defaults(spark, FORCE_SHUFFLE_JOIN_CONF):
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_skips_tiling_without_skewed_keys(rows):
    assert (
        Tiles.measure(rows.filter("id >= 600"), ["key"], F.col("is_left")).pieces
        is None
    )
