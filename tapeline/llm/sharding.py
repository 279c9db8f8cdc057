"""Shuffle documents into training shards that preserve the corpus's source distribution.

Each source's rows are shuffled with a seed and assigned evenly spaced fractional ranks between 0
and 1. Sorting all rows by that rank interleaves the sources proportionally, so every shard, and
every contiguous range within a shard, is stratified by source. Both rankings are computed in
slices, so neither a source nor the global sort has to fit in one task. No UDFs are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.scaling.scratch import materialize, materialize_with_metrics
from tapeline.scaling.slices import Slices, group_sum, rows_before
from tapeline.storage import Location


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Return each row's ``doc_id``, ``shard`` and ``slot`` (its position within the shard).

    Shards and slots are numbered consecutively from 0, and shard sizes differ by at most one row.
    Only ``doc_id`` and ``source`` are read, and null is treated as its own source. Duplicate rows
    get separate slots. With fewer rows than shards, some shards are empty.
    """
    return _with_shard_and_slot(docs.select("doc_id", "source"), shards, seed).drop(
        "source"
    )


def with_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to the full rows, replacing any columns with those names.

    Only ids and row digests are ranked. Assignments are joined back on both, so duplicate or null
    ids neither drop nor multiply rows.
    """
    row = F.struct("*")
    hashed_docs = docs.drop("shard", "slot").select(
        "doc_id", "source", F.xxhash64(F.to_json(row)).alias("digest"), row.alias("row")
    )
    join_key = F.struct("doc_id", "digest").alias("key")
    assignments = _with_shard_and_slot(hashed_docs.drop("row"), shards, seed).select(
        join_key, "shard", "slot"
    )
    deduplicated = hashed_docs.select(join_key, "row").dropDuplicates(["key"])
    return deduplicated.join(assignments, "key").select("row.*", "shard", "slot")


def write_shards(
    docs: DataFrame, output_dir: Location, shards: int, seed: int = 0
) -> None:
    """Write ``shard=N`` partitions to a new directory. File name order preserves slot order."""
    sharded = with_shards(docs, shards, seed)
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir.path)


def _with_shard_and_slot(keys: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to narrow rows, whose columns also break random-order ties."""
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    hashed = materialize(keys.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")))
    by_source = Slices.cut(hashed, ["source"], ["draw", *keys.drop("source").columns])
    ranked = by_source.accumulate(rows_before("rank"), group_sum("rows", F.lit(1)))
    fractional_rank = ((F.col("rank") + 0.5) / F.col("rows")).alias("fraction")
    normalized, (total,) = materialize_with_metrics(
        ranked.select(*keys.columns, fractional_rank), [F.count("*")]
    )
    interleaved = Slices.cut(normalized, [], ["fraction", "source"]).accumulate(
        rows_before("place")
    )
    shard_offset = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return (
        interleaved.withColumn(
            "shard", F.expr(f"int(place * {shards} div {max(total, 1)})")
        )
        .withColumn("slot", F.col("place") - shard_offset)
        .select(*keys.columns, "shard", "slot")
    )
