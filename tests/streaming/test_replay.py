"""Tests for replaying a table as staged batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from tapeline.sources.tables import Table
from tapeline.streaming.replay import StagedBatches


def test_large_batch_written_by_one_task_is_read_by_multiple_tasks(spark, folder):
    digest = F.sha2(F.col("id").cast("string"), 256).alias("digest")
    df = spark.range(250_000, numPartitions=1).select(digest)
    landing = Table(folder / "landing", df.schema)
    StagedBatches(df, F.lit("first"), landing).release("first")
    partition_sizes = [
        n for _, n in landing.read().groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 250_000
    assert max(partition_sizes) < 170_000
