"""Sorting of partitions too large for a single task to sort, such as those of large output files.

Rows take about ten times as much space in a sort as in Parquet, so they are sorted in small ranges
across many tasks and shuffled as compressed Arrow batches. The target task only orders the batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum rows a task should sort. Ranges target half of this, as sampled boundaries are uneven.
SORT_ROWS = 1_000_000


def repartition_and_sort(
    rows: DataFrame,
    row_count: int,
    num_partitions: int,
    task: str,
    order: Sequence[str],
) -> DataFrame:
    """Repartition by ID and sort within partitions, with low memory usage.

    Equivalent to ``repartitionById(num_partitions, task).sortWithinPartitions(*order)``, but drops
    the integer partition ID column ``task``. ``row_count`` only determines the number of ranges.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            partition_ids = batch[task]
            data = batch.drop_columns(task)
            for partition_id in partition_ids.unique():
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, data.schema, options=options) as writer:
                    writer.write_batch(
                        data.filter(pc.equal(partition_ids, partition_id))
                    )
                yield pa.record_batch(
                    {"task": [partition_id], "rows": [sink.getvalue().to_pybytes()]}
                )

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        for batch in batches:
            for payload in batch["rows"]:
                yield from pa.ipc.open_stream(payload.as_py(), options=options)

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(math.ceil(2 * row_count / SORT_ROWS), parallelism)
    by_range = rows.repartitionByRange(num_ranges, task, *order)
    sorted_runs = by_range.sortWithinPartitions(*order).mapInArrow(
        serialize_batches, "task int, rows binary"
    )
    # This ID increases across range partitions, and across batches within each partition.
    numbered_runs = sorted_runs.withColumn("place", F.monotonically_increasing_id())
    ordered_runs = numbered_runs.repartitionById(
        num_partitions, "task"
    ).sortWithinPartitions("place")
    return ordered_runs.mapInArrow(deserialize_batches, rows.drop(task).schema)
