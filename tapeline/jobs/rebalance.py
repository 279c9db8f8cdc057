"""Copy a topic into balanced partitions, keeping each key in one partition and in order.

Hash partitioning can put several hot traders in the same partition. Instead, hot keys are assigned
greedily to the least-loaded partition, most frequent first. The remaining keys are sorted in Spark
and split into ranges by cumulative count to fill each partition's remaining capacity.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.operators.pace import with_offset_progress
from tapeline.scaling.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tapeline.scaling.sizing import broadcast_if_small
from tapeline.scaling.slices import Slices, sum_before
from tapeline.schemas.layers import INT, LONG, columns
from tapeline.sources.tables import Commit
from tapeline.sources.topics import FolderTopic

# The target topic must declare these headers.
OLD_POSITION = columns(old_partition=INT, old_offset=LONG)
# A key is hot if it exceeds this fraction of the average partition load. This bounds both the number
# of hot keys per partition and how far the last cold key can push a partition over capacity.
_HOT_KEY_SHARE = 0.02


@scratch_scope()
def rebalance(
    messages: DataFrame, target: FolderTopic, commit: Commit = Commit("rebalance")
) -> None:
    """Copy a topic's messages unchanged to ``target``. Each null key is treated as distinct."""
    key_hash = F.when(F.isnull("key"), F.xxhash64("partition", "offset")).otherwise(
        F.xxhash64("key")
    )
    counts = messages.groupBy(key_hash.alias("group")).count()
    assignments = _assign_group_partitions(counts, target.partitions)
    outgoing = (
        with_offset_progress(messages)
        .withColumn("group", key_hash)
        .withColumnsRenamed({"partition": "old_partition", "offset": "old_offset"})
        .join(broadcast_if_small(materialize(assignments)), "group")
    )
    target.publish(
        materialize(outgoing), ["pace", *OLD_POSITION.names], commit, F.col("partition")
    )


def _assign_group_partitions(counts: DataFrame, num_partitions: int) -> DataFrame:
    counts, (total,) = materialize_with_metrics(
        counts, [F.coalesce(F.sum("count"), F.lit(0))]
    )
    is_hot = F.col("count") > max(1, _HOT_KEY_SHARE * total / num_partitions)
    load_heap = [(0, partition_id) for partition_id in range(num_partitions)]
    hot_rows = []
    for key_hash, count in sorted(
        counts.filter(is_hot).collect(), key=lambda r: (-r[1], r[0])
    ):
        load, partition_id = load_heap[0]
        heapq.heapreplace(load_heap, (load + count, partition_id))
        hot_rows.append((key_hash, partition_id))
    hot_assignments = counts.sparkSession.createDataFrame(
        hot_rows, "group long, partition int"
    )

    loads = [load for load, _ in sorted(load_heap, key=lambda entry: entry[1])]
    upper_bounds = F.lit(list(accumulate(_compute_fill_capacities(loads, total)))).cast(
        "array<long>"
    )
    cold_slices = Slices.cut(counts.filter(~is_hot), [], ["group"])
    cumulative_counts = cold_slices.accumulate(sum_before("start", F.col("count")))
    partition = F.size(F.filter(upper_bounds, lambda bound: bound <= F.col("start")))
    return hot_assignments.union(cumulative_counts.select("group", partition))


def _compute_fill_capacities(loads: Sequence[int], total: int) -> list[int]:
    """Return each partition's remaining capacity at the lowest target load that fits ``total``."""
    target_load = bisect_left(
        range(total), total, key=lambda n: sum(max(n, load) for load in loads)
    )
    return [max(target_load - load, 0) for load in loads]
