"""Topic subscriptions with configurable starting offsets and rate limits.

The Kafka source supports both natively. The file source limits batches by file count rather than
message count, so folder topics are rate-limited using offset ranges instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.operators.pace import with_offset_progress
from tapeline.scaling.scratch import materialize, scratch_scope
from tapeline.scaling.sizing import broadcast_if_small
from tapeline.scaling.slices import Slices, rows_before
from tapeline.sources.console import Console
from tapeline.sources.tables import Commit, Table
from tapeline.sources.topics import END_OFFSETS, FolderTopic, KafkaTopic, Topic
from tapeline.streaming.runner import Batch, Runner

StartingOffsets = Literal["earliest", "latest"]
Transform = Callable[[DataFrame], DataFrame]
BatchHandler = Callable[[Batch], None]

# Maximum partition count for which starting offsets are pushed down as a scan filter.
PUSHED_PARTITIONS = 500


@dataclass(frozen=True, eq=False)
class Subscription:
    """A message stream for jobs that keep no Spark state between batches."""

    messages: DataFrame

    def start(
        self, runner: Runner, name: str, transform: Transform, sink: Table | Console
    ) -> None:
        """Apply ``transform`` to the messages and write the result to a dedicated sink."""
        runner.start(name, transform(self.messages), sink)

    def start_batches(
        self,
        runner: Runner,
        name: str,
        handler: BatchHandler,
        needed: Sequence[str] = ("*",),
    ) -> None:
        """Pass the ``needed`` columns of each batch to ``handler``, which must be idempotent."""
        runner.start_batches(name, self.messages.select(*needed), handler)


@dataclass(frozen=True, eq=False)
class _RateLimitedSubscription(Subscription):
    """Processes a folder topic's new messages in batches of ``max_messages``, without copying them.

    The stream reads only message positions, from which Spark plans the files and offset ranges
    for each batch. Each batch then reads only its own files, with the range predicates pushed down.
    """

    topic: FolderTopic
    max_messages: int

    def start(
        self, runner: Runner, name: str, transform: Transform, sink: Table | Console
    ) -> None:
        self.start_batches(
            runner, name, lambda batch: sink.append(transform(batch.rows), batch.commit)
        )

    def start_batches(
        self,
        runner: Runner,
        name: str,
        handler: BatchHandler,
        needed: Sequence[str] = ("*",),
    ) -> None:
        def process_sub_batches(batch: Batch) -> None:
            # Empty marker folders record completed sub-batches and each batch's first sub-batch ID.
            completed_dir = batch.checkpoint / "done"
            first_ids_dir = batch.checkpoint / "first-batch"
            sub_batch_id = max(
                map(int, (first_ids_dir / str(batch.commit.number)).names()), default=0
            )
            for files, offset_filter in self._plan(batch.rows).toLocalIterator():
                if not (completed_dir / str(sub_batch_id)).exists():
                    commit = Commit(f"{batch.commit.writer}.limited", sub_batch_id)
                    sub_batch_df = (
                        self._read(files).filter(offset_filter).select(*needed)
                    )
                    with scratch_scope():
                        handler(Batch(sub_batch_df, commit, batch.checkpoint))
                    (completed_dir / str(sub_batch_id)).make_folder()
                sub_batch_id += 1
            (
                first_ids_dir / str(batch.commit.number + 1) / str(sub_batch_id)
            ).make_folder()

        positions = self.messages.select("partition", "offset", "_metadata.file_path")
        runner.start_batches(name, positions, process_sub_batches)

    def _plan(self, positions: DataFrame) -> DataFrame:
        """Return one row per sub-batch, in order, with its files and offset range predicate."""
        slices = Slices.cut(
            with_offset_progress(materialize(positions)),
            [],
            ["pace", "partition", "offset"],
        )
        batch_index = F.expr(f"place div {self.max_messages}").alias("batch")
        range_predicate = F.format_string(
            "(partition = %d AND offset >= %d AND offset <= %d)",
            "partition",
            F.min("offset"),
            F.max("offset"),
        )
        return (
            slices.accumulate(rows_before("place"))
            .groupBy(batch_index, "partition")
            .agg(
                F.collect_set("file_path").alias("files"), range_predicate.alias("span")
            )
            .groupBy("batch")
            .agg(
                F.array_distinct(F.flatten(F.collect_list("files"))),
                F.listagg("span", " OR "),
            )
            .orderBy("batch")
            .drop("batch")
        )

    def _read(self, files: list[str]) -> DataFrame:
        return self.topic.table.read_files(files).filter(
            F.col("topic") == self.topic.name
        )


def subscribe(
    runner: Runner,
    topic: Topic,
    start: StartingOffsets = "earliest",
    max_messages: int | None = None,
) -> Subscription:
    """Subscribe to a topic, reading at most ``max_messages`` per batch.

    ``start`` applies only to the first run; restarts resume from the checkpoint. For folder
    topics, the limit is persisted with the checkpoints and cannot be changed.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be earliest or latest, not {start!r}")
    if max_messages is not None and max_messages < 1:
        raise ValueError("max_messages must be at least 1")
    if isinstance(topic, KafkaTopic):
        return Subscription(topic.read_stream(start, max_messages))
    runner.settled("limit", str(max_messages or "none"))
    messages = topic.read_stream(spread=max_messages is None)
    if start == "latest":
        messages = _skip_backlog(runner, topic, messages)
    return (
        _RateLimitedSubscription(messages, topic, max_messages)
        if max_messages
        else Subscription(messages)
    )


def _skip_backlog(runner: Runner, topic: FolderTopic, messages: DataFrame) -> DataFrame:
    """Filter out messages that predate the first run, using offsets saved with the checkpoints."""
    offsets_table = Table(runner.checkpoints / "start-offsets", END_OFFSETS)
    if offsets_table.is_new():
        offsets_table.append(topic.end_offsets())
    start_offsets = dict(offsets_table.read().take(PUSHED_PARTITIONS + 1))
    if len(start_offsets) > PUSHED_PARTITIONS:
        offsets_df = broadcast_if_small(offsets_table.read())
        in_backlog = [
            messages["partition"] == offsets_df["partition"],
            F.expr("offset < end_offset"),
        ]
        return messages.join(offsets_df, in_backlog, "left_anti")
    # Unlike NOT IN, range predicates let Parquet skip row groups using min/max statistics.
    partition_gaps = pairwise([-(2**31), *sorted(start_offsets), 2**31 - 1])
    conditions = [
        f"partition = {partition} AND offset >= {offset}"
        for partition, offset in start_offsets.items()
    ]
    conditions += [
        f"partition > {lower} AND partition < {upper}"
        for lower, upper in partition_gaps
        if upper > lower + 1
    ]
    return messages.filter(" OR ".join(conditions))
