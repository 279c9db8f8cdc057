"""Start, checkpoint and await the streaming queries of a job."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapeline.functions.times import to_interval_string
from tapeline.scaling.scratch import scratch_scope
from tapeline.session import WRITE_DEFAULTS, applied_defaults, is_local_mode
from tapeline.sources.console import Console
from tapeline.sources.tables import Commit, Table
from tapeline.storage import Location
from tapeline.streaming.event_time import TIME_SHIFT_MICROS
from tapeline.streaming.progress import ProgressLogger

TRIGGER_INTERVAL = timedelta(seconds=10)

_OFFSET_LOG_VERSION = "v1"
_STREAMING = "org.apache.spark.sql.execution.streaming"
# Defaults for queries started by the runner. Explicit session settings take precedence.
STREAM_DEFAULTS = WRITE_DEFAULTS | {
    # Keep state off-heap and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows before the shuffle, so a hot trader key doesn't overload one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a local disk, the default checkpoint file manager spawns a shell command for every rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a failure, it is retried with the same rows, commit and watermark."""

    rows: DataFrame
    commit: Commit
    checkpoint: Location

    @cached_property
    def watermark(self) -> Column | None:
        """The watermark computed from all earlier batches, or None if not yet set."""
        return self._watermark_of(self.commit.number)

    @cached_property
    def previous_watermark(self) -> Column | None:
        """The previous batch's watermark, which Spark's stateful operators use to drop late rows.

        It differs from ``watermark`` only if the previous batch had rows: Spark runs an empty
        batch whenever a stateful stream runs out of input.
        """
        return (
            self._watermark_of(self.commit.number - 1) if self.commit.number else None
        )

    def append_numbered_to(self, table: Table) -> None:
        """Append this batch's rows to the table with a ``batch_id`` column."""
        batch_id = F.lit(self.commit.number).cast("long")
        table.append(self.rows.withColumn("batch_id", batch_id), self.commit)

    def _watermark_of(self, batch_id: int) -> Column | None:
        """Read a batch's watermark from the offset log, as ``foreachBatch`` doesn't expose it."""
        offset_file = self.checkpoint / f"offsets/{batch_id}"
        version, _, body = offset_file.read_text().partition("\n")
        if version != _OFFSET_LOG_VERSION:
            raise RuntimeError(
                f"can't read a watermark from {offset_file.path}: its format is {version}"
            )
        watermark_ms = json.loads(body.partition("\n")[0])["batchWatermarkMs"]
        return (
            F.timestamp_micros(F.lit(watermark_ms * 1000 - TIME_SHIFT_MICROS))
            if watermark_ms
            else None
        )


class Runner:
    """Runs streaming queries, each with its own named checkpoint under ``checkpoints``.

    Exiting the ``with`` block awaits termination. With ``once``, queries process the available
    data and stop; otherwise they run until one fails or ``stop`` is called.
    """

    def __init__(
        self,
        checkpoints: Location,
        *,
        once: bool = False,
        trigger_interval: timedelta = TRIGGER_INTERVAL,
    ):
        self.checkpoints = checkpoints
        self.once = once
        self.trigger_interval = trigger_interval
        self.queries: list[StreamingQuery] = []
        self._progress = ProgressLogger()

    def __enter__(self) -> Runner:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._wait()
        finally:
            self.stop()

    def start(
        self, name: str, stream: DataFrame, sink: Table | Console, mode: str = "append"
    ) -> None:
        """Start a query that writes the stream to a dedicated sink."""
        self._start(name, sink.stream_writer(stream).outputMode(mode))

    def start_batches(
        self,
        name: str,
        stream: DataFrame,
        handler: Callable[[Batch], None],
        mode: str = "append",
    ) -> None:
        """Start a query that passes each micro-batch to ``handler``, which must be idempotent."""
        checkpoint = self.checkpoints / name
        attempted_batch_ids = set((checkpoint / "offsets").names())

        @scratch_scope()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(Batch(batch_df, Commit(query_id, batch_id), checkpoint))
            if str(batch_id) in attempted_batch_ids:
                # On a retry, the handler may skip rows it has already written. Force a full read,
                # because Spark only updates its state and watermark from rows that are read.
                batch_df.write.format("noop").mode("append").save()

        self._start(
            name, stream.writeStream.foreachBatch(process_batch).outputMode(mode)
        )

    def settled(
        self, setting: str, value: str | None, default: str | None = None
    ) -> str:
        """Resolve an immutable setting, persisting it with the checkpoints on the first start."""
        setting_dir = self.checkpoints / setting
        stored_value = next(iter(setting_dir.names()), None)
        if stored_value and value not in (None, stored_value):
            raise ValueError(
                f"{self.checkpoints.path} belongs to a job with {setting} '{stored_value}'"
            )
        resolved_value = stored_value or value or default
        (setting_dir / resolved_value).make_folder()
        return resolved_value

    def catch_up(self) -> None:
        """In ``once`` mode, await the started queries so downstream queries see their output."""
        if self.once:
            self._wait()

    def wait_until_idle(self) -> None:
        """Block until the running queries have processed all available data."""
        # Wait twice, as the first wait may return on a source poll that began before this call.
        for query in self.queries * 2:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is retried on restart."""
        for query in self.queries:
            query.stop()

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        checkpoint = (self.checkpoints / name).path
        writer = writer.option("checkpointLocation", checkpoint)
        writer = writer.queryName(f"{name}-{zlib.crc32(checkpoint.encode()):08x}")
        if self.once:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=to_interval_string(self.trigger_interval)
            )
        with applied_defaults(self.checkpoints.spark, self._defaults()):
            self.queries.append(writer.start())

    def _defaults(self) -> dict[str, str]:
        spark = self.checkpoints.spark
        defaults = STREAM_DEFAULTS | (
            _LOCAL_DISK_DEFAULTS if self.checkpoints.is_local else {}
        )
        if is_local_mode(spark):
            # Each shuffle partition gets a state store; the default 200 is excessive locally.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        return defaults

    def _wait(self) -> None:
        """Poll the queries round-robin until all terminate, so any failure is raised promptly."""
        active_queries = self.queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
            for query in self.queries:
                self._progress.update(query)
