"""Topic implementations backed by a Kafka cluster or by Parquet files with Kafka's schema.

Both publish rows with ``key``, ``value`` and ``timestamp`` columns. A topic may declare
``headers``: additional columns that are sent with each message and restored on read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeline.scaling.scratch import materialize, scratch_scope
from tapeline.scaling.sizing import broadcast_if_small
from tapeline.scaling.slices import Slices, rows_before
from tapeline.schemas.layers import INT, LONG, MESSAGES, columns
from tapeline.sources.tables import Commit, Table
from tapeline.storage import Location

TRADES_TOPIC = "trades"
TOPIC_PARTITIONS = 12
END_OFFSETS = columns(partition=INT, end_offset=LONG)
_TIMESTAMP_TYPE_CREATE_TIME = 0
# Spark's Kafka sink can't set the message timestamp, so it is sent in this header, in microseconds.
SENT_AT_HEADER = "sent_at"


@dataclass(frozen=True)
class FolderTopic:
    """A table-backed topic, for archiving a broker's log or running without a broker.

    One directory can store multiple topics. Concurrent publishers are not supported.
    """

    location: Location
    name: str = TRADES_TOPIC
    partitions: int = TOPIC_PARTITIONS
    headers: StructType = field(default_factory=StructType)

    @property
    def table(self) -> Table:
        """The backing table, including messages from other topics."""
        return Table(self.location, columns(MESSAGES, self.headers))

    def read(self) -> DataFrame:
        """Return all messages currently in the topic."""
        return self.table.read().filter(F.col("topic") == self.name)

    def read_stream(self, spread: bool = True) -> DataFrame:
        """Stream the topic from the beginning. Use ``subscribe`` for a start position or limit."""
        return self.table.read_stream(spread=spread).filter(F.col("topic") == self.name)

    def end_offsets(self) -> DataFrame:
        """Return the next offset for each non-empty partition.

        Offsets are cached on publish. The topic is scanned only if its directory has changed since.
        """
        offset_cache = self._noted_ends()
        return (
            _end_offsets(self.read()) if offset_cache.is_new() else offset_cache.read()
        )

    @scratch_scope()
    def publish(
        self,
        outgoing_df: DataFrame,
        order: Sequence[str],
        commit: Commit | None = None,
        partition: Column | None = None,
        *,
        size: int | None = None,
    ) -> None:
        """Append messages, continuing each partition's offsets in the given ``order``.

        Messages are hash-partitioned by key unless ``partition`` is given. A hot key can skew a
        partition, so offsets are assigned slice by slice. Slicing requires a row count, which is
        computed unless ``size`` provides it.
        """
        commit = commit or Commit.unique()
        if (self.location / str(commit)).exists():
            return
        hash_partition = F.pmod(F.hash("key"), F.lit(self.partitions))
        partitioned_df = outgoing_df.withColumn(
            "partition", hash_partition if partition is None else partition
        )
        numbered_df = Slices.cut(partitioned_df, ["partition"], order, size).accumulate(
            rows_before("offset")
        )
        messages_df = numbered_df.withColumns(
            {
                "topic": F.lit(self.name),
                "timestamptype": F.lit(_TIMESTAMP_TYPE_CREATE_TIME),
            }
        )
        if self.table.is_new():
            self.table.append(messages_df, commit)
            return
        end_offsets_df = materialize(self.end_offsets())
        offset = F.col("offset") + F.coalesce("end_offset", F.lit(0))
        joined_df = messages_df.join(
            broadcast_if_small(end_offsets_df), "partition", "left"
        )
        self.table.append(joined_df.withColumn("offset", offset), commit)
        grouped_offsets = end_offsets_df.union(
            _end_offsets(self.table.read_commit(commit))
        ).groupBy("partition")
        self._noted_ends().append(
            grouped_offsets.agg(F.max("end_offset").alias("end_offset"))
        )

    def _noted_ends(self) -> Table:
        """Return the end offset cache, keyed by a hash of the topic name and directory listing."""
        listing_hash = hashlib.sha256(
            "/".join([self.name, *self.location.names()]).encode()
        )
        return Table(
            self.location / "_end_offsets" / listing_hash.hexdigest(), END_OFFSETS
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options`` are passed through to the connector, e.g. security settings or ``minPartitions``.
    With ``in_key_order``, a single task sends all messages for a key. This preserves per-key
    ordering but limits a hot key to the throughput of one task.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str = TRADES_TOPIC
    headers: StructType = field(default_factory=StructType)
    options: Mapping[str, str] = field(default_factory=dict)
    in_key_order: bool = False

    def read_stream(
        self, start: str = "earliest", max_messages: int | None = None
    ) -> DataFrame:
        """Stream at most ``max_messages`` per batch, beginning at ``start`` on the first run."""
        options = self.source_options(start, max_messages)
        return self.unpacked(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(
        self,
        outgoing_df: DataFrame,
        order: Sequence[str],
        commit: Commit | None = None,
        *,
        size: int | None = None,
    ) -> None:
        """Send messages and wait for all replicas to acknowledge them.

        Each task sends its rows sorted by ``order``. Spark's Kafka sink is at-least-once, and
        ``commit`` and ``size`` are ignored; duplicates are removed in Silver.
        """
        writer = self.packed(self.lined_up(outgoing_df, order)).write.format("kafka")
        writer.options(**self.sink_options()).save()

    def lined_up(self, outgoing_df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Sort rows within partitions, repartitioning by key first if ``in_key_order`` is set."""
        partitioned_df = (
            outgoing_df.repartition("key") if self.in_key_order else outgoing_df
        )
        return partitioned_df.sortWithinPartitions(*order)

    def source_options(self, start: str, max_messages: int | None) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "includeHeaders": "true",
            # Keying by trader causes skew; this lets multiple tasks read one hot partition.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if max_messages is not None:
            options["maxOffsetsPerTrigger"] = str(max_messages)
        return options | dict(self.options)

    def sink_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.acks": "all",
        }
        return options | {"topic": self.name} | dict(self.options)

    def packed(self, outgoing_df: DataFrame) -> DataFrame:
        """Convert outgoing rows to the Kafka sink schema."""
        header_values = {name: F.col(name) for name in self.headers.names}
        header_values[SENT_AT_HEADER] = F.unix_micros("timestamp")
        headers = [
            F.struct(F.lit(name), value.cast("string").cast("binary"))
            for name, value in header_values.items()
        ]
        header_array = F.array(*headers).cast("array<struct<key:string,value:binary>>")
        return outgoing_df.select("key", "value", header_array.alias("headers"))

    def unpacked(self, kafka_df: DataFrame) -> DataFrame:
        """Extract each declared header from Kafka source rows into its own column.

        The timestamp comes from the ``sent_at`` header, falling back to the broker's timestamp.
        """

        def get_header(name: str) -> Column:
            matching = F.filter("headers", lambda entry: entry["key"] == name)
            return F.get(matching, 0)["value"].cast("string")

        headers = [
            get_header(h.name).try_cast(h.dataType).alias(h.name) for h in self.headers
        ]
        sent_at = F.timestamp_micros(get_header(SENT_AT_HEADER).try_cast("long"))
        timestamped_df = kafka_df.withColumn(
            "timestamp", F.coalesce(sent_at, "timestamp")
        )
        return timestamped_df.select(*MESSAGES.names, *headers)


Topic = FolderTopic | KafkaTopic


def _end_offsets(messages_df: DataFrame) -> DataFrame:
    return messages_df.groupBy("partition").agg(
        (F.max("offset") + 1).alias("end_offset")
    )
