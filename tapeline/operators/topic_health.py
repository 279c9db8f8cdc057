"""Kafka topic and consumer health metrics: message framing, skew, offset gaps and lag."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions import frames
from tapeline.functions.times import HOUR, to_micros, period_start, utc_date
from tapeline.operators.arrivals import get_first_arrivals
from tapeline.operators.rules import Rules, flatten
from tapeline.scaling.scratch import materialize
from tapeline.scaling.slices import Slices, max_before
from tapeline.schemas.layers import ARRIVAL_ORDER, POSITION

PARTITION_KEYS = ["topic", "partition"]
BACKLOG_STEP = timedelta(minutes=5)
_MARKS_PER_BLOCK = 256


def count_frames(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Count messages and payload bytes per topic, hour, frame status and schema id, without decoding.

    Nearly all messages share one schema id, so they are aggregated before the registry join.
    """
    value = F.col("value")
    counts = messages.groupBy(
        "topic",
        period_start("timestamp", HOUR).alias("hour_start"),
        frames.get_frame_error(value).alias("fault"),
        frames.extract_schema_id(value).alias("schema_id"),
    ).agg(
        F.count("*").alias("message_count"),
        F.sum(F.greatest(F.length(value) - frames.HEADER_BYTES, F.lit(0))).alias(
            "body_bytes"
        ),
    )
    registered_ids = registry.select("schema_id", F.lit("registered").alias("if_known"))
    status = F.coalesce("fault", "if_known", F.lit(frames.UNKNOWN_SCHEMA)).alias(
        "status"
    )
    return counts.join(registered_ids, "schema_id", "left").select(
        "topic", "hour_start", status, "schema_id", "message_count", "body_bytes"
    )


def compute_delivered_ranges(messages: DataFrame) -> DataFrame:
    """Compute the message count, value bytes and offset range per partition and UTC date."""
    return messages.groupBy(
        *PARTITION_KEYS, utc_date("timestamp").alias("sent_date")
    ).agg(
        F.count("*").alias("message_count"),
        F.sum(F.length("value")).alias("value_bytes"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def compute_partition_loads(messages: DataFrame) -> DataFrame:
    """Compute each partition's size, load relative to the topic mean, and most frequent key."""
    key_stats = messages.groupBy(*PARTITION_KEYS, "key").agg(
        F.count("*").alias("messages"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).alias("bytes"),
    )
    has_key = F.col("key").isNotNull()
    frequency_order = F.when(has_key, F.struct(-F.col("messages"), "key"))
    loads = key_stats.groupBy(*PARTITION_KEYS).agg(
        F.sum("messages").alias("message_count"),
        F.sum("bytes").alias("value_bytes"),
        F.count("key").alias("key_count"),
        frames.to_hex(F.min_by("key", frequency_order)).alias("top_key_hex"),
        F.max(F.when(has_key, F.col("messages")).otherwise(0)).alias("top_key_count"),
    )
    mean_load = F.avg("message_count").over(Window.partitionBy("topic"))
    return loads.withColumn("load_ratio", F.col("message_count") / mean_load)


def find_hot_keys(df: DataFrame, key: str, min_percent: float = 1) -> DataFrame:
    """Rank the keys that account for at least ``min_percent`` of all rows. Null counts as a key."""
    total = df.agg(F.count("*")).scalar()
    counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
    order = [F.desc("row_count"), F.asc_nulls_last(key)]
    hot_keys = counts.filter(F.col("row_count") * 100 >= total * min_percent)
    # At most 100 / min_percent keys meet the threshold, so a single-partition window is cheap.
    rank_window = Window.orderBy(*order)
    return hot_keys.withColumns(
        {
            "share": F.col("row_count") / total,
            "key_rank": F.row_number().over(rank_window),
            "cumulative_share": F.sum("row_count").over(rank_window) / total,
        }
    )


def find_offset_gaps(bronze: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between consecutive Bronze rows in each partition."""
    offsets = bronze.select(*PARTITION_KEYS, "offset", "ingestion_time")
    slices = Slices.cut(offsets, PARTITION_KEYS, ["offset"])
    offset = F.col("offset")
    prev_offset = F.col("previous")
    gaps = slices.accumulate(max_before("previous", offset)).filter(
        offset > prev_offset + 1
    )
    return gaps.select(
        *PARTITION_KEYS,
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_count"),
        F.col("ingestion_time").alias("resumed_at"),
    )


def reconcile_layers(
    messages: DataFrame,
    bronze: DataFrame,
    quarantine: DataFrame,
    silver: DataFrame,
    dead_letters: DataFrame,
    late: DataFrame,
    rules: Rules = Rules(),
) -> DataFrame:
    """Reconcile the topic's message count with each pipeline table's row count, per partition.

    ``duplicate_rows`` is derived from Bronze, independently of Silver: it counts valid, on-time
    rows after a trade's first arrival. ``is_balanced`` is true when each message appears exactly
    once in Bronze or quarantine, and each Bronze row has exactly one outcome: Silver, dead letter,
    late or duplicate. A missing row and a duplicated row would cancel out in the counts, so offset
    checksums must also match.
    """
    valid = rules.valid(flatten(bronze)).select("trade_id", *ARRIVAL_ORDER)
    on_time = materialize(valid.join(late, list(POSITION), "left_anti"))
    tables = {
        "message_count": messages,
        "bronze_rows": bronze,
        "quarantined_rows": quarantine,
        "silver_rows": silver,
        "dead_letter_rows": dead_letters,
        "late_rows": late,
        "duplicate_rows": on_time.join(
            get_first_arrivals(on_time), list(POSITION), "left_anti"
        ),
    }
    labelled = (
        df.select(*POSITION, F.lit(name).alias("table")) for name, df in tables.items()
    )
    table = F.col("table")

    def is_reconciled(source: str, *targets: str) -> Column:
        checksum = F.bit_xor(
            F.when(table.isin(source, *targets), F.xxhash64("offset")).otherwise(0)
        )
        return (F.count_if(table == source) == F.count_if(table.isin(*targets))) & (
            checksum == 0
        )

    is_ingestion_balanced = is_reconciled(
        "message_count", "bronze_rows", "quarantined_rows"
    )
    is_cleaning_balanced = is_reconciled(
        "bronze_rows", "silver_rows", "dead_letter_rows", "late_rows", "duplicate_rows"
    )
    return (
        reduce(DataFrame.union, labelled)
        .groupBy(*PARTITION_KEYS)
        .agg(
            *(F.count_if(table == name).alias(name) for name in tables),
            (is_ingestion_balanced & is_cleaning_balanced).alias("is_balanced"),
        )
    )


def compute_backlog(bronze: DataFrame, interval: timedelta = BACKLOG_STEP) -> DataFrame:
    """Count messages produced but not yet ingested, per partition at each multiple of ``interval``.

    Rows pending over the same range of sample times are pre-aggregated before the range is
    exploded, first into blocks and then into sample times. This avoids replicating every row once
    per sample after a long outage.
    """

    def ceil_to_sample_index(timestamp_col: str) -> Column:
        micros = F.unix_micros(timestamp_col)
        interval_micros = F.lit(to_micros(interval))
        return F.call_function(
            "div", micros + F.pmod(-micros, interval_micros), interval_micros
        )

    def aggregate_backlog(df: DataFrame, *keys: Column | str) -> DataFrame:
        return df.groupBy(*PARTITION_KEYS, *keys).agg(
            F.sum("waiting_rows").alias("waiting_rows"),
            F.min("oldest_sent_at").alias("oldest_sent_at"),
            F.min("lowest_offset").alias("lowest_offset"),
        )

    first, last = F.col("first"), F.col("last")
    pending = bronze.select(
        *PARTITION_KEYS,
        ceil_to_sample_index("kafka_timestamp").alias("first"),
        (ceil_to_sample_index("ingestion_time") - 1).alias("last"),
        F.lit(1).alias("waiting_rows"),
        F.col("kafka_timestamp").alias("oldest_sent_at"),
        F.col("offset").alias("lowest_offset"),
    )
    ranges = aggregate_backlog(pending.filter(first <= last), first, last)
    block_size = F.lit(_MARKS_PER_BLOCK)
    blocks = aggregate_backlog(
        ranges.withColumn(
            "block",
            F.explode(F.sequence(first - F.pmod(first, block_size), last, block_size)),
        ),
        F.greatest(first, "block").alias("first"),
        F.least(last, F.col("block") + block_size - 1).alias("last"),
    )
    samples = blocks.withColumn("number", F.explode(F.sequence(first, last)))
    return aggregate_backlog(
        samples, F.timestamp_micros(F.col("number") * to_micros(interval)).alias("mark")
    )
