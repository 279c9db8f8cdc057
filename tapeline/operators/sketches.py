"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.frames import to_hex
from tapeline.functions.times import DAY, micros_between, period_start, utc_date
from tapeline.operators.metrics import window_start

# 2^14 registers: at most 16 KB per sketch, with a standard error under 1%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1/5000.
_QUANTILE_ACCURACY = 5000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# A key is undercounted by at most 1 / (HEAVY_KEY_COUNTERS + 1) of the day's messages.
HEAVY_KEY_COUNTERS = 500


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch does not support doubles and ignores empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _HLL_BITS)


def build_trader_sketches(trades: DataFrame) -> DataFrame:
    """Return the trade count and a HyperLogLog sketch of trader ids for each window."""
    return trades.groupBy(window_start()).agg(
        F.count("*").alias("trade_count"),
        distinct_sketch(F.col("trader_id")).alias("traders"),
    )


def estimate_active_traders(stored_sketches: DataFrame) -> DataFrame:
    """Estimate distinct traders per window, per day and overall. A window may have many sketches."""
    sketches_with_day = stored_sketches.withColumn(
        "day_start", period_start("window_start", DAY)
    )
    level = F.get(F.lit(["window", "day", None, "all"]), F.grouping_id().cast("int"))
    periods = sketches_with_day.rollup("day_start", "window_start").agg(
        level.alias("level"),
        F.sum("trade_count").alias("trade_count"),
        F.hll_sketch_estimate(F.hll_union_agg("traders")).alias("trader_estimate"),
    )
    start = F.coalesce("window_start", "day_start").alias("period_start")
    return periods.select("level", start, "trade_count", "trader_estimate")


def compute_latency_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate trade-to-Kafka, Kafka-to-Bronze and total latency quantiles (seconds) per source."""
    stages = {
        "send": ("trade_timestamp", "kafka_timestamp"),
        "ingest": ("kafka_timestamp", "ingestion_time"),
        "total": ("trade_timestamp", "ingestion_time"),
    }
    latency_cols = [
        (micros_between(*bounds) / 1e6).alias(stage) for stage, bounds in stages.items()
    ]
    latencies = trades.select("source", *latency_cols).unpivot(
        "source", list(stages), "stage", "seconds"
    )
    estimates = F.percentile_approx(
        "seconds", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return latencies.groupBy("source", "stage").agg(
        F.count("*").alias("trade_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("seconds").alias("max_seconds"),
    )


def key_counters(messages: DataFrame) -> DataFrame:
    """Count keyed messages exactly per day and key, with each day's total in a null-key row."""
    keyed_messages = messages.filter(F.col("key").isNotNull())
    keys_with_date = keyed_messages.select(
        utc_date("timestamp").alias("message_date"), "key"
    )
    grouping_sets = [["message_date", "key"], ["message_date"]]
    return keys_with_date.groupingSets(grouping_sets, "message_date", "key").count()


def merged_key_counters(
    counters: DataFrame, size: int = HEAVY_KEY_COUNTERS
) -> DataFrame:
    """Merge ``key_counters`` output or previously merged counters into at most ``size`` keys per day.

    Uses the Misra-Gries merge: sum the counts per key, subtract the (``size`` + 1)th largest
    count from every key, and keep the positive counts.
    """
    totals = counters.groupBy("message_date", "key").agg(F.sum("count").alias("count"))
    day_window = Window.partitionBy("message_date")
    # The daily total ranks first, so key ranks start at 2.
    rank = F.row_number().over(
        day_window.orderBy(F.desc("count"), F.asc_nulls_first("key"))
    )
    top_keys = totals.withColumn("place", rank).filter(F.col("place") <= size + 2)
    decrement = F.max(
        F.when(F.col("place") == size + 2, F.col("count")).otherwise(0)
    ).over(day_window)
    adjusted_count = F.col("count") - F.when(F.col("key").isNull(), 0).otherwise(
        decrement
    )
    return top_keys.select("message_date", "key", adjusted_count.alias("count")).filter(
        F.col("count") > 0
    )


def find_heavy_hitters(
    counters: DataFrame, min_share: float = 0.01, size: int = HEAVY_KEY_COUNTERS
) -> DataFrame:
    """Return all keys in merged counters that may reach ``min_share`` of their day's messages."""
    daily_total = F.max("count").over(Window.partitionBy("message_date"))
    estimates = counters.select(
        "message_date",
        to_hex("key").alias("key_hex"),
        F.col("count").alias("count_estimate"),
        daily_total.alias("day_messages"),
    )
    threshold = (min_share - 1 / (size + 1)) * F.col("day_messages")
    return estimates.filter(
        F.col("key_hex").isNotNull() & (F.col("count_estimate") >= threshold)
    )
