"""Data quality audits for the feed: rejects, duplicates, drift and per-sender metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tapeline.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    period_start,
    utc_date,
)
from tapeline.operators import records, sketches
from tapeline.operators.arrivals import get_first_arrivals
from tapeline.operators.metrics import WATERMARK_DELAY
from tapeline.operators.rules import Rules, flatten
from tapeline.scaling.bloom import apply_bloom_filter
from tapeline.schemas.avro import Field
from tapeline.schemas.layers import ARRIVAL_ORDER, FLAT_TRADE

AMENDABLE_COLUMNS = ("price", "quantity", "trade_timestamp")


def count_outcomes(
    df: DataFrame, period_col: str, **reject_conditions: Column
) -> DataFrame:
    """Count total ``rows``, rejects by condition, ``duplicates`` and ``kept`` rows per period.

    Reject conditions must be mutually exclusive, and periods must follow arrival order. A trade
    is then kept in the first period in which it is accepted, so no row ranking is needed: each
    trade is pre-aggregated to one count per period before the shuffle, however often it repeats.
    """
    is_rejected = F.greatest(F.lit(False), *reject_conditions.values())
    counts = df.groupBy(
        period_col, F.when(~is_rejected, F.col("trade_id")).alias("claim")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(~is_rejected).alias("accepted"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in reject_conditions.items()
        ),
    )
    is_first = F.col(period_col) == F.min(period_col).over(Window.partitionBy("claim"))
    unique_count = F.count_if(F.col("is_first") & (F.col("accepted") > 0))
    return (
        counts.withColumn("is_first", is_first)
        .groupBy(period_col)
        .agg(
            *(F.sum(name).alias(name) for name in ("rows", *reject_conditions)),
            (F.sum("accepted") - unique_count).alias("duplicates"),
            unique_count.alias("kept"),
        )
    )


def compute_feed_funnel(
    feed: DataFrame, schema: Field, rules: Rules = Rules()
) -> DataFrame:
    """Count hourly validation and deduplication outcomes without publishing the raw records."""
    validated = records.validate_records(feed, schema)
    trades = validated.select("data", "fits", F.col("sent_at").alias("ingestion_time"))
    flagged = rules.flagged(flatten(trades))
    counts = count_outcomes(
        flagged.withColumn("hour_start", period_start("ingestion_time", HOUR)),
        "hour_start",
        contract_rejects=~F.col("fits"),
        rule_rejects=F.col("fits") & ~F.col("is_valid"),
    )
    return counts.withColumnRenamed("rows", "record_count")


def build_sender_scorecard(
    trades: DataFrame, rules: Rules = Rules(), delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Count invalid, duplicate and delayed rows per source and broker, per source, and overall.

    Duplicates are counted as valid rows minus first arrivals, which avoids a self-join.
    """
    flagged = rules.flagged(trades)
    is_valid = F.col("is_valid")
    is_delayed = is_valid & (
        micros_between("event_time", "kafka_timestamp") >= to_micros(delay)
    )
    all_rows = flagged.select(
        "source", "broker", is_valid, is_delayed.alias("is_delayed")
    )
    valid = flagged.filter(is_valid).select(
        "trade_id", "source", "broker", *ARRIVAL_ORDER
    )
    first_arrivals = get_first_arrivals(valid).select(
        "source", "broker", F.lit(True).alias("is_first")
    )
    level = F.get(F.lit(["broker", "source", None, "all"]), F.grouping_id().cast("int"))
    totals = (
        all_rows.unionByName(first_arrivals, allowMissingColumns=True)
        .rollup("source", "broker")
        .agg(
            level.alias("level"),
            F.count(is_valid).alias("row_count"),
            F.count_if(~is_valid).alias("invalid_rows"),
            (F.count_if(is_valid) - F.count("is_first")).alias("repeat_rows"),
            F.count_if("is_delayed").alias("delayed_rows"),
        )
    )
    return totals.select(
        "level",
        *totals.drop("level").columns,
        (F.col("invalid_rows") / F.col("row_count")).alias("invalid_share"),
    )


def count_duplicates(trades: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Count exact copies, amendments and ID reuse for each trade ID with multiple valid rows.

    Rows are aggregated at three increasingly coarse levels: identical rows, rows that differ only
    in amendable columns, and trade ID. Each level carries forward the size of the subgroup that
    contains the first arrival, which avoids a self-join or collecting an ID's rows in one task.
    Most IDs occur only once and are filtered out beforehand.
    """
    # These aggregations are sort-based, and hashes sort faster than IDs with a common prefix.
    identity_keys = [
        "id_hash",
        *(name for name in FLAT_TRADE.names if name not in AMENDABLE_COLUMNS),
    ]
    valid = (
        rules.flagged(trades)
        .filter("is_valid")
        .withColumn("id_hash", F.xxhash64("trade_id"))
    )
    duplicate_ids = trades.groupBy("trade_id").count().filter("count > 1")
    valid = apply_bloom_filter(valid, duplicate_ids, "trade_id")
    per_version = valid.groupBy(*identity_keys, *AMENDABLE_COLUMNS).agg(
        F.count("*").alias("rows"),
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
        F.max("ingestion_time").alias("last_seen"),
    )
    aggregates = [
        F.sum("rows").alias("rows"),
        F.min("first").alias("first"),
        F.max("last_seen").alias("last_seen"),
    ]
    per_trade = per_version.groupBy(*identity_keys).agg(
        *aggregates, F.min_by("rows", "first").alias("equal")
    )
    per_id = per_trade.groupBy("id_hash", "trade_id").agg(
        *aggregates,
        F.min_by("equal", "first").alias("equal"),
        F.min_by("rows", "first").alias("alike"),
    )
    return per_id.filter(F.col("rows") > 1).select(
        "trade_id",
        (F.col("equal") - 1).alias("exact_copies"),
        (F.col("alike") - F.col("equal")).alias("amended_copies"),
        (F.col("rows") - F.col("alike")).alias("reused_ids"),
        F.col("first.ingestion_time").alias("first_seen"),
        "last_seen",
    )


def profile_columns(trades: DataFrame) -> DataFrame:
    """Compute daily null, empty and approximate distinct counts and max length per leaf field.

    All fields are profiled in a single pass, and only the aggregated results are unpivoted.
    """
    per_day = trades.groupBy(utc_date("ingestion_time").alias("ingestion_date"))
    profiles = per_day.agg(F.array(*map(_profile_column, FLAT_TRADE)).alias("profiles"))
    return profiles.select("ingestion_date", F.inline("profiles"))


def _profile_column(leaf: StructField) -> Column:
    value = F.col(leaf.name)
    text = (
        value if isinstance(leaf.dataType, StringType) else F.lit(None).cast("string")
    )
    return F.struct(
        F.lit(leaf.name).alias("field"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.count_if(text == "").alias("empty_count"),
        F.max(F.length(text)).alias("max_length"),
        F.hll_sketch_estimate(sketches.distinct_sketch(value)).alias(
            "distinct_estimate"
        ),
    )
