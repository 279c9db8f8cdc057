"""Business reports on Silver trades, including late trades and open windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions import money
from tapeline.functions.times import to_seconds, utc_date
from tapeline.operators import metrics

ALL = "ALL"


def compute_daily_trader_metrics(trades: DataFrame) -> DataFrame:
    """Compute metrics per trader and UTC day, including the peak window by quantity."""
    per_window = money.with_price_parts(trades).groupBy(
        metrics.window_start(), "trader_id"
    )
    window_sums = per_window.agg(*metrics.metric_sums())
    peak_sort_key = F.struct(-F.col("total_quantity"), "window_start")
    daily_sums = window_sums.groupBy(
        utc_date("window_start").alias("trade_date"), "trader_id"
    ).agg(
        *metrics.merged_metric_sums(),
        F.count("*").cast("int").alias("active_windows"),
        F.min_by("window_start", peak_sort_key).alias("peak_window_start"),
    )
    return daily_sums.select(
        "trade_date",
        "trader_id",
        *metrics.final_metrics(),
        "active_windows",
        "peak_window_start",
    )


def rank_top_traders(trades: DataFrame, top_n: int = 5) -> DataFrame:
    """The traders with the highest traded value in each window, and their share of it.

    Spark applies a limit on ``row_number`` before the shuffle too, so no task gets all the
    traders of a window.
    """
    trader_totals = (
        money.with_price_parts(trades)
        .groupBy(metrics.window_start(), "trader_id")
        .agg(money.round_to_cents(metrics.traded_value()).alias("total_trade_value"))
    )
    rank_window = Window.partitionBy("window_start").orderBy(
        F.desc("total_trade_value"), "trader_id"
    )
    top_traders = trader_totals.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    window_totals = trader_totals.groupBy("window_start").agg(
        F.sum("total_trade_value").alias("window_value")
    )
    return top_traders.join(window_totals, "window_start").select(
        "window_start",
        "place",
        "trader_id",
        "total_trade_value",
        F.try_divide("total_trade_value", "window_value").alias("value_share"),
    )


def compute_daily_venue_metrics(trades: DataFrame) -> DataFrame:
    """Compute daily metrics and distinct traders by exchange and side, with ``ALL`` subtotals.

    Trades are pre-aggregated per trader, so only those sums are expanded into four grouping sets.
    """
    trade_date = utc_date("trade_timestamp").alias("trade_date")
    per_trader = money.with_price_parts(trades).groupBy(
        trade_date, "exchange", "side", "trader_id"
    )
    sums = per_trader.agg(*metrics.metric_sums())
    grouping_sets = [
        ["trade_date", "exchange", "side"],
        ["trade_date", "exchange"],
        ["trade_date", "side"],
        ["trade_date"],
    ]
    totals = sums.groupingSets(grouping_sets, "trade_date", "exchange", "side").agg(
        *metrics.merged_metric_sums(),
        F.count_distinct("trader_id").alias("trader_count"),
    )
    return totals.select(
        "trade_date",
        F.coalesce("exchange", F.lit(ALL)).alias("exchange"),
        F.coalesce("side", F.lit(ALL)).alias("side"),
        *metrics.final_metrics(),
        "trader_count",
    )


def detect_volume_spikes(
    trades: DataFrame, lookback_windows: int = 8, factor: float = 3, min_trades: int = 5
) -> DataFrame:
    """Return windows where a trader's trade count exceeds ``factor`` times its trailing average.

    The lookback runs over pre-aggregated counts, so each trader has at most 96 rows per day.
    """
    counts = trades.groupBy(metrics.window_start(), "trader_id").agg(
        F.count("*").alias("trade_count")
    )
    lookback = (
        Window.partitionBy("trader_id")
        .orderBy(F.unix_seconds("window_start"))
        .rangeBetween(-lookback_windows * to_seconds(metrics.WINDOW), -1)
    )
    baseline = (
        F.coalesce(F.sum("trade_count").over(lookback), F.lit(0)) / lookback_windows
    )
    return counts.withColumn("baseline", baseline).filter(
        (F.col("trade_count") >= min_trades)
        & (F.col("trade_count") > factor * F.col("baseline"))
    )


def compute_lineage_ranges(trades: DataFrame) -> DataFrame:
    """Compute the source offset range per topic partition for each Gold row."""
    return trades.groupBy(
        metrics.window_start(), "trader_id", "topic", "partition"
    ).agg(
        F.count("*").alias("trade_count"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.max("ingestion_time").alias("complete_at"),
    )
