"""Trade metrics and windowed aggregations for streaming and batch DataFrames.

The four metrics are computed in two steps so that rollups never add rounded values: partial sums
can be re-aggregated any number of times, and ``final_metrics`` then divides and rounds them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions import money
from tapeline.functions.times import to_interval_string, period_start
from tapeline.schemas.layers import EVENT_ORDER

WINDOW = timedelta(minutes=15)
WATERMARK_DELAY = timedelta(minutes=10)
SESSION_GAP = timedelta(minutes=10)

METRIC_INPUT_COLUMNS = ("trader_id", "price", "quantity", "trade_timestamp")
# Fields added in later trade schema versions, which Gold reads when present.
OPTIONAL_INPUT_COLUMNS = ("currency", "fee")
METRIC_COLUMNS = ("total_quantity", "trade_count", "avg_price", "total_trade_value")


def window_start(timestamp_col: str = "trade_timestamp") -> Column:
    """Return the start of the Gold window containing the timestamp."""
    return period_start(timestamp_col, WINDOW).alias("window_start")


def traded_value() -> Column:
    """Sum price times quantity into an amount. Requires ``money.with_price_parts``."""
    return money.sum_values(F.col("quantity"))


def metric_sums() -> list[Column]:
    """Return partial sums over ``money.with_price_parts`` output. Buys and sells are not netted."""
    return [
        F.sum("quantity").alias("total_quantity"),
        F.count("*").alias("trade_count"),
        money.sum_prices().alias("price_sum"),
        traded_value().alias("value_sum"),
    ]


def merged_metric_sums() -> list[Column]:
    """Merge the partial sums of finer-grained groups."""
    return [
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("trade_count").alias("trade_count"),
        money.merge_amounts(F.col("price_sum")).alias("price_sum"),
        money.merge_amounts(F.col("value_sum")).alias("value_sum"),
    ]


def final_metrics() -> list[Column]:
    """Compute the four metrics from partial sums. ``avg_price`` is not weighted by quantity."""
    return [
        F.col("total_quantity"),
        F.col("trade_count"),
        money.mean_to_cents(F.col("price_sum"), F.col("trade_count")).alias(
            "avg_price"
        ),
        money.round_to_cents(F.col("value_sum")).alias("total_trade_value"),
    ]


def trader_windows(
    trades: DataFrame, length: timedelta = WINDOW, slide: timedelta | None = None
) -> DataFrame:
    """Aggregate trades into Gold metrics per trader and event-time window.

    If present, ``currency`` is added to the grouping keys and finite ``fee`` values are summed.
    Partial aggregation before the shuffle handles skew from high-volume traders.
    """
    window = F.window(
        "trade_timestamp",
        to_interval_string(length),
        to_interval_string(slide or length),
    )
    keys = [name for name in ("trader_id", "currency") if name in trades.columns]
    aggregates = metric_sums()
    output_columns = final_metrics()
    if "fee" in trades.columns:
        finite_fee = F.when(F.abs("fee") < float("inf"), F.col("fee")).otherwise(0.0)
        aggregates.append(F.sum(finite_fee).alias("total_fee"))
        output_columns.append(F.col("total_fee"))
    sums = money.with_price_parts(trades).groupBy(window, *keys).agg(*aggregates)
    return sums.select("window", *keys, *output_columns)


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with leading ``window_start`` and ``window_end`` columns."""
    bounds = ["window.start AS window_start", "window.end AS window_end"]
    return df.selectExpr(*bounds, "*").drop("window")


def aggregate_sessions(trades: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate trades into sessions per trader. Inactivity longer than ``gap`` ends a session."""
    session = F.session_window("trade_timestamp", to_interval_string(gap))
    grouped = money.with_price_parts(trades).groupBy("trader_id", session)
    return grouped.agg(
        F.min("trade_timestamp").alias("first_trade_at"),
        F.max("trade_timestamp").alias("last_trade_at"),
        F.count("*").alias("trade_count"),
        F.sum("quantity").alias("total_quantity"),
        money.round_to_cents(traded_value()).alias("total_trade_value"),
    ).drop("session_window")


def aggregate_candles(trades: DataFrame, length: timedelta = WINDOW) -> DataFrame:
    """Compute OHLCV candles and the volume-weighted average price per symbol and window."""
    grouped = trades.groupBy(
        F.window("trade_timestamp", to_interval_string(length)), "symbol"
    )
    sort_key = F.struct(*EVENT_ORDER)
    candles = grouped.agg(
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.sum("quantity").alias("volume"),
        F.count("*").alias("trade_count"),
        (F.sum(F.col("price") * F.col("quantity")) / F.sum("quantity")).alias("vwap"),
    )
    return with_window_bounds(candles).drop("window_end")
