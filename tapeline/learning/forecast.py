"""Trade count forecasts per symbol and window, based on the daily seasonality of earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.times import DAY, period_number, to_seconds
from tapeline.operators.metrics import WINDOW
from tapeline.operators.rules import filter_listed_symbols
from tapeline.scaling.scratch import materialize_with_metrics

SLOTS_PER_DAY = DAY // WINDOW
_FORECAST_KEY = ["symbol", "slot"]


def count_trades_by_slot(trades: DataFrame) -> DataFrame:
    """Count trades by symbol, ``day`` since the epoch and ``slot`` (window index in the day)."""
    slot = F.pmod(period_number("trade_timestamp", WINDOW), F.lit(SLOTS_PER_DAY))
    day = period_number("trade_timestamp", DAY)
    return trades.groupBy("symbol", day.alias("day"), slot.alias("slot")).count()


def fit_daily_seasonality(counts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Estimate ``forecast_count`` per symbol and slot from ``count_trades_by_slot`` output.

    A symbol's own mean per slot is noisy. The pooled estimate, its share of the market mean in that
    slot, is stable but ignores symbol-specific seasonality. The forecast weights the symbol's mean
    by how much of the difference between the two, over the whole day, exceeds Poisson noise.
    """
    num_days = F.greatest(counts.select(F.count_distinct("day")).scalar(), F.lit(1))
    slots = F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))).alias("slot")
    slot_totals = (
        symbols.select("symbol", slots)
        .join(
            counts.groupBy(*_FORECAST_KEY).agg(F.sum("count").alias("own")),
            _FORECAST_KEY,
            "left",
        )
        .join(
            counts.groupBy("slot").agg(F.sum("count").alias("market")), "slot", "left"
        )
        .fillna(0)
    )
    by_symbol = Window.partitionBy("symbol")
    share = F.try_divide(F.sum("own").over(by_symbol), F.sum("market").over(by_symbol))
    own, pooled = F.col("own"), F.col("pooled")
    shrinkage = F.try_divide(
        F.sum(pooled).over(by_symbol), F.sum((own - pooled) ** 2).over(by_symbol)
    )
    own_weight = F.greatest(1 - shrinkage, F.lit(0.0))
    return slot_totals.withColumn(
        "pooled", F.coalesce(share, F.lit(0.0)) * F.col("market")
    ).select(
        *_FORECAST_KEY,
        ((pooled + own_weight * (own - pooled)) / num_days).alias("forecast_count"),
    )


def forecast_latest_day(trades: DataFrame, listed_symbols: DataFrame) -> DataFrame:
    """Return the latest day's ``actual_count`` with a forecast fitted only on earlier days."""
    listed_counts = filter_listed_symbols(count_trades_by_slot(trades), listed_symbols)
    counts, (latest_day,) = materialize_with_metrics(listed_counts, [F.max("day")])
    target_day = F.lit(latest_day).cast("long")
    forecast = fit_daily_seasonality(
        counts.filter(F.col("day") < target_day), listed_symbols
    )
    start = F.timestamp_seconds(
        target_day * to_seconds(DAY) + F.col("slot") * to_seconds(WINDOW)
    )
    with_actuals = forecast.join(
        counts.filter(F.col("day") == target_day), _FORECAST_KEY, "left"
    )
    return with_actuals.filter(target_day.isNotNull()).select(
        "symbol",
        start.alias("window_start"),
        F.coalesce("count", F.lit(0)).alias("actual_count"),
        "forecast_count",
    )
