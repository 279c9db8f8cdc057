"""Daily reference prices per symbol and price outlier detection."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.money import to_millionths
from tapeline.functions.times import utc_date
from tapeline.scaling.scratch import materialize, materialize_with_metrics
from tapeline.scaling.sizing import broadcast_if_small
from tapeline.scaling.slices import Slices, group_sum, sum_before

SYMBOL_DAY_KEYS = ["symbol", "trade_date"]

# With nine equal prices, a different tenth is at exactly three sigma. Rounding must not clip it.
_ROUNDING_TOLERANCE = 1e-14


def compute_median_prices(trades: DataFrame) -> DataFrame:
    """Compute the exact lower median price and the trade count per symbol and day."""
    slices = Slices.cut(
        materialize(_count_by_price(trades)), SYMBOL_DAY_KEYS, ["price"]
    )
    count = F.col("count")
    count_below = F.col("cheaper")
    total = F.col("trade_count")
    ranked = slices.accumulate(
        sum_before("cheaper", count), group_sum("trade_count", count)
    )
    medians = ranked.filter(
        (2 * count_below < total) & (total <= 2 * (count_below + count))
    )
    return medians.select(
        *SYMBOL_DAY_KEYS, F.col("price").alias("median_price"), "trade_count"
    )


def find_off_market_trades(
    trades: DataFrame, threshold_pct: int = 10, min_trades: int = 3
) -> DataFrame:
    """Return trades priced more than ``threshold_pct`` percent from their symbol's daily median.

    Days with fewer than ``min_trades`` trades in the symbol have no reference price and are skipped.
    """
    price = F.col("price")
    median = F.col("median_price")
    exact_median = F.col("exact_median")
    tolerance = F.floor(exact_median.cast("decimal(19)") * threshold_pct / 100).cast(
        "long"
    )
    medians = (
        compute_median_prices(trades)
        .filter(F.col("trade_count") >= min_trades)
        .withColumn("exact_median", to_millionths(median))
        .withColumn("leeway", tolerance)
    )

    def exceeds_threshold(value: Column, reference: Column) -> Column:
        return F.abs(value - reference) * 100 > reference * threshold_pct

    is_off_market = F.coalesce(
        F.abs(to_millionths(price) - exact_median) > F.col("leeway"),
        # Fall back to decimals for larger prices, and to doubles if the decimal cast overflows.
        exceeds_threshold(
            price.try_cast("decimal(33,6)"), median.try_cast("decimal(33,6)")
        ),
        exceeds_threshold(price, median),
    )
    joined = _with_trade_date(trades).join(
        broadcast_if_small(materialize(medians)), SYMBOL_DAY_KEYS
    )
    return joined.filter(is_off_market).select(
        "trade_id", *SYMBOL_DAY_KEYS, "price", "median_price"
    )


def compute_sigma_clipped_bands(
    trades: DataFrame, num_stddevs: float = 3, max_iterations: int = 10
) -> DataFrame:
    """Compute a price band per symbol and day using iterative sigma clipping.

    Each iteration removes prices more than ``num_stddevs`` standard deviations from the mean of
    the remaining prices. The retained prices always form an interval, so only its bounds are
    stored, one row per group, and converged groups are excluded from later iterations.
    ``rounds`` counts the iterations that removed at least one price.
    """
    counts = materialize(_count_by_price(trades))
    initial_bands = counts.groupBy(*SYMBOL_DAY_KEYS).agg(
        F.sum("count").alias("trade_count"),
        F.min("price").alias("keep_from"),
        F.max("price").alias("keep_to"),
        _mode_price().alias("origin"),
    )
    active_bands = materialize(initial_bands)
    final_bands = []
    for iteration in range(max_iterations + 1):
        remaining = counts.join(
            broadcast_if_small(active_bands), SYMBOL_DAY_KEYS
        ).filter(F.col("price").between(F.col("keep_from"), F.col("keep_to")))
        should_clip = F.expr("keep_from > low_price OR keep_to < high_price") & (
            iteration < max_iterations
        )
        bands, (active_count,) = materialize_with_metrics(
            _compute_next_bands(remaining, num_stddevs), [F.count_if(should_clip)]
        )
        final_bands.append(
            bands.filter(~should_clip).withColumn("rounds", F.lit(iteration))
        )
        active_bands = bands.filter(should_clip)
        if not active_count:
            break
    return reduce(DataFrame.union, final_bands).select(
        *SYMBOL_DAY_KEYS,
        "rounds",
        "kept_count",
        (F.col("trade_count") - F.col("kept_count")).alias("removed_count"),
        "mean_price",
        "low_price",
        "high_price",
    )


def _compute_next_bands(remaining: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute statistics for each group's remaining prices and the next clipping bounds.

    Prices are centered on a nearby ``origin`` before squaring. Squaring the raw prices would
    cause catastrophic cancellation when the variance is small.
    """
    count = F.col("count")
    centered = F.col("price") - F.col("origin")
    moments = remaining.groupBy(*SYMBOL_DAY_KEYS, "trade_count", "origin").agg(
        F.sum(count).alias("kept_count"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        _mode_price().alias("commonest"),
        (F.sum(count * centered) / F.sum(count)).alias("shift"),
        (F.sum(count * centered * centered) / F.sum(count)).alias("square"),
    )
    centered_mean = F.col("shift")
    mode = F.col("commonest")
    mean = F.col("origin") + centered_mean
    variance = F.greatest(F.col("square") - centered_mean * centered_mean, F.lit(0.0))
    half_width = (
        num_stddevs * F.nanvl(F.sqrt(variance), F.lit(math.inf))
        + _ROUNDING_TOLERANCE * mean
    )
    is_mode_in_band = F.abs(mode - mean) <= half_width
    return moments.withColumns(
        {
            "mean_price": mean,
            "keep_from": F.greatest("low_price", mean - half_width),
            "keep_to": F.least("high_price", mean + half_width),
            "origin": F.when(is_mode_in_band, mode).otherwise(F.col("low_price")),
        }
    )


def _mode_price() -> Column:
    return F.min_by("price", F.struct(-F.col("count"), "price"))


def _with_trade_date(trades: DataFrame) -> DataFrame:
    return trades.withColumn("trade_date", utc_date("trade_timestamp"))


def _count_by_price(trades: DataFrame) -> DataFrame:
    """Count trades per symbol, day and price. Prices move in ticks, so this yields far fewer rows."""
    return _with_trade_date(trades).groupBy(*SYMBOL_DAY_KEYS, "price").count()
