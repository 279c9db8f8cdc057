"""Batch analysis of the data loss and latency caused by watermarks, based on ingestion times."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions import money
from tapeline.functions.times import (
    to_micros,
    micros_between,
    period_start,
    utc_date,
    compute_watermark,
)
from tapeline.operators.metrics import WATERMARK_DELAY, WINDOW, window_start
from tapeline.operators.quality import count_outcomes
from tapeline.operators.rules import Rules
from tapeline.scaling.scratch import materialize
from tapeline.scaling.sizing import broadcast_if_small
from tapeline.scaling.slices import Slices, max_before

CANDIDATE_DELAY_MINUTES = (1, 2, 5, 10, 15, 30, 60)


def is_late(watermark: Column | None) -> Column:
    """Return whether a trade is at or before the watermark, or false if there is no watermark."""
    return F.lit(False) if watermark is None else F.col("trade_timestamp") <= watermark


def delivery_date() -> Column:
    """Return the UTC ingestion date, which identifies the daily run that processes a row."""
    return utc_date("ingestion_time").alias("delivery_date")


def compute_daily_watermarks(
    df: DataFrame, event_time: Column, delay: timedelta
) -> DataFrame:
    """Return the ``watermark`` of each daily run, as one row per day.

    It is null for the first run, then lags the latest event time of all earlier runs by ``delay``.
    """
    daily_max = df.groupBy(delivery_date()).agg(F.max(event_time).alias("latest"))
    earlier_days = Window.orderBy("delivery_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = compute_watermark(F.max("latest").over(earlier_days), delay).alias(
        "watermark"
    )
    return broadcast_if_small(materialize(daily_max.select("delivery_date", watermark)))


def reconcile_daily_runs(
    trades: DataFrame, rules: Rules = Rules(), delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Count each daily Silver run's input rows by outcome: invalid, late, duplicate or kept."""
    flagged = rules.flagged(trades).select("*", delivery_date())
    is_valid = F.col("is_valid")
    watermarks = compute_daily_watermarks(
        flagged, F.when(is_valid, F.col("event_time")), delay
    )
    counts = count_outcomes(
        flagged.join(watermarks, "delivery_date"),
        "delivery_date",
        invalid_rows=~is_valid,
        late_rows=is_valid
        & (F.col("event_time") <= F.col("watermark")).eqNullSafe(True),
    )
    return counts.join(watermarks, "delivery_date").select(
        "delivery_date",
        "watermark",
        F.col("rows").alias("input_rows"),
        "invalid_rows",
        "late_rows",
        F.col("duplicates").alias("duplicate_rows"),
        F.col("kept").alias("kept_rows"),
    )


def compute_window_losses(
    trades: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Find Gold rows that daily runs undercount because trades arrived after the window closed."""
    watermarks = compute_daily_watermarks(trades, F.col("trade_timestamp"), delay)
    joined = trades.select("*", delivery_date(), window_start()).join(
        watermarks, "delivery_date"
    )
    is_dropped = (
        micros_between("window_start", "watermark") >= to_micros(WINDOW)
    ).eqNullSafe(True)
    dropped_quantity = F.when(is_dropped, F.col("quantity"))
    losses = (
        money.with_price_parts(joined)
        .groupBy("window_start", "trader_id")
        .agg(
            F.count_if(~is_dropped).alias("streamed_count"),
            F.count_if(is_dropped).alias("lost_count"),
            F.sum(dropped_quantity).alias("lost_quantity"),
            money.round_to_cents(money.sum_values(dropped_quantity)).alias(
                "lost_value"
            ),
        )
    )
    return losses.filter(F.col("lost_count") > 0)


def count_losses_by_delay(
    valid_trades: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """Count the trades each candidate watermark delay would drop, given the original batches.

    The high-water mark is computed over one row per batch, and one pass evaluates all the delays.
    """
    high_water_marks = broadcast_if_small(
        materialize(_compute_high_water_marks(valid_trades))
    )
    lag_micros = micros_between("trade_timestamp", "high_mark")

    def build_loss_metrics(minutes: int) -> Column:
        late_rows = F.count_if(lag_micros >= to_micros(timedelta(minutes=minutes)))
        return F.struct(
            F.lit(minutes).alias("delay_minutes"),
            F.count("*").alias("valid_rows"),
            late_rows.alias("late_rows"),
            F.try_divide(late_rows, F.count("*")).alias("late_share"),
        )

    loss_metrics = F.array(*map(build_loss_metrics, delay_minutes)).alias("losses")
    return (
        valid_trades.join(high_water_marks, "ingestion_time")
        .agg(loss_metrics)
        .select(F.inline("losses"))
    )


def compute_window_freshness(
    trades: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Return when Gold could close each non-empty window and how many trades arrived afterwards.

    ``closed_at`` is the first ``ingestion_time`` whose trades advance the watermark to the window's
    end, and null while the window is open. The time to close grows when trade volume is low or
    ingestion stops.
    """
    batch_counts = trades.groupBy(window_start(), "ingestion_time").agg(
        F.count("*").alias("trades"), F.max("trade_timestamp").alias("latest")
    )
    arrivals = materialize(batch_counts)
    close_times = broadcast_if_small(
        materialize(_compute_window_close_times(arrivals, delay))
    )
    late_count = F.when(
        F.col("ingestion_time") > F.col("closed_at"), F.col("trades")
    ).otherwise(0)
    seconds_to_close = (
        micros_between("window_start", "closed_at") - to_micros(WINDOW)
    ) / 1e6
    return (
        arrivals.join(close_times, "window_start")
        .groupBy(
            "window_start", "closed_at", seconds_to_close.alias("seconds_to_close")
        )
        .agg(
            F.sum("trades").alias("trade_count"),
            F.sum(late_count).alias("missed_trades"),
        )
    )


def _compute_high_water_marks(trades: DataFrame) -> DataFrame:
    """Return the latest event time across all earlier batches for each ``ingestion_time``."""
    batches = trades.groupBy("ingestion_time").agg(
        F.max("trade_timestamp").alias("latest")
    )
    slices = Slices.cut(materialize(batches), [], ["ingestion_time"])
    high_water_marks = slices.accumulate(max_before("high_mark", F.col("latest")))
    return high_water_marks.select("ingestion_time", "high_mark")


def _compute_window_close_times(arrivals: DataFrame, delay: timedelta) -> DataFrame:
    """Return each window's ``closed_at``: the first arrival to move the watermark to a later window.

    The final global sort is small: it covers one row per window, or 96 rows per day.
    """
    watermark_window_start = period_start(
        compute_watermark("latest", delay), WINDOW
    ).alias("window_start")
    watermark_progress = arrivals.select(
        watermark_window_start, "ingestion_time"
    ).unionByName(arrivals.select("window_start"), allowMissingColumns=True)
    first_reached = watermark_progress.groupBy("window_start").agg(
        F.min("ingestion_time").alias("reached_at")
    )
    later_windows = Window.orderBy(F.desc("window_start")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return first_reached.select(
        "window_start", F.min("reached_at").over(later_windows).alias("closed_at")
    )
