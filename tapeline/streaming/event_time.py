"""Watermarks that support event times at or before the Unix epoch.

Spark's watermark starts at the epoch, so stateful operators would drop a trade stamped 1970, the
typical value of an unset clock, even in the first batch. Streams therefore shift event times
forward by an offset, ``lead``, and shift their results back.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import to_interval_string, to_micros

# Large enough to shift year 0, the earliest a timestamp string can represent, past the epoch.
TIME_SHIFT_MICROS = to_micros(timedelta(days=2000 * 365))


def aligned_time_shift(period: timedelta) -> int:
    """Round the shift up to a multiple of both ``period`` and 1 ms to preserve window alignment."""
    step = math.lcm(to_micros(period), 1000)
    return -(-TIME_SHIFT_MICROS // step) * step


def with_shifted_watermark(
    trades_df: DataFrame, delay: timedelta, lead: int = TIME_SHIFT_MICROS
) -> DataFrame:
    """Shift ``trade_timestamp`` forward and apply a watermark with the given ``delay``."""
    shifted_df = trades_df.withColumn(
        "trade_timestamp", _shift_timestamp("trade_timestamp", lead)
    )
    return shifted_df.withWatermark("trade_timestamp", to_interval_string(delay))


def unshift_timestamps(
    df: DataFrame, *timestamp_cols: str, lead: int = TIME_SHIFT_MICROS
) -> DataFrame:
    """Undo the shift applied by ``with_shifted_watermark`` on the given timestamp columns."""
    return df.withColumns(
        {name: _shift_timestamp(name, -lead) for name in timestamp_cols}
    )


def unshift_window(df: DataFrame, lead: int) -> DataFrame:
    """Undo the time shift on the start and end of the ``window`` struct."""
    bounds = (
        _shift_timestamp(f"window.{bound}", -lead).alias(bound)
        for bound in ("start", "end")
    )
    return df.withColumn("window", F.struct(*bounds))


def with_watermark_tracking(trades_df: DataFrame, delay: timedelta) -> DataFrame:
    """Make the watermark available to each micro-batch, leaving the trades unchanged."""
    return unshift_timestamps(
        with_shifted_watermark(trades_df, delay), "trade_timestamp"
    )


def _shift_timestamp(timestamp_col: str, shift_micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp_col) + shift_micros)
