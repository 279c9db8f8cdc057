"""Time-based table splits for holdout days and incremental loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import DAY, period_start


def max_timestamp_literal(df: DataFrame, timestamp_col: str) -> Column:
    """Return the latest timestamp as a literal for predicate pushdown, or null if ``df`` is empty."""
    (max_micros,) = df.agg(F.unix_micros(F.max(timestamp_col))).first()
    return F.timestamp_micros(F.lit(max_micros).cast("long"))


def split_latest_day(df: DataFrame, timestamp_col: str) -> tuple[DataFrame, DataFrame]:
    """Return the rows before the latest UTC date in ``timestamp_col``, and the rows on that date."""
    cutoff = period_start(max_timestamp_literal(df, timestamp_col), DAY)
    return df.filter(F.col(timestamp_col) < cutoff), df.filter(
        F.col(timestamp_col) >= cutoff
    )
