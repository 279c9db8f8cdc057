"""Tests that timestamps are parsed and formatted as UTC under a non-UTC session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tapeline.functions import times
from tapeline.schemas.layers import STRING, TIMESTAMP, columns
from tests.support.comparing import collect_rows
from tests.support.rows import at, make_df

TIMESTAMP_CASES = {
    "2024-03-04T10:00:00": datetime(2024, 3, 4, 10),
    "2024-03-04T10:00": datetime(2024, 3, 4, 10),
    "2024-03-04T10:00:00.5": datetime(2024, 3, 4, 10, 0, 0, 500_000),
    "2024-03-04T10:00:00.123456789": datetime(2024, 3, 4, 10, 0, 0, 123_456),
    "2024-03-04T10:00:00Z": datetime(2024, 3, 4, 10),
    "2024-03-04T10:00:00+05:30": datetime(2024, 3, 4, 4, 30),
    "2024-03-04T23:00-02": datetime(2024, 3, 5, 1),
    # Falls in the daylight saving time gap of the session time zone.
    "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-02-29T00:00:00": datetime(2024, 2, 29),
    "2023-02-29T00:00:00": None,
    "2024-03-04T25:00:00": None,
    "2024-03-04 10:00:00": None,
    "2024-03-04T10:00:00 ": None,
    "2024-03-04": None,
    "10:00:00": None,
    "now": None,
    "": None,
    None: None,
}


def test_parse_iso_accepts_only_valid_timestamps(spark):
    df = make_df(
        spark, [{"text": text} for text in TIMESTAMP_CASES], columns(text=STRING)
    )
    rows = collect_rows(df.withColumn("time", times.parse_iso(F.col("text"))))
    assert {row["text"]: row["time"] for row in rows} == TIMESTAMP_CASES


def test_derives_iso_string_date_period_and_watermark(spark):
    instant = datetime(1969, 12, 31, 23, 59, 59, 120_999)
    derived_df = make_df(spark, [{"at": instant}], columns(at=TIMESTAMP)).select(
        times.format_iso("at").alias("text"),
        times.utc_date("at").alias("date"),
        times.period_start("at", timedelta(minutes=15)).alias("period"),
        times.compute_watermark("at", timedelta(minutes=10)).alias("watermark"),
    )
    assert collect_rows(derived_df) == [
        {
            "text": "1969-12-31T23:59:59.120999",
            "date": date(1969, 12, 31),
            "period": datetime(1969, 12, 31, 23, 45),
            "watermark": datetime(1969, 12, 31, 23, 49, 59, 120_000),
        }
    ]


def test_date_filter_uses_utc_day_boundaries(spark):
    boundaries = [
        at(time_of_day, day)
        for day in range(-1, 4)
        for time_of_day in ("00:00", "23:59:59.999999")
    ]
    df = make_df(
        spark, [{"time": time} for time in boundaries], columns(time=TIMESTAMP)
    )
    matched_rows = collect_rows(
        df.filter(times.is_on_dates("time", ["2024-05-08", "2024-05-06"]))
    )
    assert (
        sorted(row["time"] for row in matched_rows) == boundaries[2:4] + boundaries[6:8]
    )
    assert df.filter(times.is_on_dates("time", [])).isEmpty()
