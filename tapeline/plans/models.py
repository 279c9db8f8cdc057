"""Queries that train models on Silver. Predictive models hold out the latest day from training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.learning import anomalies, forecast, segments
from tapeline.learning.late_arrivals import LatenessModel, is_late_arrival
from tapeline.operators.days import split_latest_day
from tapeline.operators.metrics import trader_windows, with_window_bounds
from tapeline.scaling.scratch import materialize
from tapeline.sources.capture import Capture, DataDir


def trader_segments(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group traders into four segments by trade frequency, size and side."""
    return segments.segment_traders(Capture(spark, data_dir).silver.read())


def late_arrival_model(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the late-arrival label and predicted probability for each trade on the latest day."""
    train_df, holdout_df = split_latest_day(
        Capture(spark, data_dir).silver.read(), "ingestion_time"
    )
    scored_df = LatenessModel.fit(train_df).score(holdout_df)
    return scored_df.select(
        "trade_id", is_late_arrival().alias("is_late"), "late_chance"
    )


def volume_forecast(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the latest day's actual and forecast trade counts per listed symbol and window."""
    capture = Capture(spark, data_dir)
    return forecast.forecast_latest_day(
        capture.silver.read(), capture.listed_symbols.read()
    )


def trader_anomaly_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score the latest day's Gold rows against per-trader baselines fitted on earlier days."""
    trades = Capture(spark, data_dir).silver.read()
    train_df, holdout_df = split_latest_day(trades, "trade_timestamp")
    baselines_df = materialize(anomalies.fit_trader_baselines(trader_windows(train_df)))
    return with_window_bounds(
        anomalies.score_windows(trader_windows(holdout_df), baselines_df)
    )
