"""Evaluate the ML models against simple baselines on held-out days."""

from __future__ import annotations

import math
import statistics
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapeline.learning import anomalies
from tapeline.operators import days
from tapeline.operators.metrics import trader_windows
from tapeline.plans import models
from tapeline.sources.capture import Capture
from tests.support import by_hand
from tests.support.marks import parametrize_queries

FEATURES = ["log_trades", "mean_log_quantity", "buy_share"]


def compute_inertia(points: np.ndarray, segments: np.ndarray) -> float:
    clusters = [points[segments == segment] for segment in np.unique(segments)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def fit_k_means(points: np.ndarray, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(50):
        segments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[segments == s].mean(axis=0) for s in np.unique(segments)]
        )
    return segments


def compute_roc_auc(scores: list[float], labels: list[bool]) -> float:
    positives = sum(labels)
    ranks = pd.Series(scores).rank()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def is_late(trade: dict) -> bool:
    return trade["kafka_timestamp"] - trade["trade_timestamp"] >= timedelta(minutes=10)


def split_by_latest_day(
    trades: list[dict], time_column: str
) -> tuple[list[dict], list[dict]]:
    latest_date = max(trade[time_column] for trade in trades).date()
    splits = by_hand.group_rows(
        trades, lambda trade: trade[time_column].date() == latest_date
    )
    return splits[False], splits[True]


@parametrize_queries(models.trader_segments, on=["small", "medium", "odd"])
def test_segment_inertia_is_close_to_best_k_means_run(result, table):
    trades_by_trader = by_hand.group_rows(
        table("silver_trades"), lambda trade: trade["trader_id"]
    )
    assert len(result) == len(trades_by_trader)
    for row in result:
        trades = trades_by_trader[row["trader_id"]]
        expected_features = [
            math.log(len(trades)),
            statistics.fmean(math.log(trade["quantity"]) for trade in trades),
            statistics.fmean(trade["side"] == "BUY" for trade in trades),
        ]
        assert [row[name] for name in FEATURES] == pytest.approx(expected_features)
    points = np.array([[row[name] for name in FEATURES] for row in result])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row["segment"] for row in result])
    assert set(segments) == {0, 1, 2, 3}
    best_inertia = min(
        compute_inertia(points, fit_k_means(points, seed)) for seed in range(50)
    )
    assert compute_inertia(points, segments) <= 1.05 * best_inertia


@parametrize_queries(models.late_arrival_model, on=["medium", "odd"])
def test_predicts_late_probability_for_every_holdout_trade(result, table):
    _, holdout = split_by_latest_day(table("silver_trades"), "ingestion_time")
    labels = sorted((trade["trade_id"], is_late(trade)) for trade in holdout)
    assert sorted((row["trade_id"], row["is_late"]) for row in result) == labels
    assert all(0 <= row["late_chance"] <= 1 for row in result)


@parametrize_queries(models.late_arrival_model, on=["medium"])
def test_late_arrival_model_is_comparable_to_per_source_baseline(result, table):
    train, holdout = split_by_latest_day(table("silver_trades"), "ingestion_time")
    trades_by_source = by_hand.group_rows(train, lambda trade: trade["source"])
    late_rates = {
        source: statistics.fmean(map(is_late, rows))
        for source, rows in trades_by_source.items()
    }
    overall_rate = statistics.fmean(map(is_late, train))
    baseline = [late_rates.get(trade["source"], overall_rate) for trade in holdout]
    probabilities = {row["trade_id"]: row["late_chance"] for row in result}
    predictions = [probabilities[t["trade_id"]] for t in holdout]
    labels = list(map(is_late, holdout))
    assert (
        compute_roc_auc(predictions, labels) >= compute_roc_auc(baseline, labels) - 0.03
    )
    assert statistics.fmean(predictions) == pytest.approx(
        statistics.fmean(baseline), abs=0.02
    )


@parametrize_queries(models.volume_forecast, on=["medium", "odd"])
def test_forecast_is_comparable_to_per_symbol_mean_baseline(result, table):
    def get_window_key(symbol: str, timestamp) -> tuple:
        return symbol, by_hand.window_start(timestamp).time()

    listed_symbols = {row["symbol"] for row in table("listed_symbols")}
    trades = [
        trade for trade in table("silver_trades") if trade["symbol"] in listed_symbols
    ]
    train, holdout = split_by_latest_day(trades, "trade_timestamp")
    day_count = len({trade["trade_timestamp"].date() for trade in train})
    train_counts, actual_counts = (
        Counter(get_window_key(t["symbol"], t["trade_timestamp"]) for t in rows)
        for rows in (train, holdout)
    )
    forecasts = {
        get_window_key(row["symbol"], row["window_start"]): row for row in result
    }
    assert len(result) == len(forecasts) == 96 * len(listed_symbols)
    assert {row["window_start"].date() for row in result} == {
        holdout[0]["trade_timestamp"].date()
    }
    assert all(
        row["actual_count"] == actual_counts[key] for key, row in forecasts.items()
    )
    assert all(0 <= row["forecast_count"] < math.inf for row in result)
    squared_error = sum(
        (row["forecast_count"] - actual_counts[key]) ** 2
        for key, row in forecasts.items()
    )
    assert squared_error <= 1.1 * sum(
        (train_counts[key] / day_count - actual_counts[key]) ** 2 for key in forecasts
    )


@parametrize_queries(models.trader_anomaly_scores, on=["medium", "odd"])
def test_scores_every_holdout_trader_window(result, table):
    _, holdout = split_by_latest_day(table("silver_trades"), "trade_timestamp")
    expected_keys = {
        (by_hand.window_start(t["trade_timestamp"]), t["trader_id"]) for t in holdout
    }
    assert sorted((row["window_start"], row["trader_id"]) for row in result) == sorted(
        expected_keys
    )
    assert all(0 <= row["anomaly_score"] < math.inf for row in result)
    assert statistics.fmean(row["needs_review"] for row in result) < 0.1


def test_anomalies_injected_into_holdout_score_highest(spark, data_dirs):
    trades_df = Capture(spark, data_dirs["medium"]).silver.read()
    train_df, holdout_df = map(
        trader_windows, days.split_latest_day(trades_df, "trade_timestamp")
    )
    # Inject synthetic anomalies: scale traded volume by 100 in about 1 in 20 trader windows.
    is_injected = F.pmod(F.xxhash64("window", "trader_id"), F.lit(20)) == 0
    factor = F.when(is_injected, 100).otherwise(1)
    scaled_columns = {
        name: F.col(name) * factor for name in ("total_quantity", "total_trade_value")
    }
    scored_df = anomalies.score_windows(
        holdout_df.withColumns(scaled_columns), anomalies.fit_trader_baselines(train_df)
    )
    scores, labels = zip(*scored_df.select("anomaly_score", is_injected).collect())
    assert compute_roc_auc(list(scores), list(labels)) > 0.9
