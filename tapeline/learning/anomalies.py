"""Anomaly scoring of Gold rows against per-trader baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.operators.metrics import METRIC_COLUMNS

# Number of windows at which a trader's baseline has the same weight as the market prior.
PRIOR_WINDOWS = 8
# Standard deviation floor. Without it, any change by a low-variance trader would be flagged.
MIN_DEVIATION = 0.1
REVIEW_THRESHOLD = 4.0


def fit_trader_baselines(gold: DataFrame) -> DataFrame:
    """Compute each trader's ``windows`` count and the mean and mean square of each log metric.

    Metrics are log-transformed because they span many orders of magnitude.
    """
    moments = [
        F.avg(_log_transform(name) ** power).alias(f"{name}_{power}")
        for name in METRIC_COLUMNS
        for power in (1, 2)
    ]
    return gold.groupBy("trader_id").agg(F.count("*").alias("windows"), *moments)


def score_windows(gold: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score each row by its metrics' largest absolute z-score against the trader's baseline.

    Baselines are shrunk toward the average across traders, so new or infrequent traders are scored
    against the market. The score is null if ``baselines`` is empty.
    """
    moments = baselines.drop("trader_id", "windows").columns
    market = baselines.select(
        F.struct(*(F.avg(name).alias(name) for name in moments))
    ).scalar()
    joined = gold.join(baselines, "trader_id", "left").fillna(0, ["windows", *moments])
    trader_weight = F.col("windows") / (F.col("windows") + PRIOR_WINDOWS)
    smoothed_moments = {
        name: trader_weight * F.col(name) + (1 - trader_weight) * F.col("market")[name]
        for name in moments
    }
    with_baseline = joined.withColumn("market", market).withColumns(smoothed_moments)

    def score_metric(name: str) -> Column:
        mean = F.col(f"{name}_1")
        mean_square = F.col(f"{name}_2")
        stddev = F.sqrt(F.greatest(mean_square - mean * mean, F.lit(MIN_DEVIATION**2)))
        z_score = (_log_transform(name) - mean) / stddev
        return F.struct(
            F.abs(z_score).alias("anomaly_score"),
            F.when(z_score.isNotNull(), name).alias("unusual_metric"),
            F.when(z_score >= 0, "high").when(z_score < 0, "low").alias("direction"),
        )

    scored = with_baseline.withColumn(
        "worst", F.greatest(*map(score_metric, METRIC_COLUMNS))
    )
    return scored.select(
        *gold.columns,
        F.col("windows").alias("history_windows"),
        "worst.*",
        (F.col("worst.anomaly_score") >= REVIEW_THRESHOLD)
        .eqNullSafe(True)
        .alias("needs_review"),
    )


def _log_transform(metric: str) -> Column:
    return F.log1p(metric)
