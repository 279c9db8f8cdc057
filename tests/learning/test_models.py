"""Tests for the ML models, using synthetic trades with known expected results."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from tapeline.learning import anomalies, forecast, segments
from tapeline.learning.late_arrivals import LatenessModel, hash_feature_index
from tapeline.operators import metrics
from tapeline.schemas import layers
from tests.support.comparing import assert_same_rows
from tests.support.rows import at, make_df, silver_row


def silver(spark, rows):
    return make_df(spark, rows, layers.SILVER)


def test_identical_traders_share_a_segment(spark):
    trades = [silver_row(trader_id=f"T{n}", quantity=10 ** (n % 2)) for n in range(6)]
    rows = (
        segments.segment_traders(silver(spark, trades)).orderBy("trader_id").collect()
    )
    assert (
        len({row.segment for row in rows[0::2]})
        == len({row.segment for row in rows[1::2]})
        == 1
    )
    assert rows[0].segment != rows[1].segment


def test_forecast_has_no_leakage_from_target_day(spark):
    symbols_df = make_df(
        spark, [{"symbol": "AAA"}, {"symbol": "BBB"}], layers.LISTED_SYMBOLS
    )
    history = [silver_row(clock=f"{hour}:00") for hour in (10, 10, 10, 11)]

    def run_forecast(rows: list[dict]):
        return forecast.forecast_latest_day(silver(spark, rows), symbols_df).drop(
            "actual_count"
        )

    quiet_day = [silver_row(day=1)]
    busy_day = [silver_row(clock="15:00", day=1, symbol="BBB")] * 50
    assert_same_rows(
        run_forecast(history + quiet_day), run_forecast(history + busy_day)
    )
    assert {row.forecast_count for row in run_forecast(busy_day).collect()} == {0.0}


def test_windows_are_scored_against_per_trader_baselines(spark):
    def make_daily_trades(
        trader_id: str, quantity: int, day: int, hours=range(10, 22)
    ) -> list[dict]:
        return [
            silver_row(
                "A",
                f"{hour}:{minute}",
                day,
                trader_id=trader_id,
                quantity=quantity + hour,
            )
            for hour in hours
            for minute in ("00", "15", "30", "45")
        ]

    training_trades = [
        t for n in range(9) for t in make_daily_trades(f"small {n}", 10, 0)
    ] + make_daily_trades("large", 9000, 0)
    new_trades = make_daily_trades("small 0", 9000, 1, [10]) + make_daily_trades(
        "large", 9000, 1, [10]
    )
    baselines = anomalies.fit_trader_baselines(
        metrics.trader_windows(silver(spark, training_trades))
    )
    scored_rows = anomalies.score_windows(
        metrics.trader_windows(silver(spark, new_trades)), baselines
    ).collect()
    assert {(row.trader_id, row.needs_review) for row in scored_rows} == {
        ("small 0", True),
        ("large", False),
    }
    assert {row.direction for row in scored_rows if row.needs_review} == {"high"}


def test_scoring_feature_index_matches_hashing_tf(spark):
    terms_df = spark.range(50).select(F.array(F.xxhash64("id")).alias("terms"))
    hashed_df = HashingTF(
        numFeatures=1000, inputCol="terms", outputCol="features"
    ).transform(terms_df)
    rows = hashed_df.select(
        "features", hash_feature_index(F.col("terms")[0], 1000)
    ).collect()
    assert all(list(features.indices) == [index] for features, index in rows)


def test_lateness_is_learned_per_source_and_unseen_source_gets_intermediate_score(
    spark,
):
    def make_trades(
        source: str | None, late_count: int, on_time_count: int
    ) -> list[dict]:
        arrival_times = ["10:10"] * late_count + ["10:09:59"] * on_time_count
        return [
            silver_row(source=source, kafka_timestamp=at(time))
            for time in arrival_times
        ]

    model = LatenessModel.fit(
        silver(spark, make_trades("web", 30, 270) + make_trades(None, 240, 60))
    )
    scored_df = model.score(
        silver(spark, [silver_row(source=s) for s in ("web", None, "unseen")])
    )
    probabilities = {row.source: row.late_chance for row in scored_df.collect()}
    assert (probabilities["web"], probabilities[None]) == pytest.approx(
        (0.1, 0.8), abs=0.02
    )
    assert probabilities["web"] < probabilities["unseen"] < probabilities[None]
