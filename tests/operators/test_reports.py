"""Tests for report operators on edge cases that rarely occur in the captures."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

from tapeline.functions.draws import DeterministicRandom
from tapeline.operators import metrics, prices, sketches, synthetic, topic_health
from tapeline.schemas import layers
from tapeline.schemas.layers import BINARY, DATE, LONG, columns
from tests.support import by_hand
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.rows import at, bronze_row, make_df, silver_row


def silver(spark, rows):
    return make_df(spark, rows, layers.SILVER)


def test_window_boundaries_and_rounding_tie(spark):
    trades = [
        silver_row("A", "10:00", price=100.0, quantity=10),
        silver_row("B", "10:14:59.999999", price=200.01, quantity=1, side="SELL"),
        silver_row("C", "10:15", price=300.0, quantity=2),
    ]
    gold_df = metrics.with_window_bounds(metrics.trader_windows(silver(spark, trades)))
    assert [
        tuple(row.values()) for row in collect_rows(gold_df.orderBy("window_start"))
    ] == [
        (at("10:00"), at("10:15"), "T1", 11, 2, 150.01, 1200.01),
        (at("10:15"), at("10:30"), "T1", 2, 1, 300.0, 600.0),
    ]


def test_clipping_stops_after_ten_iterations_and_keeps_values_at_three_sigma(spark):
    groups = {
        "ladder": [100.0] * 30 + [100.0 + 10.0**power for power in range(13)],
        "edge": [10.1] * 9 + [17.3],
        "flat": [0.1] * 7,
    }
    trades = [
        silver_row(symbol=name, price=p)
        for name, group in groups.items()
        for p in group
    ]
    expected = [
        {"symbol": name, "trade_date": at("10:00").date()}
        | by_hand.compute_clipped_band(group)
        for name, group in groups.items()
    ]
    assert [band["rounds"] for band in expected] == [10, 0, 0]
    assert_same_rows(
        prices.compute_sigma_clipped_bands(silver(spark, trades)), expected
    )


def test_key_counters_stay_within_size_and_error_bounds(spark):
    rng = random.Random(0)
    capacity = 20
    exact_counts = Counter()
    schema = columns(message_date=DATE, key=BINARY, count=LONG)
    state = []
    for _ in range(4):
        keys = [rng.choice([b"hot", rng.randbytes(2)]) for _ in range(500)]
        exact_counts.update(keys)
        counts = [*Counter(keys).items(), (None, len(keys))]
        batch = [
            {"message_date": date(2024, 5, 6), "key": key, "count": n}
            for key, n in counts
        ]
        merged_df = sketches.merged_key_counters(
            make_df(spark, state + batch, schema), capacity
        )
        state = collect_rows(merged_df)
        assert len(state) <= capacity + 1
    estimates = {row["key"]: row["count"] for row in state}
    assert estimates[None] == exact_counts.total()
    assert all(
        0 <= n - estimates.get(key, 0) <= exact_counts.total() / (capacity + 1)
        for key, n in exact_counts.items()
    )


def test_reconciliation_detects_missing_message_masked_by_duplicate(spark):
    def make_layer(*offsets: int):
        return make_df(
            spark, [bronze_row() | {"offset": n} for n in offsets], layers.BRONZE
        )

    def is_balanced(bronze_df) -> bool:
        layer_dfs = (
            make_layer(1, 2, 3),
            bronze_df,
            make_layer(3),
            make_layer(1),
            make_layer(),
            make_layer(),
        )
        return topic_health.reconcile_layers(*layer_dfs).first().is_balanced

    assert is_balanced(make_layer(1, 2))
    assert not is_balanced(make_layer(1, 1))


def test_synthetic_data_depends_on_seed_not_partitioning(spark):
    trades_df = silver(spark, [silver_row(f"ID{i}") for i in range(300)])

    def generate_rows(df, seed: int) -> list[dict]:
        duplicated_df = synthetic.with_duplicates(
            df, DeterministicRandom("offset", seed)
        )
        return collect_rows(
            synthetic.with_delays(
                duplicated_df, DeterministicRandom("offset", seed)
            ).orderBy("offset")
        )

    baseline = generate_rows(trades_df, 1)
    assert generate_rows(trades_df.repartition(7), 1) == baseline
    assert generate_rows(trades_df, 2) != baseline
