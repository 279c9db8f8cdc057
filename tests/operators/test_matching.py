"""Test trade matches and trader links against brute-force buy/sell pairs in a single-lot burst."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import timedelta

import pytest

from tapeline.operators import matching
from tapeline.scaling import tiles
from tapeline.scaling.components import connected_components
from tapeline.schemas import layers
from tests.support.rows import at, make_df, silver_row


@pytest.fixture(params=[20, 10_000], ids=["tiled", "plain"])
def burst(request, monkeypatch) -> list[dict]:
    monkeypatch.setattr(tiles, "ROWS_PER_PIECE", request.param)
    rng, trades = random.Random(0), []
    for trader in range(120):
        start_seconds = rng.randrange(80)
        side = rng.choice(["BUY", "SELL"])
        for trade_index in range(3):
            jitter = timedelta(
                seconds=rng.randrange(6), microseconds=rng.randint(-1, 1)
            )
            timestamp = at("10:00") + timedelta(seconds=start_seconds) + jitter
            overrides = {
                "trader_id": f"T{trader}",
                "side": side,
                "trade_timestamp": timestamp,
            }
            trades.append(silver_row(f"{trader}-{trade_index}", **overrides))
    return trades


def brute_force_pairs(trades: list[dict]) -> list[tuple[dict, dict]]:
    return [
        (buy, sell)
        for buy, sell in itertools.permutations(trades, 2)
        if (buy["side"], sell["side"]) == ("BUY", "SELL")
        and abs(buy["trade_timestamp"] - sell["trade_timestamp"])
        <= timedelta(seconds=5)
    ]


def test_each_pair_is_matched_exactly_once(spark, burst):
    actual = matching.find_matched_pairs(make_df(spark, burst, layers.SILVER)).collect()
    expected = [
        (buy["trade_id"], sell["trade_id"]) for buy, sell in brute_force_pairs(burst)
    ]
    assert sorted((row.buy_trade_id, row.sell_trade_id) for row in actual) == sorted(
        expected
    )


def test_session_based_trader_links_match_brute_force(spark, burst):
    actual = matching.find_trader_links(make_df(spark, burst, layers.SILVER)).collect()
    trader_pairs = [
        (buy["trader_id"], sell["trader_id"]) for buy, sell in brute_force_pairs(burst)
    ]
    assert sorted(map(tuple, actual)) == sorted(
        {(max(pair), min(pair)) for pair in trader_pairs}
    )


@pytest.mark.parametrize("every", [1, 11], ids=["crowded", "sparse"])
def test_spanning_links_are_bounded_and_preserve_connected_components(
    spark, burst, every
):
    trades_df = make_df(spark, burst[::every], layers.SILVER)
    spanning_links = matching.find_spanning_links(trades_df)
    all_links = matching.find_trader_links(trades_df)
    assert set(spanning_links.collect()) <= set(all_links.collect())
    assert spanning_links.count() <= 3 * len(burst[::every])
    components = [
        sorted(connected_components(links).collect())
        for links in (spanning_links, all_links)
    ]
    assert components[0] == components[1]


def test_spanning_link_count_is_linear_for_simultaneous_trades(spark):
    trades = [
        silver_row(trader_id=f"T{n}", side=layers.SIDES[n % 2]) for n in range(2000)
    ]
    assert (
        matching.find_spanning_links(make_df(spark, trades, layers.SILVER)).count()
        == 1999
    )


def test_match_counts_equal_brute_force_pair_counts(spark, burst):
    counts_df = matching.count_matches(make_df(spark, burst, layers.SILVER))
    expected = Counter(
        trade["trade_id"] for pair in brute_force_pairs(burst) for trade in pair
    )
    assert dict(counts_df.select("trade_id", "match_count").collect()) == expected
