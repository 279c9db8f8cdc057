"""Check that sketch estimates match exact results within their error bounds."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, time

import pytest

from tapeline.plans import monitoring, traders
from tapeline.schemas.layers import FLAT_TRADE
from tests.support import by_hand
from tests.support.marks import parametrize_queries

CAPTURE_NAMES = ("medium", "odd")


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


@parametrize_queries(traders.active_traders_approx, on=CAPTURE_NAMES)
def test_active_traders(result, table):
    period_start_fns = {
        "window": by_hand.window_start,
        "day": lambda timestamp: datetime.combine(timestamp.date(), time()),
        "all": lambda timestamp: None,
    }
    trades = table("silver_trades")
    expected = {
        (level, start): (
            len(rows),
            approx_count(len({row["trader_id"] for row in rows})),
        )
        for level, get_start in period_start_fns.items()
        for start, rows in by_hand.group_rows(
            trades, lambda t: get_start(t["trade_timestamp"])
        ).items()
    }
    assert len(result) == len(expected)
    assert expected == {
        (row["level"], row["period_start"]): (
            row["trade_count"],
            row["trader_estimate"],
        )
        for row in result
    }


@parametrize_queries(monitoring.latency_quantiles, on=CAPTURE_NAMES)
def test_latency_quantiles(result, table):
    stages = {
        "send": ("trade_timestamp", "kafka_timestamp"),
        "ingest": ("kafka_timestamp", "ingestion_time"),
        "total": ("trade_timestamp", "ingestion_time"),
    }
    trades_by_source = by_hand.group_rows(
        table("silver_trades"), lambda trade: trade["source"]
    )
    assert len(result) == len(trades_by_source) * len(stages)
    for row in result:
        start, end = stages[row["stage"]]
        latencies = sorted(
            (t[end] - t[start]).total_seconds() for t in trades_by_source[row["source"]]
        )
        count = len(latencies)
        assert (row["trade_count"], row["max_seconds"]) == (count, latencies[-1])
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            min_rank = max(1, math.floor((quantile - 0.002) * count))
            max_rank = min(count, math.ceil((quantile + 0.002) * count + 1))
            assert latencies[min_rank - 1] <= row[name] <= latencies[max_rank - 1]


@parametrize_queries(monitoring.heavy_keys_stream, on=CAPTURE_NAMES)
def test_heavy_hitters(result, table):
    keyed_messages = [
        m
        for m in table("topic_messages")
        if m["topic"] == "trades" and m["key"] is not None
    ]
    result_by_day = by_hand.group_rows(result, lambda row: row["message_date"])
    for day, messages in by_hand.group_rows(
        keyed_messages, lambda m: m["timestamp"].date()
    ).items():
        counts, total = Counter(message["key"].hex() for message in messages), len(
            messages
        )
        heavy_hitters = {key for key, count in counts.items() if count >= 0.01 * total}
        assert heavy_hitters <= {row["key_hex"] for row in result_by_day[day]}
        for row in result_by_day[day]:
            assert row["day_messages"] == total
            assert counts[row["key_hex"]] >= 0.005 * total
            assert abs(row["count_estimate"] - counts[row["key_hex"]]) <= 0.005 * total


@parametrize_queries(monitoring.bronze_column_profile, on=CAPTURE_NAMES)
def test_column_profiles(result, table):
    def get_field_value(row: dict, name: str):
        data = row["data"] or {}
        return (data | (data.get("metadata") or {})).get(name)

    rows_by_day = by_hand.group_rows(
        table("bronze_trades"), lambda row: row["ingestion_time"].date()
    )
    assert len(result) == len(rows_by_day) * len(FLAT_TRADE)
    for profile in result:
        values = [
            get_field_value(row, profile["field"])
            for row in rows_by_day[profile["ingestion_date"]]
        ]
        strings = [value for value in values if isinstance(value, str)]
        distinct = {value if value == value else "NaN" for value in values} - {None}
        assert profile["row_count"] == len(values)
        assert profile["null_count"] == values.count(None)
        assert profile["empty_count"] == strings.count("")
        assert profile["max_length"] == max(map(len, strings), default=None)
        assert profile["distinct_estimate"] == approx_count(len(distinct))
