"""Tests that event-time jobs preserve state across runs and emit no duplicates."""

from __future__ import annotations

import logging
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tapeline.operators.metrics import with_window_bounds
from tapeline.schemas import layers
from tapeline.sources.console import Console
from tapeline.sources.tables import Table
from tapeline.sources.topics import FolderTopic
from tapeline.streaming import gold
from tapeline.streaming.medallion import start_medallion
from tapeline.streaming.runner import Runner
from tapeline.streaming.subscription import subscribe
from tests.support import by_hand
from tests.support.comparing import collect_rows
from tests.support.crashes import delete_last_commit
from tests.support.progress import count_input_rows
from tests.support.rows import at, append_rows, make_df, message, silver_row, make_trade


def values(df, *column_names: str) -> list[tuple]:
    return sorted(tuple(row[name] for name in column_names) for row in collect_rows(df))


def read_window_counts(table: Table) -> list[tuple]:
    return values(with_window_bounds(table.read()), "window_start", "trade_count")


def test_window_is_emitted_once_when_watermark_reaches_its_end(folder, lake, run_once):
    def append_and_run(*event_times: str) -> list[tuple]:
        append_rows(
            lake.silver, *(silver_row(clock=event_time) for event_time in event_times)
        )
        run_once(gold.start_gold, lake.silver, lake.gold)
        return read_window_counts(lake.gold)

    assert append_and_run("10:01", "10:24:59") == []
    # The 10:02 trade is behind the watermark, but its window is still open.
    assert append_and_run("10:02", "10:25") == [(at("10:00"), 2)]
    delete_last_commit(folder / "checkpoints/gold")
    assert append_and_run("10:14", "10:16", "10:40") == [
        (at("10:00"), 2),
        (at("10:15"), 3),
    ]


def test_each_batch_is_logged_once_with_watermark_drop_count(lake, run_once, caplog):
    caplog.set_level(logging.INFO, "tapeline.streaming.progress")
    for event_time in ("12:00", "10:00"):
        append_rows(lake.silver, silver_row(clock=event_time))
        run_once(gold.start_gold, lake.silver, lake.gold)
    lines = [line for line in caplog.messages if line.startswith("gold-")]
    assert [line.split()[2] for line in lines] == ["0:", "1:", "2:"]
    assert lines[2].endswith("1 in state, 1 dropped by the watermark")


def test_updates_contain_only_changed_groups(folder, lake, run_once):
    updates = Table(folder / "updates", gold.GOLD_UPDATES)
    for traders in (["T1", "T2"], ["T1"]):
        append_rows(lake.silver, *(silver_row(trader_id=trader) for trader in traders))
        run_once(gold.start_gold_updates, lake.silver, updates)
    assert values(updates.read(), "trader_id", "trade_count") == [
        ("T1", 1),
        ("T1", 2),
        ("T2", 1),
    ]


def test_console_row_limit_preserves_state_for_all_groups(lake, run_once, capsys):
    traders = [f"T{i}" for i in range(9)]
    for max_rows in (1, 9):
        append_rows(lake.silver, *(silver_row(trader_id=trader) for trader in traders))
        run_once(gold.start_gold_updates, lake.silver, Console(max_rows))
    output = capsys.readouterr().out
    assert (output.count(":1005.0"), output.count(":2010.0")) == (1, 9)


def test_open_session_continues_after_restart(folder, lake, run_once):
    sessions = Table(folder / "sessions", gold.SESSIONS)
    for event_times in (["10:00"], ["10:10", "10:20:00.000001", "11:00"]):
        append_rows(
            lake.silver, *(silver_row(clock=event_time) for event_time in event_times)
        )
        run_once(gold.start_sessions, lake.silver, sessions)
    closed_sessions = values(sessions.read(), "first_trade_at", "trade_count")
    assert closed_sessions == [(at("10:00"), 2), (at("10:20:00.000001"), 1)]


def test_candle_opens_with_first_trade_regardless_of_arrival_order(
    spark, folder, lake, run_once
):
    candles = Table(folder / "candles", gold.CANDLES)
    listed_df = make_df(spark, [{"symbol": "AAA"}], layers.LISTED_SYMBOLS)
    unlisted_trade = silver_row("X", "15:00", symbol="XXX")
    first_run = [silver_row("B", "10:05", price=2.0), unlisted_trade]
    second_run = [silver_row("A", "10:05", price=4.0), silver_row("C", "10:25")]
    for rows in (first_run, second_run):
        append_rows(lake.silver, *rows)
        run_once(gold.start_candles, lake.silver, listed_df, candles)
    assert values(candles.read(), "open_price", "close_price", "vwap") == [
        (4.0, 2.0, 3.0)
    ]


def test_trades_match_once_across_batches_and_are_evicted_from_state(
    folder, lake, run_once
):
    matches = Table(folder / "matches", gold.MATCHES)

    def append_and_run(*trades: tuple[str, str, str]) -> None:
        append_rows(
            lake.silver,
            *(silver_row(trade_id, ts, side=side) for trade_id, side, ts in trades),
        )
        run_once(gold.start_matching, lake.silver, matches)

    append_and_run(("b1", "BUY", "10:00:00"), ("s1", "SELL", "09:59:55"))
    append_and_run(
        ("s2", "SELL", "10:00:05"),
        ("s3", "SELL", "10:00:05.000001"),
        ("b2", "BUY", "11:00"),
    )
    delete_last_commit(folder / "checkpoints/matches")
    append_and_run(("late", "SELL", "10:00:01"), ("s4", "SELL", "11:00"))
    pairs = values(matches.read(), "buy_trade_id", "sell_trade_id", "gap_micros")
    assert pairs == [("b1", "s1", -5_000_000), ("b1", "s2", 5_000_000), ("b2", "s4", 0)]
    state_df = gold.get_matching_state(folder / "checkpoints").table.read()
    assert values(state_df, "trade_id") == [("b2",), ("s4",)]


def test_medallion_pipeline_processes_live_topic(folder, lake):
    topic = FolderTopic(folder / "topic")
    topic.table.create()
    trades = [("A", "10:00"), ("A", "10:01"), ("B", "10:02"), ("C", "10:25")]
    messages = [
        message(by_hand.encode_framed(make_trade(*args)), n)
        for n, args in enumerate(trades)
    ]
    with Runner(
        folder / "checkpoints", trigger_interval=timedelta(seconds=0.2)
    ) as runner:
        start_medallion(
            runner, subscribe(runner, topic), lake, clock=F.col("timestamp")
        )
        append_rows(topic.table, *messages)
        deadline = time.monotonic() + 120
        while not read_window_counts(lake.gold) and time.monotonic() < deadline:
            time.sleep(0.5)
        runner.stop()
    assert read_window_counts(lake.gold) == [(at("10:00"), 2)]


@pytest.mark.parametrize("minutes", [15, 7])
def test_windows_sessions_and_candles_support_times_at_or_before_epoch(
    folder, lake, run_once, minutes
):
    epoch = datetime(1970, 1, 1)
    duration = timedelta(minutes=minutes)
    window_starts = [epoch - 40_000 * duration, epoch - 5 * duration, epoch]
    event_times = [
        start + timedelta(seconds=2 - i) for i, start in enumerate(window_starts)
    ]
    append_rows(
        lake.silver,
        silver_row(),
        *(silver_row(trade_timestamp=ts) for ts in event_times),
    )
    sessions = Table(folder / "s", gold.SESSIONS)
    candles = Table(folder / "c", gold.CANDLES)
    listed_df = make_df(folder.spark, [{"symbol": "AAA"}], layers.LISTED_SYMBOLS)
    run_once(gold.start_gold, lake.silver, lake.gold, length=duration)
    run_once(gold.start_sessions, lake.silver, sessions)
    run_once(gold.start_candles, lake.silver, listed_df, candles, length=duration)
    bounds = values(with_window_bounds(lake.gold.read()), "window_start", "window_end")
    assert bounds == [(start, start + duration) for start in window_starts]
    assert values(candles.read(), "window_start") == list(zip(window_starts))
    assert values(sessions.read(), "first_trade_at", "last_trade_at") == list(
        zip(event_times, event_times)
    )


def test_matching_reads_each_batch_once(folder, lake):
    tables = lake.silver, Table(folder / "matches", gold.MATCHES)
    for side in ("BUY", "SELL"):
        append_rows(
            lake.silver, *(silver_row(f"{side}{i}", side=side) for i in range(3))
        )
        assert (
            count_input_rows(folder / "checkpoints", gold.start_matching, *tables) == 3
        )
