"""Stateful event-time streaming jobs over Silver: windows, sessions, candles and trade matching."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeline.operators import matching, metrics
from tapeline.operators.lateness import is_late
from tapeline.operators.metrics import WATERMARK_DELAY, WINDOW
from tapeline.operators.rules import filter_listed_symbols
from tapeline.scaling.evaluation import cached
from tapeline.schemas.layers import (
    BOOLEAN,
    DOUBLE,
    GOLD,
    INT,
    LONG,
    SILVER,
    STRING,
    TIMESTAMP,
    columns,
)
from tapeline.sources.console import Console
from tapeline.sources.tables import Table
from tapeline.storage import Location
from tapeline.streaming import event_time
from tapeline.streaming.carryover import TradeStateBuffer
from tapeline.streaming.runner import Batch, Runner

GOLD_UPDATES = columns(GOLD, batch_id=LONG)

SESSIONS = columns(
    trader_id=STRING,
    first_trade_at=TIMESTAMP,
    last_trade_at=TIMESTAMP,
    trade_count=LONG,
    total_quantity=LONG,
    total_trade_value=DOUBLE,
)

CANDLES = columns(
    window_start=TIMESTAMP,
    symbol=STRING,
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    volume=LONG,
    trade_count=LONG,
    vwap=DOUBLE,
)

MATCHES = columns(
    buy_trade_id=STRING,
    sell_trade_id=STRING,
    buyer_id=STRING,
    seller_id=STRING,
    symbol=STRING,
    quantity=INT,
    gap_micros=LONG,
    self_trade=BOOLEAN,
)


def start_gold(
    runner: Runner,
    silver: Table,
    gold: Table,
    *,
    length: timedelta = WINDOW,
    slide: timedelta | None = None,
    delay: timedelta = WATERMARK_DELAY,
) -> None:
    """Append per-trader metrics once per window, when the watermark reaches the window end.

    Open windows are held in checkpointed state, and late trades for closed windows are dropped.
    """
    runner.start("gold", _aggregate_trader_windows(silver, length, slide, delay), gold)


def start_gold_updates(
    runner: Runner,
    silver: Table,
    updates: Table | Console,
    *,
    length: timedelta = WINDOW,
    delay: timedelta = WATERMARK_DELAY,
) -> None:
    """Emit updated metrics after each micro-batch, without waiting for windows to close."""
    metrics_df = _aggregate_trader_windows(silver, length, None, delay)
    if isinstance(updates, Console):
        runner.start("gold-preview", metrics_df, updates, mode="update")
    else:
        runner.start_batches(
            "gold-updates",
            metrics_df,
            lambda batch: batch.append_numbered_to(updates),
            mode="update",
        )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest metrics and the update count for each window and trader."""
    grouped_updates = updates.groupBy("window", "trader_id")
    latest_metrics = [
        F.max_by(name, "batch_id").alias(name) for name in metrics.METRIC_COLUMNS
    ]
    return grouped_updates.agg(*latest_metrics, F.count("*").alias("update_count"))


def start_sessions(
    runner: Runner,
    silver: Table,
    sessions: Table,
    *,
    gap: timedelta = metrics.SESSION_GAP,
    delay: timedelta = WATERMARK_DELAY,
) -> None:
    """Append each session once, when the watermark guarantees that no trade can extend it."""
    sessions_df = metrics.aggregate_sessions(
        event_time.with_shifted_watermark(silver.read_stream(), delay), gap
    )
    sessions_df = event_time.unshift_timestamps(
        sessions_df, "first_trade_at", "last_trade_at"
    )
    runner.start("sessions", sessions_df, sessions)


def start_candles(
    runner: Runner,
    silver: Table,
    listed_symbols: DataFrame,
    candles: Table,
    *,
    length: timedelta = WINDOW,
    delay: timedelta = WATERMARK_DELAY,
) -> None:
    """Append one OHLCV candle per listed symbol and window when the window closes."""
    lead = event_time.aligned_time_shift(length)
    trades_df = event_time.with_shifted_watermark(
        filter_listed_symbols(silver.read_stream(), listed_symbols), delay, lead
    )
    candles_df = event_time.unshift_timestamps(
        metrics.aggregate_candles(trades_df, length), "window_start", lead=lead
    )
    runner.start("candles", candles_df, candles)


def start_matching(
    runner: Runner,
    silver: Table,
    matches: Table,
    *,
    max_gap: timedelta = matching.MATCH_GAP,
    delay: timedelta = WATERMARK_DELAY,
) -> None:
    """Append each matched buy/sell pair once, as soon as both trades have arrived.

    Late trades are dropped. A trade is evicted from state once only a late trade could match it.
    """
    trades_df = silver.read_stream().select(*matching.MATCH_INPUT)
    state = get_matching_state(runner.checkpoints, max_gap, delay)

    def process_batch(batch: Batch) -> None:
        if state.is_past(batch):
            return
        new_df = batch.rows.filter(~is_late(batch.watermark)).withColumn(
            "is_new", F.lit(True)
        )
        buffered_df = state.received_by(batch).withColumn("is_new", F.lit(False))
        with cached(new_df):
            candidates_df = new_df.unionByName(buffered_df)
            matches.append(
                matching.find_matched_pairs(candidates_df, max_gap, F.col("is_new")),
                batch.commit,
            )
            state.hand_on(candidates_df, batch)

    runner.start_batches(
        "matches", event_time.with_watermark_tracking(trades_df, delay), process_batch
    )


def get_matching_state(
    checkpoints: Location,
    max_gap: timedelta = matching.MATCH_GAP,
    delay: timedelta = WATERMARK_DELAY,
) -> TradeStateBuffer:
    """Return the ``start_matching`` state buffer, which holds trades that can still be matched."""
    schema = StructType([SILVER[name] for name in matching.MATCH_INPUT])
    return TradeStateBuffer(checkpoints / "recent-trades", schema, delay, reach=max_gap)


def _aggregate_trader_windows(
    silver: Table, length: timedelta, slide: timedelta | None, delay: timedelta
) -> DataFrame:
    lead = event_time.aligned_time_shift(slide or length)
    trades_df = event_time.with_shifted_watermark(silver.read_stream(), delay, lead)
    return event_time.unshift_window(
        metrics.trader_windows(trades_df, length, slide), lead
    )
