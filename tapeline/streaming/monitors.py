"""Monitoring jobs that track active traders and score Gold rows for anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapeline.learning import anomalies
from tapeline.operators import sketches
from tapeline.schemas.layers import (
    BINARY,
    BOOLEAN,
    DOUBLE,
    GOLD,
    LONG,
    STRING,
    TIMESTAMP,
    columns,
)
from tapeline.sources.tables import Table
from tapeline.streaming.runner import Batch, Runner

TRADER_SKETCHES = columns(window_start=TIMESTAMP, trade_count=LONG, traders=BINARY)

SCORED_GOLD = columns(
    GOLD,
    history_windows=LONG,
    anomaly_score=DOUBLE,
    unusual_metric=STRING,
    direction=STRING,
    needs_review=BOOLEAN,
)


def start_trader_sketches(runner: Runner, silver: Table, sketch_table: Table) -> None:
    """Append a distinct-trader sketch for each window in each micro-batch.

    ``sketches.estimate_active_traders`` merges them, so late trades count and no state is needed.
    """

    def process_batch(batch: Batch) -> None:
        sketch_table.append(sketches.build_trader_sketches(batch.rows), batch.commit)

    trades_df = silver.read_stream().select("trade_timestamp", "trader_id")
    runner.start_batches("trader-sketches", trades_df, process_batch)


def start_anomaly_scores(
    runner: Runner, gold: Table, baselines_df: DataFrame, scored_gold: Table
) -> None:
    """Append each new Gold row, scored against the output of ``anomalies.fit_trader_baselines``."""

    def process_batch(batch: Batch) -> None:
        scored_gold.append(
            anomalies.score_windows(batch.rows, baselines_df), batch.commit
        )

    runner.start_batches("anomaly-scores", gold.read_stream(), process_batch)
