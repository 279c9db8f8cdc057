"""Tests that running totals are unaffected by batch boundaries and batch replays."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapeline.schemas.layers import LONG, columns
from tapeline.sources import summed
from tapeline.sources.tables import Commit, Table
from tapeline.streaming import totals
from tapeline.streaming.runner import Runner
from tapeline.streaming.subscription import Subscription
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.crashes import delete_last_commit
from tests.support.odd_capture import SCHEMAS, write_edge_case_capture
from tests.support.rows import append_rows, silver_row


def start_key_counters(runner: Runner, messages: Table, table) -> None:
    totals.start_key_counters(runner, Subscription(messages.read_stream()), table)


JOBS = {
    "positions": ("silver_trades", totals.start_positions, totals.positions_table),
    "traders": ("silver_trades", totals.start_traders, totals.traders_table),
    "reason-counts": (
        "bronze_trades",
        totals.start_reason_counts,
        totals.reasons_table,
    ),
    "keys": ("topic_messages", start_key_counters, totals.key_counters_table),
}


@pytest.mark.parametrize("name", JOBS)
def test_shuffled_batches_with_replay_match_single_batch(
    tmp_path, folder, run_once, name
):
    source_name, start_job, open_table = JOBS[name]
    capture = write_edge_case_capture(tmp_path / "capture", size=200)
    rows = collect_rows(pq.read_table(f"{capture}/{source_name}.parquet"))
    random.Random(0).shuffle(rows)
    source = Table(folder / "source", SCHEMAS[source_name])

    incremental_table = open_table(folder / "in-parts")
    for batch in (rows[:90], rows[90:]):
        run_once(start_job, append_rows(source, *batch), incremental_table)
        delete_last_commit(folder / "checkpoints" / name)
    run_once(start_job, source, incremental_table)

    single_batch_table = open_table(folder / "at-once")
    with Runner(folder / "other-checkpoints", once=True) as runner:
        start_job(runner, source, single_batch_table)
    read_totals = (
        totals.current_positions if name == "positions" else lambda table: table.read()
    )
    assert_same_rows(read_totals(incremental_table), read_totals(single_batch_table))


def test_totals_cannot_resume_from_new_checkpoint(folder, lake, run_once):
    traders = totals.traders_table(folder / "traders")
    run_once(totals.start_traders, append_rows(lake.silver, silver_row()), traders)
    with pytest.raises(ValueError, match="new checkpoint"):
        totals.start_traders(Runner(folder / "other-checkpoints"), lake.silver, traders)


def test_small_batch_writes_only_its_partial_aggregates(spark, folder, lake, run_once):
    table = totals.positions_table(folder / "positions")
    for traders in (range(200), [7]):
        append_rows(lake.silver, *(silver_row(trader_id=f"T{i}") for i in traders))
        files_before = set(table.read().inputFiles())
        run_once(totals.start_positions, lake.silver, table)
    files_after = set(table.read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 1
    )
    assert totals.current_positions(table).filter("bought = 20").count() == 1


def test_partial_aggregates_are_compacted_in_tiers_and_counted_once(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(summed, "FAN_IN", 2)
    monkeypatch.setattr(summed, "_GRACE_WRITES", 2)
    table = summed.AggregateTable(
        folder / "sums", columns(id=LONG), lambda df: df.agg(F.sum("id").alias("id"))
    )
    for batch_id in range(11):
        for _ in range(2):
            table.add(
                spark.range(1 << batch_id, (1 << batch_id) + 1), Commit("job", batch_id)
            )
        assert table.read().first().id == (2 << batch_id) - 1
    assert [int(name.partition("-")[0]) for name in table.location.names()] == [
        8,
        9,
        10,
        11,
    ]
