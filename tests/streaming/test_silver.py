"""Tests for the Silver job across multiple runs: deduplication, late data and recovery."""

from __future__ import annotations

from datetime import UTC

import pytest
from pyspark.sql import functions as F

from tapeline.jobs import silver_upkeep
from tapeline.operators.metrics import WATERMARK_DELAY
from tapeline.schemas import layers
from tapeline.session import applied_defaults
from tapeline.sources.tables import Commit, Table
from tapeline.streaming.runner import Batch, Runner
from tapeline.streaming.seen_ids import (
    DedupStrategy,
    StateStoreDeduplicator,
    TableDeduplicator,
    open_watermark_dedup_state,
    create_deduplicator,
)
from tapeline.streaming.silver import start_silver
from tests.support.comparing import collect_rows
from tests.support.crashes import delete_last_commit
from tests.support.progress import count_input_rows
from tests.support.rows import at, bronze_row, append_rows, make_df


def read_trade_times(table: Table) -> list[tuple[str, str]]:
    rows = collect_rows(table.read())
    return sorted((row["trade_id"], f"{row['trade_timestamp']:%H:%M}") for row in rows)


@pytest.fixture
def arrive(lake, run_once):
    """Return a function that appends rows to Bronze and runs the Silver job once."""

    def append_and_run(*rows: dict, **options) -> None:
        append_rows(lake.bronze, *rows)
        run_once(start_silver, lake.bronze, lake.silver, lake.dead_letters, **options)

    return append_and_run


@pytest.mark.parametrize("dedup", DedupStrategy)
def test_watermark_and_dedup_state_persist_across_restarts(lake, arrive, dedup):
    future_trade = bronze_row("F", "23:30")
    arrive(
        bronze_row("A", "10:40"),
        bronze_row("B", "10:00", price=0.0),
        future_trade,
        dedup=dedup,
    )
    at_watermark = bronze_row("C", "10:30")
    after_watermark = bronze_row("D", "10:30:00.000001")
    arrive(
        bronze_row("A", "10:41"),
        bronze_row("B", "10:35"),
        at_watermark,
        after_watermark,
        dedup=dedup,
    )
    assert read_trade_times(lake.silver) == [
        ("A", "10:40"),
        ("B", "10:35"),
        ("D", "10:30"),
    ]
    reasons = sorted(row.dlq_reason for row in lake.dead_letters.read().collect())
    assert reasons == ["future_trade_timestamp", "invalid_price_value"]


@pytest.mark.parametrize("dedup", DedupStrategy)
def test_dedup_keeps_first_arrival_regardless_of_row_order(lake, arrive, dedup):
    duplicates = [bronze_row("A", f"10:{minute}") for minute in range(10, 40)]
    for chunk in (duplicates[20:], duplicates[:10]):
        append_rows(lake.bronze, *reversed(chunk))
    arrive(*duplicates[10:20], dedup=dedup)
    assert read_trade_times(lake.silver) == [("A", "10:10")]


def test_bounded_state_evicts_ids_behind_watermark(folder, lake, arrive):
    arrive(
        bronze_row("A", "10:00"), bronze_row("B", "10:01"), dedup=DedupStrategy.BOUNDED
    )
    arrive(bronze_row("C", "10:20"), dedup=DedupStrategy.BOUNDED)
    state_df = open_watermark_dedup_state(folder / "checkpoints").table.read()
    assert sorted(row.trade_id for row in state_df.collect()) == ["B", "C"]
    arrive(
        bronze_row("A", "10:21"), bronze_row("B", "10:21"), dedup=DedupStrategy.BOUNDED
    )
    assert read_trade_times(lake.silver) == [
        ("A", "10:00"),
        ("A", "10:21"),
        ("B", "10:01"),
        ("C", "10:20"),
    ]


@pytest.mark.parametrize("dedup", DedupStrategy)
def test_replayed_batch_is_idempotent_and_advances_watermark(
    folder, lake, arrive, dedup
):
    late = Table(folder / "late", layers.LATE_TRADES)
    arrive(bronze_row("A", "10:00"), dedup=dedup, late=late)
    replayed = [bronze_row("B", "11:00"), bronze_row("C", "09:00"), bronze_row(None)]
    arrive(*replayed, dedup=dedup, late=late)
    for query in ("silver", "dead-letters"):
        delete_last_commit(folder / "checkpoints" / query)
    arrive(bronze_row("D", "10:30"), bronze_row("B", "11:01"), dedup=dedup, late=late)
    assert read_trade_times(lake.silver) == [("A", "10:00"), ("B", "11:00")]
    watermarks = {
        row["trade_id"]: row["watermark"] for row in collect_rows(late.read())
    }
    assert (watermarks, late.read().count()) == (
        {"C": at("09:50"), "D": at("10:50")},
        2,
    )
    assert lake.dead_letters.read().count() == 1


def test_switching_to_incompatible_dedup_strategy_is_rejected(arrive):
    arrive(bronze_row("A"), dedup=DedupStrategy.TABLE)
    with pytest.raises(ValueError, match="dedup 'table'"):
        arrive(bronze_row("A"), dedup=DedupStrategy.STATE_STORE)


def test_default_dedup_strategy_is_determined_by_first_run_mode(folder, lake):
    def get_dedup_type(job: str, once: bool) -> type:
        runner = Runner(folder / job, once=once)
        return type(
            create_deduplicator(
                runner, None, lake.silver, WATERMARK_DELAY, layers.ARRIVAL_ORDER
            )
        )

    assert [get_dedup_type("live", once) for once in (False, True)] == [
        StateStoreDeduplicator
    ] * 2
    assert [get_dedup_type("scheduled", once) for once in (True, False)] == [
        TableDeduplicator
    ] * 2


def test_dropped_rows_do_not_enter_dedup_state_in_consecutive_batches(
    spark, folder, lake, arrive
):
    late = Table(folder / "late", layers.LATE_TRADES)
    batches = [[("A", "10:00")], [("B", "11:00")], [("C", "10:30"), ("D", "09:00")]]
    with applied_defaults(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        for batch in [*batches, [("C", "11:00"), ("D", "11:00")]]:
            arrive(
                *(bronze_row(*args) for args in batch),
                dedup=DedupStrategy.STATE_STORE,
                late=late,
            )
    assert read_trade_times(lake.silver) == [
        ("A", "10:00"),
        ("B", "11:00"),
        ("C", "10:30"),
        ("D", "11:00"),
    ]
    assert read_trade_times(late) == [("D", "09:00")]


@pytest.mark.parametrize("dedup", DedupStrategy)
def test_first_batch_keeps_times_at_or_before_epoch_and_sets_watermark(
    lake, arrive, dedup
):
    def make_rows(**timestamps: str) -> list[dict]:
        return [
            bronze_row(trade_id, trade_timestamp=ts)
            for trade_id, ts in timestamps.items()
        ]

    arrive(
        *make_rows(A="1970-01-01T00:00", B="1969-07-20T20:17", C="0001-01-01T00:00"),
        dedup=dedup,
    )
    arrive(*make_rows(D="1969-12-31T23:50", E="1969-12-31T23:51"), dedup=dedup)
    assert read_trade_times(lake.silver) == [
        ("A", "00:00"),
        ("B", "20:17"),
        ("C", "00:00"),
        ("E", "23:51"),
    ]


@pytest.mark.parametrize("dedup", DedupStrategy)
def test_backfilled_trade_is_not_duplicated_when_resent(spark, lake, arrive, dedup):
    arrive(bronze_row("A", "10:00"), bronze_row("F", "23:30"), dedup=dedup)
    tomorrow = at("01:00", day=1)
    clock = F.lit(tomorrow.replace(tzinfo=UTC))
    silver_upkeep.replay_future_trades(lake.dead_letters, lake.silver, clock)
    backfill_df = make_df(spark, [bronze_row("M", "11:00")], layers.BRONZE)
    silver_upkeep.insert_new_trades(backfill_df, lake.silver, lake.dead_letters)
    arrive(
        *(bronze_row(trade_id, "23:40", tomorrow) for trade_id in "FMN"), dedup=dedup
    )
    assert read_trade_times(lake.silver) == [
        ("A", "10:00"),
        ("F", "23:30"),
        ("M", "11:00"),
        ("N", "23:40"),
    ]


@pytest.mark.parametrize("keeps_late", [False, True])
def test_subsequent_batch_is_read_once(folder, lake, keeps_late):
    late = Table(folder / "late", layers.LATE_TRADES) if keeps_late else None
    tables = (lake.bronze, lake.silver, lake.dead_letters)
    for ids in ("ABC", "CDEF"):
        append_rows(lake.bronze, *map(bronze_row, ids))
        assert count_input_rows(
            folder / "checkpoints", start_silver, *tables, late=late
        ) == len(ids)


def test_unknown_offset_log_format_raises_clear_error(spark, tmp_path, folder):
    (tmp_path / "offsets").mkdir()
    (tmp_path / "offsets/0").write_text("v9\n{}")
    with pytest.raises(RuntimeError, match="format is v9"):
        assert Batch(spark.range(0), Commit("job"), folder).watermark
