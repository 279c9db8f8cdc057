"""Tests that maintenance jobs are idempotent and incremental loads match a full rebuild."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapeline.jobs import daily_close, gold_upkeep, histories, silver_upkeep
from tapeline.operators import arrivals
from tapeline.operators.metrics import trader_windows
from tapeline.operators.rules import Rule, Rules
from tapeline.scaling import ordering
from tapeline.schemas import layers
from tapeline.session import applied_defaults
from tapeline.sources.capture import Capture
from tapeline.sources.tables import Table
from tapeline.storage import Location
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.odd_capture import write_edge_case_capture
from tests.support.rows import at, bronze_row, append_rows, make_df, silver_row


@pytest.fixture(scope="module")
def capture(spark, tmp_path_factory) -> Capture:
    return Capture(
        spark,
        write_edge_case_capture(tmp_path_factory.mktemp("capture"), seed=1, size=300),
    )


def read_quantities(table) -> dict[str, int]:
    rows = table.read().collect()
    assert len({row.trade_id for row in rows}) == len(rows)
    return {row.trade_id: row.quantity for row in rows}


@pytest.mark.parametrize(
    "id_bytes", [arrivals.BROADCAST_ID_BYTES, 0], ids=["few ids", "many ids"]
)
def test_incremental_load_inserts_only_new_trades(spark, lake, monkeypatch, id_bytes):
    monkeypatch.setattr(arrivals, "BROADCAST_ID_BYTES", id_bytes)
    append_rows(lake.silver, silver_row("A", quantity=1))
    incoming_rows = [
        bronze_row("A", quantity=2),
        *(bronze_row("B", quantity=n) for n in (0, 3, 4)),
    ]
    bronze_df = make_df(spark, incoming_rows, layers.BRONZE)
    for _ in range(2):
        silver_upkeep.insert_new_trades(bronze_df, lake.silver, lake.dead_letters)
        assert read_quantities(lake.silver) == {"A": 1, "B": 3}
        assert lake.dead_letters.read().count() == 1


def test_amendment_moves_trade_without_changing_other_partitions(spark, folder, lake):
    silver = silver_upkeep.dated_silver_table(folder / "dated")
    existing_rows = [
        silver_row("A", day=-1),
        silver_row("B", day=-5),
        silver_row("C", day=0),
    ]
    silver.replace(make_df(spark, existing_rows, layers.SILVER))
    stale_row = bronze_row("C", arrived=at("11:00"), quantity=3)
    incoming_df = make_df(
        spark, [bronze_row("A", quantity=2), stale_row, bronze_row(None)], layers.BRONZE
    )

    changes_df = silver_upkeep.merge_amendments(incoming_df, silver, lake.dead_letters)
    assert silver_upkeep.get_affected_dates(changes_df) == {"2024-05-05", "2024-05-06"}
    assert silver_upkeep.merge_amendments(
        incoming_df, silver, lake.dead_letters
    ).isEmpty()
    assert read_quantities(silver) == {"A": 2, "B": 10, "C": 10}
    assert silver.read({"2024-05-05"}).isEmpty()
    assert (len(silver.location.names()), lake.dead_letters.read().count()) == (2, 1)


def test_restated_gold_matches_full_rebuild(folder, lake, capture):
    silver = silver_upkeep.dated_silver_table(folder / "dated-silver")
    gold = gold_upkeep.dated_gold_table(folder / "dated-gold")
    silver.replace(capture.silver.read())
    gold.replace(trader_windows(silver.read()))
    amendments_df = silver_upkeep.merge_amendments(
        capture.bronze.read(), silver, lake.dead_letters
    )
    changes_df = gold_upkeep.restate(
        silver.read(), gold, silver_upkeep.get_affected_dates(amendments_df)
    )
    assert {row.change for row in changes_df.collect()} == {
        "insert",
        "update",
        "delete",
    }
    assert_same_rows(gold.read(), trader_windows(silver.read()))
    assert gold_upkeep.restate(silver.read(), gold).isEmpty()


def test_backfill_overwrites_all_existing_data(spark, folder):
    gold = gold_upkeep.dated_gold_table(folder / "gold")
    previous_day_row = bronze_row("A", trade_timestamp=at("10:00", -1).isoformat())
    for rows in ([previous_day_row, bronze_row("B")], [bronze_row("B")]):
        gold_upkeep.backfill(make_df(spark, rows, layers.BRONZE), gold)
    assert [row["window"]["start"] for row in collect_rows(gold.read())] == [
        at("10:00")
    ]


def test_future_dated_trades_are_replayed_once_due(spark, lake):
    future_trades = [
        ("A", "12:00", 1),
        ("A", "12:00", 2),
        ("B", "12:00", 3),
        ("C", "14:00", 4),
    ]
    rows = [
        bronze_row(trade_id, trade_time, at("11:00"), quantity=n)
        for trade_id, trade_time, n in future_trades
    ]
    bronze_df = make_df(spark, [*rows, bronze_row("B", quantity=5)], layers.BRONZE)
    silver_upkeep.insert_new_trades(bronze_df, lake.silver, lake.dead_letters)
    for _ in range(2):
        as_of = F.to_timestamp(F.lit("2024-05-06T13:00:00Z"))
        silver_upkeep.replay_future_trades(lake.dead_letters, lake.silver, as_of)
        assert read_quantities(lake.silver) == {"A": 1, "B": 5}


def test_compaction_preserves_rows_and_respects_target_file_size(folder, capture):
    partitioned_table = silver_upkeep.dated_silver_table(folder / "dated")
    streaming_table = Table(folder / "streamed", layers.SILVER)
    streaming_table.append(capture.silver.read().repartition(10))

    def compact_and_count_files(target_file_bytes: int) -> list[int]:
        silver_upkeep.compact(streaming_table, partitioned_table, target_file_bytes)
        assert_same_rows(partitioned_table.read(), streaming_table.read())
        partition_dirs = [
            Path(file).parent for file in partitioned_table.read().inputFiles()
        ]
        return [partition_dirs.count(path) for path in set(partition_dirs)]

    assert set(compact_and_count_files(1 << 30)) == {1}
    assert max(compact_and_count_files(streaming_table.location.size() // 12)) > 2


def test_range_sorted_compaction_writes_same_files_without_whole_file_sort(
    spark, folder, capture, monkeypatch, capsys
):
    def compact_and_read_files(name: str) -> list[list[dict]]:
        partitioned_table = silver_upkeep.dated_silver_table(folder / name)
        silver_upkeep.compact(
            capture.silver, partitioned_table, capture.silver.location.size() // 6
        )
        files = Path(partitioned_table.location.path).rglob("*.parquet")
        return sorted(
            (pq.ParquetFile(file).read().to_pylist() for file in files), key=repr
        )

    def explain_and_write(location, df, **options):
        if options:
            df.explain()
            writer_limits.append(
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
        original_write(location, df, **options)

    expected = compact_and_read_files("whole")
    original_write = Location.write
    writer_limits = []
    assert max(map(len, expected)) > 20
    monkeypatch.setattr(ordering, "SORT_ROWS", 20)
    monkeypatch.setattr(Location, "write", explain_and_write)
    with applied_defaults(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert compact_and_read_files("in-ranges") == expected
    write_stage_plan = capsys.readouterr().out.partition("Exchange")[0]
    assert re.findall(r"Sort \[(\w+)", write_stage_plan) == ["place"]
    # Without concurrent output writers, Spark would add its own sort before the write.
    assert min(writer_limits) > 1


def test_compacting_one_date_leaves_other_partitions_unchanged(folder, lake):
    partitioned_table = silver_upkeep.dated_silver_table(folder / "dated")
    silver_upkeep.compact(
        append_rows(lake.silver, silver_row("A"), silver_row("B", day=1)),
        partitioned_table,
    )
    append_rows(
        lake.silver, silver_row("C", "23:59:59.999999"), silver_row("D", "00:00", day=1)
    )
    silver_upkeep.compact(lake.silver, partitioned_table, dates=["2024-05-07"])
    assert sorted(read_quantities(partitioned_table)) == ["A", "B", "D"]


@pytest.mark.parametrize("dates", [None, ["2024-05-06"]])
def test_recompaction_preserves_amendments(spark, folder, lake, dates):
    partitioned_table = silver_upkeep.dated_silver_table(folder / "dated")
    append_rows(lake.silver, silver_row("A", quantity=1), silver_row("M", quantity=1))
    silver_upkeep.compact(lake.silver, partitioned_table, dates=dates)
    backdated_row = bronze_row(
        "M", quantity=3, trade_timestamp=at("10:00", day=-1).isoformat()
    )
    incoming_rows = [
        bronze_row("A", quantity=2),
        backdated_row,
        bronze_row("B", quantity=4),
    ]
    silver_upkeep.merge_amendments(
        make_df(spark, incoming_rows, layers.BRONZE),
        partitioned_table,
        lake.dead_letters,
    )
    append_rows(lake.silver, silver_row("C", quantity=5))
    silver_upkeep.compact(lake.silver, partitioned_table, dates=dates)
    assert read_quantities(partitioned_table) == {"A": 2, "M": 3, "B": 4, "C": 5}


def test_daily_close_recovers_from_failure_and_is_idempotent(folder, lake, monkeypatch):
    settled = silver_upkeep.dated_silver_table(folder / "settled")
    gold = daily_close.closed_gold_table(folder / "settled-gold")

    def run_daily_close() -> list:
        daily_close.close_day(lake.bronze, lake.dead_letters, settled, gold)
        return [table.location.names() for table in (settled, gold)]

    append_rows(lake.bronze, *map(bronze_row, "ABF", ["10:00", "11:00", "23:30"]))
    run_daily_close()
    append_rows(lake.bronze, bronze_row("A", "12:00", at("09:00", day=1), quantity=7))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(silver_upkeep, "write_compactly", None)
        run_daily_close()
    assert run_daily_close() == run_daily_close()
    assert read_quantities(settled) == {"A": 7, "B": 10, "F": 10}
    change_day_by_hour = {
        row["window"]["start"].hour: row["changed_on"].day
        for row in collect_rows(gold.read())
    }
    assert change_day_by_hour == {11: 6, 12: 7, 23: 7}


def test_daily_close_validates_each_row_once_and_rejects_invalid_amendments(
    spark, folder, lake
):
    settled = silver_upkeep.dated_silver_table(folder / "settled")
    gold = daily_close.closed_gold_table(folder / "settled-gold")
    settled.replace(make_df(spark, [silver_row("A"), silver_row("B")], layers.SILVER))
    incoming_trades = [("A", 2), ("B", 0), ("C", 3), ("D", 0), (None, 4)]
    append_rows(
        lake.bronze,
        *(bronze_row(trade_id, quantity=n) for trade_id, n in incoming_trades),
    )
    validation_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda _: validation_count.add(1) or True, "boolean"
    ).asNondeterministic()
    counting_rules = Rules().plus(
        Rule("counted_ok", "_counted", "not_counted"),
        lookup=lambda df: df.withColumn("_counted", counting_udf("offset")),
    )
    daily_close.close_day(
        lake.bronze, lake.dead_letters, settled, gold, rules=counting_rules
    )
    assert read_quantities(settled) == {"A": 2, "B": 10, "C": 3}
    assert validation_count.value == len(incoming_trades)


def test_daily_close_splits_large_partition_across_writers(folder, lake, monkeypatch):
    monkeypatch.setattr(ordering, "SORT_ROWS", 20)
    settled = silver_upkeep.dated_silver_table(folder / "settled")
    gold = daily_close.closed_gold_table(folder / "settled-gold")
    append_rows(lake.bronze, *(bronze_row(f"A{n}") for n in range(60)))
    daily_close.close_day(lake.bronze, lake.dead_letters, settled, gold)
    assert (len(read_quantities(settled)), len(settled.read().inputFiles())) == (60, 3)


def test_overlapping_trade_history_loads_match_full_load(folder, capture):
    bronze_df = capture.bronze.read()
    incremental_history, full_history = (
        histories.trade_history_table(folder / name) for name in "ab"
    )
    before_cutoff = F.col("ingestion_time") < F.to_timestamp(
        F.lit("2024-05-07T00:10:00Z")
    )
    for batch_df in (bronze_df.filter(before_cutoff), bronze_df):
        histories.load_trade_history(batch_df, incremental_history)
    histories.load_trade_history(bronze_df, full_history)
    assert_same_rows(incremental_history.read(), full_history.read())


def test_out_of_order_trade_history_loads_match_full_load(folder, capture):
    bronze_df = capture.bronze.read()
    full_history, incremental_history = (
        histories.trade_history_table(folder / name) for name in "ab"
    )
    histories.load_trade_history(bronze_df, full_history)
    for bucket in range(3):
        histories.load_trade_history(
            bronze_df.filter(f"pmod(hash(offset), 3) = {bucket}"), incremental_history
        )
    assert_same_rows(incremental_history.read(), full_history.read())


def test_late_row_between_duplicates_makes_second_duplicate_a_new_version(
    spark, folder
):
    history = histories.trade_history_table(folder / "history")
    first_row, late_row, last_row = (
        bronze_row("A", quantity=quantity) for quantity in (1, 2, 1)
    )
    for batch in ([first_row, last_row], [late_row]):
        histories.load_trade_history(make_df(spark, batch, layers.BRONZE), history)
    versions = history.read().select("version_no", "quantity", "is_current").collect()
    assert sorted(versions) == [(1, 1, False), (2, 2, False), (3, 1, True)]


def test_late_trade_splits_existing_broker_period(spark, folder):
    history = histories.broker_history_table(folder / "history")
    trades = [("A", "09:00", "Ash"), ("B", "10:00", "Elm"), ("C", "12:00", "Elm")]
    initial_df = make_df(
        spark,
        [
            silver_row(trade_id, time, broker=broker)
            for trade_id, time, broker in trades
        ],
        layers.SILVER,
    )
    late_df = make_df(spark, [silver_row("D", "11:00", broker="Oak")], layers.SILVER)
    histories.load_broker_history(initial_df, initial_df, history)
    for _ in range(2):
        histories.load_broker_history(late_df, initial_df.union(late_df), history)
    periods = collect_rows(history.read().orderBy("version_no"))
    assert [
        (p["version_no"], p["broker"], p["valid_to"], p["trade_count"]) for p in periods
    ] == [
        (1, "Ash", at("10:00"), 1),
        (2, "Elm", at("11:00"), 1),
        (3, "Oak", at("12:00"), 1),
        (4, "Elm", None, 1),
    ]
