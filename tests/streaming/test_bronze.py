"""Tests for the topic consumer jobs across multiple runs. Malformed messages are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tapeline.schemas import layers
from tapeline.sources.console import Console
from tapeline.sources.registry import SchemaRegistry
from tapeline.sources.tables import Commit, Table
from tapeline.sources.topics import FolderTopic
from tapeline.streaming import bronze, subscription
from tapeline.streaming.subscription import subscribe
from tests.support import by_hand
from tests.support.comparing import collect_rows
from tests.support.crashes import FailAfterBatchTable, delete_last_commit
from tests.support.odd_capture import make_registry_rows
from tests.support.progress import count_input_rows
from tests.support.rows import append_rows, make_df, message, make_trade


def sound(offset: int, partition: int = 0) -> dict:
    return message(by_hand.encode_framed(make_trade(f"ID{offset}")), offset, partition)


def offsets(table: Table) -> list[int]:
    return sorted(row.offset for row in table.read().collect())


@pytest.fixture
def topic(folder) -> FolderTopic:
    return FolderTopic(folder / "topic")


def test_restart_does_not_lose_or_duplicate_messages(folder, topic, lake, run_once):
    def start_job(runner) -> None:
        bronze.start_bronze(
            runner, subscribe(runner, topic), lake.bronze, lake.quarantine
        )

    started_at = datetime.now(UTC).replace(tzinfo=None)
    append_rows(
        topic.table, sound(0), message(b"torn", 1), sound(9) | {"topic": "other"}
    )
    run_once(start_job)
    for query in ("bronze", "quarantine"):
        delete_last_commit(folder / "checkpoints" / query)
    append_rows(topic.table, sound(2), message(None, 3))
    run_once(start_job)
    assert (offsets(lake.bronze), offsets(lake.quarantine)) == ([0, 2], [1, 3])
    assert all(
        row["ingestion_time"] >= started_at for row in collect_rows(lake.bronze.read())
    )


def test_strict_mode_fails_on_undecodable_message(topic, lake, run_once):
    append_rows(topic.table, sound(0), message(b"not a trade at all", 7))
    with pytest.raises(StreamingQueryException, match="partition 0, offset 7"):
        run_once(
            lambda runner: bronze.start_bronze(
                runner, subscribe(runner, topic), lake.bronze, None
            )
        )
    assert offsets(lake.bronze) == []


def test_latest_starting_offset_applies_only_to_first_run(topic, lake, run_once):
    def start_job(runner) -> None:
        bronze.start_bronze(
            runner, subscribe(runner, topic, "latest"), lake.bronze, None
        )

    append_rows(topic.table, sound(10), sound(11))
    run_once(start_job)
    append_rows(topic.table, sound(12), sound(0, partition=1))
    run_once(start_job)
    assert offsets(lake.bronze) == [0, 12]


def test_max_messages_is_enforced_across_restarts(folder, topic, run_once):
    intake = Table(folder / "intake", bronze.RAW_MESSAGES)
    for new_offsets in (range(7), range(7, 12)):
        append_rows(topic.table, *map(sound, new_offsets))
        run_once(bronze.start_raw_intake, topic, intake, max_messages=4)
    batch_ids = [row.batch_id for row in intake.read().orderBy("offset").collect()]
    assert len(batch_ids) == 12
    assert batch_ids == sorted(batch_ids)
    assert max(Counter(batch_ids).values()) <= 4


def test_tail_resumes_after_last_emitted_message(spark, folder, topic, lake, run_once):
    registry = SchemaRegistry.load(
        make_df(spark, make_registry_rows(), layers.REGISTRY)
    )
    sink = Table(folder / "shown", layers.columns(offset=layers.LONG))

    def start_job(runner) -> None:
        bronze.start_tail(
            runner, subscribe(runner, topic), registry, sink, lake.quarantine
        )

    append_rows(
        topic.table,
        sound(0),
        message(by_hand.encode_framed(make_trade(), schema_id=99), 1),
    )
    run_once(start_job)
    append_rows(topic.table, sound(2))
    run_once(start_job)
    assert offsets(sink) == [0, 2]
    assert [row.reason for row in lake.quarantine.read().collect()] == [
        "unknown_schema"
    ]


def test_console_sink_does_not_truncate_long_values(topic, run_once, capsys):
    append_rows(topic.table, message(by_hand.encode_framed(make_trade("X" * 200)), 0))
    run_once(
        lambda runner: bronze.start_bronze(
            runner, subscribe(runner, topic), Console(), None
        )
    )
    assert "X" * 200 in capsys.readouterr().out


@pytest.mark.parametrize(("max_rows", "printed"), [(None, 1500), (7, 7)])
def test_console_sink_prints_all_rows_unless_limited(spark, capsys, max_rows, printed):
    Console(max_rows).append(spark.range(1500), Commit("print"))
    header, *lines = capsys.readouterr().out.splitlines()
    assert header == "Batch 0: 1500 rows"
    assert len(set(lines)) == len(lines) == printed


def test_default_batch_size_and_offset_order_hold_after_crash_recovery(
    folder, run_once
):
    topic = FolderTopic(folder / "a topic")
    intake = Table(folder / "intake", bronze.RAW_MESSAGES)
    positions = [(3 * n, 0) for n in range(330)] + [(10**12 + n, 5) for n in range(120)]
    append_rows(
        topic.table,
        *(sound(*pos) for pos in positions[::2]),
        sound(3) | {"topic": "other"},
    )
    append_rows(topic.table, *(sound(*pos) for pos in positions[1::2]))
    failing_sink = FailAfterBatchTable(intake.location, intake.schema, number=2)
    with pytest.raises(StreamingQueryException, match="planned failure"):
        run_once(bronze.start_raw_intake, topic, failing_sink)
    new_positions = [(1000 + n, n % 2) for n in range(150)]
    append_rows(topic.table, *(sound(*pos) for pos in new_positions))
    run_once(bronze.start_raw_intake, topic, intake)

    rows = intake.read().orderBy("offset").collect()
    assert [(row.offset, row.partition) for row in rows] == sorted(
        positions + new_positions
    )
    batch_sizes = Counter(row.batch_id for row in rows)
    assert [batch_sizes[batch_id] for batch_id in range(7)] == [
        100,
        100,
        100,
        100,
        50,
        100,
        50,
    ]
    for partition_rows in by_hand.group_rows(rows, lambda row: row.partition).values():
        assert [row.batch_id for row in partition_rows] == sorted(
            row.batch_id for row in partition_rows
        )
    assert {row.partition for row in rows if row.batch_id == 0} == {0, 5}
    with pytest.raises(ValueError, match="limit '100'"):
        run_once(bronze.start_raw_intake, topic, intake, max_messages=5)


@pytest.mark.parametrize("pushed_partitions", [subscription.PUSHED_PARTITIONS, 0])
def test_max_messages_works_with_latest_offsets(
    topic, lake, run_once, monkeypatch, pushed_partitions
):
    monkeypatch.setattr(subscription, "PUSHED_PARTITIONS", pushed_partitions)

    def start_job(runner) -> None:
        messages = subscribe(runner, topic, "latest", max_messages=2)
        bronze.start_bronze(runner, messages, lake.bronze, lake.quarantine)

    append_rows(topic.table, sound(10, 1), sound(11, 1))
    run_once(start_job)
    append_rows(
        topic.table, sound(12, 1), message(b"torn", 13, 1), sound(0), sound(1, 7)
    )
    run_once(start_job)
    assert (offsets(lake.bronze), offsets(lake.quarantine)) == ([0, 1, 12], [13])


def test_scan_skips_backlog_when_starting_from_latest(folder, topic, lake):
    def start_job(runner) -> None:
        bronze.start_bronze(
            runner, subscribe(runner, topic, "latest"), lake.bronze, None
        )

    append_rows(topic.table, *map(sound, range(500)))
    assert count_input_rows(folder / "checkpoints", start_job) == 0
