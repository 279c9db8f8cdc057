"""End-to-end tests that run every CLI command in sequence on a generated feed."""

from __future__ import annotations

import json
import shlex
from pathlib import Path

import pytest

from tapeline import cli
from tapeline.cli import options
from tapeline.jobs.gold_upkeep import dated_gold_table
from tapeline.schemas import layers
from tapeline.storage import Location
from tests.support.comparing import assert_same_rows
from tests.support.odd_capture import (
    make_registry_rows,
    write_empty_capture,
    write_edge_case_capture,
)
from tests.support.rows import make_trade

RECORD_COUNT = 600


class CliWorkspace:
    """A working directory for CLI commands. In a command, ``@name`` expands to a path inside it."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder

    def run(self, line: str) -> None:
        cli.main(shlex.split(line.replace("@", f"{self.folder}/")), self.spark)

    def stream(self, line: str) -> None:
        self.run(f"{line} --once --checkpoints @checkpoints/{line.split()[0]}")

    def read(self, name: str, table_format: str = "parquet"):
        reader = self.spark.read.format(table_format).option(
            "recursiveFileLookup", True
        )
        return reader.load(str(self.folder / name))


TOPIC_ARGS = "--topic-folder @topic --start earliest"
SYMBOLS_ARGS = "--symbols @listed_symbols.parquet"
REGISTRY_ARGS = "--registry @trade_schemas.parquet"


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> CliWorkspace:
    site = CliWorkspace(
        spark, Path(write_empty_capture(tmp_path_factory.mktemp("site")))
    )
    rate_args = "--per-second 0.1 --until 2024-05-06T12:00"
    site.run(
        f"generate --feed @feed {SYMBOLS_ARGS} --records {RECORD_COUNT} {rate_args}"
    )
    site.run(
        "publish --feed @feed --refused @refused --topic-folder @topic --commit first"
    )
    site.stream(
        f"bronze {TOPIC_ARGS} --bronze @bronze --quarantine @quarantine --replay"
    )
    site.stream(
        "silver --bronze @bronze --silver @silver --dead-letters @dead --late @late"
    )
    site.stream("gold --silver @silver --gold @gold")
    return site


def test_record_counts_reconcile_across_layers(site):
    bronze_df = site.read("bronze")
    assert bronze_df.count() + site.read("refused", "json").count() == RECORD_COUNT
    assert (
        0 < site.read("dead").count() < bronze_df.count() - site.read("silver").count()
    )
    assert site.read("gold").schema.simpleString() == layers.GOLD.simpleString()


def test_single_command_pipelines_produce_same_gold(site):
    site.stream(f"medallion {TOPIC_ARGS} --lake @lake --replay")
    assert_same_rows(site.read("lake/gold"), site.read("gold"))
    feed_args = "--feed @feed --refused @refused2 --topic-folder @topic2"
    site.stream(f"feed-to-gold {feed_args} --lake @lake2")
    assert_same_rows(site.read("lake2/gold"), site.read("gold"))


def test_backfill_contains_streamed_gold_and_is_restated_after_amendments(site, capsys):
    site.run("backfill --bronze @bronze --dated-gold @dated-gold")
    backfilled = dated_gold_table(Location(site.spark, f"{site.folder}/dated-gold"))
    assert site.read("gold").exceptAll(backfilled.read()).isEmpty()
    site.run("compact --silver @silver --dated-silver @dated-silver")
    site.run("amend --bronze @bronze --dated-silver @dated-silver --dead-letters @dead")
    assert capsys.readouterr().out.split() == ["2024-05-06"]
    site.run(
        "restate --dated-silver @dated-silver --dated-gold @dated-gold --dates 2024-05-06"
    )
    assert "update" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "publisher --feed @feed --refused @refused-live --topic-folder @OUT",
        "sketch-traders --silver @silver --sketches @OUT",
        "intake --topic-folder @topic --max-messages 400 --intake @OUT",
        f"evolve {TOPIC_ARGS} {REGISTRY_ARGS} --bronze @bronze --quarantine @unreadable --evolved @OUT",
        "gold-live --silver @silver --window 1h --updates @OUT",
        "sessions --silver @silver --gap 5m --sessions @OUT",
        f"candles --silver @silver {SYMBOLS_ARGS} --candles @OUT",
        "positions --silver @silver --positions @OUT",
        "traders --silver @silver --traders @OUT",
        "facts --silver @silver --history @no-history --facts @OUT",
        f"count-reasons --bronze @bronze {SYMBOLS_ARGS} --counts @OUT",
        f"count-keys {TOPIC_ARGS} --counters @OUT",
    ],
    ids=lambda line: line.split()[0],
)
def test_streaming_commands_populate_output_tables(site, line):
    output = f"{line.split()[0]}-output"
    site.stream(line.replace("OUT", output))
    assert not site.read(output).isEmpty()


@pytest.mark.parametrize(
    "line",
    [
        "republish --bronze @bronze --set-aside @set-aside --topic-folder @OUT",
        "replay-refused --refused @refused --unrepaired @unrepaired --topic-folder @OUT",
        "catch-up --bronze @bronze --dead-letters @dead --silver @OUT",
        "trade-history --bronze @bronze --history @OUT",
        "broker-history --silver @silver --history @OUT",
        "close --bronze @bronze --dead-letters @dead --dated-silver @settled --dated-gold @OUT",
        f"mark-to-market --silver @silver {SYMBOLS_ARGS} --valuations @OUT",
        "rebalance-topic --topic-folder @topic --partitions 3 --new-folder @OUT",
        "query watermark_what_if --data-dir @ --output @OUT",
    ],
    ids=lambda line: line.split()[0],
)
def test_batch_commands_populate_output_tables(site, line):
    output = f"{line.split()[0]}-output"
    site.run(line.replace("OUT", output))
    assert not site.read(output).isEmpty()


def test_query_runs_on_pipeline_tables(site):
    site.run("query gold_lineage_ranges --silver @silver --output @ranges")
    total_trades = sum(row.trade_count for row in site.read("ranges").collect())
    assert total_trades == site.read("silver").count()
    with pytest.raises(ValueError, match="needs the table bronze_trades"):
        site.run("query duplicate_audit --silver @silver")


def test_every_gold_row_is_scored_against_learned_baselines(site):
    site.run("learn-habits --gold @gold --habits @habits")
    site.stream("score-gold --gold @gold --habits @habits --scored @scored")
    assert (
        site.read("scored").filter("anomaly_score >= 0").count()
        == site.read("gold").count()
    )


def test_producer_reject_logs_are_replayed(site):
    (site.folder / "logs").mkdir()
    entry = json.dumps({"failed_record": make_trade(price="12.5")})
    (site.folder / "logs/sender.jsonl").write_text(f"{entry}\n{entry[:20]}\n")
    site.run("replay-rejects --logs @logs --unrepaired @torn --topic-folder @replayed")
    assert site.read("replayed").count() == site.read("torn", "json").count() == 1


def test_commands_are_noops_without_matching_rows(site):
    count_before = site.read("silver").count()
    site.run("retry-future --silver @silver --dead-letters @dead")
    site.stream("matches --silver @silver --matches @matches")
    assert (site.read("silver").count(), site.read("matches").count()) == (
        count_before,
        0,
    )


@pytest.mark.parametrize(
    "line",
    [
        f"tail {TOPIC_ARGS} {REGISTRY_ARGS}",
        "watch-nulls --bronze @bronze --column quantity",
    ],
)
def test_monitoring_commands_print_trades(site, line, capsys):
    site.stream(line)
    assert "TRD100" in capsys.readouterr().out


def test_tail_prints_entire_backlog_across_batches(site, capsys):
    site.run(
        f"tail {TOPIC_ARGS} {REGISTRY_ARGS} --max-messages 400 --once --checkpoints @checkpoints/all"
    )
    assert capsys.readouterr().out.count("TRD100") == site.read("topic").count() > 400


def test_tail_has_no_default_message_limit(site, capsys):
    site.run(f"generate --feed @long-feed {SYMBOLS_ARGS} --records 1500")
    site.run("publish --feed @long-feed --refused @long-refused --topic-folder @long")
    site.run(
        f"tail --topic-folder @long --start earliest {REGISTRY_ARGS} --once --checkpoints @long-c"
    )
    stdout = capsys.readouterr().out
    assert stdout.count("Batch ") == 1
    assert stdout.count('"offset"') == site.read("long").count() > 1000


@pytest.fixture
def upgraded(spark, tmp_path) -> CliWorkspace:
    """Create a workspace with old-schema Bronze rows and messages in all three schema versions."""
    return CliWorkspace(spark, Path(write_edge_case_capture(tmp_path, size=200)))


REPLAY_TOPIC_ARGS = "--topic-folder @topic_messages.parquet --start earliest --replay"


def test_evolved_bronze_schema_propagates_to_gold(upgraded):
    table_args = (
        "--bronze @bronze_trades.parquet --evolved @evolved --quarantine @quarantine"
    )
    upgraded.stream(f"evolve {REPLAY_TOPIC_ARGS} {REGISTRY_ARGS} {table_args}")
    upgraded.stream("silver --bronze @evolved --silver @silver --dead-letters @dead")
    upgraded.stream("gold --silver @silver --gold @gold")
    upgraded.run("retry-future --silver @silver --dead-letters @dead")
    upgraded.run("compact --silver @silver --dated-silver @dated")
    upgraded.run("restate --dated-silver @dated --dated-gold @dated-gold")
    table_dtypes = [
        dict(upgraded.read(name).dtypes) for name in ("dead", "silver", "dated")
    ]
    assert [dtypes["quantity"] for dtypes in table_dtypes] == ["bigint", "int", "int"]
    assert all(dtypes["fee"] == "double" for dtypes in table_dtypes)
    for name in ("gold", "dated-gold"):
        assert (
            not upgraded.read(name)
            .filter("currency = 'USD' AND total_fee >= 0")
            .isEmpty()
        )


def test_pipeline_runs_with_newer_schema_file(upgraded):
    (upgraded.folder / "third.avsc").write_text(make_registry_rows()[-1]["schema_json"])
    upgraded.stream(
        f"medallion {REPLAY_TOPIC_ARGS} --lake @lake --schema-file @third.avsc"
    )
    assert not upgraded.read("lake/gold").select("currency", "total_fee").isEmpty()


def test_schema_registry_ingestion_feeds_silver(upgraded, capsys):
    table_args = f"{REGISTRY_ARGS} --bronze @bronze --quarantine @quarantine"
    upgraded.stream(f"ingest {REPLAY_TOPIC_ARGS} {table_args}")
    upgraded.run(f"replay-quarantine {table_args}")
    assert "unknown_schema" in capsys.readouterr().out
    upgraded.stream(
        f"silver {REGISTRY_ARGS} --bronze @bronze --silver @silver --dead-letters @dead"
    )
    silver_df = upgraded.read("silver")
    assert silver_df.dropna(subset="currency").count() == silver_df.count() > 0


def test_delta_format_configures_session_for_delta(monkeypatch):
    monkeypatch.setattr(options, "create_session", lambda name, settings: settings)
    argv = "gold --silver s --gold g --checkpoints c --format".split()
    parquet_args, delta_args = (
        cli.build_parser().parse_args([*argv, f]) for f in ("parquet", "delta")
    )
    assert options.Options(parquet_args).spark == {}
    assert options.Options(delta_args).spark == {
        "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
        "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
    }


def test_duration_without_unit_is_rejected(capsys):
    with pytest.raises(SystemExit):
        cli.main(shlex.split("gold --silver s --gold g --checkpoints c --delay 10"))
    assert "not a duration" in capsys.readouterr().err


def test_every_command_prints_help(capsys):
    for command in cli.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([command.name, "--help"])
        assert f"usage: tapeline {command.name}" in capsys.readouterr().out


def test_queries_are_listed_with_descriptions(capsys):
    cli.main(["queries"])
    assert "The five traders with the highest traded value" in capsys.readouterr().out
