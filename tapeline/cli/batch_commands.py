"""CLI commands for batch jobs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.cli import options as opt
from tapeline.cli.options import (
    CommandRegistry,
    Options,
    instant,
    iso_date,
    option,
    path,
)
from tapeline.jobs import daily_close, gold_upkeep, histories, silver_upkeep, valuations
from tapeline.jobs import publish as publishing
from tapeline.jobs.rebalance import OLD_POSITION, rebalance
from tapeline.learning import anomalies
from tapeline.operators import synthetic
from tapeline.schemas import layers
from tapeline.sources.topics import TOPIC_PARTITIONS, TRADES_TOPIC, FolderTopic
from tapeline.sources.versioned import find_superseded_versions

COMMANDS = CommandRegistry()

_DATED_SILVER = path(
    "--dated-silver", "the Silver table with one folder per trade date"
)
_DATED_GOLD = path("--dated-gold", "the Gold table with one folder per trade date")
_DATES = option(
    "--dates", "the trade dates to work on; all if not given", nargs="+", type=iso_date
)
_HISTORY = path("--history", "the history table")
_SINCE = option(
    "--since", "rows ingested before this time are taken in already", type=instant
)


@COMMANDS.add(
    path("--feed", "the Parquet table of raw records to add to"),
    path(
        "--symbols",
        "a Parquet table of symbols to use instead of made-up ones",
        required=False,
    ),
    option("--records", "how many to make", type=int, required=True),
    option("--first-seq", "the number of the first", type=int, default=0),
    option("--per-second", "the pace of the feed", type=float, default=100),
    option("--until", "when the last is sent; now if not given", type=instant),
    option("--seed", "of all draws", type=int, default=0),
)
def generate(given: Options) -> None:
    """Generate a synthetic feed with skewed, late, duplicate and invalid trades for load tests."""
    args = given.args
    seq_numbers = range(args.first_seq, args.first_seq + args.records)
    end_time = args.until or datetime.now(UTC)
    slots = synthetic.generate_even_slots(
        given.spark, seq_numbers, args.per_second, end_time
    )
    symbols = (
        synthetic.collect_symbol_choices(given.symbols())
        if args.symbols
        else synthetic.SYMBOLS
    )
    given.feed().append(synthetic.generate_faulty_feed(slots, symbols, args.seed))


@COMMANDS.add(opt.FEED, opt.REJECTED, opt.PUBLISHING)
def publish(given: Options) -> None:
    """Validate raw records against the schema and publish the valid ones."""
    publishing.publish_feed(
        given.feed().read(),
        given.topic(publishing.FEED_HEADERS),
        publishing.rejected_records_table(given.location("refused")),
        given.encoder(),
        given.args.commit,
    )


@COMMANDS.add(
    opt.BRONZE,
    path("--set-aside", "the table of rows that the schema can't hold"),
    opt.PUBLISHING,
    opt.FORMAT,
)
def republish(given: Options) -> None:
    """Replay a Bronze table onto a topic."""
    publishing.republish_bronze(
        given.bronze().read(),
        given.topic(publishing.REPLAY_HEADERS),
        given.table("set_aside", given.bronze().schema),
        given.encoder(),
        given.args.commit,
    )


@COMMANDS.add(
    path("--logs", "the folder of the senders' dead-letter files"),
    path("--unrepaired", "the folder for lines that still don't fit"),
    opt.PUBLISHING,
)
def replay_rejects(given: Options) -> None:
    """Repair string-encoded numbers in the producers' dead-letter records and publish them."""
    lines_df = given.spark.read.text(given.args.logs, recursiveFileLookup=True)
    publishing.replay_reject_log(
        lines_df.selectExpr("_metadata.file_path AS log_file", "value AS line"),
        given.topic(),
        given.table("unrepaired", publishing.UNREPAIRED_LINES, "json"),
        given.encoder(),
        given.args.commit,
    )


@COMMANDS.add(
    path("--refused", "the folder in which publish kept the records that it refused"),
    path("--unrepaired", "the folder for records that still don't fit"),
    opt.PUBLISHING,
)
def replay_refused(given: Options) -> None:
    """Repair and publish records that the publish command rejected for string-encoded numbers."""
    publishing.replay_rejected_records(
        publishing.rejected_records_table(given.location("refused")).read(),
        given.topic(publishing.FEED_HEADERS),
        publishing.rejected_records_table(given.location("unrepaired")),
        given.encoder(),
        given.args.commit,
    )


@COMMANDS.add(
    path("--topic-folder", "the topic to copy"),
    path("--new-folder", "the folder for the copy"),
    option("--topic", "the topic's name", default=TRADES_TOPIC),
    option("--partitions", "of the copy", type=int, default=TOPIC_PARTITIONS),
)
def rebalance_topic(given: Options) -> None:
    """Copy a topic into balanced partitions, keeping each key in one partition and in order."""
    src = FolderTopic(given.location("topic_folder"), given.args.topic)
    dst = FolderTopic(
        given.location("new_folder"), src.name, given.args.partitions, OLD_POSITION
    )
    rebalance(src.read(), dst)


@COMMANDS.add(
    opt.REGISTRY, opt.BRONZE, path("--quarantine", "as the command ingest writes it")
)
def replay_quarantine(given: Options) -> None:
    """Replay quarantined messages into Bronze if their schema is now registered."""
    job = given.registered_bronze()
    job.replay()
    job.still_quarantined().groupBy("reason").count().show()


@COMMANDS.add(
    opt.BRONZE, opt.SILVER, opt.DEAD_LETTERS, opt.OPTIONAL_SYMBOLS, opt.FORMAT
)
def catch_up(given: Options) -> None:
    """Insert the Bronze trades that are missing from Silver, without using a checkpoint."""
    bronze_df = given.bronze().read()
    silver_upkeep.insert_new_trades(
        bronze_df, given.silver(), given.dead_letters(), given.rules()
    )


@COMMANDS.add(
    opt.SILVER,
    opt.DEAD_LETTERS,
    option("--clock", "the time to check against; now if not given", type=instant),
    opt.FORMAT,
)
def retry_future(given: Options) -> None:
    """Replay trades rejected as future-dated into Silver once their event time is reached."""
    as_of = F.lit(given.args.clock or datetime.now(UTC))
    outcomes_df = silver_upkeep.replay_future_trades(
        given.dead_letters(), given.silver(), as_of
    )
    outcomes_df.groupBy("outcome").count().show()


@COMMANDS.add(
    opt.SILVER,
    _DATED_SILVER,
    _DATES,
    option(
        "--file-mb",
        "size of a file",
        type=int,
        default=silver_upkeep.TARGET_FILE_BYTES >> 20,
    ),
    opt.FORMAT,
)
def compact(given: Options) -> None:
    """Compact a streaming Silver table into large files partitioned by trade date."""
    target = given.dated_silver()
    silver_upkeep.compact(
        given.silver(), target, given.args.file_mb << 20, given.args.dates
    )


@COMMANDS.add(
    opt.BRONZE, _DATED_SILVER, opt.DEAD_LETTERS, opt.OPTIONAL_SYMBOLS, opt.FORMAT
)
def amend(given: Options) -> None:
    """Merge Bronze into a compacted Silver table and print the affected dates."""
    target = given.dated_silver()
    bronze_df = given.bronze().read()
    changes = silver_upkeep.merge_amendments(
        bronze_df, target, given.dead_letters(), given.rules()
    )
    print(*sorted(silver_upkeep.get_affected_dates(changes)))


@COMMANDS.add(opt.BRONZE, _DATED_GOLD, opt.OPTIONAL_SYMBOLS, opt.FORMAT)
def backfill(given: Options) -> None:
    """Rebuild all of Gold from Bronze, including late trades and the final windows."""
    bronze = given.bronze()
    schema = layers.build_gold_schema(layers.build_silver_schema(bronze.schema))
    gold = gold_upkeep.dated_gold_table(given.location("dated_gold"), schema)
    gold_upkeep.backfill(bronze.read(), gold, given.rules())


@COMMANDS.add(_DATED_SILVER, _DATED_GOLD, _DATES)
def restate(given: Options) -> None:
    """Restate a backfilled Gold table to reflect amended trades."""
    silver = given.dated_silver()
    gold = gold_upkeep.dated_gold_table(
        given.location("dated_gold"), layers.build_gold_schema(silver.schema)
    )
    if silver.is_new():
        raise FileNotFoundError(f"there is no table at {silver.location.path}")
    changes = gold_upkeep.restate(silver.read(given.args.dates), gold, given.args.dates)
    changes.groupBy("change").count().show()


@COMMANDS.add(
    opt.BRONZE,
    opt.DEAD_LETTERS,
    _DATED_SILVER,
    _DATED_GOLD,
    _SINCE,
    opt.OPTIONAL_SYMBOLS,
    opt.FORMAT,
)
def close(given: Options) -> None:
    """Merge late, amended and formerly future-dated trades, compact Silver and restate Gold."""
    silver = given.dated_silver()
    since = given.args.since and F.lit(given.args.since)
    gold = daily_close.closed_gold_table(given.location("dated_gold"), silver.schema)
    daily_close.close_day(
        given.bronze(), given.dead_letters(), silver, gold, since, given.rules()
    )


@COMMANDS.add(
    opt.SILVER, opt.SYMBOLS, path("--valuations", "the table to replace"), opt.FORMAT
)
def mark_to_market(given: Options) -> None:
    """Value every position at daily closing prices and record the daily P&L."""
    table = valuations.valuations_table(given.location("valuations"))
    valuations.mark_to_market(given.silver().read(), given.symbols(), table)


@COMMANDS.add(opt.BRONZE, _HISTORY, _SINCE, opt.OPTIONAL_SYMBOLS, opt.FORMAT)
def trade_history(given: Options) -> None:
    """Update the version history of each trade."""
    history = histories.trade_history_table(given.location("history"))
    histories.load_trade_history(
        _filter_since(given.bronze().read(), given), history, given.rules()
    )


@COMMANDS.add(opt.SILVER, _HISTORY, _SINCE, opt.FORMAT)
def broker_history(given: Options) -> None:
    """Update the broker history of each trader."""
    trades_df = given.silver().read()
    history = histories.broker_history_table(given.location("history"))
    histories.load_broker_history(_filter_since(trades_df, given), trades_df, history)


@COMMANDS.add(path("--table", "a table with version folders"))
def list_replaced(given: Options) -> None:
    """Print the version folders of a table that are out of use, for an operator to clear."""
    for version in find_superseded_versions(given.location("table")):
        print(version.path)


@COMMANDS.add(
    opt.GOLD, path("--habits", "a new folder for the traders' habits"), opt.FORMAT
)
def learn_habits(given: Options) -> None:
    """Fit per-trader baselines from Gold metrics for the score-gold command."""
    anomalies.fit_trader_baselines(
        given.table("gold", layers.GOLD).read()
    ).write.parquet(given.args.habits)


def _filter_since(df: DataFrame, given: Options) -> DataFrame:
    since = given.args.since
    return df.filter(F.col("ingestion_time") >= since) if since else df
