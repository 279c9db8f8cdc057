"""CLI commands for streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.cli import options as opt
from tapeline.cli.options import CommandRegistry, Options, duration, option, path
from tapeline.jobs import histories, publish
from tapeline.operators.matching import MATCH_GAP
from tapeline.operators.messages import Encoder, FixedDecoder
from tapeline.operators.metrics import SESSION_GAP
from tapeline.schemas import layers
from tapeline.streaming import bronze as bronze_jobs
from tapeline.streaming import gold as gold_jobs
from tapeline.streaming import monitors, totals
from tapeline.streaming.facts import TRADE_FACTS, start_facts
from tapeline.streaming.medallion import Lake, start_from_feed, start_medallion
from tapeline.streaming.publisher import start_publisher
from tapeline.streaming.seen_ids import DedupStrategy
from tapeline.streaming.silver import start_null_audit, start_silver

COMMANDS = CommandRegistry()

_REPLAY = option(
    "--replay", "take a message's own time as its ingestion time", action="store_true"
)
_DEDUP = option(
    "--dedup",
    "where Silver remembers ids; a first start takes table with --once, else state-store",
    type=DedupStrategy,
    choices=DedupStrategy,
)


@COMMANDS.add(opt.FEED, opt.REJECTED, opt.TOPIC, opt.ENCODING, opt.STREAM)
def publisher(given: Options) -> None:
    """Stream raw records from a directory and publish those that pass schema validation."""
    with given.runner() as runner:
        start_publisher(
            runner,
            given.feed(),
            given.topic(publish.FEED_HEADERS),
            publish.rejected_records_table(given.location("refused")),
            given.encoder(),
        )


@COMMANDS.add(
    opt.SUBSCRIPTION,
    opt.BRONZE,
    opt.one_of(
        path("--quarantine", "the table of undecodable messages", required=False),
        option("--strict", "stop at an undecodable message", action="store_true"),
    ),
    opt.SCHEMA_FILE,
    _REPLAY,
    opt.STREAM,
)
def bronze(given: Options) -> None:
    """Decode a topic into the Bronze table."""
    schema = given.schema()
    with given.runner() as runner:
        bronze_jobs.start_bronze(
            runner,
            given.messages(runner),
            given.table("bronze", layers.build_bronze_schema(schema)),
            given.table("quarantine", layers.QUARANTINE),
            decoder=FixedDecoder(schema),
            clock=_ingestion_clock(given),
        )


@COMMANDS.add(
    opt.SUBSCRIPTION,
    opt.REGISTRY,
    opt.BRONZE,
    path("--quarantine", "the table of messages that can't be decoded yet"),
    _REPLAY,
    opt.RUNNER,
)
def ingest(given: Options) -> None:
    """Decode a topic into Bronze using the schema registry, picking up new schemas at runtime."""
    with given.runner() as runner:
        given.registered_bronze().start(
            runner, given.messages(runner), _ingestion_clock(given)
        )


@COMMANDS.add(
    opt.BRONZE,
    path(
        "--registry",
        "the registry, if the command ingest writes this Bronze table",
        False,
    ),
    opt.SILVER,
    opt.DEAD_LETTERS,
    path(
        "--late",
        "keep the trades that the watermark drops in this table",
        required=False,
    ),
    _DEDUP,
    opt.OPTIONAL_SYMBOLS,
    opt.DELAY,
    opt.STREAM,
)
def silver(given: Options) -> None:
    """Validate and deduplicate Bronze into Silver."""
    table = given.silver()
    with given.runner() as runner:
        start_silver(
            runner,
            given.bronze(),
            table,
            given.dead_letters(),
            late=given.table(
                "late", layers.columns(table.schema, watermark=layers.TIMESTAMP)
            ),
            rules=given.rules(),
            delay=given.args.delay,
            dedup=given.args.dedup,
        )


@COMMANDS.add(
    opt.SILVER,
    opt.GOLD,
    opt.WINDOW_LENGTH,
    option("--slide", "time between the starts of overlapping windows", type=duration),
    opt.DELAY,
    opt.STREAM,
)
def gold(given: Options) -> None:
    """Append each trader's metrics to Gold as windows close."""
    args, trades = given.args, given.silver()
    table = given.table("gold", layers.build_gold_schema(trades.schema))
    with given.runner() as runner:
        gold_jobs.start_gold(
            runner,
            trades,
            table,
            length=args.window,
            slide=args.slide,
            delay=args.delay,
        )


@COMMANDS.add(
    opt.SUBSCRIPTION,
    path("--lake", "the folder for the tables of all layers"),
    opt.SCHEMA_FILE,
    _REPLAY,
    _DEDUP,
    opt.OPTIONAL_SYMBOLS,
    opt.DELAY,
    opt.STREAM,
)
def medallion(given: Options) -> None:
    """Run the Bronze, Silver and Gold streams together."""
    with given.runner() as runner:
        start_medallion(
            runner,
            given.messages(runner),
            Lake.under(
                given.location("lake"), given.args.format, schema=given.schema()
            ),
            decoder=FixedDecoder(given.schema()),
            clock=_ingestion_clock(given),
            rules=given.rules(),
            delay=given.args.delay,
            dedup=given.args.dedup,
        )


@COMMANDS.add(
    opt.FEED,
    opt.REJECTED,
    path("--lake", "the folder for the tables of all layers"),
    opt.TOPIC,
    opt.SCHEMA_FILE,
    _DEDUP,
    opt.STREAM,
)
def feed_to_gold(given: Options) -> None:
    """Publish a raw feed, then run all layers on the topic using send time as ingestion time."""
    schema = given.schema()
    with given.runner() as runner:
        start_from_feed(
            runner,
            given.feed(),
            given.topic(publish.FEED_HEADERS),
            publish.rejected_records_table(given.location("refused")),
            Lake.under(
                given.location("lake"), given.args.format, publish.FEED_HEADERS, schema
            ),
            Encoder(schema),
            given.args.dedup,
        )


@COMMANDS.add(opt.SUBSCRIPTION, opt.REGISTRY, opt.MAX_ROWS, opt.STREAM)
def tail(given: Options) -> None:
    """Print a topic's messages, decoding each with its writer schema."""
    console = given.console()
    with given.runner() as runner:
        bronze_jobs.start_tail(
            runner, given.messages(runner), given.registry(), console, console
        )


@COMMANDS.add(
    opt.TOPIC,
    path("--intake", "the table of raw messages"),
    option(
        "--max-messages",
        "in one batch",
        type=int,
        default=bronze_jobs.MESSAGES_PER_BATCH,
    ),
    opt.STREAM,
)
def intake(given: Options) -> None:
    """Copy a topic's raw messages into a table in micro-batches of bounded size."""
    table = given.table("intake", bronze_jobs.RAW_MESSAGES)
    with given.runner() as runner:
        bronze_jobs.start_raw_intake(
            runner, given.topic(), table, given.args.max_messages
        )


@COMMANDS.add(
    opt.SUBSCRIPTION,
    opt.REGISTRY,
    path("--bronze", "the Bronze table under the old schema"),
    path(
        "--schema-file", "the old schema, if it isn't the built-in one", required=False
    ),
    path("--evolved", "the Bronze table under the newest schema"),
    path("--quarantine", "the table of unreadable messages"),
    _REPLAY,
    opt.STREAM,
)
def evolve(given: Options) -> None:
    """Migrate Bronze to the latest schema and keep appending messages of all schema versions."""
    registry = given.registry().current()
    old_schema = given.schema()
    with given.runner() as runner:
        bronze_jobs.start_evolved_bronze(
            runner,
            given.messages(runner),
            registry,
            given.table("bronze", layers.build_bronze_schema(old_schema)),
            old_schema,
            bronze_jobs.get_evolved_table(
                given.location("evolved"), registry, given.args.format
            ),
            given.table("quarantine", layers.QUARANTINE),
            clock=_ingestion_clock(given),
        )


@COMMANDS.add(
    opt.BRONZE,
    option("--column", "the leaf to watch", default="trader_id"),
    path(
        "--findings",
        "append the rows to this table instead of printing them",
        required=False,
    ),
    opt.MAX_ROWS,
    opt.STREAM,
)
def watch_nulls(given: Options) -> None:
    """Report Bronze rows where the selected column (trader_id by default) is null."""
    source = given.bronze()
    sink = (
        given.table("findings", layers.build_flat_schema(source.schema))
        or given.console()
    )
    with given.runner() as runner:
        start_null_audit(runner, source, sink, given.args.column)


@COMMANDS.add(
    opt.SILVER,
    path(
        "--updates",
        "log the changes to this table instead of printing them",
        required=False,
    ),
    opt.MAX_ROWS,
    opt.WINDOW_LENGTH,
    opt.DELAY,
    opt.STREAM,
)
def gold_live(given: Options) -> None:
    """Emit the trader metrics updated by each micro-batch, including open windows."""
    args, trades = given.args, given.silver()
    updates_schema = layers.columns(
        layers.build_gold_schema(trades.schema), gold_jobs.GOLD_UPDATES
    )
    sink = given.table("updates", updates_schema) or given.console()
    with given.runner() as runner:
        gold_jobs.start_gold_updates(
            runner, trades, sink, length=args.window, delay=args.delay
        )


@COMMANDS.add(
    opt.SILVER,
    path("--sessions", "the table of ended sessions"),
    option(
        "--gap",
        "the longest pause within a session",
        type=duration,
        default=SESSION_GAP,
    ),
    opt.DELAY,
    opt.STREAM,
)
def sessions(given: Options) -> None:
    """Sessionize each trader's activity and append sessions as they close."""
    args = given.args
    table = given.table("sessions", gold_jobs.SESSIONS)
    with given.runner() as runner:
        gold_jobs.start_sessions(
            runner, given.silver(), table, gap=args.gap, delay=args.delay
        )


@COMMANDS.add(
    opt.SILVER,
    opt.SYMBOLS,
    path("--candles", "the table of price candles"),
    opt.WINDOW_LENGTH,
    opt.DELAY,
    opt.STREAM,
)
def candles(given: Options) -> None:
    """Append each listed symbol's price candles as windows close."""
    args = given.args
    table = given.table("candles", gold_jobs.CANDLES)
    with given.runner() as runner:
        gold_jobs.start_candles(
            runner,
            given.silver(),
            given.symbols(),
            table,
            length=args.window,
            delay=args.delay,
        )


@COMMANDS.add(
    opt.SILVER,
    path("--matches", "the table of matched pairs"),
    option(
        "--gap", "the longest time between the two", type=duration, default=MATCH_GAP
    ),
    opt.DELAY,
    opt.STREAM,
)
def matches(given: Options) -> None:
    """Match buys and sells of the same lot within a maximum time gap and append the pairs."""
    args = given.args
    table = given.table("matches", gold_jobs.MATCHES)
    with given.runner() as runner:
        gold_jobs.start_matching(
            runner, given.silver(), table, max_gap=args.gap, delay=args.delay
        )


@COMMANDS.add(opt.SILVER, path("--positions", "the table of positions"), opt.STREAM)
def positions(given: Options) -> None:
    """Maintain the running position and cash flow per trader and symbol."""
    table = totals.positions_table(given.location("positions"))
    with given.runner() as runner:
        totals.start_positions(runner, given.silver(), table)


@COMMANDS.add(opt.SILVER, path("--traders", "the trader dimension"), opt.STREAM)
def traders(given: Options) -> None:
    """Maintain the trader dimension with one current row per trader."""
    table = totals.traders_table(given.location("traders"))
    with given.runner() as runner:
        totals.start_traders(runner, given.silver(), table)


@COMMANDS.add(
    opt.SILVER,
    path("--history", "what the command broker-history writes"),
    path("--facts", "the fact table"),
    opt.STREAM,
)
def facts(given: Options) -> None:
    """Append each trade to the fact table with the trader version valid at its event time."""
    history = histories.broker_history_table(given.location("history"))
    with given.runner() as runner:
        start_facts(runner, given.silver(), history, given.table("facts", TRADE_FACTS))


@COMMANDS.add(
    opt.BRONZE,
    path("--counts", "the table of counts"),
    opt.OPTIONAL_SYMBOLS,
    opt.STREAM,
)
def count_reasons(given: Options) -> None:
    """Count validation failures per rule and 15-minute ingestion-time window."""
    table = totals.reasons_table(given.location("counts"))
    with given.runner() as runner:
        totals.start_reason_counts(runner, given.bronze(), table, given.rules())


@COMMANDS.add(opt.SUBSCRIPTION, path("--counters", "the table of counters"), opt.STREAM)
def count_keys(given: Options) -> None:
    """Track a topic's hot keys with a fixed number of counters per day."""
    table = totals.key_counters_table(given.location("counters"))
    with given.runner() as runner:
        totals.start_key_counters(runner, given.messages(runner), table)


@COMMANDS.add(opt.SILVER, path("--sketches", "the table of sketches"), opt.STREAM)
def sketch_traders(given: Options) -> None:
    """Store per-window sketches for approximate distinct counts of active traders."""
    table = given.table("sketches", monitors.TRADER_SKETCHES)
    with given.runner() as runner:
        monitors.start_trader_sketches(runner, given.silver(), table)


@COMMANDS.add(
    opt.GOLD,
    path("--habits", "what the command learn-habits wrote"),
    path("--scored", "the table of scored Gold rows"),
    opt.STREAM,
)
def score_gold(given: Options) -> None:
    """Compute an anomaly score for each new Gold row against its trader's baseline."""
    baselines_df = given.spark.read.parquet(given.args.habits)
    sink = given.table("scored", monitors.SCORED_GOLD)
    with given.runner() as runner:
        monitors.start_anomaly_scores(
            runner, given.table("gold", layers.GOLD), baselines_df, sink
        )


def _ingestion_clock(given: Options) -> Column | None:
    return F.col("timestamp") if given.args.replay else None
