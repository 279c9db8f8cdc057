"""Shared CLI options and helpers that resolve them to tables, topics and query runners."""

from __future__ import annotations

import argparse
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapeline.jobs.silver_upkeep import dated_silver_table
from tapeline.operators.messages import Encoder
from tapeline.operators.metrics import WATERMARK_DELAY, WINDOW
from tapeline.operators.rules import Rules, with_listing_rules
from tapeline.schemas import layers
from tapeline.schemas.avro import Field, trade_schema
from tapeline.session import DELTA_SETTINGS, create_session
from tapeline.sources.console import Console
from tapeline.sources.registry import LiveRegistry, load_schema_file
from tapeline.sources.tables import Commit, Table
from tapeline.sources.topics import (
    TOPIC_PARTITIONS,
    TRADES_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from tapeline.sources.versioned import VersionedTable
from tapeline.storage import Location
from tapeline.streaming.registered import RegisteredBronze
from tapeline.streaming.runner import TRIGGER_INTERVAL, Runner
from tapeline.streaming.subscription import Subscription, subscribe

Option = Callable[[argparse.ArgumentParser], object]

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as 10s, 15m, 2h or 1d."""
    if not re.fullmatch(r"\d+[smhd]", text):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration like 10s, 15m, 2h or 1d"
        )
    return timedelta(**{_UNITS[text[-1]]: int(text[:-1])})


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def iso_date(text: str) -> str:
    """Normalize a date to the YYYY-MM-DD format used in partition directory names."""
    return date.fromisoformat(text).isoformat()


def option(flag: str, description: str, **kwargs) -> Option:
    """Define a reusable CLI option. ``kwargs`` are passed to ``add_argument``."""
    if "default" in kwargs:
        description += " (default: %(default)s)"
    return lambda parser: parser.add_argument(flag, help=description, **kwargs)


def path(flag: str, description: str, required: bool = True) -> Option:
    """Define an option that takes a file or directory path."""
    return option(flag, description, metavar="PATH", required=required)


def combine_options(*options: Option) -> Option:
    """Combine multiple options into one."""
    return lambda parser: [add_option(parser) for add_option in options]


def one_of(*options: Option) -> Option:
    """Define a required group of mutually exclusive options."""
    return lambda parser: combine_options(*options)(
        parser.add_mutually_exclusive_group(required=True)
    )


FORMAT = option(
    "--format", "of the layer tables", choices=["parquet", "delta"], default="parquet"
)
FEED = path("--feed", "a Parquet table of raw records")
REJECTED = path("--refused", "the folder for records that don't fit the schema")
BRONZE = path("--bronze", "the Bronze table")
SILVER = path("--silver", "the Silver table")
GOLD = path("--gold", "the Gold table")
DEAD_LETTERS = path("--dead-letters", "the table of rows that break a rule")
SYMBOLS = path("--symbols", "a Parquet table of the listed symbols")
OPTIONAL_SYMBOLS = path(
    "--symbols", "also refuse stand-in traders, and symbols not in this table", False
)
REGISTRY = path("--registry", "a Parquet table of the registered schemas")
SCHEMA_FILE = path(
    "--schema-file", "an Avro schema to use instead of the built-in one", False
)
MAX_ROWS = option(
    "--max-rows", "print only so many rows of each batch; all if not given", type=int
)
DELAY = option("--delay", "of the watermark", type=duration, default=WATERMARK_DELAY)
WINDOW_LENGTH = option("--window", "length of a window", type=duration, default=WINDOW)

TOPIC = combine_options(
    one_of(
        path("--topic-folder", "a topic kept as Parquet files", required=False),
        option("--kafka", "bootstrap servers of a Kafka cluster", metavar="SERVERS"),
    ),
    option("--topic", "the topic's name", default=TRADES_TOPIC),
    option("--partitions", "of a topic folder", type=int, default=TOPIC_PARTITIONS),
    option("--kafka-option", "a connector's key and value", nargs=2, action="append"),
    option(
        "--in-key-order",
        "send each key's messages to Kafka by one task",
        action="store_true",
    ),
)
SUBSCRIPTION = combine_options(
    TOPIC,
    option(
        "--start", "of the first run", choices=["earliest", "latest"], default="latest"
    ),
    option("--max-messages", "in one batch", type=int),
)
ENCODING = combine_options(
    SCHEMA_FILE, option("--schema-id", "to put in the frames", type=int, default=1)
)
PUBLISHING = combine_options(
    TOPIC,
    ENCODING,
    option(
        "--commit",
        "a name for this load, so that running it again adds nothing",
        type=Commit,
    ),
)
RUNNER = combine_options(
    path("--checkpoints", "the folder for this job's checkpoints"),
    option("--once", "work off what is there and stop", action="store_true"),
    option(
        "--trigger", "time between batches", type=duration, default=TRIGGER_INTERVAL
    ),
)
STREAM = combine_options(RUNNER, FORMAT)


class Options:
    """Resolve parsed CLI arguments to the objects that jobs need. Omitted options are None."""

    def __init__(self, args: argparse.Namespace, spark: SparkSession | None = None):
        self.args = args
        self._given_spark = spark

    @cached_property
    def spark(self) -> SparkSession:
        """The caller's SparkSession, or one created lazily on first access."""
        spark_conf = (
            DELTA_SETTINGS if getattr(self.args, "format", None) == "delta" else {}
        )
        return self._given_spark or create_session(
            f"tapeline {self.args.command.name}", spark_conf
        )

    def location(self, name: str) -> Location | None:
        """Return the location for a path option, or None if it is unset."""
        path_arg = getattr(self.args, name, None)
        return Location(self.spark, path_arg) if path_arg else None

    def table(
        self, name: str, schema: StructType, table_format: str | None = None
    ) -> Table | None:
        """Return the table for a path option. The format defaults to ``--format``."""
        location = self.location(name)
        return location and Table(location, schema, table_format or self.args.format)

    def feed(self) -> Table:
        return self.table("feed", layers.FEED, "parquet")

    def bronze(self) -> Table:
        """Return Bronze with its stored schema, or the latest schema in ``--registry`` if set."""
        if getattr(self.args, "registry", None):
            return self.registered_bronze().table()
        return self.table("bronze", layers.BRONZE).as_stored()

    def registered_bronze(self) -> RegisteredBronze:
        quarantine = self.table("quarantine", layers.QUARANTINE, "parquet")
        return RegisteredBronze(self.location("bronze"), quarantine, self.registry())

    def silver(self) -> Table:
        """Return Silver with a schema derived from ``--bronze``, or else its stored schema."""
        if hasattr(self.args, "bronze"):
            return self.table(
                "silver", layers.build_silver_schema(self.bronze().schema)
            )
        return self.table("silver", layers.SILVER).as_stored()

    def dated_silver(self) -> VersionedTable:
        """``--dated-silver``, with the columns of the command's other tables or else its own."""
        if hasattr(self.args, "bronze"):
            schema = layers.build_silver_schema(self.bronze().schema)
        elif hasattr(self.args, "silver"):
            schema = self.silver().schema
        else:
            schema = (
                self.table("dated_silver", layers.SILVER, "parquet").as_stored().schema
            )
        return dated_silver_table(self.location("dated_silver"), schema)

    def dead_letters(self) -> Table:
        if hasattr(self.args, "bronze"):
            return self.table(
                "dead_letters", layers.build_dead_letter_schema(self.bronze().schema)
            )
        return self.table("dead_letters", layers.DEAD_LETTERS).as_stored()

    def console(self) -> Console:
        return Console(self.args.max_rows)

    def symbols(self) -> DataFrame:
        return self.table("symbols", layers.LISTED_SYMBOLS, "parquet").read()

    def rules(self) -> Rules:
        """Return the standard validation rules, plus the listing rules if ``--symbols`` is set."""
        return (
            with_listing_rules(Rules(), self.symbols())
            if self.args.symbols
            else Rules()
        )

    def registry(self) -> LiveRegistry:
        return LiveRegistry(self.table("registry", layers.REGISTRY, "parquet"))

    def schema(self) -> Field:
        """Load the Avro schema from ``--schema-file``, defaulting to the built-in trade schema."""
        schema_file = self.location("schema_file")
        return load_schema_file(schema_file) if schema_file else trade_schema()

    def encoder(self) -> Encoder:
        return Encoder(self.schema(), self.args.schema_id)

    def topic(self, headers: StructType | None = None) -> Topic:
        """Return the Kafka topic (``--kafka``) or the file-backed topic (``--topic-folder``)."""
        args, headers = self.args, headers or StructType()
        if args.kafka:
            kafka_options = dict(args.kafka_option or [])
            return KafkaTopic(
                self.spark,
                args.kafka,
                args.topic,
                headers,
                kafka_options,
                args.in_key_order,
            )
        return FolderTopic(
            self.location("topic_folder"), args.topic, args.partitions, headers
        )

    def messages(self, runner: Runner) -> Subscription:
        """Subscribe to the topic as a stream, applying ``--start`` and ``--max-messages``."""
        return subscribe(runner, self.topic(), self.args.start, self.args.max_messages)

    def runner(self) -> Runner:
        checkpoints = self.location("checkpoints")
        return Runner(
            checkpoints, once=self.args.once, trigger_interval=self.args.trigger
        )


@dataclass(frozen=True)
class Command:
    """A CLI subcommand, defined by its handler function and options."""

    run: Callable[[Options], None]
    options: Option

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")

    def add_to(self, subparsers) -> None:
        help_text = self.run.__doc__
        parser = subparsers.add_parser(self.name, help=help_text, description=help_text)
        parser.set_defaults(command=self)
        self.options(parser)


class CommandRegistry:
    """A registry of subcommands, each taking its name and help text from its handler function."""

    def __init__(self):
        self._commands: list[Command] = []

    def __iter__(self) -> Iterator[Command]:
        return iter(self._commands)

    def add(self, *options: Option) -> Callable:
        """Return a decorator that registers a function as a subcommand with the given options."""

        def register(handler: Callable[[Options], None]) -> Callable[[Options], None]:
            self._commands.append(Command(handler, combine_options(*options)))
            return handler

        return register
