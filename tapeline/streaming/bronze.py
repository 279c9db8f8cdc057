"""Streaming jobs that consume a topic through ``subscribe``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.operators.messages import (
    Decoder,
    FixedDecoder,
    RegistryDecoder,
    decode_messages,
    find_undecodable_messages,
    widen_to_schema,
    with_lineage,
)
from tapeline.scaling.evaluation import cached
from tapeline.schemas.avro import Field
from tapeline.schemas.layers import (
    BINARY,
    LINEAGE,
    LONG,
    STRING,
    build_bronze_schema,
    columns,
)
from tapeline.sources.console import Console
from tapeline.sources.registry import LiveRegistry, SchemaRegistry
from tapeline.sources.tables import Table
from tapeline.sources.topics import Topic
from tapeline.storage import Location
from tapeline.streaming.runner import Batch, Runner
from tapeline.streaming.subscription import Subscription, subscribe

MESSAGES_PER_BATCH = 100
# Values of the ``origin`` column in an evolved table.
EXISTING, APPENDED = "existing", "appended"

RAW_MESSAGES = columns(LINEAGE, key=BINARY, value=BINARY, batch_id=LONG)


def start_bronze(
    runner: Runner,
    subscription: Subscription,
    bronze: Table | Console,
    quarantine: Table | Console | None,
    *,
    decoder: Decoder | None = None,
    clock: Column | None = None,
) -> None:
    """Decode messages into Bronze with lineage columns, without validation or deduplication.

    Undecodable messages go to ``quarantine`` with their raw bytes. Without a quarantine, the job
    runs in strict mode and fails on the first undecodable message.
    """
    decoder = decoder or FixedDecoder()

    def decode_trades(df: DataFrame) -> DataFrame:
        return decode_messages(
            with_lineage(df, clock), decoder, strict=quarantine is None
        )

    def find_undecodable(df: DataFrame) -> DataFrame:
        return find_undecodable_messages(with_lineage(df, clock), decoder)

    subscription.start(runner, "bronze", decode_trades, bronze)
    if quarantine is not None:
        subscription.start(runner, "quarantine", find_undecodable, quarantine)


def start_tail(
    runner: Runner,
    subscription: Subscription,
    registry: SchemaRegistry | LiveRegistry,
    decoded_sink: Table | Console,
    quarantine: Table | Console,
) -> None:
    """Tail a topic, decoding each message with the writer schema identified by its schema ID."""

    def process_batch(batch: Batch) -> None:
        current_registry = registry.current()
        decoder = RegistryDecoder(current_registry.schemas, current_registry.newest)
        with cached(batch.rows) as df:
            trades_df = decode_messages(df, decoder).select(
                "partition", "offset", "schema_id", "data"
            )
            decoded_sink.append(trades_df, batch.commit)
            quarantine.append(
                find_undecodable_messages(with_lineage(df), decoder), batch.commit
            )

    subscription.start_batches(runner, "tail", process_batch)


def get_evolved_table(
    location: Location, registry: SchemaRegistry, table_format: str = "parquet"
) -> Table:
    """Return a Bronze table with the latest schema. ``origin`` marks rows as migrated or new."""
    schema = columns(build_bronze_schema(registry.newest), origin=STRING)
    return Table(location, schema, table_format)


def start_evolved_bronze(
    runner: Runner,
    subscription: Subscription,
    registry: SchemaRegistry,
    old_bronze: Table,
    old_schema: Field,
    evolved_bronze: Table,
    quarantine: Table,
    clock: Column | None = None,
) -> None:
    """Migrate a Bronze table to the latest schema and append messages of any schema version.

    The old table is not modified. It is also read as a stream, so the migration can be stopped at
    any time and picks up rows that the old job writes until it is shut down.
    """
    decoder = RegistryDecoder(registry.schemas, registry.newest, fill_defaults=True)
    existing_df = old_bronze.read_stream().withColumns(
        {
            "data": widen_to_schema(F.col("data"), old_schema, registry.newest),
            "origin": F.lit(EXISTING),
        }
    )

    def process_batch(batch: Batch) -> None:
        trades_df = decode_messages(with_lineage(batch.rows, clock), decoder)
        evolved_bronze.append(
            trades_df.withColumn("origin", F.lit(APPENDED)), batch.commit
        )

    def find_undecodable(df: DataFrame) -> DataFrame:
        return find_undecodable_messages(with_lineage(df, clock), decoder)

    evolved_bronze.create()
    runner.start_batches(
        "existing",
        existing_df,
        lambda batch: evolved_bronze.append(batch.rows, batch.commit),
    )
    subscription.start_batches(runner, "appended", process_batch)
    subscription.start(runner, "quarantine", find_undecodable, quarantine)


def start_raw_intake(
    runner: Runner, topic: Topic, intake: Table, max_messages: int = MESSAGES_PER_BATCH
) -> None:
    """Consume a topic in bounded micro-batches, storing each raw message with its batch ID."""

    def process_batch(batch: Batch) -> None:
        replace(batch, rows=with_lineage(batch.rows)).append_numbered_to(intake)

    subscribe(runner, topic, max_messages=max_messages).start_batches(
        runner, "intake", process_batch
    )
