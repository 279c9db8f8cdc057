"""The end-to-end medallion pipeline from a topic to Gold, with stages connected by tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeline.operators.messages import Decoder, Encoder, FixedDecoder
from tapeline.operators.metrics import WATERMARK_DELAY
from tapeline.operators.rules import Rules
from tapeline.schemas import layers
from tapeline.schemas.avro import Field, trade_schema
from tapeline.sources.tables import Table
from tapeline.sources.topics import Topic
from tapeline.storage import Location
from tapeline.streaming.bronze import start_bronze
from tapeline.streaming.gold import start_gold
from tapeline.streaming.publisher import start_publisher
from tapeline.streaming.runner import Runner
from tapeline.streaming.seen_ids import DedupStrategy
from tapeline.streaming.silver import start_silver
from tapeline.streaming.subscription import Subscription, subscribe


@dataclass(frozen=True)
class Lake:
    """The tables of the medallion pipeline."""

    bronze: Table
    quarantine: Table
    silver: Table
    dead_letters: Table
    gold: Table

    @classmethod
    def under(
        cls,
        root: Location,
        table_format: str = "parquet",
        headers: StructType | None = None,
        schema: Field | None = None,
    ) -> Lake:
        """Open or create each table at ``root / name``. ``headers`` become extra lineage columns.

        Layer schemas are derived from the trade ``schema``, which defaults to the built-in one.
        """
        header_schema = headers or StructType()
        bronze_schema = layers.build_bronze_schema(schema or trade_schema())

        def create_table(name: str, *schemas: StructType) -> Table:
            return Table(root / name, layers.columns(*schemas), table_format).create()

        return cls(
            bronze=create_table("bronze", bronze_schema, header_schema),
            quarantine=create_table("quarantine", layers.QUARANTINE, header_schema),
            silver=create_table(
                "silver", layers.build_silver_schema(bronze_schema), header_schema
            ),
            dead_letters=create_table(
                "dead_letters",
                layers.build_dead_letter_schema(bronze_schema),
                header_schema,
            ),
            gold=create_table(
                "gold",
                layers.build_gold_schema(layers.build_silver_schema(bronze_schema)),
            ),
        )


def start_medallion(
    runner: Runner,
    subscription: Subscription,
    lake: Lake,
    *,
    decoder: Decoder | None = None,
    clock: Column | None = None,
    rules: Rules = Rules(),
    delay: timedelta = WATERMARK_DELAY,
    dedup: DedupStrategy | None = None,
    order: Sequence[str] = layers.ARRIVAL_ORDER,
) -> None:
    """Start the five Bronze, Silver and Gold queries. One-off runs process layers sequentially."""
    start_bronze(
        runner, subscription, lake.bronze, lake.quarantine, decoder=decoder, clock=clock
    )
    runner.catch_up()
    start_silver(
        runner,
        lake.bronze,
        lake.silver,
        lake.dead_letters,
        rules=rules,
        delay=delay,
        dedup=dedup,
        order=order,
    )
    runner.catch_up()
    start_gold(runner, lake.silver, lake.gold, delay=delay)


def start_from_feed(
    runner: Runner,
    feed: Table,
    topic: Topic,
    rejected_table: Table,
    lake: Lake,
    encoder: Encoder | None = None,
    dedup: DedupStrategy | None = None,
) -> None:
    """Run the publisher and all three layers, using each record's ``sent_at`` as ingestion time.

    The topic and lake must include ``FEED_HEADERS``, as ``seq`` breaks ties between duplicates.
    """
    encoder = encoder or Encoder()
    start_publisher(runner, feed, topic, rejected_table, encoder)
    runner.catch_up()
    start_medallion(
        runner,
        subscribe(runner, topic),
        lake,
        decoder=FixedDecoder(encoder.schema),
        clock=F.col("timestamp"),
        dedup=dedup,
        order=("ingestion_time", "seq"),
    )
