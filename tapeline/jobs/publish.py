"""Publish trades as keyed, framed Avro messages, routing rejected rows to a dead-letter table."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import format_iso, parse_iso
from tapeline.operators import records, reject_logs
from tapeline.operators.messages import Encoder
from tapeline.scaling.scratch import materialize_with_metrics, scratch_scope
from tapeline.scaling.sizing import ensure_parallelism
from tapeline.schemas import layers
from tapeline.schemas.layers import INT, LONG, STRING, columns
from tapeline.sources.tables import Commit, Table
from tapeline.sources.topics import Topic
from tapeline.storage import Location

logger = logging.getLogger(__name__)

# Message key for records with no trader ID.
UNKNOWN_KEY = "UNKNOWN"
REPAIRABLE_FIELDS = ("price", "quantity")

# Lineage headers that a topic can declare to trace each message back to its source.
FEED_HEADERS = columns(seq=LONG)
REPLAY_HEADERS = columns(source_topic=STRING, source_partition=INT, source_offset=LONG)

UNREPAIRED_LINES = columns(layers.REJECT_LOG, error_message=STRING)


@dataclass(frozen=True)
class PublishResult:
    """Counts of published and rejected rows for a load."""

    delivered: int
    refused: int


def rejected_records_table(location: Location) -> Table:
    """Return the dead-letter table for publishing, stored as JSON Lines."""
    return Table(location, layers.REJECTED_RECORDS, "json")


def publish_feed(
    feed: DataFrame,
    topic: Topic,
    refused: Table,
    encoder: Encoder | None = None,
    commit: Commit | None = None,
    coerce_fields: Collection[str] = (),
) -> PublishResult:
    """Publish raw records that match the schema in ``seq`` order, and dead-letter the rest.

    Pass a ``commit`` to make retries idempotent. The numeric fields listed in ``coerce_fields``
    also accept numeric strings.
    """
    encoder = encoder or Encoder()
    validated = records.validate_records(
        feed, encoder.schema, coerce_fields
    ).withColumns(
        {
            "key": _message_key(),
            "timestamp": F.col("sent_at"),
            "failed_record": F.col("record"),
            "failed_at": format_iso("sent_at"),
        }
    )
    return _publish(validated, F.col("fits"), ["seq"], encoder, topic, refused, commit)


def replay_rejected_records(
    refused: DataFrame,
    topic: Topic,
    dead_letters: Table,
    encoder: Encoder | None = None,
    commit: Commit | None = None,
) -> PublishResult:
    """Replay records rejected by ``publish_feed`` that are valid after coercing numeric strings.

    Records keep their original ``seq`` and send time.
    """
    feed = refused.select("seq", "failed_record", parse_iso(F.col("failed_at")))
    return publish_feed(
        feed.toDF(*layers.FEED.names),
        topic,
        dead_letters,
        encoder,
        commit,
        REPAIRABLE_FIELDS,
    )


def republish_bronze(
    bronze: DataFrame,
    topic: Topic,
    dead_letters: Table,
    encoder: Encoder | None = None,
    commit: Commit | None = None,
) -> PublishResult:
    """Republish Bronze rows in arrival order, dead-lettering those the schema can't encode."""
    encoder = encoder or Encoder()
    source_cols = {f"source_{name}": F.col(name) for name in layers.POSITION}
    rows = ensure_parallelism(bronze).withColumns(
        {
            "key": F.col("data.trader_id"),
            "timestamp": F.col("kafka_timestamp"),
            **source_cols,
        }
    )
    order = ["ingestion_time", "timestamp", *source_cols]
    return _publish(
        rows,
        encoder.can_hold(F.col("data")),
        order,
        encoder,
        topic,
        dead_letters,
        commit,
    )


def replay_reject_log(
    reject_log: DataFrame,
    topic: Topic,
    dead_letters: Table,
    encoder: Encoder | None = None,
    commit: Commit | None = None,
) -> PublishResult:
    """Replay records from a reject log that are valid after coercing numeric strings."""
    encoder = encoder or Encoder()
    rejected = reject_logs.extract_rejected_records(reject_log)
    validated = records.validate_records(rejected, encoder.schema, REPAIRABLE_FIELDS)
    rows = validated.withColumns(
        {
            "key": _message_key(),
            "timestamp": F.current_timestamp(),
            "traded_at": F.col("data.trade_timestamp"),
            "line_hash": F.xxhash64("line"),
        }
    )
    order = ["traded_at", "line_hash"]
    return _publish(rows, F.col("fits"), order, encoder, topic, dead_letters, commit)


def _message_key() -> Column:
    """Return the record's ``trader_id``, or ``UNKNOWN_KEY`` if it came from the schema default."""
    is_defaulted = F.find_in_set(F.lit("trader_id"), "defaulted") > 0
    return F.when(is_defaulted, UNKNOWN_KEY).otherwise(F.col("data.trader_id"))


@scratch_scope()
def _publish(
    rows: DataFrame,
    accept: Column,
    order: Sequence[str],
    encoder: Encoder,
    topic: Topic,
    refused: Table,
    commit: Commit | None,
) -> PublishResult:
    """Validate and encode in one pass, then write rejected rows before publishing the messages."""
    passthrough_cols = dict.fromkeys(["timestamp", *order, *topic.headers.names])
    encoded = rows.select(
        *passthrough_cols,
        F.col("key").cast("binary"),
        encoder.value(F.when(accept, F.col("data"))).alias("value"),
        accept.alias("accepted"),
        F.when(~accept, F.struct(*refused.schema.names)).alias("refusal"),
    )
    count_exprs = [F.count_if("accepted"), F.count("refusal")]
    staged, counts = materialize_with_metrics(encoded, count_exprs)
    refused.append(staged.filter("NOT accepted").select("refusal.*"), commit)
    result = PublishResult(*counts)
    messages = staged.filter("accepted").drop("accepted", "refusal")
    topic.publish(messages, order, commit, size=result.delivered)
    logger.info("topic %s: %d delivered, %d refused", topic.name, *counts)
    return result
