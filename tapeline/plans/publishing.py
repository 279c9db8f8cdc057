"""Queries that validate raw records against the schema and publish them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.frames import to_hex
from tapeline.jobs import publish
from tapeline.operators import quality, records, reject_logs, topic_health
from tapeline.operators.field_discovery import profile_fields
from tapeline.operators.messages import FixedDecoder, decode_messages
from tapeline.operators.rules import flatten
from tapeline.plans import shared_sql as sql
from tapeline.plans.workspace import Workspace
from tapeline.scaling.sizing import ensure_parallelism
from tapeline.schemas import layers
from tapeline.schemas.avro import trade_schema
from tapeline.sources.capture import Capture, DataDir
from tapeline.sources.tables import Commit, Table
from tapeline.sources.topics import FolderTopic
from tapeline.streaming.publisher import start_publisher


def publish_trades(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Publish the feed and return the topic's messages, one per schema-valid record."""
    topic, _ = _run_publisher(spark, data_dir)
    return topic.read().select("seq", *_key_and_value(), *layers.POSITION, "timestamp")


def publish_dead_letters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Publish the feed and return the rejected records with their error and timestamp."""
    _, rejected_table = _run_publisher(spark, data_dir)
    return rejected_table.read()


def publish_repaired_records(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Repair and replay rejected records, and return the messages added to the topic."""
    topic, rejected_table = _run_publisher(spark, data_dir)
    unrepaired_table = publish.rejected_records_table(
        Workspace(spark, "repair") / "unrepaired"
    )
    replay_commit = Commit("replay")
    publish.replay_rejected_records(
        rejected_table.read(), topic, unrepaired_table, commit=replay_commit
    )
    replayed_df = topic.table.read_commit(replay_commit)
    return replayed_df.select("seq", *_key_and_value(), *layers.POSITION, "timestamp")


def publisher_deliveries(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize the streaming publisher's deliveries and offset ranges by partition and day."""
    workspace = Workspace(spark, "publisher")
    topic = FolderTopic(workspace / "topic", headers=publish.FEED_HEADERS)
    rejected_table = publish.rejected_records_table(workspace / "refused")
    with workspace.run_once() as runner:
        start_publisher(runner, Capture(spark, data_dir).feed, topic, rejected_table)
    return topic_health.compute_delivered_ranges(topic.read())


def contract_gate(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return schema violations, one row per record and field, so producers know what to fix."""
    validated_df = records.validate_records(
        Capture(spark, data_dir).feed.read(), trade_schema()
    )
    return records.explode_schema_violations(validated_df, "seq")


_VALIDATED_FEED_CTE = f"""
objects AS (
    SELECT seq, {sql.in_utc("sent_at")},
           CASE WHEN {sql.is_json_object("record")} THEN record END AS doc
    FROM trade_feed),
declared(field, kind, optional, nullable, symbols) AS (VALUES
    ('trade_id', 'text', false, false, NULL),
    ('symbol', 'text', false, false, NULL),
    ('price', 'number', false, false, NULL),
    ('trader_id', 'text', true, false, NULL),
    ('quantity', 'int', true, true, NULL),
    ('trade_timestamp', 'text', false, false, NULL),
    ('ingestion_timestamp', 'text', false, false, NULL),
    ('exchange', 'text', true, false, ['NYSE', 'NASDAQ', 'BINANCE', 'UNKNOWN']),
    ('side', 'text', true, false, ['BUY', 'SELL', 'UNKNOWN']),
    ('broker', 'text', true, true, NULL),
    ('metadata', 'object', false, false, NULL),
    ('metadata.source', 'text', true, false, NULL),
    ('metadata.version', 'int', true, false, NULL)),
found AS (
    SELECT *, json_type(doc, '$.' || field) AS type, doc ->> ('$.' || field) AS text
    FROM (SELECT seq, doc, unnest((SELECT list(declared) FROM declared), max_depth := 2)
          FROM objects WHERE doc IS NOT NULL)),
problems AS (
    SELECT seq, 'record' AS field, 'not_object' AS problem FROM objects WHERE doc IS NULL
    UNION ALL
    SELECT seq, field, CASE
        WHEN type IS NULL THEN if(optional, NULL, 'absent')
        WHEN type = 'NULL' THEN if(nullable, NULL, 'null_value')
        WHEN NOT CASE kind
            WHEN 'text' THEN type = 'VARCHAR'
            WHEN 'object' THEN type = 'OBJECT'
            WHEN 'number' THEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            ELSE type IN ('BIGINT', 'UBIGINT') AND try_cast(text AS INT) IS NOT NULL
            END THEN 'wrong_type'
        WHEN NOT list_contains(symbols, text) THEN 'not_in_enum'
        END AS problem
    FROM found WHERE problem IS NOT NULL),
typed AS (
    SELECT seq, doc ->> 'trade_id' AS trade_id, doc ->> 'symbol' AS symbol,
           (doc ->> 'price')::DOUBLE AS price, coalesce(doc ->> 'trader_id', 'null') AS trader_id,
           (doc ->> 'quantity')::INT AS quantity, doc ->> 'trade_timestamp' AS trade_timestamp,
           doc ->> 'ingestion_timestamp' AS ingestion_timestamp,
           coalesce(doc ->> 'exchange', 'UNKNOWN') AS exchange,
           coalesce(doc ->> 'side', 'UNKNOWN') AS side, doc ->> 'broker' AS broker,
           coalesce(doc ->> '$.metadata.source', 'producer') AS source,
           coalesce((doc ->> '$.metadata.version')::INT, 1) AS version,
           coalesce(array_to_string(list_filter(
               ['trader_id', 'quantity', 'exchange', 'side', 'broker', 'source', 'version'],
               lambda name: NOT json_exists(
                   doc, if(name IN ('source', 'version'), '$.metadata.', '$.') || name)
           ), ','), '') AS defaulted
    FROM objects ANTI JOIN problems USING (seq))"""

SCHEMA_VIOLATIONS_SQL = f"WITH {_VALIDATED_FEED_CTE} SELECT * FROM problems"


def contract_defaults(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return schema-valid records as typed trades, with the names of any defaulted fields."""
    validated_df = records.validate_records(
        Capture(spark, data_dir).feed.read(), trade_schema()
    )
    return flatten(validated_df.filter("fits").select("seq", "data", "defaulted"))


TYPED_RECORDS_SQL = f"WITH {_VALIDATED_FEED_CTE} SELECT * FROM typed"


def feed_field_discovery(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile all feed fields and types, declared or not, to plan the next schema version."""
    return profile_fields(
        ensure_parallelism(Capture(spark, data_dir).feed.read()), trade_schema()
    )


def feed_outcome_funnel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count schema rejections, rule rejections, duplicates and accepted records per hour."""
    return quality.compute_feed_funnel(
        Capture(spark, data_dir).feed.read(), trade_schema()
    )


FEED_FUNNEL_SQL = f"""
WITH {_VALIDATED_FEED_CTE},
flagged AS (
    SELECT seq, trade_id, sent_at AS ingestion_time, typed.seq IS NOT NULL AS fits,
           {sql.parse_timestamp("trade_timestamp")} AS event_time, {sql.IS_VALID} AS is_valid
    FROM objects LEFT JOIN typed USING (seq)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY is_valid, trade_id ORDER BY ingestion_time, seq) AS n
    FROM flagged)
SELECT date_trunc('hour', ingestion_time) AS hour_start, count(*) AS record_count,
       count(*) FILTER (NOT fits) AS contract_rejects,
       count(*) FILTER (fits AND NOT is_valid) AS rule_rejects,
       count(*) FILTER (is_valid AND n > 1) AS duplicates,
       count(*) FILTER (is_valid AND n = 1) AS kept
FROM ranked GROUP BY ALL
"""


def bronze_republish(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Republish Bronze to a new topic and return each message with its source Kafka position."""
    workspace = Workspace(spark, "republish")
    topic = FolderTopic(workspace / "topic", headers=publish.REPLAY_HEADERS)
    rejected_table = workspace.table("set_aside", layers.BRONZE)
    publish.republish_bronze(
        Capture(spark, data_dir).bronze.read(), topic, rejected_table
    )
    position_columns = [F.col(f"source_{name}").alias(name) for name in layers.POSITION]
    return topic.read().select(*position_columns, *_key_and_value())


def reject_log_replay(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Replay producer dead letters to a topic and return the recovered trades decoded from it."""
    workspace = Workspace(spark, "reject-replay")
    topic = FolderTopic(workspace / "topic")
    unrepaired_table = workspace.table("unrepaired", publish.UNREPAIRED_LINES)
    publish.replay_reject_log(
        Capture(spark, data_dir).reject_log.read(), topic, unrepaired_table
    )
    return flatten(
        decode_messages(topic.read(), FixedDecoder(), strict=True).select("data")
    )


def reject_log_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize producer dead letters by day and error pattern."""
    return reject_logs.summarize_errors(Capture(spark, data_dir).reject_log.read())


def _json_string(path: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN doc ->> '$.{path}' END"
    )


ERROR_SUMMARY_SQL = f"""
WITH entries AS (
    SELECT log_file, CASE WHEN {sql.is_json_object("line")} THEN line END AS doc,
           {_json_string("error_message")} AS error, {_json_string("failed_at")} AS failed_at,
           {_json_string("failed_record.trader_id")} AS trader_id
    FROM (SELECT DISTINCT * FROM reject_log)),
dated AS (
    SELECT *, {sql.parse_timestamp("failed_at")}::DATE AS day,
           error IS NOT NULL AND day IS NOT NULL AS usable
    FROM entries)
SELECT if(usable, day, NULL) AS failed_date,
       if(usable, regexp_replace(error, '[0-9]+', '#', 'g'), NULL) AS error_pattern,
       count(*) AS line_count, count(DISTINCT log_file) AS file_count,
       count(DISTINCT trader_id) FILTER (usable) AS trader_count
FROM dated GROUP BY ALL
"""


def _run_publisher(spark: SparkSession, data_dir: DataDir) -> tuple[FolderTopic, Table]:
    """Publish the feed to a new topic, and return that topic and the rejected records table."""
    workspace = Workspace(spark, "publish")
    topic = FolderTopic(workspace / "topic", headers=publish.FEED_HEADERS)
    rejected_table = publish.rejected_records_table(workspace / "refused")
    publish.publish_feed(Capture(spark, data_dir).feed.read(), topic, rejected_table)
    return topic, rejected_table


def _key_and_value() -> list[Column]:
    return [
        F.col("key").cast("string").alias("message_key"),
        to_hex("value").alias("value_hex"),
    ]
