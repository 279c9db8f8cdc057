"""Queries that run the topic ingestion jobs."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.frames import to_hex
from tapeline.functions.times import DAY, period_start, utc_date
from tapeline.jobs.rebalance import OLD_POSITION, rebalance
from tapeline.operators.days import max_timestamp_literal
from tapeline.operators.metrics import METRIC_COLUMNS, with_window_bounds
from tapeline.operators.rules import flatten
from tapeline.plans import shared_sql as sql
from tapeline.plans.workspace import Workspace
from tapeline.scaling.scratch import materialize
from tapeline.scaling.sizing import broadcast_if_small
from tapeline.schemas.avro import trade_schema
from tapeline.schemas.layers import INT, LONG, POSITION, REGISTRY, columns
from tapeline.sources.capture import Capture, DataDir
from tapeline.sources.registry import TRADE_SUBJECT, LiveRegistry
from tapeline.sources.topics import FolderTopic
from tapeline.streaming import bronze
from tapeline.streaming.gold import start_gold
from tapeline.streaming.medallion import Lake
from tapeline.streaming.registered import RegisteredBronze
from tapeline.streaming.replay import StagedBatches
from tapeline.streaming.runner import Runner
from tapeline.streaming.silver import start_silver
from tapeline.streaming.subscription import subscribe

BACKLOG_BATCHES = 10


def bronze_ingest(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream the topic from the earliest offset and return the flattened Bronze table."""
    return flatten(_run_ingestion(spark, data_dir).bronze.read()).drop("ingestion_time")


def bronze_quarantine(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return messages that Bronze ingestion cannot decode, with raw bytes and failure reason."""
    hex_columns = [to_hex(name).alias(f"{name}_hex") for name in ("key", "value")]
    quarantined_df = _run_ingestion(spark, data_dir).quarantine.read()
    return quarantined_df.select(*POSITION, "kafka_timestamp", *hex_columns, "reason")


def topic_tail(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Decode each readable message with its writer schema; fields not in that version are null."""
    capture = Capture(spark, data_dir)
    workspace = Workspace(spark, "tail")
    registry = capture.registry()
    schema = columns(
        partition=INT, offset=LONG, schema_id=LONG, data=registry.newest.spark_type
    )
    decoded_table = workspace.table("shown", schema)
    with workspace.run_once() as runner:
        messages = subscribe(runner, capture.topic)
        bronze.start_tail(
            runner, messages, registry, decoded_table, workspace.lake.quarantine
        )
    return flatten(decoded_table.read())


def bronze_schema_evolution(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return existing Bronze rows and topic messages of every version in the latest schema."""
    capture = Capture(spark, data_dir)
    workspace = Workspace(spark, "evolution")
    registry = capture.registry()
    evolved_table = bronze.get_evolved_table(workspace / "evolved", registry)
    quarantine = workspace.lake.quarantine
    with workspace.run_once() as runner:
        messages = subscribe(runner, capture.topic)
        bronze.start_evolved_bronze(
            runner,
            messages,
            registry,
            capture.bronze,
            trade_schema(),
            evolved_table,
            quarantine,
        )
    trade_columns = [
        "trade_id",
        "price",
        "quantity",
        "exchange",
        "source",
        "region",
        "currency",
        "fee",
    ]
    return flatten(evolved_table.read()).select("origin", *POSITION, *trade_columns)


def medallion_schema_upgrade(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build Gold by currency, with fees, from existing Bronze rows and all message versions."""
    capture = Capture(spark, data_dir)
    workspace = Workspace(spark, "schema-upgrade")
    registry = capture.registry()
    evolved_table = bronze.get_evolved_table(workspace / "evolved", registry)
    lake = Lake.under(workspace.folder, schema=registry.newest)
    with workspace.run_once() as runner:
        bronze.start_evolved_bronze(
            runner,
            subscribe(runner, capture.topic),
            registry,
            capture.bronze,
            trade_schema(),
            evolved_table,
            lake.quarantine,
            clock=F.col("timestamp"),
        )
        runner.catch_up()
        start_silver(runner, evolved_table, lake.silver, lake.dead_letters)
        runner.catch_up()
        start_gold(runner, lake.silver, lake.gold)
    gold_df = with_window_bounds(lake.gold.read())
    return gold_df.select(
        "window_start",
        "window_end",
        "trader_id",
        "currency",
        *METRIC_COLUMNS,
        "total_fee",
    )


def quarantine_replay(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each message's outcome if newer schemas are registered only on the topic's last day.

    A single streaming query runs throughout. Quarantined messages are replayed at the end.
    """
    capture = Capture(spark, data_dir)
    workspace = Workspace(spark, "quarantine-replay")
    topic = FolderTopic(workspace / "topic")
    registry_table = workspace.table("registry", REGISTRY)
    job = RegisteredBronze(
        workspace / "registered",
        workspace.lake.quarantine,
        LiveRegistry(registry_table),
    )

    messages = capture.topic.read()
    schemas = capture.schemas.read()
    last_day = period_start(max_timestamp_literal(messages, "timestamp"), DAY)
    min_version = (
        schemas.filter(F.col("subject") == TRADE_SUBJECT)
        .select(F.min("version"))
        .scalar()
    )
    schema_batches = StagedBatches(
        schemas, (F.col("version") > min_version).cast("int"), registry_table
    )
    message_batches = StagedBatches(
        messages, (F.col("timestamp") >= last_day).cast("int"), topic.table
    )
    with Runner(
        workspace.checkpoints, trigger_interval=timedelta(milliseconds=50)
    ) as runner:
        job.start(runner, subscribe(runner, topic))
        for phase in "01":
            schema_batches.release(phase)
            message_batches.release(phase)
            runner.wait_until_idle()
        runner.stop()
    job.replay()

    quarantined_df = job.still_quarantined().withColumn("outcome", F.lit("quarantined"))
    outcomes_df = flatten(job.table().read()).unionByName(
        quarantined_df, allowMissingColumns=True
    )
    trade_columns = [
        "trade_id",
        "trader_id",
        "price",
        "quantity",
        "exchange",
        "region",
        "currency",
        "fee",
    ]
    return outcomes_df.select(
        "partition", "offset", "kafka_timestamp", "outcome", "reason", *trade_columns
    )


def topic_rebalance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each message's old and new partition and offset after rebalancing into a new topic."""
    messages = Capture(spark, data_dir).topic.read()
    num_partitions = max(messages.select("partition").distinct().count(), 1)
    topic_dir = Workspace(spark, "rebalance") / "topic"
    target_topic = FolderTopic(
        topic_dir, partitions=num_partitions, headers=OLD_POSITION
    )
    rebalance(messages, target_topic)
    hex_columns = [to_hex(name).alias(f"{name}_hex") for name in ("key", "value")]
    return target_topic.read().select(
        *OLD_POSITION.names, *hex_columns, "timestamp", "partition", "offset"
    )


def bronze_start_at_latest(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return per-partition counts and offset ranges when Bronze starts from the latest offset.

    The job first starts at the end of the topic's first day, skips that backlog and stops. The
    remaining messages arrive while it is down, and two restarts show no loss or duplication.
    """
    workspace = Workspace(spark, "start-at-latest")
    topic = FolderTopic(workspace / "topic")

    def run_job() -> None:
        with workspace.run_once() as runner:
            messages = subscribe(runner, topic, start="latest")
            bronze.start_bronze(
                runner, messages, workspace.lake.bronze, workspace.lake.quarantine
            )

    history_df = _with_backlog_end(Capture(spark, data_dir).topic.read())
    phase = F.when(F.col("offset") <= F.col("backlog_end"), "backlog").otherwise("rest")
    message_batches = StagedBatches(history_df, phase, topic.table)
    message_batches.release("backlog")
    run_job()
    message_batches.release("rest")
    run_job()
    run_job()
    ingested_df = workspace.lake.bronze.read().select(*POSITION)
    quarantined_df = workspace.lake.quarantine.read().select(*POSITION)
    return (
        ingested_df.union(quarantined_df)
        .groupBy("partition")
        .agg(
            F.count("*").alias("message_count"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
    )


MESSAGES_AFTER_BACKLOG_SQL = f"""
WITH {sql.MESSAGES_CTE},
dated AS (
    SELECT *, timestamp::DATE = min(timestamp::DATE) OVER () AS on_first_day
    FROM messages WHERE topic = 'trades'),
marked AS (
    SELECT *, max("offset") FILTER (on_first_day) OVER (PARTITION BY "partition") AS backlog_end
    FROM dated)
SELECT "partition", count(*) AS message_count,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM marked WHERE backlog_end IS NULL OR "offset" > backlog_end GROUP BY ALL
"""


def rate_limited_ingest(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each message's micro-batch ID, with batches capped at about 10% of the backlog."""
    topic = Capture(spark, data_dir).topic
    workspace = Workspace(spark, "rate-limit")
    max_batch_size = max(
        bronze.MESSAGES_PER_BATCH, math.ceil(topic.read().count() / BACKLOG_BATCHES)
    )
    raw_table = workspace.table("intake", bronze.RAW_MESSAGES)
    with workspace.run_once() as runner:
        bronze.start_raw_intake(runner, topic, raw_table, max_batch_size)
    value_bytes = F.length("value").alias("value_bytes")
    return raw_table.read().select(
        "partition", "offset", "kafka_timestamp", value_bytes, "batch_id"
    )


def _run_ingestion(spark: SparkSession, data_dir: DataDir) -> Lake:
    workspace = Workspace(spark, "bronze")
    with workspace.run_once() as runner:
        messages = subscribe(runner, Capture(spark, data_dir).topic)
        bronze.start_bronze(
            runner, messages, workspace.lake.bronze, workspace.lake.quarantine
        )
    return workspace.lake


def _with_backlog_end(messages: DataFrame) -> DataFrame:
    """Add each partition's maximum offset on the topic's first day, or null if it has none."""
    message_date = utc_date("timestamp")
    first_day_df = messages.filter(
        message_date == messages.select(F.min(message_date)).scalar()
    )
    end_offsets_df = first_day_df.groupBy("partition").agg(
        F.max("offset").alias("backlog_end")
    )
    return messages.join(
        broadcast_if_small(materialize(end_offsets_df)), "partition", "left"
    )
