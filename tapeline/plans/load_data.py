"""Queries that generate data for load testing and fault injection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.draws import DeterministicRandom
from tapeline.operators import synthetic
from tapeline.sources.capture import Capture, DataDir


def synthesize_trades(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Generate one valid synthetic trade per feed record, timestamped at the record's send time."""
    capture = Capture(spark, data_dir)
    symbols = synthetic.collect_symbol_choices(capture.listed_symbols.read())
    return synthetic.generate_trades(capture.feed.read(), symbols)


def skew_keys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reassign trader IDs in Silver trades so that ten hot keys account for 70% of the rows."""
    new_trader_id = synthetic.skewed_trader(DeterministicRandom("trade_id")).alias(
        "trader_id"
    )
    old_trader_id = F.col("trader_id").alias("old_trader_id")
    return (
        Capture(spark, data_dir)
        .silver.read()
        .select("trade_id", old_trader_id, new_trader_id)
    )


def inject_lateness(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Shift the event time of 40% of Silver trades earlier by seconds or minutes."""
    trades = Capture(spark, data_dir).silver.read()
    original_df = trades.withColumn("old_timestamp", F.col("trade_timestamp"))
    delayed_df = synthetic.with_delays(original_df, DeterministicRandom("trade_id"))
    return delayed_df.select(
        "trade_id", "old_timestamp", "delay_seconds", "trade_timestamp"
    )


def inject_duplicates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Replace 10% of Silver trades with duplicates. ``slot_id`` is the replaced trade's ID."""
    trades = (
        Capture(spark, data_dir).silver.read().withColumn("slot_id", F.col("trade_id"))
    )
    trade_columns = [
        "trade_id",
        "trader_id",
        "symbol",
        "price",
        "quantity",
        "trade_timestamp",
    ]
    return synthetic.with_duplicates(trades, DeterministicRandom("slot_id")).select(
        "slot_id", "kind", *trade_columns
    )


def inject_defects(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Serialize Silver trades as raw JSON records, injecting a single defect into 10% of them."""
    trades = Capture(spark, data_dir).silver.read()
    records = synthetic.to_records_with_defects(trades, DeterministicRandom("trade_id"))
    return records.select("trade_id", "defect", "field", "record")


def synthesize_faulty_feed(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Generate a full synthetic raw feed with the real feed's timing and all its fault types."""
    capture = Capture(spark, data_dir)
    symbols = synthetic.collect_symbol_choices(capture.listed_symbols.read())
    return synthetic.generate_faulty_feed(capture.feed.read(), symbols)
