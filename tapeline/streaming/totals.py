"""Incremental aggregation jobs for positions, trader profiles and monitoring metrics.

Each batch is pre-aggregated. Per-trader aggregates are appended and merged on read, since any batch
may affect any trader; per-date aggregates are merged into the few affected date partitions. The
table is the only state, so no trade is dropped as late, and each batch is applied exactly once. All
merges use sum, min, max or a mergeable sketch, so results do not depend on batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions import money
from tapeline.operators import positions, sketches
from tapeline.operators.metrics import window_start
from tapeline.operators.rules import REASON_SEPARATOR, Rules, flatten
from tapeline.schemas.layers import (
    BINARY,
    DATE,
    EVENT_ORDER,
    LONG,
    STRING,
    TIMESTAMP,
    columns,
)
from tapeline.sources.summed import AggregateTable
from tapeline.sources.tables import Table
from tapeline.sources.versioned import Partitioning, VersionedTable
from tapeline.storage import Location
from tapeline.streaming.runner import Batch, Runner
from tapeline.streaming.subscription import Transform, Subscription

PROFILE_FIELDS = ("broker", "source")


def positions_table(location: Location) -> AggregateTable:
    """Return the positions table, keyed by trader and symbol, with exact cash to avoid drift."""
    schema = columns(
        trader_id=STRING,
        symbol=STRING,
        bought=LONG,
        sold=LONG,
        cash=money.AMOUNT,
        last_trade_at=TIMESTAMP,
    )

    def merge_positions(df: DataFrame) -> DataFrame:
        return df.groupBy(*positions.POSITION_KEYS).agg(
            F.sum("bought").alias("bought"),
            F.sum("sold").alias("sold"),
            money.merge_amounts(F.col("cash")).alias("cash"),
            F.max("last_trade_at").alias("last_trade_at"),
        )

    return AggregateTable(location, schema, merge_positions)


def start_positions(runner: Runner, silver: Table, table: AggregateTable) -> None:
    """Maintain running totals of quantity bought, quantity sold and cash per trader and symbol."""

    def aggregate_trades(trades: DataFrame) -> DataFrame:
        return (
            money.with_price_parts(trades)
            .groupBy(*positions.POSITION_KEYS)
            .agg(
                F.sum(positions.quantity_for_side("BUY")).alias("bought"),
                F.sum(positions.quantity_for_side("SELL")).alias("sold"),
                money.sum_values(-positions.signed_quantity()).alias("cash"),
                F.max("trade_timestamp").alias("last_trade_at"),
            )
        )

    trades = positions.filter_non_null_symbols(silver.read_stream()).select(
        *positions.POSITION_KEYS, "side", "price", "quantity", "trade_timestamp"
    )
    _start_incremental_sums(runner, "positions", trades, table, aggregate_trades)


def current_positions(table: AggregateTable) -> DataFrame:
    """Return current positions with the net quantity, and the net cash as a double."""
    return table.read().select(
        *positions.POSITION_KEYS,
        "bought",
        "sold",
        (F.col("bought") - F.col("sold")).alias("net_quantity"),
        money.amount_to_double(F.col("cash")).alias("net_cash"),
        "last_trade_at",
    )


def traders_table(location: Location) -> AggregateTable:
    """Return the trader table. Values carry their event time, so late trades can't overwrite them."""
    timestamped_value_type = columns(
        trade_timestamp=TIMESTAMP, trade_id=STRING, value=STRING
    )
    schema = columns(
        trader_id=STRING,
        **dict.fromkeys(PROFILE_FIELDS, timestamped_value_type),
        first_trade_at=TIMESTAMP,
        last_trade_at=TIMESTAMP,
        trade_count=LONG,
    )

    def merge_profiles(df: DataFrame) -> DataFrame:
        return df.groupBy("trader_id").agg(
            *(F.max(name).alias(name) for name in PROFILE_FIELDS),
            F.min("first_trade_at").alias("first_trade_at"),
            F.max("last_trade_at").alias("last_trade_at"),
            F.sum("trade_count").alias("trade_count"),
        )

    return AggregateTable(location, schema, merge_profiles)


def start_traders(runner: Runner, silver: Table, table: AggregateTable) -> None:
    """Maintain an SCD Type 1 dimension with one current row per trader."""

    def build_timestamped_value(name: str) -> Column:
        value = F.col(name)
        return F.when(
            value.isNotNull(), F.struct(*EVENT_ORDER, value.alias("value"))
        ).alias(name)

    updates_df = silver.read_stream().select(
        "trader_id",
        *map(build_timestamped_value, PROFILE_FIELDS),
        F.col("trade_timestamp").alias("first_trade_at"),
        F.col("trade_timestamp").alias("last_trade_at"),
        F.lit(1).alias("trade_count"),
    )
    _start_incremental_sums(runner, "traders", updates_df, table, table.merge)


def read_current_traders(table: AggregateTable) -> DataFrame:
    """Read the trader dimension, extracting each profile value from its struct."""
    return table.read().withColumns(
        {name: F.col(name)["value"] for name in PROFILE_FIELDS}
    )


def reasons_table(location: Location) -> VersionedTable:
    """Return the table of row counts per window and reason. A null reason marks the window total."""
    schema = columns(window_start=TIMESTAMP, reason=STRING, rows=LONG)
    return VersionedTable(
        location, schema, Partitioning.by_date("date", "window_start")
    )


def start_reason_counts(
    runner: Runner, bronze: Table, table: VersionedTable, rules: Rules = Rules()
) -> None:
    """Count validation failures per rule and ingestion-time window."""

    def count_reasons(df: DataFrame) -> DataFrame:
        reasons = F.array_remove(F.split("reasons", REASON_SEPARATOR), "")
        reason = F.explode(F.array_append(reasons, F.lit(None))).alias("reason")
        counts = df.groupBy("window_start", "reasons").agg(F.count("*").alias("rows"))
        return counts.select("window_start", reason, "rows")

    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "reason").agg(F.sum("rows").alias("rows"))

    flagged_df = rules.flagged(flatten(bronze.read_stream()))
    reasons_df = flagged_df.select(
        window_start("ingestion_time"), rules.reasons().alias("reasons")
    )
    _require_checkpoint(runner, "reason-counts", table)
    runner.start_batches(
        "reason-counts",
        reasons_df,
        _make_merge_handler(table, count_reasons, merge_counts),
    )


def read_current_reason_shares(table: VersionedTable) -> DataFrame:
    """Return the failed row count and failure rate per window and reason."""
    window_rows = F.max("rows").over(Window.partitionBy("window_start"))
    shares = table.read().select(
        "window_start",
        "reason",
        F.col("rows").alias("failed_rows"),
        window_rows.alias("window_rows"),
        (F.col("rows") / window_rows).alias("failed_share"),
    )
    return shares.filter(F.col("reason").isNotNull())


def key_counters_table(location: Location) -> VersionedTable:
    """Return the table of daily key counters. A null key marks the day's total of keyed messages."""
    schema = columns(message_date=DATE, key=BINARY, count=LONG)
    day = F.col("message_date")
    return VersionedTable(location, schema, Partitioning("date", day, grain=day))


def start_key_counters(
    runner: Runner, subscription: Subscription, table: VersionedTable
) -> None:
    """Maintain a fixed-size daily sketch for hot key detection by ``sketches.find_heavy_hitters``."""
    _require_checkpoint(runner, "keys", table)
    handler = _make_merge_handler(
        table, sketches.key_counters, sketches.merged_key_counters
    )
    subscription.start_batches(runner, "keys", handler, needed=["timestamp", "key"])


def _start_incremental_sums(
    runner: Runner,
    name: str,
    stream: DataFrame,
    table: AggregateTable,
    aggregate: Transform,
) -> None:
    _require_checkpoint(runner, name, table)
    runner.start_batches(
        name, stream, lambda batch: table.add(aggregate(batch.rows), batch.commit)
    )


def _make_merge_handler(
    table: VersionedTable, aggregate: Transform, merge: Transform
) -> Callable[[Batch], None]:
    def merge_batch(batch: Batch) -> None:
        aggregated_df = aggregate(batch.rows)
        table.merge(
            aggregated_df,
            lambda existing_df, updates_df: merge(existing_df.unionByName(updates_df)),
            batch.commit,
        )

    return merge_batch


def _require_checkpoint(
    runner: Runner, name: str, table: AggregateTable | VersionedTable
) -> None:
    if not table.is_new() and not (runner.checkpoints / name).exists():
        raise ValueError(
            f"a new checkpoint would count the rows in {table.location.path} again"
        )
