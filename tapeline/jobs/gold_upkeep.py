"""Batch backfill and restatement of Gold, including late trades and open windows."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeline.functions.times import is_on_dates
from tapeline.operators.arrivals import get_first_arrivals
from tapeline.operators.metrics import (
    OPTIONAL_INPUT_COLUMNS,
    METRIC_INPUT_COLUMNS,
    trader_windows,
)
from tapeline.operators.rules import Rules, flatten
from tapeline.scaling.scratch import materialize
from tapeline.scaling.sizing import broadcast_if_small
from tapeline.schemas.layers import ARRIVAL_ORDER, GOLD
from tapeline.sources.versioned import Partitioning, VersionedTable
from tapeline.storage import Location

GOLD_KEY = ("window", "trader_id", "currency")
# The trade columns Gold requires. Pruning to these minimizes the deduplication shuffle.
GOLD_INPUT = ("trade_id", *METRIC_INPUT_COLUMNS, *ARRIVAL_ORDER)


def dated_gold_table(location: Location, schema: StructType = GOLD) -> VersionedTable:
    """Return the Gold table partitioned by trade date, as used by ``backfill`` and ``restate``."""
    return VersionedTable(
        location, schema, Partitioning.by_date("trade_date", "window.start")
    )


def backfill(bronze: DataFrame, gold: VersionedTable, rules: Rules = Rules()) -> None:
    """Rebuild all of Gold with the same rules and metrics as streaming, but without a watermark."""
    valid_trades = rules.valid(flatten(bronze))
    input_cols = [
        c for c in valid_trades.columns if c in (*GOLD_INPUT, *OPTIONAL_INPUT_COLUMNS)
    ]
    gold.replace(trader_windows(get_first_arrivals(valid_trades.select(*input_cols))))


def restate(
    trades: DataFrame,
    gold: VersionedTable,
    dates: Collection[str] | None = None,
    stamps: Sequence[Column] = (),
) -> DataFrame:
    """Recompute Gold from the current trades for the given ISO dates, or all dates by default.

    Returns the changed rows with their new metrics and a ``change`` of insert, update or delete.
    ``stamps`` are additional audit columns to set on inserted and updated rows.
    """
    if dates is not None:
        trades = trades.filter(is_on_dates("trade_timestamp", dates))
    windows = trader_windows(trades)
    key_cols = [name for name in windows.columns if name in GOLD_KEY]
    metric_cols = [name for name in windows.columns if name not in key_cols]
    # Fees are summed as doubles, so round them to avoid treating floating-point error as a change.
    comparable = F.struct(
        *(F.round(c, 6).alias(c) if c == "total_fee" else c for c in metric_cols)
    )
    existing = gold.read(dates).select(*key_cols, comparable.alias("old"))
    change = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    joined = existing.join(windows.withColumn("new", comparable), key_cols, "full")
    diff = joined.filter("old IS DISTINCT FROM new")
    changes = materialize(
        diff.select(*key_cols, change.alias("change"), *metric_cols, *stamps)
    )
    if affected_dates := gold.partitions_of(changes):
        unchanged = gold.read(affected_dates).join(
            broadcast_if_small(changes), key_cols, "left_anti"
        )
        gold.replace(
            changes.filter(F.col("change") != "delete"), affected_dates, kept=unchanged
        )
    return changes
