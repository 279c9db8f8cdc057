"""Silver repair and maintenance jobs. Every job is idempotent.

Jobs that append to a table check it for existing rows first, so stop its stream before running them.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeline.functions.times import is_on_dates, parse_iso, utc_date
from tapeline.operators import arrivals
from tapeline.operators.rules import FUTURE_TRADE_REASON, Rules, flatten
from tapeline.scaling import ordering
from tapeline.scaling.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tapeline.scaling.sizing import broadcast_if_small
from tapeline.schemas.layers import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    POSITION,
    SILVER,
    STRING,
    columns,
)
from tapeline.sources.tables import Commit, Table
from tapeline.sources.versioned import Partitioning, VersionedTable
from tapeline.storage import Location

TARGET_FILE_BYTES = 256 << 20


def dated_silver_table(
    location: Location, schema: StructType = SILVER
) -> VersionedTable:
    """Return the Silver table partitioned by trade date, used by ``compact`` and amendments."""
    return VersionedTable(
        location, schema, Partitioning.by_date("trade_date", "trade_timestamp")
    )


def repaired_ids_table(silver: Table) -> Table:
    """Return the table of trade ids that repair jobs added to Silver, bypassing its stream."""
    return Table(silver.location / "_repairs" / "ids", columns(trade_id=STRING))


@scratch_scope()
def compact(
    streamed: Table,
    dated: VersionedTable,
    file_bytes: int = TARGET_FILE_BYTES,
    dates: Collection[str] | None = None,
) -> None:
    """Compact a stream's small files into files of about ``file_bytes``, sorted by event time.

    For trades already in the partitioned table, the latest arrival is kept, so compaction preserves
    amendments. If ISO ``dates`` are given, only streamed trades on those dates are included.
    """
    trades = streamed.read()
    rows_per_file = file_bytes / estimate_row_bytes(streamed)
    if dates is not None:
        trades = trades.filter(is_on_dates("trade_timestamp", dates))
    if not dated.is_new():
        changes = find_amendments(trades, dated.read())
        dates = None if dates is None else get_affected_dates(changes) | set(dates)
        trades = arrivals.amended(dated.read(dates), changes)
    write_compactly(trades, dated, dates, rows_per_file)


def estimate_row_bytes(table: Table) -> float:
    """Estimate a table's average on-disk row size in bytes."""
    return max(table.location.size(), 1) / max(table.read().count(), 1)


@scratch_scope()
def write_compactly(
    trades: DataFrame,
    dated: VersionedTable,
    dates: Collection[str] | None,
    rows_per_file: float,
) -> None:
    """Overwrite the given date partitions, or the whole table, with ``trades``.

    Each date's file count follows its row count, and each file gets its own task, so large dates
    are written in parallel. Files too large to sort in one task are sorted across several.
    """
    day = dated.partitioning.value.alias("day")
    row_counts = trades.groupBy(day).agg(F.count("*").alias("_rows"))
    file_counts = row_counts.withColumn("files", F.ceil(F.col("_rows") / rows_per_file))
    file_ranges = file_counts.withColumn(
        "end", F.sum("files").over(Window.orderBy("day"))
    )
    metrics = [F.max("end"), F.sum("_rows"), F.max(F.col("_rows") / F.col("files"))]
    plan, (num_files, row_count, max_file_rows) = materialize_with_metrics(
        file_ranges, metrics
    )
    file_id = F.col("end") - 1 - F.pmod(F.xxhash64("trade_id"), F.col("files"))
    with_plan = trades.select("*", day).join(broadcast_if_small(plan), "day")
    assigned = with_plan.select(*dated.schema.names, file_id.cast("int").alias("_file"))
    if (max_file_rows or 0) > ordering.SORT_ROWS:
        by_file = ordering.repartition_and_sort(
            assigned, row_count, num_files, "_file", EVENT_ORDER
        )
    else:
        by_file = assigned.repartitionById(
            num_files or 1, "_file"
        ).sortWithinPartitions(*EVENT_ORDER)
    dated.replace(by_file, dates, in_order=True)


def append_new_trades(
    valid_trades: DataFrame,
    silver: Table,
    commit: Commit | None = None,
    order: arrivals.Order = ARRIVAL_ORDER,
) -> None:
    """Append the first arrival of each trade that is not already in Silver."""
    if silver.is_new():
        silver.append(arrivals.get_first_arrivals(valid_trades, order), commit)
    else:
        silver.append(
            arrivals.unknown_first_arrivals(valid_trades, silver.read(), order), commit
        )


@scratch_scope()
def insert_new_trades(
    bronze: DataFrame, silver: Table, dead_letters: Table, rules: Rules = Rules()
) -> Commit:
    """Backfill Silver without a checkpoint by inserting the first arrival of each missing trade."""
    trades = flatten(bronze)
    _add_dead_letters(rules.rejected(trades), dead_letters)
    new_trades = arrivals.unknown_first_arrivals(
        rules.valid(trades), silver.create().read()
    )
    return _add_repairs(materialize(new_trades), silver)


def merge_amendments(
    bronze: DataFrame,
    silver: VersionedTable,
    dead_letters: Table,
    rules: Rules = Rules(),
) -> DataFrame:
    """Upsert the latest arrival of each trade and return the inserted or updated rows.

    Only the affected date partitions are rewritten, and only the changed rows are shuffled.
    """
    trades = flatten(bronze)
    _add_dead_letters(rules.rejected(trades), dead_letters)
    changes = find_amendments(rules.valid(trades), silver.read())
    if dates := get_affected_dates(changes):
        silver.replace(
            changes,
            dates,
            kept=arrivals.exclude_amended_trades(silver.read(dates), changes),
        )
    return changes


def find_amendments(
    valid_trades: DataFrame, existing_trades: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Return the rows that insert a trade or supersede an existing one, materialized for reuse."""
    return materialize(arrivals.amendments(valid_trades, existing_trades, ids))


def get_affected_dates(changes: DataFrame) -> set[str]:
    """Return the ISO dates of the changed rows and of the rows they replace."""
    new_and_old_dates = F.array(
        utc_date("trade_timestamp"), utc_date("replaced_timestamp")
    )
    days = changes.select(F.explode(F.array_compact(new_and_old_dates))).distinct()
    return {day.isoformat() for (day,) in days.collect()}


def replay_future_trades(
    dead_letters: Table, silver: Table, clock: Column
) -> DataFrame:
    """Replay trades rejected only for being future-dated, once ``clock`` reaches their timestamp.

    Returns those dead letters with an ``outcome``: still_future, recovered or duplicate.
    """
    rejected = dead_letters.read().filter(F.col("dlq_reason") == FUTURE_TRADE_REASON)
    parsed = rejected.withColumn("trade_timestamp", parse_iso(F.col("trade_timestamp")))
    trades = parsed.withColumn("quantity", F.col("quantity").try_cast("int"))
    is_due = F.col("trade_timestamp") <= clock
    due_trades = trades.filter(is_due).select("trade_id", *ARRIVAL_ORDER)
    recovered = arrivals.unknown_first_arrivals(due_trades, silver.read())
    recovered_positions = recovered.select(
        *POSITION, F.lit("recovered").alias("outcome")
    )
    outcome = F.coalesce(
        "outcome", F.when(is_due, "duplicate").otherwise("still_future")
    )
    joined = trades.join(recovered_positions, list(POSITION), "left")
    outcomes = materialize(joined.withColumn("outcome", outcome))
    _add_repairs(outcomes.filter(F.col("outcome") == "recovered"), silver)
    return outcomes


def _add_repairs(trades: DataFrame, silver: Table) -> Commit:
    """Append the ids before the trades, as a partial repair can be retried but not rolled back."""
    commit = Commit.unique()
    repaired_ids_table(silver).append(trades, commit)
    silver.append(trades, commit)
    return commit


def _add_dead_letters(rejected: DataFrame, dead_letters: Table) -> None:
    dead_letters.append(
        rejected.join(dead_letters.create().read(), list(POSITION), "left_anti")
    )
