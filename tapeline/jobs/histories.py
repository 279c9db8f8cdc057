"""Incremental loads for slowly changing dimension (SCD) Type 2 history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.operators.arrivals import prefilter_by_trade_ids
from tapeline.operators.history import build_scd2_versions
from tapeline.operators.quality import AMENDABLE_COLUMNS
from tapeline.operators.rules import Rules, flatten
from tapeline.scaling.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from tapeline.scaling.sizing import broadcast_if_small
from tapeline.schemas.layers import (
    ARRIVAL_ORDER,
    BOOLEAN,
    DOUBLE,
    EVENT_ORDER,
    INT,
    LINEAGE,
    LONG,
    POSITION,
    STRING,
    TIMESTAMP,
    columns,
)
from tapeline.sources.tables import Table
from tapeline.sources.versioned import Partitioning, VersionedTable
from tapeline.storage import Location

_VALIDITY = columns(
    version_no=INT, valid_from=TIMESTAMP, valid_to=TIMESTAMP, is_current=BOOLEAN
)
_TRADE_VERSION = columns(
    LINEAGE,
    trade_id=STRING,
    trader_id=STRING,
    price=DOUBLE,
    quantity=INT,
    trade_timestamp=TIMESTAMP,
)
_BROKER_PERIOD = columns(
    trader_id=STRING, broker=STRING, first_trade_id=STRING, trade_count=LONG
)


def trade_history_table(location: Location) -> VersionedTable:
    """Return the table of trade versions, each with the lineage of the row that created it."""
    schema = columns(_TRADE_VERSION, _VALIDITY)
    return VersionedTable(
        location, schema, Partitioning.by_date("opened_on", "valid_from")
    )


def broker_history_table(location: Location) -> VersionedTable:
    """Return the table of broker periods: a trader's consecutive trades through the same broker."""
    schema = columns(_BROKER_PERIOD, _VALIDITY)
    return VersionedTable(
        location, schema, Partitioning.by_date("opened_on", "valid_from")
    )


@scratch_scope()
def load_trade_history(
    bronze: DataFrame, history: VersionedTable, rules: Rules = Rules()
) -> None:
    """Insert versions for new Bronze rows and expire the versions they supersede.

    Rows may arrive out of order or more than once. A hidden ledger table stores the rows loaded so
    far, and a row is new if its topic position is not in it. All versions of an affected trade are
    recomputed, since even an exact duplicate starts a version once a late row is inserted before
    it. The ledger is written last, so a failed load is safe to retry.
    """
    trades = rules.valid(flatten(bronze)).select(*_TRADE_VERSION.names)
    ledger = Table(history.location / "_ledger" / "rows", _TRADE_VERSION)
    if ledger.is_new():
        new_rows = materialize(trades)
        history.replace(_build_trade_versions(new_rows))
        ledger.append(new_rows)
        return
    loaded_rows = prefilter_by_trade_ids(ledger.read(), bronze.select("data.trade_id"))
    new_rows = materialize(trades.join(loaded_rows, list(POSITION), "left_anti"))
    affected_ids = broadcast_if_small(
        materialize(new_rows.select("trade_id").distinct())
    )
    prior = prefilter_by_trade_ids(ledger.read(), new_rows).join(
        affected_ids, "trade_id", "left_semi"
    )
    events = materialize(prior.unionByName(new_rows))
    if dates := history.partitions_of(
        events.withColumnRenamed("ingestion_time", "valid_from")
    ):
        unchanged = history.read(dates).join(affected_ids, "trade_id", "left_anti")
        history.replace(_build_trade_versions(events), dates, kept=unchanged)
        ledger.append(new_rows)


@scratch_scope()
def load_broker_history(
    new_trades: DataFrame, all_trades: DataFrame, history: VersionedTable
) -> None:
    """Incrementally update each trader's broker history. ``all_trades`` includes ``new_trades``.

    A late trade can split or shift existing periods, so each affected trader's history is
    recomputed from the last period that started before their earliest new trade.
    """
    trades = _select_brokered_trades(all_trades)
    if history.is_new():
        history.replace(_build_broker_periods(trades.withColumn("step", F.lit(1))))
        return
    resume_points, (since_micros,) = materialize_with_metrics(
        _find_resume_points(_select_brokered_trades(new_trades), history.read()),
        [F.unix_micros(F.min(F.coalesce("resume_at.trade_timestamp", "earliest")))],
    )
    if since_micros is None:
        return
    resume_lookup = broadcast_if_small(resume_points)
    sort_key = F.struct(*EVENT_ORDER)
    resume_at = F.col("resume_at")
    version_increment = F.when(sort_key == resume_at, F.col("resume_no")).otherwise(1)
    trades_to_reprocess = (
        trades.filter(
            F.col("trade_timestamp") >= F.timestamp_micros(F.lit(since_micros))
        )
        .join(resume_lookup, "trader_id")
        .filter(resume_at.isNull() | (sort_key >= resume_at))
        .select(*trades.columns, version_increment.alias("step"))
    )
    periods = materialize(_build_broker_periods(materialize(trades_to_reprocess)))

    def read_periods(partitions: set[str] | None, outdated: bool) -> DataFrame:
        joined = history.read(partitions).join(resume_lookup, "trader_id", "left")
        is_outdated = F.expr("version_no >= resume_no").eqNullSafe(True)
        return joined.filter(is_outdated == outdated).select(*periods.columns)

    if dates := history.partitions_of(periods.union(read_periods(None, outdated=True))):
        history.replace(periods, dates, kept=read_periods(dates, outdated=False))


def _build_trade_versions(events: DataFrame) -> DataFrame:
    return build_scd2_versions(events, "trade_id", ARRIVAL_ORDER, AMENDABLE_COLUMNS)


def _select_brokered_trades(trades: DataFrame) -> DataFrame:
    return trades.filter(F.col("broker").isNotNull()).select(
        "trader_id", "broker", *EVENT_ORDER
    )


def _build_broker_periods(trades: DataFrame) -> DataFrame:
    return build_scd2_versions(
        trades, "trader_id", EVENT_ORDER, ["broker"], F.col("step")
    ).select(
        "trader_id",
        "broker",
        *_VALIDITY.names,
        F.col("trade_id").alias("first_trade_id"),
        F.col("row_count").alias("trade_count"),
    )


def _find_resume_points(
    new_trades: DataFrame, existing_periods: DataFrame
) -> DataFrame:
    """Return the version number and first trade of the period to resume from, per affected trader.

    ``resume_at`` is null if the trader's entire history must be rebuilt. In that case it starts at
    ``earliest``, the timestamp of their earliest new trade.
    """
    earliest = new_trades.groupBy("trader_id").agg(
        F.min("trade_timestamp").alias("earliest")
    )
    first_trade = F.expr(
        "struct(valid_from AS trade_timestamp, first_trade_id AS trade_id)"
    )
    last_prior_period = (
        existing_periods.join(earliest, "trader_id")
        .filter(F.col("valid_from") < F.col("earliest"))
        .groupBy("trader_id")
        .agg(
            F.max("version_no").alias("resume_no"),
            F.max(first_trade).alias("resume_at"),
        )
    )
    resume_points = earliest.join(last_prior_period, "trader_id", "left")
    return resume_points.fillna({"resume_no": 1})
