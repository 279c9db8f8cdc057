"""The daily valuations table and its mark-to-market job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.operators.rules import filter_listed_symbols
from tapeline.operators.valuation import VALUATIONS, compute_daily_valuations
from tapeline.scaling.scratch import scratch_scope
from tapeline.sources.versioned import Partitioning, VersionedTable
from tapeline.storage import Location


def valuations_table(location: Location) -> VersionedTable:
    """Return the valuations table, partitioned by trade date."""
    trade_date = F.col("trade_date")
    return VersionedTable(
        location, VALUATIONS, Partitioning("date", trade_date, grain=trade_date)
    )


@scratch_scope()
def mark_to_market(
    trades: DataFrame, listed_symbols: DataFrame, table: VersionedTable
) -> None:
    """Recompute all valuations, since a late trade affects its own date and every later one."""
    table.replace(
        compute_daily_valuations(filter_listed_symbols(trades, listed_symbols))
    )
