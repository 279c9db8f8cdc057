"""Daily close: upsert the latest version of each trade and restate Gold to match.

The streaming jobs favour low latency: they keep each trade's first arrival and exclude late and
future-dated trades. The close reconciles those omitted rows. Its only state is its two tables, and
it always keeps the latest arrival, so it is idempotent and never reverts an earlier close.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeline.functions.times import utc_date
from tapeline.jobs import gold_upkeep, silver_upkeep
from tapeline.operators.arrivals import amended
from tapeline.operators.days import max_timestamp_literal
from tapeline.operators.rules import FUTURE_TRADE_REASON, Rules, flatten
from tapeline.scaling import ordering
from tapeline.scaling.scratch import scratch_scope
from tapeline.schemas.layers import DATE, SILVER, columns, build_gold_schema
from tapeline.session import applied_defaults
from tapeline.sources.tables import Table
from tapeline.sources.versioned import VersionedTable
from tapeline.storage import Location

# New rows are clustered in Bronze, so one split per core would skew them onto a few tasks.
_SPLITS_PER_CORE = 4


def closed_gold_table(
    location: Location, silver: StructType = SILVER
) -> VersionedTable:
    """Return date-partitioned Gold with ``changed_on``, the close date of each row's last upsert."""
    return gold_upkeep.dated_gold_table(
        location, columns(build_gold_schema(silver), changed_on=DATE)
    )


@scratch_scope()
def close_day(
    bronze: Table,
    dead_letters: Table,
    settled: VersionedTable,
    gold: VersionedTable,
    since: Column | None = None,
    rules: Rules = Rules(),
) -> None:
    """Upsert each trade's latest eligible row into ``settled``, compact it and restate ``gold``.

    A row is eligible if it is valid as of Bronze's latest ``ingestion_time``. If ``since`` is
    given, rows ingested before it are assumed to have been processed by an earlier close, and only
    those dead-lettered as future-dated are reprocessed.
    """
    candidates = flatten(bronze.read()).select(*settled.schema.names)
    if since is not None:
        future_dated = dead_letters.read().filter(
            F.col("dlq_reason") == FUTURE_TRADE_REASON
        )
        future_dated = future_dated.filter(F.col("ingestion_time") < since).select(
            *candidates.columns
        )
        candidates = candidates.filter(F.col("ingestion_time") >= since).union(
            future_dated
        )
    as_of_time = max_timestamp_literal(candidates, "ingestion_time")
    eligible = rules.as_of(as_of_time).valid(candidates)
    num_splits = _SPLITS_PER_CORE * bronze.spark.sparkContext.defaultParallelism
    with applied_defaults(
        bronze.spark, {"spark.sql.files.minPartitionNum": str(num_splits)}
    ):
        changes = silver_upkeep.find_amendments(
            eligible, settled.read(), ids=candidates
        )
    if not (dates := silver_upkeep.get_affected_dates(changes)):
        return
    trades = amended(settled.read(dates), changes)
    # Write Gold first: if the job fails before Silver is updated, a retry detects the same changes.
    gold_upkeep.restate(
        trades, gold, dates, stamps=[utc_date(as_of_time).alias("changed_on")]
    )
    rows_per_file = silver_upkeep.TARGET_FILE_BYTES / silver_upkeep.estimate_row_bytes(
        bronze
    )
    # A close rewrites only a few date partitions, so larger files would limit write parallelism.
    silver_upkeep.write_compactly(
        trades, settled, dates, min(rows_per_file, ordering.SORT_ROWS)
    )
