"""Bronze-to-Silver queries: validation, dead letters, late data and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators import lateness
from tapeline.operators.rules import (
    LISTING_RULES,
    REASON_SEPARATOR,
    Rules,
    flatten,
    with_listing_rules,
)
from tapeline.plans import shared_sql as sql
from tapeline.plans.workspace import Workspace
from tapeline.schemas import layers
from tapeline.schemas.layers import POSITION
from tapeline.sources.capture import Capture, DataDir
from tapeline.sources.tables import Table
from tapeline.streaming.drills import crash_and_recover
from tapeline.streaming.replay import replay_daily
from tapeline.streaming.runner import Runner
from tapeline.streaming.seen_ids import DedupStrategy
from tapeline.streaming.silver import start_dead_letters, start_null_audit, start_silver

_TRADE_COLUMNS = (
    "trade_id",
    "trader_id",
    "price",
    "quantity",
    "trade_timestamp",
    *POSITION,
)
_TRADE_COLUMNS_SQL = f"trade_id, trader_id, price, quantity, trade_timestamp, {sql.KAFKA_POSITION}, delivery_date"
_DAILY_RUNS_CTE = f"""{sql.BRONZE_CTE}, {sql.delivered("valid", "flat")},
on_time AS (SELECT * FROM delivered WHERE watermark IS NULL OR trade_timestamp > watermark)"""


def validation_flags(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return a pass/fail flag per standard validation rule for every Bronze row."""
    rules = Rules()
    flagged = rules.flagged(flatten(Capture(spark, data_dir).bronze.read()))
    return flagged.select(
        *POSITION, "trade_id", *(rule.name for rule in rules.rules), "is_valid"
    )


VALIDATION_FLAGS_SQL = f"""
WITH {sql.BRONZE_CTE}
SELECT {sql.KAFKA_POSITION}, trade_id,
       trade_id IS NOT NULL AS trade_id_ok,
       trader_id IS NOT NULL AS trader_id_ok,
       price IS NOT NULL AS price_type_ok,
       (isfinite(price) AND price > 0) IS TRUE AS price_value_ok,
       quantity IS NOT NULL AS quantity_type_ok,
       (quantity > 0) IS TRUE AS quantity_value_ok,
       event_time IS NOT NULL AS timestamp_ok,
       (event_time <= ingestion_time) IS TRUE AS not_future_ok,
       (side IN ('BUY', 'SELL')) IS TRUE AS side_ok,
       (exchange IN ('NYSE', 'NASDAQ', 'BINANCE')) IS TRUE AS exchange_ok,
       is_valid
FROM flagged
"""


def silver_clean(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream all of Bronze into Silver in one run, keeping the first valid row per trade."""
    workspace = Workspace(spark, "silver")
    _run_silver(workspace, Capture(spark, data_dir).bronze, workspace.lake.silver)
    return workspace.lake.silver.read()


FIRST_VALID_TRADES_SQL = f"WITH {sql.BRONZE_CTE} SELECT * FROM firsts"


def silver_state_store_ids(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build Silver with state store deduplication, keeping the first valid row per trade."""
    workspace = Workspace(spark, "silver-state-store")
    _run_silver(
        workspace,
        Capture(spark, data_dir).bronze,
        workspace.lake.silver,
        dedup=DedupStrategy.STATE_STORE,
    )
    return workspace.lake.silver.read()


def silver_dead_letters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream Bronze and return the dead-letter table: invalid rows and their rejection reasons."""
    return _compute_dead_letters(Capture(spark, data_dir).bronze, Rules())


DEAD_LETTERS_SQL = f"""
WITH {sql.BRONZE_CTE}
SELECT * EXCLUDE (event_time, is_valid), array_to_string({sql.REJECTION_REASONS}, ', ') AS dlq_reason
FROM flagged WHERE NOT is_valid
"""


def silver_extra_rules(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return rows rejected only for an unlisted symbol or a placeholder trader id."""
    capture = Capture(spark, data_dir)
    rules = with_listing_rules(Rules(), capture.listed_symbols.read())
    # Listing reasons come last, so a row that starts with one passed all the standard rules.
    first_reason = F.substring_index("dlq_reason", REASON_SEPARATOR, 1)
    newly_rejected = _compute_dead_letters(capture.bronze, rules).filter(
        first_reason.isin([rule.reason for rule in LISTING_RULES])
    )
    return newly_rejected.select(
        *POSITION, "trade_id", "trader_id", "symbol", "dlq_reason"
    )


UNLISTED_OR_ANONYMOUS_SQL = f"""
WITH {sql.BRONZE_CTE}
SELECT {sql.KAFKA_POSITION}, trade_id, trader_id, symbol, concat_ws(', ',
           if(symbol IN (SELECT symbol FROM listed_symbols), NULL, 'unlisted_symbol'),
           if(trader_id IN ('', 'null'), 'placeholder_trader', NULL)) AS dlq_reason
FROM valid
WHERE trader_id IN ('', 'null') OR (symbol IN (SELECT symbol FROM listed_symbols)) IS NOT TRUE
"""


def null_trader_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Audit the Bronze stream and return the rows with a null trader id."""
    workspace = Workspace(spark, "null-audit")
    findings = workspace.table("findings", layers.FLAT_BRONZE)
    with workspace.run_once() as runner:
        start_null_audit(runner, Capture(spark, data_dir).bronze, findings)
    output_cols = [
        "trade_id",
        "symbol",
        "price",
        "quantity",
        "trade_timestamp",
        "source",
    ]
    return findings.read().select(*output_cols, *layers.LINEAGE.names)


ROWS_WITHOUT_TRADER_SQL = f"""
WITH {sql.BRONZE_CTE}
SELECT trade_id, symbol, price, quantity, trade_timestamp, source,
       {sql.KAFKA_POSITION}, kafka_timestamp, ingestion_time
FROM flat WHERE trader_id IS NULL
"""


def silver_restart_daily(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build Silver with daily checkpoint restarts, preserving the watermark and seen trade ids."""
    workspace = Workspace(spark, "silver-daily")
    _replay_silver(workspace, Capture(spark, data_dir).bronze)
    return workspace.lake.silver.read().select(
        *_TRADE_COLUMNS, lateness.delivery_date()
    )


DAILY_SILVER_SQL = f"""
WITH {_DAILY_RUNS_CTE}
SELECT {_TRADE_COLUMNS_SQL} FROM on_time
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY {sql.ARRIVAL_ORDER}) = 1
"""


def silver_state_store_daily(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the same rows as ``silver_restart_daily``, using state store deduplication."""
    workspace = Workspace(spark, "silver-daily-state")
    _replay_silver(
        workspace, Capture(spark, data_dir).bronze, dedup=DedupStrategy.STATE_STORE
    )
    return workspace.lake.silver.read().select(
        *_TRADE_COLUMNS, lateness.delivery_date()
    )


def silver_bounded_dedup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build Silver in daily runs, evicting deduplication state as the watermark advances."""
    workspace = Workspace(spark, "silver-bounded")
    _replay_silver(
        workspace, Capture(spark, data_dir).bronze, dedup=DedupStrategy.BOUNDED
    )
    return workspace.lake.silver.read().select(
        *_TRADE_COLUMNS, lateness.delivery_date()
    )


BOUNDED_DEDUP_SQL = f"""
WITH RECURSIVE {_DAILY_RUNS_CTE},
daily_firsts AS (
    SELECT * FROM on_time
    QUALIFY row_number() OVER (PARTITION BY trade_id, delivery_date ORDER BY {sql.ARRIVAL_ORDER}) = 1),
successors AS (
    SELECT kept.trade_id, kept.delivery_date, min(later.delivery_date) AS next_date
    FROM daily_firsts kept JOIN daily_firsts later USING (trade_id)
    WHERE later.watermark >= kept.trade_timestamp + INTERVAL 10 MINUTE GROUP BY ALL),
chain AS (
    SELECT trade_id, min(delivery_date) AS delivery_date FROM daily_firsts GROUP BY ALL
    UNION ALL
    SELECT trade_id, next_date FROM chain JOIN successors USING (trade_id, delivery_date))
SELECT {_TRADE_COLUMNS_SQL} FROM daily_firsts JOIN chain USING (trade_id, delivery_date)
"""


def late_trade_quarantine(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return valid trades behind the watermark, which daily runs quarantine instead of dropping."""
    workspace = Workspace(spark, "silver-late")
    late_table = workspace.table("late", layers.LATE_TRADES)
    _replay_silver(workspace, Capture(spark, data_dir).bronze, late=late_table)
    return late_table.read().select(
        *_TRADE_COLUMNS, lateness.delivery_date(), "watermark"
    )


LATE_TRADES_SQL = f"""
WITH {_DAILY_RUNS_CTE}
SELECT {_TRADE_COLUMNS_SQL}, watermark FROM delivered WHERE trade_timestamp <= watermark
"""


def silver_row_accounting(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count invalid, late, duplicate and kept rows per daily run. These sum to the input count."""
    return lateness.reconcile_daily_runs(
        flatten(Capture(spark, data_dir).bronze.read())
    )


DAILY_OUTCOME_COUNTS_SQL = f"""
WITH {_DAILY_RUNS_CTE},
outcomes AS (
    SELECT ingestion_time::DATE AS delivery_date, 'invalid' AS outcome
    FROM flagged WHERE NOT is_valid
    UNION ALL
    SELECT delivery_date, 'late' FROM delivered WHERE trade_timestamp <= watermark
    UNION ALL
    SELECT delivery_date,
           if(row_number() OVER (PARTITION BY trade_id ORDER BY {sql.ARRIVAL_ORDER}) = 1, 'kept', 'copy')
    FROM on_time)
SELECT delivery_date, watermark, count(*) AS input_rows,
       count(*) FILTER (outcome = 'invalid') AS invalid_rows,
       count(*) FILTER (outcome = 'late') AS late_rows,
       count(*) FILTER (outcome = 'copy') AS duplicate_rows,
       count(*) FILTER (outcome = 'kept') AS kept_rows
FROM outcomes JOIN marks USING (delivery_date) GROUP BY ALL
"""


def silver_crash_recovery(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return Silver and dead-letter counts and offset ranges after a mid-batch crash and restart."""
    bronze = Capture(spark, data_dir).bronze
    workspace = Workspace(spark, "crash-drill")
    silver = workspace.lake.silver
    crash_and_recover(lambda output: _run_silver(workspace, bronze, output), silver)
    accepted = silver.read().select(F.lit("silver").alias("output"), *POSITION)
    rejected = workspace.lake.dead_letters.read().select(
        F.lit("dead_letters"), *POSITION
    )
    return (
        accepted.union(rejected)
        .groupBy("output", "topic", "partition")
        .agg(
            F.count("*").alias("row_count"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
    )


OUTPUT_RANGES_SQL = f"""
WITH {sql.BRONZE_CTE}
SELECT output, topic, "partition", count(*) AS row_count,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM (SELECT 'silver' AS output, {sql.KAFKA_POSITION} FROM firsts
      UNION ALL
      SELECT 'dead_letters', {sql.KAFKA_POSITION} FROM flagged WHERE NOT is_valid)
GROUP BY ALL
"""


def _run_silver(workspace: Workspace, bronze: Table, silver: Table, **options) -> None:
    with workspace.run_once() as runner:
        start_silver(runner, bronze, silver, workspace.lake.dead_letters, **options)


def _replay_silver(workspace: Workspace, bronze: Table, **options) -> None:
    def start_job(runner: Runner, source: Table) -> None:
        start_silver(
            runner,
            source,
            workspace.lake.silver,
            workspace.lake.dead_letters,
            **options,
        )

    replay_daily(bronze, workspace.checkpoints, start_job)


def _compute_dead_letters(bronze: Table, rules: Rules) -> DataFrame:
    workspace = Workspace(bronze.spark, "dead-letters")
    with workspace.run_once() as runner:
        start_dead_letters(runner, bronze, workspace.lake.dead_letters, rules)
    return workspace.lake.dead_letters.read()
