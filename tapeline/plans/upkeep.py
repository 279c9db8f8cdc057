"""Queries that run table maintenance jobs: repair, merge, compaction and history loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import DAY, period_start, utc_date
from tapeline.jobs import gold_upkeep, histories, silver_upkeep
from tapeline.jobs.daily_close import close_day, closed_gold_table
from tapeline.operators.arrivals import amended
from tapeline.operators.days import max_timestamp_literal, split_latest_day
from tapeline.operators.metrics import (
    METRIC_COLUMNS,
    trader_windows,
    with_window_bounds,
)
from tapeline.operators.rules import Rules, flatten
from tapeline.plans import shared_sql as sql
from tapeline.plans.workspace import Workspace
from tapeline.schemas.layers import POSITION
from tapeline.sources.capture import Capture, DataDir
from tapeline.sources.tables import Table
from tapeline.streaming.facts import TRADE_FACTS, start_facts
from tapeline.streaming.replay import replay_daily
from tapeline.streaming.runner import Runner
from tapeline.streaming.silver import start_silver

_MERGED_CTE = f"""{sql.SILVER_CTE}, {sql.BRONZE_CTE},
merged AS (
    SELECT *, CASE WHEN is_stored THEN 'unchanged'
                   WHEN bool_or(is_stored) OVER trade THEN 'updated' ELSE 'inserted' END AS action
    FROM (SELECT *, true AS is_stored FROM silver UNION ALL SELECT *, false FROM valid)
    WINDOW trade AS (PARTITION BY trade_id)
    QUALIFY row_number() OVER (trade ORDER BY {sql.ARRIVAL_ORDER}, is_stored) = count(*) OVER trade)"""


def gold_backfill(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rebuild all of Gold from Bronze in one batch, including late trades and open windows."""
    gold = gold_upkeep.dated_gold_table(Workspace(spark, "backfill") / "gold")
    gold_upkeep.backfill(Capture(spark, data_dir).bronze.read(), gold)
    return with_window_bounds(gold.read())


ALL_WINDOWS_SQL = f"""
WITH {sql.BRONZE_CTE}
SELECT {sql.WINDOW_BOUNDS}, trader_id, {sql.METRICS}
FROM (SELECT *, {sql.WINDOW_START} AS window_start FROM firsts) GROUP BY window_start, trader_id
"""


def gold_restatement(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Restate Gold with the trade amendments in Bronze and return the changed rows."""
    capture = Capture(spark, data_dir)
    gold = gold_upkeep.dated_gold_table(Workspace(spark, "restatement") / "gold")
    existing = capture.silver.read().select(*gold_upkeep.GOLD_INPUT)
    gold.replace(trader_windows(existing))
    incoming = Rules().valid(flatten(capture.bronze.read())).select(*existing.columns)
    amendments = silver_upkeep.find_amendments(incoming, existing)
    dates = silver_upkeep.get_affected_dates(amendments)
    changes = gold_upkeep.restate(amended(existing, amendments), gold, dates)
    return with_window_bounds(changes).select(
        "window_start", "trader_id", "change", *METRIC_COLUMNS
    )


GOLD_CHANGES_SQL = f"""
WITH {_MERGED_CTE},
before AS (
    SELECT {sql.WINDOW_START} AS window_start, trader_id, {sql.METRICS} FROM silver GROUP BY 1, 2),
after AS (
    SELECT {sql.WINDOW_START} AS window_start, trader_id, {sql.METRICS} FROM merged GROUP BY 1, 2)
SELECT window_start, trader_id,
       CASE WHEN before.trade_count IS NULL THEN 'insert'
            WHEN after.trade_count IS NULL THEN 'delete' ELSE 'update' END AS change,
       after.total_quantity, after.trade_count, after.avg_price, after.total_trade_value
FROM before FULL JOIN after USING (window_start, trader_id)
WHERE before IS DISTINCT FROM after
"""


def silver_upsert_amendments(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Upsert Bronze into a copy of Silver and return each trade with its merge action."""
    capture = Capture(spark, data_dir)
    workspace = Workspace(spark, "upsert")
    silver = silver_upkeep.dated_silver_table(workspace / "silver")
    silver.replace(capture.silver.read(), sorted_by=["trade_timestamp"])
    changes = silver_upkeep.merge_amendments(
        capture.bronze.read(), silver, workspace.lake.dead_letters
    )
    action = F.when(F.col("replaced_timestamp").isNull(), "inserted").otherwise(
        "updated"
    )
    actions = changes.select("trade_id", action.alias("action"))
    merged = silver.read().join(actions, "trade_id", "left")
    columns = [
        "trade_id",
        "trader_id",
        "symbol",
        "price",
        "quantity",
        "trade_timestamp",
        "side",
    ]
    return merged.select(*columns, "ingestion_time", "action").fillna(
        {"action": "unchanged"}
    )


MERGED_TRADES_SQL = f"""
WITH {_MERGED_CTE}
SELECT trade_id, trader_id, symbol, price, quantity, trade_timestamp, side, ingestion_time, action
FROM merged
"""


def silver_insert_new_trades(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Insert missing trades from Bronze into a copy of Silver and return the inserted rows."""
    capture = Capture(spark, data_dir)
    lake = Workspace(spark, "catch-up").lake
    lake.silver.append(capture.silver.read())
    commit = silver_upkeep.insert_new_trades(
        capture.bronze.read(), lake.silver, lake.dead_letters
    )
    return lake.silver.read_commit(commit)


UNKNOWN_TRADES_SQL = f"""
WITH {sql.BRONZE_CTE} SELECT * FROM firsts ANTI JOIN silver_trades USING (trade_id)
"""


def dead_letter_replay(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Replay future-dated dead letters as of Bronze's latest ingestion time and return outcomes."""
    bronze = Capture(spark, data_dir).bronze
    workspace = Workspace(spark, "dead-letter-replay")
    with workspace.run_once() as runner:
        start_silver(runner, bronze, workspace.lake.silver, workspace.lake.dead_letters)
    as_of = max_timestamp_literal(bronze.read(), "ingestion_time")
    outcomes = silver_upkeep.replay_future_trades(
        workspace.lake.dead_letters, workspace.lake.silver, as_of
    )
    return outcomes.select(*POSITION, "trade_id", "trade_timestamp", "outcome")


REPLAY_OUTCOMES_SQL = f"""
WITH {sql.BRONZE_CTE},
early AS (
    SELECT *, event_time <= (SELECT max(ingestion_time) FROM flat) AS is_due
    FROM flagged WHERE {sql.IS_VALID_EXCEPT_TIME} AND event_time > ingestion_time)
SELECT {sql.KAFKA_POSITION}, trade_id, event_time AS trade_timestamp,
       CASE WHEN NOT is_due THEN 'still_future'
            WHEN trade_id NOT IN (SELECT trade_id FROM valid)
                 AND row_number() OVER (PARTITION BY is_due, trade_id ORDER BY {sql.ARRIVAL_ORDER}) = 1
            THEN 'recovered' ELSE 'duplicate' END AS outcome
FROM early
"""


def silver_compaction(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compact Silver and return trade statistics and the file count for each date partition."""
    compacted = silver_upkeep.dated_silver_table(
        Workspace(spark, "compaction") / "silver"
    )
    silver_upkeep.compact(Capture(spark, data_dir).silver, compacted)
    trades = compacted.read().withColumn("file", F.input_file_name())
    return trades.groupBy(utc_date("trade_timestamp").alias("trade_date")).agg(
        F.count("*").alias("trade_count"),
        F.count_distinct("trader_id").alias("trader_count"),
        F.sum("quantity").alias("total_quantity"),
        F.min("trade_timestamp").alias("first_trade_at"),
        F.max("trade_timestamp").alias("last_trade_at"),
        F.count_distinct("file").alias("file_count"),
    )


def medallion_daily_close(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run Silver and the daily close per day and return Gold with each row's last change date."""
    workspace = Workspace(spark, "daily-close")
    settled = silver_upkeep.dated_silver_table(workspace / "settled")
    gold = closed_gold_table(workspace / "settled-gold")

    def run_and_close(runner: Runner, source: Table) -> None:
        start_silver(runner, source, workspace.lake.silver, workspace.lake.dead_letters)
        runner.catch_up()
        day_start = period_start(
            max_timestamp_literal(source.read(), "ingestion_time"), DAY
        )
        close_day(source, workspace.lake.dead_letters, settled, gold, since=day_start)

    replay_daily(Capture(spark, data_dir).bronze, workspace.checkpoints, run_and_close)
    return with_window_bounds(gold.read())


SETTLED_GOLD_SQL = f"""
WITH {sql.BRONZE_CTE},
closes AS (
    SELECT max(ingestion_time) AS clock, row_number() OVER (ORDER BY clock) AS close_no
    FROM flat GROUP BY ingestion_time::DATE),
settled AS (
    SELECT * REPLACE (event_time AS trade_timestamp)
    FROM flagged JOIN closes ON ingestion_time <= clock AND event_time <= clock
    WHERE {sql.IS_VALID_EXCEPT_TIME}
    WINDOW trade AS (PARTITION BY close_no, trade_id)
    QUALIFY row_number() OVER (trade ORDER BY {sql.ARRIVAL_ORDER}) = count(*) OVER trade),
gold AS (
    SELECT close_no, clock, {sql.WINDOW_START} AS window_start, trader_id, {sql.METRICS}
    FROM settled GROUP BY 1, 2, 3, 4),
compared AS (
    SELECT *, (close_no - 1, total_quantity, trade_count, avg_price, total_trade_value)
        IS DISTINCT FROM lag((close_no, total_quantity, trade_count, avg_price, total_trade_value))
            OVER (PARTITION BY window_start, trader_id ORDER BY close_no) AS is_changed
    FROM gold)
SELECT {sql.WINDOW_BOUNDS}, trader_id, total_quantity, trade_count, avg_price, total_trade_value,
       max(clock::DATE) FILTER (is_changed) OVER (PARTITION BY window_start, trader_id) changed_on
FROM compared QUALIFY close_no = (SELECT max(close_no) FROM closes)
"""


def trade_version_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the SCD Type 2 trade history in two loads: all earlier days, then the latest day."""
    history = histories.trade_history_table(
        Workspace(spark, "trade-history") / "history"
    )
    for batch in split_latest_day(
        Capture(spark, data_dir).bronze.read(), "ingestion_time"
    ):
        histories.load_trade_history(batch, history)
    value_columns = ["trader_id", "price", "quantity", "trade_timestamp"]
    return history.read().select(
        "trade_id", "version_no", *value_columns, "valid_from", "valid_to", "is_current"
    )


TRADE_VERSIONS_SQL = f"""
WITH {sql.BRONZE_CTE},
openings AS (
    SELECT * FROM valid
    QUALIFY (price, quantity, trade_timestamp) IS DISTINCT FROM
        lag((price, quantity, trade_timestamp)) OVER (PARTITION BY trade_id ORDER BY {sql.ARRIVAL_ORDER}))
SELECT trade_id, (row_number() OVER trade)::INT AS version_no,
       trader_id, price, quantity, trade_timestamp, ingestion_time AS valid_from,
       lead(ingestion_time) OVER trade AS valid_to, valid_to IS NULL AS is_current
FROM openings WINDOW trade AS (PARTITION BY trade_id ORDER BY {sql.ARRIVAL_ORDER})
"""


def trader_broker_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build each trader's SCD Type 2 broker history in two loads, the second with late trades."""
    history = histories.broker_history_table(
        Workspace(spark, "broker-history") / "history"
    )
    trades = Capture(spark, data_dir).silver.read()
    initial_batch, incremental_batch = split_latest_day(trades, "ingestion_time")
    histories.load_broker_history(initial_batch, initial_batch, history)
    histories.load_broker_history(incremental_batch, trades, history)
    return history.read().select(
        "trader_id",
        "version_no",
        "broker",
        "valid_from",
        "valid_to",
        "is_current",
        "trade_count",
    )


BROKER_PERIODS_SQL = f"""
WITH {sql.SILVER_CTE},
marked AS (
    SELECT *, broker IS DISTINCT FROM lag(broker) OVER by_time AS opens
    FROM silver WHERE broker IS NOT NULL
    WINDOW by_time AS (PARTITION BY trader_id ORDER BY trade_timestamp, trade_id)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY trader_id ORDER BY trade_timestamp, trade_id) AS n
    FROM marked)
SELECT trader_id, n::INT AS version_no, broker, min(trade_timestamp) AS valid_from,
       lead(min(trade_timestamp)) OVER (PARTITION BY trader_id ORDER BY n) AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS trade_count
FROM numbered GROUP BY trader_id, n, broker
"""


def trade_fact_as_of(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Join each clean Bronze trade to its trader's broker history as of its event time."""
    capture = Capture(spark, data_dir)
    workspace = Workspace(spark, "facts")
    history = histories.broker_history_table(workspace / "history")
    facts = workspace.table("facts", TRADE_FACTS)
    histories.load_broker_history(capture.silver.read(), capture.silver.read(), history)
    with workspace.run_once() as runner:
        start_silver(
            runner, capture.bronze, workspace.lake.silver, workspace.lake.dead_letters
        )
        runner.catch_up()
        start_facts(runner, workspace.lake.silver, history, facts)
    return facts.read()


TRADE_FACTS_SQL = f"""
WITH {sql.BRONZE_CTE}, periods AS ({BROKER_PERIODS_SQL})
SELECT trade_id, firsts.trader_id, symbol, price, quantity, trade_timestamp, firsts.broker,
       version_no, periods.broker AS dimension_broker,
       CASE WHEN firsts.trader_id NOT IN (SELECT trader_id FROM periods) THEN 'unknown_trader'
            WHEN version_no IS NULL THEN 'before_history'
            WHEN firsts.broker IS NULL THEN 'no_broker'
            WHEN firsts.broker = periods.broker THEN 'agrees' ELSE 'differs' END AS status
FROM firsts LEFT JOIN periods
    ON firsts.trader_id = periods.trader_id AND valid_from <= trade_timestamp
    AND trade_timestamp < coalesce(valid_to, 'infinity')
"""
