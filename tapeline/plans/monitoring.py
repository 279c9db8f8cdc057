"""Pipeline monitoring queries: data quality, skew, offset gaps, consumer lag and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators import lateness, quality, sketches, topic_health
from tapeline.operators.rules import Rules, flatten
from tapeline.plans import shared_sql as sql
from tapeline.plans.workspace import Workspace
from tapeline.schemas.layers import LATE_TRADES
from tapeline.sources.capture import Capture, DataDir
from tapeline.streaming import totals
from tapeline.streaming.bronze import start_bronze
from tapeline.streaming.silver import start_silver
from tapeline.streaming.subscription import subscribe


def dead_letter_reason_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count streamed Bronze rows that fail each validation rule per 15-minute ingestion window."""
    workspace = Workspace(spark, "reason-counts")
    reasons_table = totals.reasons_table(workspace / "reasons")
    with workspace.run_once() as runner:
        totals.start_reason_counts(
            runner, Capture(spark, data_dir).bronze, reasons_table
        )
    return totals.read_current_reason_shares(reasons_table)


REASON_SHARES_SQL = f"""
WITH {sql.BRONZE_CTE},
windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, ingestion_time) AS window_start,
           count(*) OVER (PARTITION BY window_start) AS window_rows, {sql.REJECTION_REASONS} AS reasons
    FROM flagged)
SELECT window_start, reason, count(*) AS failed_rows, window_rows,
       count(*) / window_rows AS failed_share
FROM (SELECT *, unnest(reasons) AS reason FROM windowed) GROUP BY window_start, reason, window_rows
"""


def source_quality_scorecard(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count invalid, duplicate and delayed rows by source and broker, with subtotals."""
    return quality.build_sender_scorecard(_read_flat_bronze(spark, data_dir))


SENDER_SCORECARD_SQL = f"""
WITH {sql.BRONZE_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY is_valid, trade_id ORDER BY {sql.ARRIVAL_ORDER}) AS n
    FROM flagged)
SELECT CASE grouping(source, broker) WHEN 0 THEN 'broker' WHEN 1 THEN 'source' ELSE 'all' END
           AS level,
       source, broker, count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) FILTER (is_valid AND n > 1) AS repeat_rows,
       count(*) FILTER (is_valid AND kafka_timestamp >= event_time + INTERVAL 10 MINUTE)
           AS delayed_rows,
       invalid_rows / row_count AS invalid_share
FROM ranked GROUP BY ROLLUP (source, broker) HAVING row_count > 0
"""


def duplicate_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the rows that deduplication drops: exact copies, amendments and reused trade IDs."""
    return quality.count_duplicates(_read_flat_bronze(spark, data_dir))


DUPLICATE_COUNTS_SQL = f"""
WITH {sql.BRONZE_CTE},
compared AS (
    SELECT trade_id, ingestion_time,
           terms IS NOT DISTINCT FROM first(terms) OVER trade AS same_terms,
           rest IS NOT DISTINCT FROM first(rest) OVER trade AS same_rest
    FROM (SELECT *, (price, quantity, trade_timestamp) AS terms,
                 (trader_id, symbol, ingestion_timestamp, exchange, side, broker, source, version)
                     AS rest
          FROM flagged WHERE is_valid)
    WINDOW trade AS (PARTITION BY trade_id ORDER BY {sql.ARRIVAL_ORDER}))
SELECT trade_id, count(*) FILTER (same_rest AND same_terms) - 1 AS exact_copies,
       count(*) FILTER (same_rest AND NOT same_terms) AS amended_copies,
       count(*) FILTER (NOT same_rest) AS reused_ids,
       min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen
FROM compared GROUP BY trade_id HAVING count(*) > 1
"""


def bronze_column_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile every Bronze column by day to reveal data drift in the feed."""
    return quality.profile_columns(_read_flat_bronze(spark, data_dir))


def watermark_what_if(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the valid trades that each candidate watermark delay would have dropped."""
    return lateness.count_losses_by_delay(
        Rules().valid(_read_flat_bronze(spark, data_dir))
    )


LATE_DROPS_BY_DELAY_SQL = f"""
WITH {sql.BRONZE_CTE},
marked AS (
    SELECT trade_timestamp, max(trade_timestamp) OVER (
               ORDER BY ingestion_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS high_mark
    FROM valid),
counted AS (
    SELECT delay_minutes, (SELECT count(*) FROM marked) AS valid_rows,
           (SELECT count(*) FROM marked
            WHERE trade_timestamp <= high_mark - to_minutes(delay_minutes)) AS late_rows
    FROM (SELECT unnest([1, 2, 5, 10, 15, 30, 60]) AS delay_minutes))
SELECT *, late_rows / nullif(valid_rows, 0) AS late_share FROM counted
"""


def latency_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute typical and tail latency from trade to topic and topic to Bronze, per source."""
    return sketches.compute_latency_quantiles(Capture(spark, data_dir).silver.read())


def hot_trader_keys(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find traders with at least 1% of Bronze rows; these keys cause skew in downstream layers."""
    return topic_health.find_hot_keys(_read_flat_bronze(spark, data_dir), "trader_id")


HOT_TRADERS_SQL = """
WITH counts AS (
    SELECT data.trader_id, count(*) AS row_count, sum(count(*)) OVER () AS total
    FROM bronze_trades GROUP BY 1)
SELECT trader_id, row_count, row_count / total AS share,
       (row_number() OVER ranking)::INT AS key_rank,
       sum(row_count) OVER ranking / total AS cumulative_share
FROM counts WHERE row_count * 100 >= total
WINDOW ranking AS (ORDER BY row_count DESC, trader_id NULLS LAST)
"""


def heavy_keys_stream(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find each day's heavy-hitter keys in the topic stream using a fixed number of counters."""
    workspace = Workspace(spark, "heavy-keys")
    counters_table = totals.key_counters_table(workspace / "counters")
    with workspace.run_once() as runner:
        messages = subscribe(runner, Capture(spark, data_dir).topic)
        totals.start_key_counters(runner, messages, counters_table)
    return sketches.find_heavy_hitters(counters_table.read())


def partition_skew_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report partition skew for each topic, with the most frequent key in each partition."""
    return topic_health.compute_partition_loads(
        Capture(spark, data_dir).messages.read()
    )


PARTITION_LOADS_SQL = """
WITH counted AS (
    SELECT *, count(key) OVER (PARTITION BY topic, "partition", key) AS key_messages
    FROM topic_messages)
SELECT topic, "partition", count(*) AS message_count,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       count(DISTINCT key) AS key_count,
       lower(hex(first(key ORDER BY key_messages DESC, key))) AS top_key_hex,
       max(key_messages) AS top_key_count,
       count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio
FROM counted GROUP BY topic, "partition"
"""


def frame_census(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return hourly counts of messages per schema version and of malformed frames."""
    capture = Capture(spark, data_dir)
    return topic_health.count_frames(capture.messages.read(), capture.schemas.read())


FRAME_COUNTS_SQL = f"""
WITH {sql.MESSAGES_CTE},
framed AS (
    SELECT *, CASE WHEN octet_length(value) >= 5 AND hex(value) LIKE '00%'
                   THEN ('0x' || hex(value)[3:10])::BIGINT END AS schema_id
    FROM messages)
SELECT topic, date_trunc('hour', timestamp) AS hour_start,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN octet_length(value) < 5 THEN 'too_short'
            WHEN schema_id IS NULL THEN 'bad_magic'
            WHEN subject IS NULL THEN 'unknown_schema' ELSE 'registered' END AS status,
       schema_id, count(*) AS message_count,
       sum(greatest(octet_length(value) - 5, 0))::BIGINT AS body_bytes
FROM framed LEFT JOIN trade_schemas USING (schema_id) GROUP BY ALL
"""


def offset_gap_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the topic offset ranges that are missing from Bronze."""
    return topic_health.find_offset_gaps(Capture(spark, data_dir).bronze.read())


OFFSET_GAPS_SQL = f"""
WITH {sql.BRONZE_CTE}
SELECT topic, "partition",
       lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") + 1 AS first_missing,
       "offset" - 1 AS last_missing, "offset" - first_missing AS missing_count,
       ingestion_time AS resumed_at
FROM flat QUALIFY missing_count > 0
"""


def layer_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run Bronze and Silver, then reconcile each partition across layers to detect message loss."""
    topic = Capture(spark, data_dir).topic
    workspace = Workspace(spark, "reconciliation")
    lake = workspace.lake
    late_table = workspace.table("late", LATE_TRADES)
    with workspace.run_once() as runner:
        messages = subscribe(runner, topic)
        start_bronze(
            runner, messages, lake.bronze, lake.quarantine, clock=F.col("timestamp")
        )
        runner.catch_up()
        start_silver(
            runner, lake.bronze, lake.silver, lake.dead_letters, late=late_table
        )
    tables = (
        topic,
        lake.bronze,
        lake.quarantine,
        lake.silver,
        lake.dead_letters,
        late_table,
    )
    return topic_health.reconcile_layers(*(table.read() for table in tables))


def consumer_backlog(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute Bronze consumer lag per partition every 5 minutes to reveal outages and stalls."""
    return topic_health.compute_backlog(Capture(spark, data_dir).bronze.read())


BACKLOG_SQL = f"""
WITH {sql.BRONZE_CTE}
SELECT topic, "partition", mark, count(*) AS waiting_rows,
       min(kafka_timestamp) AS oldest_sent_at, min("offset") AS lowest_offset
FROM (SELECT *, unnest(generate_series(
          time_bucket(INTERVAL 5 MINUTE, kafka_timestamp), ingestion_time, INTERVAL 5 MINUTE
      )) AS mark FROM flat)
WHERE kafka_timestamp <= mark AND mark < ingestion_time GROUP BY ALL
"""


def _read_flat_bronze(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return flatten(Capture(spark, data_dir).bronze.read())
