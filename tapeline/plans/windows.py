"""Queries that stream trades into Gold and the other event-time tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.jobs.publish import FEED_HEADERS, rejected_records_table
from tapeline.operators import lateness
from tapeline.operators.metrics import METRIC_INPUT_COLUMNS, with_window_bounds
from tapeline.plans import shared_sql as sql
from tapeline.plans.workspace import Workspace
from tapeline.sources.capture import Capture, DataDir
from tapeline.sources.topics import FolderTopic
from tapeline.streaming import gold
from tapeline.streaming.medallion import Lake, start_from_feed, start_medallion
from tapeline.streaming.replay import replay_daily
from tapeline.streaming.subscription import subscribe

SLIDE = timedelta(minutes=5)

_IS_CLOSED = (
    "window_start + INTERVAL 25 MINUTE <= (SELECT max(trade_timestamp) FROM silver)"
)
_DAILY_RUNS_CTE = f"""{sql.SILVER_CTE}, {sql.delivered("silver", "silver")},
windowed AS (
    SELECT *, {sql.WINDOW_START} AS window_start,
           (window_start + INTERVAL 15 MINUTE <= watermark) IS TRUE AS is_lost
    FROM delivered)"""


def gold_trader_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream Silver into Gold and return four metrics per trader and closed 15-minute window."""
    workspace = Workspace(spark, "gold")
    with workspace.run_once() as runner:
        gold.start_gold(runner, Capture(spark, data_dir).silver, workspace.lake.gold)
    return with_window_bounds(workspace.lake.gold.read())


CLOSED_WINDOWS_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT {sql.WINDOW_BOUNDS}, trader_id, {sql.METRICS}
FROM (SELECT *, {sql.WINDOW_START} AS window_start FROM silver)
WHERE {_IS_CLOSED} GROUP BY window_start, trader_id
"""


def trader_sliding_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the Gold metrics over 15-minute windows that slide every 5 minutes."""
    workspace = Workspace(spark, "gold-sliding")
    with workspace.run_once() as runner:
        gold.start_gold(
            runner, Capture(spark, data_dir).silver, workspace.lake.gold, slide=SLIDE
        )
    return with_window_bounds(workspace.lake.gold.read())


SLIDING_WINDOWS_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT {sql.WINDOW_BOUNDS}, trader_id, {sql.METRICS}
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, trade_timestamp) - to_minutes(unnest([0, 5, 10]))
                AS window_start
      FROM silver)
WHERE {_IS_CLOSED} GROUP BY window_start, trader_id
"""


def gold_restart_daily(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build Gold in daily runs, carrying over open windows and dropping trades for closed ones."""
    workspace = Workspace(spark, "gold-daily")
    replay_daily(
        Capture(spark, data_dir).silver,
        workspace.checkpoints,
        lambda runner, source: gold.start_gold(runner, source, workspace.lake.gold),
        needed=METRIC_INPUT_COLUMNS,
    )
    return with_window_bounds(workspace.lake.gold.read())


DAILY_GOLD_SQL = f"""
WITH {_DAILY_RUNS_CTE}
SELECT {sql.WINDOW_BOUNDS}, trader_id, {sql.METRICS}
FROM windowed WHERE NOT is_lost AND {_IS_CLOSED} GROUP BY window_start, trader_id
"""


def gold_live_updates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the latest metrics per group from daily update-mode runs, including open windows."""
    workspace = Workspace(spark, "gold-updates")
    updates = workspace.table("updates", gold.GOLD_UPDATES)
    replay_daily(
        Capture(spark, data_dir).silver,
        workspace.checkpoints,
        lambda runner, source: gold.start_gold_updates(runner, source, updates),
        needed=METRIC_INPUT_COLUMNS,
    )
    return with_window_bounds(gold.get_latest_updates(updates.read()))


LATEST_UPDATES_SQL = f"""
WITH {_DAILY_RUNS_CTE}
SELECT {sql.WINDOW_BOUNDS}, trader_id, {sql.METRICS}, count(DISTINCT delivery_date) AS update_count
FROM windowed WHERE NOT is_lost GROUP BY window_start, trader_id
"""


def gold_late_loss(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize late trades dropped by the watermark in daily Gold runs, per window and trader."""
    return lateness.compute_window_losses(Capture(spark, data_dir).silver.read())


WINDOW_LATE_DROPS_SQL = f"""
WITH {_DAILY_RUNS_CTE}
SELECT window_start, trader_id,
       count(*) FILTER (NOT is_lost) AS streamed_count, count(*) FILTER (is_lost) AS lost_count,
       (sum(quantity) FILTER (is_lost))::BIGINT AS lost_quantity,
       round(sum({sql.EXACT_PRICE} * quantity) FILTER (is_lost), 2)::DOUBLE AS lost_value
FROM windowed GROUP BY window_start, trader_id HAVING lost_count > 0
"""


def gold_freshness(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each window's delay from end to close and count trades arriving after it closed."""
    return lateness.compute_window_freshness(Capture(spark, data_dir).silver.read())


WINDOW_FRESHNESS_SQL = f"""
WITH {sql.SILVER_CTE},
windowed AS (SELECT *, {sql.WINDOW_START} AS window_start FROM silver),
closings AS (
    SELECT window_start, (SELECT min(ingestion_time) FROM silver
                          WHERE trade_timestamp >= window_start + INTERVAL 25 MINUTE) AS closed_at
    FROM (SELECT DISTINCT window_start FROM windowed))
SELECT window_start, closed_at,
       (epoch_us(closed_at) - epoch_us(window_start + INTERVAL 15 MINUTE)) / 1e6
           AS seconds_to_close,
       count(*) AS trade_count, count(*) FILTER (ingestion_time > closed_at) AS missed_trades
FROM windowed JOIN closings USING (window_start) GROUP BY window_start, closed_at
"""


def medallion_topic_to_gold(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run all three layers on the topic and return Gold, using message time as ingestion time."""
    workspace = Workspace(spark, "topic-to-gold")
    with workspace.run_once() as runner:
        messages = subscribe(runner, Capture(spark, data_dir).topic)
        start_medallion(runner, messages, workspace.lake, clock=F.col("timestamp"))
    return with_window_bounds(workspace.lake.gold.read())


def medallion_feed_to_gold(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Publish the raw feed to a topic, run all three layers on it and return Gold."""
    feed = Capture(spark, data_dir).feed
    workspace = Workspace(spark, "feed-to-gold")
    topic = FolderTopic(workspace / "topic", headers=FEED_HEADERS)
    rejected = rejected_records_table(workspace / "refused")
    lake = Lake.under(workspace.folder, headers=FEED_HEADERS)
    with workspace.run_once() as runner:
        start_from_feed(runner, feed, topic, rejected, lake)
    return with_window_bounds(lake.gold.read())


def trader_sessions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each trader's closed session windows. A gap of over 10 minutes ends a session."""
    workspace = Workspace(spark, "sessions")
    sessions = workspace.table("sessions", gold.SESSIONS)
    with workspace.run_once() as runner:
        gold.start_sessions(runner, Capture(spark, data_dir).silver, sessions)
    return sessions.read()


ENDED_SESSIONS_SQL = f"""
WITH {sql.SILVER_CTE},
marked AS (
    SELECT *, trade_timestamp > lag(trade_timestamp) OVER by_time + INTERVAL 10 MINUTE AS starts
    FROM silver WINDOW by_time AS (PARTITION BY trader_id ORDER BY trade_timestamp)),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY trader_id ORDER BY trade_timestamp) AS n
    FROM marked)
SELECT trader_id, min(trade_timestamp) AS first_trade_at, max(trade_timestamp) AS last_trade_at,
       count(*) AS trade_count, sum(quantity)::BIGINT AS total_quantity,
       {sql.TRADE_VALUE} AS total_trade_value
FROM numbered GROUP BY trader_id, n
HAVING last_trade_at + INTERVAL 20 MINUTE
       <= (SELECT date_trunc('millisecond', max(trade_timestamp)) FROM silver)
"""


def symbol_candles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the closed 15-minute OHLC candles for listed symbols."""
    capture = Capture(spark, data_dir)
    workspace = Workspace(spark, "candles")
    candles = workspace.table("candles", gold.CANDLES)
    with workspace.run_once() as runner:
        gold.start_candles(
            runner, capture.silver, capture.listed_symbols.read(), candles
        )
    return candles.read()


CANDLES_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT {sql.WINDOW_START} AS window_start, symbol,
       first(price ORDER BY trade_timestamp, trade_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_timestamp, trade_id) AS close_price,
       sum(quantity)::BIGINT AS volume, count(*) AS trade_count,
       sum(price * quantity) / sum(quantity) AS vwap
FROM listed GROUP BY window_start, symbol
HAVING window_start + INTERVAL 25 MINUTE <= (SELECT max(trade_timestamp) FROM listed)
"""


def matched_trades(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Match streamed buys and sells within 5 seconds on symbol, exchange, price and quantity."""
    workspace = Workspace(spark, "matches")
    matches = workspace.table("matches", gold.MATCHES)
    with workspace.run_once() as runner:
        gold.start_matching(runner, Capture(spark, data_dir).silver, matches)
    return matches.read()


MATCHED_PAIRS_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT buy.trade_id AS buy_trade_id, sell.trade_id AS sell_trade_id,
       buy.trader_id AS buyer_id, sell.trader_id AS seller_id, symbol, quantity,
       epoch_us(sell.trade_timestamp) - epoch_us(buy.trade_timestamp) AS gap_micros,
       buyer_id = seller_id AS self_trade
FROM silver buy JOIN silver sell USING (symbol, exchange, price, quantity)
WHERE buy.side = 'BUY' AND sell.side = 'SELL' AND abs(gap_micros) <= 5000000
"""
