"""Queries about traders and prices: reports, positions, profit and surveillance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.jobs.valuations import mark_to_market, valuations_table
from tapeline.operators import matching, positions, prices, reports, sketches
from tapeline.operators.rules import filter_listed_symbols
from tapeline.plans import shared_sql as sql
from tapeline.plans.windows import MATCHED_PAIRS_SQL
from tapeline.plans.workspace import Workspace
from tapeline.sources.capture import Capture, DataDir
from tapeline.streaming import monitors, totals

_SIGNED_QUANTITY = "if(side = 'BUY', quantity, -quantity)"


def trader_daily_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute daily metrics per trader, including the peak-volume window."""
    return reports.compute_daily_trader_metrics(Capture(spark, data_dir).silver.read())


DAILY_TRADER_METRICS_SQL = f"""
WITH {sql.SILVER_CTE},
windowed AS (
    SELECT *, {sql.WINDOW_START} AS window_start,
           sum(quantity) OVER (PARTITION BY trader_id, window_start) AS window_quantity
    FROM silver)
SELECT trade_timestamp::DATE AS trade_date, trader_id, {sql.METRICS},
       count(DISTINCT window_start)::INT AS active_windows,
       first(window_start ORDER BY window_quantity DESC, window_start) AS peak_window_start
FROM windowed GROUP BY trade_date, trader_id
"""


def top_traders_per_window(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """The five traders with the highest traded value in every window."""
    return reports.rank_top_traders(Capture(spark, data_dir).silver.read())


TOP_TRADERS_SQL = f"""
WITH {sql.SILVER_CTE},
totals AS (
    SELECT {sql.WINDOW_START} AS window_start, trader_id, {sql.TRADE_VALUE} AS total_trade_value
    FROM silver GROUP BY 1, 2)
SELECT window_start,
       (row_number() OVER (period ORDER BY total_trade_value DESC, trader_id))::INT AS place,
       trader_id, total_trade_value,
       total_trade_value / nullif(sum(total_trade_value) OVER period, 0) AS value_share
FROM totals WINDOW period AS (PARTITION BY window_start) QUALIFY place <= 5
"""


def venue_totals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute daily metrics by exchange and side, with all subtotals and exact trader counts."""
    return reports.compute_daily_venue_metrics(Capture(spark, data_dir).silver.read())


DAILY_VENUE_METRICS_SQL = f"""
WITH {sql.SILVER_CTE},
totals AS (
    SELECT trade_timestamp::DATE AS trade_date, exchange, side, {sql.METRICS},
           count(DISTINCT trader_id) AS trader_count
    FROM silver GROUP BY trade_date, CUBE (exchange, side))
SELECT * REPLACE (coalesce(exchange, 'ALL') AS exchange, coalesce(side, 'ALL') AS side) FROM totals
"""


def trader_volume_spikes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find windows where a trader's trade count exceeds 3x their trailing two-hour average."""
    return reports.detect_volume_spikes(Capture(spark, data_dir).silver.read())


VOLUME_SPIKES_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT {sql.WINDOW_START} AS window_start, trader_id, count(*) AS trade_count,
       coalesce(sum(count(*)) OVER (
           PARTITION BY trader_id ORDER BY window_start
           RANGE BETWEEN INTERVAL 2 HOUR PRECEDING AND INTERVAL 15 MINUTE PRECEDING
       ), 0) / 8 AS baseline
FROM silver GROUP BY 1, 2 QUALIFY trade_count >= 5 AND trade_count > 3 * baseline
"""


def gold_lineage_ranges(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the source topic offset ranges of each Gold row, for audits and targeted replays."""
    return reports.compute_lineage_ranges(Capture(spark, data_dir).silver.read())


LINEAGE_RANGES_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT {sql.WINDOW_START} AS window_start, trader_id, topic, "partition", count(*) AS trade_count,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max(ingestion_time) AS complete_at
FROM silver GROUP BY ALL
"""


def active_traders_approx(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate distinct traders per window, per day and overall from stored window sketches."""
    workspace = Workspace(spark, "active-traders")
    sketch_table = workspace.table("sketches", monitors.TRADER_SKETCHES)
    with workspace.run_once() as runner:
        monitors.start_trader_sketches(
            runner, Capture(spark, data_dir).silver, sketch_table
        )
    return sketches.estimate_active_traders(sketch_table.read())


def trader_dimension_current(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream Silver into the trader dimension table and return the current row per trader."""
    workspace = Workspace(spark, "traders")
    table = totals.traders_table(workspace / "traders")
    with workspace.run_once() as runner:
        totals.start_traders(runner, Capture(spark, data_dir).silver, table)
    return totals.read_current_traders(table)


CURRENT_TRADERS_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT trader_id,
       last(broker ORDER BY trade_timestamp, trade_id) FILTER (broker IS NOT NULL) AS broker,
       last(source ORDER BY trade_timestamp, trade_id) FILTER (source IS NOT NULL) AS source,
       min(trade_timestamp) AS first_trade_at, max(trade_timestamp) AS last_trade_at,
       count(*) AS trade_count
FROM silver GROUP BY trader_id
"""


def trader_positions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stream Silver and return the net position and cash flow per trader and symbol."""
    workspace = Workspace(spark, "positions")
    table = totals.positions_table(workspace / "positions")
    with workspace.run_once() as runner:
        totals.start_positions(runner, Capture(spark, data_dir).silver, table)
    return totals.current_positions(table)


POSITIONS_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT trader_id, symbol,
       sum(if(side = 'BUY', quantity, 0))::BIGINT AS bought,
       sum(if(side = 'SELL', quantity, 0))::BIGINT AS sold, bought - sold AS net_quantity,
       (-sum({sql.EXACT_PRICE} * {_SIGNED_QUANTITY}))::DOUBLE AS net_cash,
       max(trade_timestamp) AS last_trade_at
FROM silver WHERE symbol IS NOT NULL GROUP BY trader_id, symbol
"""


def running_position(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each trade with its trader's running position and cumulative volume after it."""
    return positions.compute_running_positions(Capture(spark, data_dir).silver.read())


RUNNING_POSITIONS_SQL = f"""
SELECT trade_id, trader_id, symbol,
       if(symbol IS NULL, NULL, sum({_SIGNED_QUANTITY}) OVER (
           PARTITION BY trader_id, symbol ORDER BY trade_timestamp, trade_id
       ))::BIGINT AS net_position,
       (sum(quantity) OVER (PARTITION BY trader_id ORDER BY trade_timestamp, trade_id))::BIGINT
           AS trader_volume
FROM silver_trades
"""


def fifo_realized_profit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute realized profit per trader and symbol using FIFO lot matching."""
    return positions.compute_fifo_profits(Capture(spark, data_dir).silver.read())


FIFO_PROFITS_SQL = f"""
WITH lots AS (
    SELECT *, {sql.EXACT_PRICE} AS unit_price, sum(quantity) OVER (
               PARTITION BY trader_id, symbol, side ORDER BY trade_timestamp, trade_id
           )::BIGINT AS upto
    FROM silver_trades WHERE symbol IS NOT NULL),
pairs AS (
    SELECT trader_id, symbol, sell.unit_price - buy.unit_price AS gain,
           (least(buy.upto, sell.upto)
            - greatest(buy.upto - buy.quantity, sell.upto - sell.quantity)) AS units
    FROM lots buy JOIN lots sell USING (trader_id, symbol)
    WHERE buy.side = 'BUY' AND sell.side = 'SELL' AND units > 0),
matched AS (
    SELECT trader_id, symbol, sum(units) AS units, sum(gain * units::INT) AS profit
    FROM pairs GROUP BY ALL)
SELECT trader_id, symbol, coalesce(units, 0)::BIGINT AS matched_quantity,
       coalesce(profit, 0)::DOUBLE AS realized_profit, sum({_SIGNED_QUANTITY})::BIGINT AS open_quantity
FROM lots LEFT JOIN matched USING (trader_id, symbol) GROUP BY ALL
"""


def average_cost_basis(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the final position and moving-average cost basis per trader and symbol."""
    return positions.compute_average_costs(Capture(spark, data_dir).silver.read())


def daily_mark_to_market(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Value each position at the daily closing price and compute its daily profit."""
    capture = Capture(spark, data_dir)
    table = valuations_table(Workspace(spark, "mark-to-market") / "valuations")
    mark_to_market(capture.silver.read(), capture.listed_symbols.read(), table)
    return table.read()


DAILY_VALUATIONS_SQL = f"""
WITH {sql.SILVER_CTE},
days AS (SELECT DISTINCT trade_timestamp::DATE AS trade_date FROM listed),
so_far AS (
    SELECT *, trade_timestamp::DATE = trade_date AS is_today
    FROM days JOIN listed ON trade_timestamp::DATE <= trade_date),
closes AS (
    SELECT trade_date, symbol, last(price ORDER BY trade_timestamp, trade_id) AS price
    FROM so_far GROUP BY trade_date, symbol),
holdings AS (
    SELECT trade_date, trader_id, symbol, bool_or(is_today) AS is_traded,
           sum({_SIGNED_QUANTITY})::BIGINT AS net_quantity,
           sum(if(is_today, -{_SIGNED_QUANTITY}, 0) * {sql.EXACT_PRICE}) AS cash
    FROM so_far GROUP BY trade_date, trader_id, symbol),
valued AS (SELECT *, net_quantity * {sql.EXACT_PRICE} AS value FROM holdings NATURAL JOIN closes)
SELECT trade_date, trader_id, symbol, net_quantity, price AS close_price,
       value::DOUBLE AS market_value, cash::DOUBLE AS day_cash,
       (cash + value - lag(value, 1, 0) OVER holding)::DOUBLE AS day_profit
FROM valued WINDOW holding AS (PARTITION BY trader_id, symbol ORDER BY trade_date)
QUALIFY is_traded OR lag(net_quantity) OVER holding <> 0
"""


def price_outliers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find trades in listed symbols whose price deviates more than 10% from the daily median."""
    return prices.find_off_market_trades(_read_listed_trades(Capture(spark, data_dir)))


OFF_MARKET_TRADES_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT trade_id, symbol, trade_timestamp::DATE AS trade_date, price,
       quantile_disc(price, 0.5) OVER day AS median_price
FROM listed WINDOW day AS (PARTITION BY symbol, trade_timestamp::DATE)
QUALIFY count(*) OVER day >= 3
    AND abs({sql.EXACT_PRICE} - median_{sql.EXACT_PRICE}) * 10 > median_{sql.EXACT_PRICE}
"""


def price_band_clipping(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute a price band per listed symbol and day using iterative sigma clipping."""
    return prices.compute_sigma_clipped_bands(
        _read_listed_trades(Capture(spark, data_dir))
    )


def matched_trade_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count matches per trade. Unlike the matched pairs, the output stays small during a burst."""
    return matching.count_matches(Capture(spark, data_dir).silver.read())


MATCH_COUNTS_SQL = f"""
SELECT trade_id, trader_id, symbol, side, count(*) AS match_count
FROM (SELECT unnest([buy_trade_id, sell_trade_id]) AS trade_id FROM ({MATCHED_PAIRS_SQL}))
JOIN silver_trades USING (trade_id) GROUP BY ALL
"""


def matched_trader_rings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the connected components of traders linked by matching buys and sells."""
    return matching.find_trader_rings(Capture(spark, data_dir).silver.read())


TRADER_RINGS_SQL = f"""
WITH RECURSIVE pairs AS (
    SELECT * FROM ({MATCHED_PAIRS_SQL})
    WHERE NOT self_trade AND buyer_id NOT IN ('', 'null') AND seller_id NOT IN ('', 'null')),
links(trader_id, partner_id) AS (
    SELECT DISTINCT unnest([buyer_id, seller_id]), unnest([seller_id, buyer_id]) FROM pairs),
reach(trader_id, origin) AS (
    SELECT trader_id, trader_id FROM links
    UNION
    SELECT partner_id, origin FROM reach JOIN links USING (trader_id) WHERE origin < partner_id)
SELECT trader_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, partner_count
FROM (SELECT trader_id, min(origin) AS ring_id FROM reach GROUP BY ALL)
JOIN (SELECT trader_id, count(*) AS partner_count FROM links GROUP BY ALL) USING (trader_id)
"""


def _read_listed_trades(capture: Capture) -> DataFrame:
    return filter_listed_symbols(capture.silver.read(), capture.listed_symbols.read())
