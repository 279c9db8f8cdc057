"""Trade surveillance: match buys and sells of the same lot within seconds and link their traders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import to_micros, period_number
from tapeline.scaling.components import (
    symmetrize_edges,
    connected_components,
    with_group_aggregate,
)
from tapeline.scaling.scratch import materialize
from tapeline.scaling.slices import Slices, sum_before
from tapeline.scaling.tiles import Tiles
from tapeline.schemas.layers import PLACEHOLDER_TRADERS

LOT_KEY = ["symbol", "exchange", "price", "quantity"]
MATCH_INPUT = (*LOT_KEY, "side", "trade_id", "trader_id", "trade_timestamp")
MATCH_GAP = timedelta(seconds=5)
_GAPS_PER_SLOT = 4


def find_matched_pairs(
    trades: DataFrame, max_gap: timedelta = MATCH_GAP, is_new: Column | None = None
) -> DataFrame:
    """Return one row for each buy/sell pair of the same lot at most ``max_gap`` apart.

    If ``is_new`` is given, only pairs with at least one new trade are returned.
    """
    event_micros = F.unix_micros("trade_timestamp")
    point_intervals = trades.select(
        *LOT_KEY,
        "side",
        "trade_id",
        "trader_id",
        event_micros.alias("first"),
        event_micros.alias("last"),
        (F.lit(True) if is_new is None else is_new).alias("is_new"),
    )
    pairs = _join_nearby_intervals(
        point_intervals,
        _find_skewed_slots(trades, max_gap),
        max_gap,
        longest=timedelta(0),
    )
    return pairs.filter("buy_is_new OR sell_is_new").selectExpr(
        "buy_trade_id",
        "sell_trade_id",
        "buy_trader_id AS buyer_id",
        "sell_trader_id AS seller_id",
        "symbol",
        "quantity",
        "sell_first - buy_first AS gap_micros",
        "buy_trader_id = sell_trader_id AS self_trade",
    )


def find_trader_links(trades: DataFrame, max_gap: timedelta = MATCH_GAP) -> DataFrame:
    """Return distinct pairs of traders with a matching buy and sell, as ``high`` and ``low``.

    Self-links and placeholder traders are excluded. Instead of being paired individually, trades
    are first aggregated into one interval per trader, lot, side and period of ``max_gap``. Two
    such intervals contain a match if and only if they overlap or are at most ``max_gap`` apart.
    """
    tiles = _find_skewed_slots(trades, max_gap)
    pairs = _join_nearby_intervals(
        _build_activity_intervals(trades, max_gap), tiles, max_gap, longest=max_gap
    )
    return _to_distinct_links(pairs, "buy_trader_id", "sell_trader_id")


def find_spanning_links(trades: DataFrame, max_gap: timedelta = MATCH_GAP) -> DataFrame:
    """Return a subset of ``find_trader_links`` with the same connected components.

    Within a period, every buy of a lot matches every sell. An interval with any match in an
    adjacent period also matches the interval nearest their shared boundary. So each interval needs
    at most three links: to the opposite side's first interval in the same period and in the next,
    and to its last interval in the previous period.
    """
    intervals = materialize(_build_activity_intervals(trades, max_gap))
    gap_micros = to_micros(max_gap)
    opposite_side = (
        F.when(F.col("side") == "BUY", "SELL").otherwise("BUY").alias("side")
    )
    period_endpoints = intervals.groupBy(*LOT_KEY, opposite_side, "period").agg(
        F.min(F.struct("first", "trader_id")).alias("head"),
        F.max(F.struct("last", "trader_id")).alias("tail"),
    )
    offset = F.col("step")
    probes = intervals.withColumn("step", F.explode(F.lit([-1, 0, 1])))
    probes = probes.withColumn("period", F.col("period") + offset)
    distance = F.when(offset < 0, F.expr("first - tail.last")).otherwise(
        F.expr("head.first - last")
    )
    counterparty = F.when(offset < 0, F.col("tail.trader_id")).otherwise(
        F.col("head.trader_id")
    )
    matches = probes.join(
        materialize(period_endpoints), [*LOT_KEY, "side", "period"]
    ).filter(distance <= gap_micros)
    return _to_distinct_links(matches, "trader_id", counterparty)


def count_matches(trades: DataFrame, max_gap: timedelta = MATCH_GAP) -> DataFrame:
    """Count the matches of each trade that has any, without generating pairs.

    A running count of opposite-side trades along each lot's timeline is read at both ends of a
    trade's match window. The difference is its ``match_count``.
    """
    gap_micros = to_micros(max_gap)
    event_micros = F.unix_micros("trade_timestamp")
    # At equal timestamps, window starts sort before trades and window ends after (inclusive bounds).
    is_start, is_trade, is_end = (F.col("moment") == position for position in range(3))
    events = F.posexplode(
        F.array(event_micros - gap_micros, event_micros, event_micros + gap_micros)
    ).alias("moment", "time")
    output_cols = ["trade_id", "trader_id", "symbol", "side"]
    timeline = trades.dropna(subset="symbol").select(
        *dict.fromkeys([*output_cols, *LOT_KEY]), events
    )
    # Put each trade on its own side's timeline, and its window bounds on the opposite side's.
    timeline = timeline.withColumn("of_buys", (F.col("side") == "BUY") == is_trade)
    slices = Slices.cut(timeline, [*LOT_KEY, "of_buys"], ["time", "moment", "trade_id"])
    boundary_counts = slices.accumulate(
        sum_before("earlier", is_trade.cast("long"))
    ).filter(~is_trade)
    match_count = F.sum(
        F.when(is_start, -F.col("earlier")).when(is_end, F.col("earlier"))
    )
    return (
        boundary_counts.groupBy(*output_cols)
        .agg(match_count.alias("match_count"))
        .filter("match_count > 0")
    )


def find_trader_rings(trades: DataFrame, max_gap: timedelta = MATCH_GAP) -> DataFrame:
    """Return each linked trader's ring id, ring size and number of direct counterparties.

    A ring is a connected component, identified by its lowest trader id.
    """
    rings = connected_components(materialize(find_spanning_links(trades, max_gap)))
    members = with_group_aggregate(rings, "component", "node", F.sum, F.lit(1))
    links = symmetrize_edges(find_trader_links(trades, max_gap))
    partner_counts = links.groupBy("node").agg(F.count("*").alias("partner_count"))
    return members.join(partner_counts, "node").select(
        F.col("node").alias("trader_id"),
        F.col("component").alias("ring_id"),
        F.col("group_value").alias("ring_size"),
        "partner_count",
    )


def _build_activity_intervals(trades: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return the ``first`` and ``last`` trade time per non-placeholder trader, lot, side and period."""
    attributed_trades = trades.filter(~F.col("trader_id").isin(*PLACEHOLDER_TRADERS))
    event_micros = F.unix_micros("trade_timestamp")
    period = period_number("trade_timestamp", max_gap)
    return attributed_trades.groupBy(
        *LOT_KEY, "side", "trader_id", period.alias("period")
    ).agg(F.min(event_micros).alias("first"), F.max(event_micros).alias("last"))


def _to_distinct_links(pairs: DataFrame, *trader_cols: Column | str) -> DataFrame:
    links = pairs.select(
        F.greatest(*trader_cols).alias("high"), F.least(*trader_cols).alias("low")
    )
    return links.filter(F.col("high") != F.col("low")).distinct()


def _join_nearby_intervals(
    intervals: DataFrame, tiles: Tiles, max_gap: timedelta, longest: timedelta
) -> DataFrame:
    """Join buy and sell intervals of the same lot that are at most ``max_gap`` apart.

    An interval spans ``first`` to ``last``, in microseconds, and must not exceed ``longest``. Its
    columns are prefixed with ``buy_`` or ``sell_``. The join key includes a time slot, which spreads
    a hot lot across slots and limits comparisons to nearby intervals. A sell is assigned to the slot
    where it starts, and a buy is replicated to the one or two slots where a match could start.
    """
    gap_micros = to_micros(max_gap)
    start = F.col("first")
    end = F.col("last")

    def select_side(side: str, slot: Column) -> DataFrame:
        value_cols = [
            name for name in intervals.columns if name not in (*LOT_KEY, "side")
        ]
        prefixed_cols = [
            F.col(name).alias(f"{side.lower()}_{name}") for name in value_cols
        ]
        return intervals.filter(F.col("side") == side).select(
            *LOT_KEY, slot.alias("slot"), *prefixed_cols
        )

    candidate_slots = F.sequence(
        _time_slot(start - gap_micros - to_micros(longest), max_gap),
        _time_slot(end + gap_micros, max_gap),
    )
    pairs = tiles.join(
        select_side("BUY", F.explode(candidate_slots)),
        select_side("SELL", _time_slot(start, max_gap)),
    )
    return pairs.filter(
        F.expr("greatest(sell_first - buy_last, buy_first - sell_last)") <= gap_micros
    )


def _find_skewed_slots(trades: DataFrame, max_gap: timedelta) -> Tiles:
    """Find skewed (slot, lot) join keys that are too large for a single task."""
    bucketed = trades.withColumn(
        "slot", _time_slot(F.unix_micros("trade_timestamp"), max_gap)
    )
    return Tiles.measure(bucketed, ["slot", *LOT_KEY], is_left=F.col("side") == "BUY")


def _time_slot(time_micros: Column, max_gap: timedelta) -> Column:
    return F.floor(time_micros / (_GAPS_PER_SLOT * to_micros(max_gap)))
