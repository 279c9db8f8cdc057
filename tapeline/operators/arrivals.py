"""Deduplicate and upsert trades by trade id.

These operators rank each trade's rows and keep the top one or two. Spark also applies that limit
before the shuffle, so each task emits at most that many rows per trade, however often it is
duplicated. A trade's existing state is included in the same ranking as a *marker*: one narrow row
that sorts first. This avoids a join and a second shuffle of the wide rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeline.scaling.bloom import apply_bloom_filter
from tapeline.scaling.scratch import materialize
from tapeline.scaling.sizing import broadcast_if_small
from tapeline.schemas.layers import ARRIVAL_ORDER

Order = Sequence[str | Column]

BROADCAST_ID_BYTES = 8 << 20
_ID_OVERHEAD_BYTES = 48
_IS_MARKER = "_is_marker"


def get_first_arrivals(trades: DataFrame, order: Order = ARRIVAL_ORDER) -> DataFrame:
    """Deduplicate trades, keeping the first row in ``order`` for each trade id."""
    return _filter_top_ranks(
        trades, _ranking_window(map(F.asc, order)), places=1
    ).select(*trades.columns)


def union_with_markers(trades: DataFrame, markers: DataFrame) -> DataFrame:
    """Union trades with markers. Expects at most one per trade, with a subset of its columns."""
    return trades.withColumn(_IS_MARKER, F.lit(False)).unionByName(
        markers.withColumn(_IS_MARKER, F.lit(True)), allowMissingColumns=True
    )


def get_marked_first_arrivals(
    rows: DataFrame, order: Order = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first arrival of each trade with a marker in ``union_with_markers`` output."""
    window = _ranking_window([F.desc(_IS_MARKER), *map(F.asc, order)])
    ranked = _filter_top_ranks(rows, window, places=2)
    flagged = ranked.withColumn("_follows_marker", F.lag(_IS_MARKER).over(window))
    return flagged.filter("_follows_marker").select(*rows.columns).drop(_IS_MARKER)


def get_unmarked_first_arrivals(
    rows: DataFrame, order: Order = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first arrival of each trade without a marker in ``union_with_markers`` output."""
    first_rows = _filter_top_ranks(
        rows, _ranking_window([F.desc(_IS_MARKER), *map(F.asc, order)]), places=1
    )
    return first_rows.filter(~F.col(_IS_MARKER)).select(*rows.columns).drop(_IS_MARKER)


def unknown_first_arrivals(
    news: DataFrame, stored: DataFrame, order: Order = ARRIVAL_ORDER
) -> DataFrame:
    """Return the first arrival of each trade in ``news`` whose id is not in ``stored``."""
    existing_ids = prefilter_by_trade_ids(stored.select("trade_id"), news)
    return get_unmarked_first_arrivals(union_with_markers(news, existing_ids), order)


def amendments(
    news: DataFrame, stored: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Return each trade's latest incoming row, if it arrived after the stored row or none exists.

    Adds the stored row's event time as ``replaced_timestamp``, which is null for a new trade.
    Pass ``ids``, containing at least the trade ids of ``news``, to evaluate ``news`` only once.
    """
    existing = stored.select("trade_id", "trade_timestamp", *ARRIVAL_ORDER)
    existing = prefilter_by_trade_ids(existing, news if ids is None else ids)
    window = _ranking_window([F.desc(_IS_MARKER), *map(F.desc, ARRIVAL_ORDER)])
    is_marker = F.col(_IS_MARKER)
    arrival = F.struct(*ARRIVAL_ORDER)
    ranked = _filter_top_ranks(
        union_with_markers(news, existing), window, places=2
    ).withColumns(
        {
            "_held_arrival": F.lag(F.when(is_marker, arrival)).over(window),
            "replaced_timestamp": F.lag("trade_timestamp").over(window),
        }
    )
    is_new_trade = (F.col("_place") == 1) & ~is_marker
    upserts = ranked.filter(is_new_trade | (arrival > F.col("_held_arrival")))
    return upserts.select(*news.columns, "replaced_timestamp")


def exclude_amended_trades(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Drop stored trades replaced by ``amendments``, avoiding a shuffle if few are replaced."""
    replaced_ids = changes.filter(F.col("replaced_timestamp").isNotNull()).select(
        "trade_id"
    )
    return stored.join(
        broadcast_if_small(materialize(replaced_ids)), "trade_id", "left_anti"
    )


def amended(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the stored trades with the output of ``amendments`` upserted."""
    return exclude_amended_trades(stored, changes).unionByName(
        changes.select(*stored.columns)
    )


def prefilter_by_trade_ids(stored: DataFrame, news: DataFrame) -> DataFrame:
    """Filter a large table to approximately the trade ids in ``news``, without shuffling it.

    The id range is pushed down to the scan, which skips old files when ids increase over time. If
    the ids' measured size is small enough, they are applied as a broadcast semi-join, and otherwise
    as a Bloom filter. Either way, few unrelated ids reach a downstream shuffle.
    """
    size = F.sum(F.octet_length("trade_id") + _ID_OVERHEAD_BYTES)
    min_id, max_id, id_bytes = news.agg(
        F.min("trade_id"), F.max("trade_id"), size
    ).first()
    in_range = stored.filter(F.col("trade_id").between(min_id, max_id))
    if (id_bytes or 0) > BROADCAST_ID_BYTES:
        return apply_bloom_filter(in_range, news, "trade_id")
    return in_range.join(F.broadcast(news.select("trade_id")), "trade_id", "left_semi")


def _ranking_window(order: Iterable[Column]) -> WindowSpec:
    """Build the window for ranking each trade's rows.

    The id hash comes first because sorting compares an 8-byte prefix first, which most ids share.
    """
    return Window.partitionBy("_id_hash", "trade_id").orderBy(*order)


def _filter_top_ranks(rows: DataFrame, window: WindowSpec, places: int) -> DataFrame:
    hashed = rows.withColumn("_id_hash", F.xxhash64("trade_id"))
    ranked = hashed.withColumn("_place", F.row_number().over(window))
    return ranked.filter(F.col("_place") <= places)
