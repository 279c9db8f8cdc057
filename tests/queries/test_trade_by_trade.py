"""Compare queries that have no SQL equivalent with pure-Python reference implementations."""

from __future__ import annotations

from tapeline.plans import traders, upkeep
from tests.support import by_hand
from tests.support.comparing import assert_same_rows
from tests.support.marks import parametrize_queries


@parametrize_queries(traders.average_cost_basis)
def test_average_cost(result, table):
    trades = [trade for trade in table("silver_trades") if trade["symbol"] is not None]
    trades_by_position = by_hand.group_rows(
        trades, lambda trade: (trade["trader_id"], trade["symbol"])
    )
    expected = [
        {"trader_id": trader, "symbol": symbol} | by_hand.average_cost(rows)
        for (trader, symbol), rows in trades_by_position.items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(traders.price_band_clipping, on=["medium", "odd"])
def test_price_bands(result, table):
    listed_symbols = {row["symbol"] for row in table("listed_symbols")}
    trades = [
        trade for trade in table("silver_trades") if trade["symbol"] in listed_symbols
    ]
    trades_by_symbol_day = by_hand.group_rows(
        trades, lambda trade: (trade["symbol"], trade["trade_timestamp"].date())
    )
    expected = [
        {"symbol": symbol, "trade_date": day}
        | by_hand.compute_clipped_band([t["price"] for t in rows])
        for (symbol, day), rows in trades_by_symbol_day.items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(upkeep.silver_compaction)
def test_compaction_preserves_daily_trades(result, table):
    trades_by_day = by_hand.group_rows(
        table("silver_trades"), lambda trade: trade["trade_timestamp"].date()
    )
    expected = [
        {
            "trade_date": day,
            "trade_count": len(trades),
            "trader_count": len({trade["trader_id"] for trade in trades}),
            "total_quantity": sum(trade["quantity"] for trade in trades),
            "first_trade_at": min(trade["trade_timestamp"] for trade in trades),
            "last_trade_at": max(trade["trade_timestamp"] for trade in trades),
            "file_count": 1,
        }
        for day, trades in trades_by_day.items()
    ]
    assert_same_rows(result, expected)
