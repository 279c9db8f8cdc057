"""Mark-to-market valuation: end-of-day position values and daily profit and loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeline.functions import money
from tapeline.functions.times import utc_date
from tapeline.operators.positions import POSITION_KEYS, signed_quantity
from tapeline.scaling.scratch import materialize, materialize_with_metrics
from tapeline.scaling.sizing import broadcast_if_small
from tapeline.schemas.layers import DATE, DOUBLE, EVENT_ORDER, LONG, STRING, columns

VALUATIONS = columns(
    trade_date=DATE,
    trader_id=STRING,
    symbol=STRING,
    net_quantity=LONG,
    close_price=DOUBLE,
    market_value=DOUBLE,
    day_cash=DOUBLE,
    day_profit=DOUBLE,
)


def compute_daily_valuations(trades: DataFrame) -> DataFrame:
    """Return a valuation per trader, symbol and trading day with a trade or an opening position.

    Trading days are the UTC dates with any trade. A symbol's close is its latest price to date.
    Trades are aggregated by day first, so each window partition has at most one row per day.
    """
    by_day = money.with_price_parts(trades).groupBy(
        *POSITION_KEYS, utc_date("trade_timestamp").alias("trade_date")
    )
    daily_totals = materialize(
        by_day.agg(
            F.sum(signed_quantity()).alias("change"),
            money.sum_values(-signed_quantity()).alias("cash"),
            F.max(F.struct(*EVENT_ORDER, "price")).alias("last"),
        )
    )
    day_index = F.row_number().over(Window.orderBy("trade_date"))
    trading_days, (day_count,) = materialize_with_metrics(
        daily_totals.select("trade_date").distinct().withColumn("day", day_index),
        [F.count("*")],
    )
    trading_days = broadcast_if_small(trading_days)
    indexed_totals = daily_totals.join(trading_days, "trade_date").drop("trade_date")

    def forward_fill(df: DataFrame, window: WindowSpec, condition: Column) -> DataFrame:
        """Forward-fill rows matching ``condition``. ``age`` is trading days since the source row."""
        end_day = F.when(
            condition, F.lead("day", default=day_count + 1).over(window) - 1
        )
        day_ranges = df.withColumn(
            "day", F.sequence("day", end_day.otherwise(F.col("day")))
        )
        other_cols = [name for name in df.columns if name != "day"]
        return day_ranges.select(*other_cols, F.posexplode("day").alias("age", "day"))

    symbol_window = Window.partitionBy("symbol").orderBy("day")
    closes = indexed_totals.groupBy("symbol", "day").agg(
        F.max("last")["price"].alias("close_price")
    )
    closes = forward_fill(closes, symbol_window, condition=F.lit(True)).drop("age")
    closes = closes.withColumn(
        "last_close", F.lag("close_price", default=0.0).over(symbol_window)
    )

    position_window = Window.partitionBy(*POSITION_KEYS).orderBy("day")
    net_quantity = F.col("net_quantity")
    positions = indexed_totals.drop("last").withColumn(
        "net_quantity", F.sum("change").over(position_window)
    )
    priced_positions = forward_fill(
        positions, position_window, condition=net_quantity != 0
    ).join(broadcast_if_small(materialize(closes)), ["symbol", "day"])
    return (
        priced_positions.join(trading_days, "day")
        .withColumns(_amount_columns())
        .select(*VALUATIONS.names)
    )


def _amount_columns() -> dict[str, Column]:
    """Build the monetary columns using decimal arithmetic, falling back to doubles on overflow."""
    has_trades = F.col("age") == 0
    net_quantity = F.col("net_quantity")
    amount = F.col("cash")
    opening_quantity = F.when(has_trades, net_quantity - F.col("change")).otherwise(
        net_quantity
    )

    def compute_value_and_profit(
        numeric_type: str, cash: Column
    ) -> tuple[Column, Column]:
        value = F.try_multiply(
            F.col("close_price").try_cast(numeric_type), net_quantity
        )
        opening_value = F.try_multiply(
            F.col("last_close").try_cast(numeric_type), opening_quantity
        )
        return value, F.try_add(
            F.try_subtract(value, opening_value), F.when(has_trades, cash).otherwise(0)
        )

    decimal_cols = compute_value_and_profit(
        money.EXACT_DECIMAL_TYPE, money.amount_to_decimal(amount)
    )
    double_cols = compute_value_and_profit("double", money.amount_to_double(amount))
    value, profit = (
        F.coalesce(exact.cast("double"), approx)
        for exact, approx in zip(decimal_cols, double_cols)
    )
    cash = F.when(has_trades, money.amount_to_double(amount)).otherwise(0.0)
    return {"market_value": value, "day_cash": cash, "day_profit": profit}
