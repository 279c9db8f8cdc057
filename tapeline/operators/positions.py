"""Positions, average cost and realized profit, computed per trader in event-time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions import money
from tapeline.scaling.slices import (
    EDGE_COLUMN,
    SLICE_COLUMN,
    Slices,
    group_sum,
    sum_before,
)
from tapeline.schemas.layers import EVENT_ORDER

POSITION_KEYS = ("trader_id", "symbol")


def quantity_for_side(side: str) -> Column:
    """Return the quantity for trades on the given side, and 0 otherwise."""
    return F.when(F.col("side") == side, F.col("quantity")).otherwise(0)


def signed_quantity() -> Column:
    """Return the trade quantity, positive for buys and negative for sells."""
    return quantity_for_side("BUY") - quantity_for_side("SELL")


def filter_non_null_symbols(trades: DataFrame) -> DataFrame:
    """Drop trades with a null symbol, which cannot be assigned to a position."""
    return trades.filter(F.col("symbol").isNotNull())


def compute_running_positions(trades: DataFrame) -> DataFrame:
    """Compute the trader's net position in the symbol and cumulative volume after each trade."""
    running_totals = Slices.cut(trades, ["trader_id"], EVENT_ORDER).accumulate(
        sum_before("position", signed_quantity(), within=["symbol"]),
        sum_before("volume", F.col("quantity")),
    )
    position = F.col("position") + signed_quantity()
    return running_totals.select(
        "trade_id",
        *POSITION_KEYS,
        F.when(F.col("symbol").isNotNull(), position).alias("net_position"),
        (F.col("volume") + F.col("quantity")).alias("trader_volume"),
    )


def compute_fifo_profits(trades: DataFrame) -> DataFrame:
    """Compute realized profit per trader and symbol using FIFO matching.

    Individual lots need not be paired: if m units are matched, the profit is the value of the
    first m units sold minus the value of the first m bought.
    """
    running_totals = Slices.cut(
        filter_non_null_symbols(trades), POSITION_KEYS, EVENT_ORDER
    ).accumulate(
        sum_before("bought_before", quantity_for_side("BUY")),
        sum_before("sold_before", quantity_for_side("SELL")),
        group_sum("bought", quantity_for_side("BUY")),
        group_sum("sold", quantity_for_side("SELL")),
    )
    total_matched = F.least("bought", "sold")

    def matched_units(side: str, prior_total_col: str) -> Column:
        return F.greatest(
            F.least(total_matched - F.col(prior_total_col), quantity_for_side(side)),
            F.lit(0),
        ).cast("int")

    signed_units = matched_units("SELL", "sold_before") - matched_units(
        "BUY", "bought_before"
    )
    return (
        money.with_price_parts(running_totals)
        .groupBy(*POSITION_KEYS)
        .agg(
            F.max(total_matched).alias("matched_quantity"),
            money.amount_to_double(money.sum_values(signed_units)).alias(
                "realized_profit"
            ),
            F.sum(signed_quantity()).alias("open_quantity"),
        )
    )


def compute_average_costs(trades: DataFrame) -> DataFrame:
    """Compute the final position (long or short) and its average cost per trader and symbol.

    Given the prior position, each trade is an affine update of the form
    ``cost * exp(log_kept) + added``. Composing affine updates yields another affine update, so
    they are reduced within slices and then across slices, instead of sequentially in one task.
    """
    slices = Slices.cut(filter_non_null_symbols(trades), POSITION_KEYS, EVENT_ORDER)
    positions = slices.accumulate(sum_before("before", signed_quantity()))
    prev_position = F.col("before")
    new_position = F.col("before") + signed_quantity()
    is_flip = F.signum(prev_position) * F.signum(new_position) < 0
    resets_cost = (prev_position == 0) | is_flip
    is_increase = ~resets_cost & (F.abs(new_position) > F.abs(prev_position))
    trade_weight = (
        F.when(resets_cost, 1.0)
        .when(is_increase, F.col("quantity") / F.abs(new_position))
        .otherwise(0.0)
    )
    steps = positions.withColumns(
        {
            "restarts": resets_cost,
            "log_kept": F.when(
                is_increase, -F.log1p(F.col("quantity") / F.abs(prev_position))
            ).otherwise(0.0),
            "added": F.col("price") * trade_weight,
            "net_quantity": signed_quantity(),
            "flip_count": is_flip.cast("long"),
        }
    )
    per_slice = _compose_affine_steps(
        steps, [*POSITION_KEYS, SLICE_COLUMN, EDGE_COLUMN], EVENT_ORDER
    )
    return _compose_affine_steps(per_slice, POSITION_KEYS, [SLICE_COLUMN]).select(
        *POSITION_KEYS,
        "net_quantity",
        F.when(F.col("net_quantity") != 0, F.col("added")).alias("average_cost"),
        "flip_count",
    )


def _compose_affine_steps(
    steps: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compose each group's affine steps, scaling each additive term by the decay of later steps."""
    later_steps = (
        Window.partitionBy(*keys)
        .orderBy(*map(F.desc, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    decay = F.exp(F.coalesce(F.sum("log_kept").over(later_steps), F.lit(0.0)))
    contribution = F.when(F.max("restarts").over(later_steps), 0.0).otherwise(
        F.col("added") * decay
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("log_kept", "added", "net_quantity", "flip_count")
    ]
    scaled_steps = steps.withColumn("added", contribution)
    return scaled_steps.groupBy(*keys).agg(F.max("restarts").alias("restarts"), *sums)
