"""Tests for monetary aggregations, using Python's Decimal as the reference."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tapeline.functions import money
from tapeline.schemas.layers import DOUBLE, INT, columns
from tests.support.rows import make_df

INT_MAX = 2**31 - 1
TRADE_SCHEMA = columns(group=INT, price=DOUBLE, quantity=INT)


def round_half_up(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(10) ** -places, ROUND_HALF_UP)


def compute_group_totals(
    spark, groups: list[list[tuple[float, int]]]
) -> list[tuple[float, float, float]]:
    rows = [
        {"group": group_id, "price": price, "quantity": quantity}
        for group_id, trades in enumerate(groups)
        for price, quantity in trades
    ]
    total_value = money.sum_values(F.col("quantity"))
    totals_df = (
        money.with_price_parts(make_df(spark, rows, TRADE_SCHEMA))
        .groupBy("group")
        .agg(
            money.mean_to_cents(money.sum_prices(), F.count("*")),
            money.round_to_cents(total_value),
            money.amount_to_double(total_value),
        )
    )
    return [tuple(row[1:]) for row in totals_df.orderBy("group").collect()]


def exact_results(trades: list[tuple[float, int]]) -> tuple[float, float, float]:
    with localcontext(prec=60):
        prices = [round_half_up(Decimal(repr(price)), 6) for price, _ in trades]
        total_value = sum(
            price * quantity for price, (_, quantity) in zip(prices, trades)
        )
        return (
            float(round_half_up(sum(prices) / len(prices), 2)),
            float(round_half_up(total_value, 2)),
            float(total_value),
        )


def test_rounds_half_up_without_overflow(spark):
    groups = [
        [(100.00, 10), (200.01, 1)],
        [(1.005, 1)],
        [(0.0000005, INT_MAX), (0.0000004, INT_MAX)],
        [(10.0000005, 1_000_000)],
        [(999_999_999_999.5, INT_MAX)] * 5000,
        [(1_000_000_000_000.125, 1)],
        [(1e20, 3), (0.005, 1), (1e20, -3)],
        [(9044.1, INT_MAX), (9044.1, -INT_MAX), (0.000001, -3)],
    ]
    assert compute_group_totals(spark, groups) == list(map(exact_results, groups))


# At 17 or more digits, Java and Python can format the same double as different decimals.
@pytest.mark.parametrize("digits", [11.9, 15.9])
def test_random_prices_match_decimal_across_magnitudes(spark, digits):
    rng = random.Random(0)

    def generate_trade() -> tuple[float, int]:
        price = round(10 ** rng.uniform(-6, digits), rng.randrange(9)) or 1.0
        return price, rng.randint(-INT_MAX, INT_MAX) >> rng.randrange(31)

    groups = [[generate_trade() for _ in range(rng.randint(1, 20))] for _ in range(300)]
    assert compute_group_totals(spark, groups) == list(map(exact_results, groups))


def test_extreme_prices_fall_back_to_double_arithmetic(spark):
    (result,) = compute_group_totals(spark, [[(1e300, 2), (4e12, 1), (10.0, 1)]])
    assert result == pytest.approx((1e300 / 3, 2e300, 2e300))
