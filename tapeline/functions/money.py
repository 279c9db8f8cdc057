"""Exact monetary sums that don't depend on Spark's aggregation order.

Prices use six decimal places. Spark sums high-precision decimals as big integers, which more than
doubles the cost of a Gold row, and an overflow permanently fails the stream. An *amount* is
therefore a struct of longs, one per base-1,000,000 digit, that are summed separately. They are
only combined for the final result, which is rounded once.

Every finite price is valid. Prices with 25 or more digits, whose trade values would overflow a
decimal, are summed separately as doubles in the amount's ``excess`` field.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.schemas.layers import DOUBLE, LONG, columns

_DIGITS = (
    "millionths",
    "units",
    "millions",
    "trillions",
    "quintillions",
    "septillions",
)
AMOUNT = columns(**dict.fromkeys(_DIGITS, LONG), excess=DOUBLE)
EXACT_DECIMAL_TYPE = "decimal(38,6)"

_MILLION, _TRILLION = 10**6, 10**12
# Below this limit, a price in millionths is well within a double's exact integer range.
_FAST_PATH_PRICE_LIMIT = 1e9
# SQL expressions mapping the ``with_price_parts`` columns to the low-order digits of an amount.
_PRICE_DIGITS = (
    f"price_millionths % {_MILLION}",
    f"price_millionths div {_MILLION} % {_MILLION}",
    f"price_millionths div {_TRILLION}",
    f"price_trillions % {_MILLION}",
    f"price_trillions div {_MILLION}",
)


def to_millionths(price: Column) -> Column:
    """Convert a price to integer millionths, rounded half up; null for a trillion or more.

    Casting to decimal goes through a string, so the fast path avoids it if no rounding is needed.
    """
    scaled = F.rint(price * _MILLION)
    is_exact = (price < _FAST_PATH_PRICE_LIMIT) & (scaled / _MILLION == price)
    rounded = (price.cast("decimal(18,6)") * _MILLION).cast("long")
    return F.when(is_exact, scaled.cast("long")).when(price < _TRILLION, rounded)


def with_price_parts(trades: DataFrame) -> DataFrame:
    """Split the price into ``price_trillions`` and ``price_millionths`` for the aggregates below."""
    price = F.col("price")
    is_small = price < _TRILLION
    decimal_price = price.try_cast("decimal(30,6)")
    remainder = (decimal_price % _TRILLION * _MILLION).cast("long")
    return trades.withColumns(
        {
            "price_millionths": F.when(is_small, to_millionths(price)).otherwise(
                remainder
            ),
            "price_trillions": F.when(is_small, 0).otherwise(
                _integer_divide(decimal_price, _TRILLION)
            ),
        }
    )


def sum_prices() -> Column:
    """Sum prices into an amount. Requires the ``with_price_parts`` columns."""
    return _sum_parts(*map(F.expr, _PRICE_DIGITS), F.lit(0), _overflow_price())


def sum_values(quantity: Column) -> Column:
    """Sum price times a 32-bit quantity into an amount. Requires the ``with_price_parts`` columns."""
    products = [F.expr(digit) * quantity for digit in _PRICE_DIGITS]
    carries = [F.lit(0), *(_integer_divide(product, _MILLION) for product in products)]
    digits = [product % _MILLION + carry for product, carry in zip(products, carries)]
    return _sum_parts(*digits, carries[-1], _overflow_price() * quantity)


def merge_amounts(amount: Column) -> Column:
    """Sum a column of amounts into a single amount."""
    return _sum_parts(*(amount[name] for name in AMOUNT.names))


def amount_to_decimal(amount: Column) -> Column:
    """Convert an amount to ``EXACT_DECIMAL_TYPE``, or null on overflow."""
    return F.when(amount["excess"] == 0, _as_decimal(amount))


def amount_to_double(amount: Column) -> Column:
    """Convert an amount to the nearest double."""
    return (
        F.coalesce(_as_decimal(amount).cast("double"), _as_double(amount))
        + amount["excess"]
    )


def round_to_cents(amount: Column) -> Column:
    """Convert an amount to a double, rounded half up to two decimal places."""
    rounded = F.round(_as_decimal(amount), 2).cast("double")
    return F.coalesce(rounded, _as_double(amount)) + amount["excess"]


def mean_to_cents(amount: Column, count: Column) -> Column:
    """Divide a non-negative amount by a count, rounding half up to two decimal places.

    Uses digit-by-digit long division, since decimal division would round twice.
    """
    quotients, remainder = [], F.lit(0)
    for name in ("quintillions", "trillions", "millions"):
        dividend = remainder * _MILLION + amount[name]
        quotients.append(_integer_divide(dividend, count))
        remainder = dividend % count
    with_half_cents = _integer_divide(amount["millionths"] + count * 5000, 10_000)
    cents = _integer_divide(
        (remainder * _MILLION + amount["units"]) * 100 + with_half_cents, count
    )
    decimal_mean = _combine_digits(quotients) * _MILLION + cents * F.lit(
        Decimal("0.01")
    )
    mean = F.when(F.greatest(*quotients) == 0, cents / 100).otherwise(
        decimal_mean.cast("double")
    )
    return mean + amount["excess"] / count


def _overflow_price() -> Column:
    return F.when(F.isnull("price_trillions"), F.col("price"))


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _sum_parts(*parts: Column) -> Column:
    sums = (F.coalesce(F.sum(part), F.lit(0)) for part in parts)
    return F.struct(
        *(total.alias(name) for total, name in zip(sums, AMOUNT.names, strict=True))
    )


def _combine_digits(digits: list[Column], spark_type: str = "decimal(19,0)") -> Column:
    """Combine base-1,000,000 digits, most significant first, into a single number."""
    most_significant = digits[0].cast(spark_type)
    return reduce(
        lambda acc, digit: acc * _MILLION + digit, digits[1:], most_significant
    )


def _as_decimal(amount: Column) -> Column:
    """Convert to decimal, skipping the high-order digits in the common case where they are zero."""
    *high_digits, millions, units, millionths = (
        amount[name] for name in reversed(_DIGITS)
    )
    is_small = reduce(Column.bitwiseOR, high_digits) == 0
    total_millions = _combine_digits([*high_digits, millions]).try_cast("decimal(25,0)")
    total_units = (
        F.when(is_small, millions).otherwise(total_millions) * _MILLION + units
    )
    return (total_units + millionths * F.lit(Decimal("0.000001"))).cast(
        EXACT_DECIMAL_TYPE
    )


def _as_double(amount: Column) -> Column:
    return _combine_digits([amount[name] for name in reversed(_DIGITS)], "double")
