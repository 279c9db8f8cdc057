"""Tests for each validation rule, its boundary values, and rows that fail several rules."""

from __future__ import annotations

import math

from tapeline.operators.rules import Rule, Rules, flatten
from tapeline.schemas import layers
from tests.support.rows import at, bronze_row, make_df

CASES = [
    ({}, None),
    ({"trade_id": None}, "missing_trade_id"),
    ({"trade_id": ""}, None),
    ({"trader_id": None}, "missing_trader_id"),
    ({"trader_id": "null"}, None),
    ({"symbol": None}, None),
    ({"price": None}, "invalid_price_type"),
    ({"price": 0.0}, "invalid_price_value"),
    ({"price": math.nan}, "invalid_price_value"),
    ({"price": math.inf}, "invalid_price_value"),
    ({"quantity": None}, "invalid_quantity_type"),
    ({"quantity": 0}, "invalid_quantity_value"),
    ({"trade_timestamp": "soon"}, "invalid_trade_timestamp"),
    ({"clock": "10:00:05"}, None),
    ({"clock": "10:00:05.000001"}, "future_trade_timestamp"),
    ({"side": "buy"}, "invalid_side"),
    ({"side": None}, "invalid_side"),
    ({"exchange": "UNKNOWN"}, "invalid_exchange"),
    (
        {"price": -1.0, "quantity": None, "side": "UNKNOWN"},
        "invalid_price_value, invalid_quantity_type, invalid_side",
    ),
]


def get_rejection_reasons(
    spark, rules: Rules, overrides: list[dict]
) -> list[str | None]:
    """Return each row's rejection reasons, or None if valid. Each row must be in exactly one output."""
    rows = [bronze_row(arrived=at("10:00:05"), **override) for override in overrides]
    trades_df = flatten(make_df(spark, rows, layers.BRONZE))
    valid = [(row.offset, None) for row in rules.valid(trades_df).collect()]
    rejected = [
        (row.offset, row.dlq_reason) for row in rules.rejected(trades_df).collect()
    ]
    assert len(valid + rejected) == len(rows)
    return [dict(valid + rejected)[row["offset"]] for row in rows]


def test_standard_rules(spark):
    overrides, reasons = map(list, zip(*CASES))
    assert get_rejection_reasons(spark, Rules(), overrides) == reasons


def test_custom_rules_are_appended_without_mutating_standard_rules(spark):
    standard = Rules()
    strict = standard.plus(
        Rule("size_ok", "quantity <= 100", "oversized", "quantity_type_ok")
    )
    overrides = [{"quantity": 101}, {"quantity": 101, "side": None}, {"quantity": None}]
    reasons = ["oversized", "invalid_side, oversized", "invalid_quantity_type"]
    assert get_rejection_reasons(spark, strict, overrides) == reasons
    assert get_rejection_reasons(spark, standard, overrides[:1]) == [None]
