"""Tests for schema validation of raw records. The malformed JSON is synthetic."""

from __future__ import annotations

import json

from tapeline.operators.records import validate_records, explode_schema_violations
from tapeline.schemas.avro import parse_schema, trade_schema
from tapeline.schemas.layers import LONG, STRING, columns
from tests.support.comparing import assert_same_rows
from tests.support.rows import make_df, make_trade

VALID_RECORD = json.dumps(make_trade())
NOT_OBJECT_ERRORS = {("record", "not_object")}


def make_trade_json(without: str = "", **overrides) -> str:
    return json.dumps(
        {
            name: value
            for name, value in make_trade(**overrides).items()
            if name != without
        }
    )


CASES = {
    VALID_RECORD: set(),
    make_trade_json(price=7, extra=[{"price": None}]): set(),
    make_trade_json(without="trader_id", quantity=None, metadata={}): set(),
    make_trade_json(without="price"): {("price", "absent")},
    make_trade_json(price=None, trader_id=None): {
        ("price", "null_value"),
        ("trader_id", "null_value"),
    },
    make_trade_json(price="7", symbol=7): {
        ("price", "wrong_type"),
        ("symbol", "wrong_type"),
    },
    make_trade_json(price=True): {("price", "wrong_type")},
    make_trade_json(quantity=7.0): {("quantity", "wrong_type")},
    make_trade_json(quantity=2**31): {("quantity", "wrong_type")},
    make_trade_json(side="buy", exchange=1): {
        ("side", "not_in_enum"),
        ("exchange", "wrong_type"),
    },
    make_trade_json(metadata=[]): {("metadata", "wrong_type")},
    make_trade_json(metadata={"version": "1"}): {("metadata.version", "wrong_type")},
    make_trade_json(price=float("nan")): NOT_OBJECT_ERRORS,
    VALID_RECORD[:-1]: NOT_OBJECT_ERRORS,
    VALID_RECORD + VALID_RECORD: NOT_OBJECT_ERRORS,
    f"{VALID_RECORD},1": NOT_OBJECT_ERRORS,
    f"[{VALID_RECORD}]": NOT_OBJECT_ERRORS,
    "": NOT_OBJECT_ERRORS,
    None: NOT_OBJECT_ERRORS,
}


def run_record_checks(spark, records, schema=trade_schema()):
    rows = [{"seq": seq, "record": record} for seq, record in enumerate(records)]
    return validate_records(
        make_df(spark, rows, columns(seq=LONG, record=STRING)), schema
    )


def test_reports_each_schema_violation(spark):
    violations = explode_schema_violations(
        run_record_checks(spark, CASES), "seq"
    ).collect()
    for seq, (record, expected) in enumerate(CASES.items()):
        assert {
            (row.field, row.problem) for row in violations if row.seq == seq
        } == expected, record


def test_types_and_defaults_come_from_the_schema(spark):
    fields = [
        {"name": "lots", "type": "long"},
        {"name": "fee", "type": ["double", "null"], "default": 0.5},
    ]
    schema = parse_schema(
        json.dumps({"type": "record", "name": "Order", "fields": fields})
    )
    records = ['{"lots": 5000000000}', '{"lots": 1, "fee": null}', '{"fee": "1"}']
    rows = run_record_checks(spark, records, schema).orderBy("seq").collect()
    assert [(tuple(row.data), row.defaulted) for row in rows[:2]] == [
        ((5_000_000_000, 0.5), "fee"),
        ((1, None), ""),
    ]
    assert rows[2].error_message == "lots: absent; fee: wrong_type"


def test_fast_path_matches_full_validation(spark):
    numbers = [
        "0",
        "-0",
        "01",
        "1.",
        ".5",
        "+1",
        "999999999",
        "2147483648",
        "1.10",
        "1e2",
        "null",
    ]
    strings = [
        '""',
        '"é🦉"',
        '"a\\"b"',
        '"a\\x"',
        '"a\tb"',
        '"NYSE"',
        '"NYSE "',
        "null",
    ]
    replacements = {
        "100.5": numbers,
        "10": numbers,
        '"Elm"': strings,
        '"NYSE"': strings,
        '"T1"': strings,
    }
    records = [
        VALID_RECORD.replace(f": {original},", f":{value},")
        for original, values in replacements.items()
        for value in values
    ]
    # Leading whitespace is insignificant in JSON, but forces a record onto the slow path.
    fast_df, slow_df = (
        run_record_checks(spark, [prefix + record for record in records])
        for prefix in ("", " ")
    )
    result_columns = ["seq", "fits", "error_message", "data", "defaulted"]
    assert_same_rows(fast_df.select(*result_columns), slow_df.select(*result_columns))
