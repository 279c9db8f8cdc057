"""Compare field discovery with a recursive JSON traversal. The edge-case records are synthetic."""

from __future__ import annotations

from collections import defaultdict

from tapeline.operators.field_discovery import profile_fields
from tapeline.plans import publishing
from tapeline.schemas import layers
from tapeline.schemas.avro import trade_schema
from tests.support import by_hand
from tests.support.comparing import assert_same_rows
from tests.support.marks import parametrize_queries
from tests.support.rows import at, make_df, make_trade

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def members(value: object, pointer: str = ""):
    for name, member in value.items() if isinstance(value, dict) else ():
        path = f"{pointer}/{name.replace('~', '~0').replace('/', '~1')}"
        yield path, JSON_TYPES.get(type(member), "number")
        yield from members(member, path)


def compute_expected_fields(feed: list[dict]) -> list[dict]:
    object_rows = [
        row for row in feed if by_hand.parse_json_object(row["record"]) is not None
    ]
    rows_by_field = defaultdict(list)
    for row in object_rows:
        for member in members(by_hand.parse_json_object(row["record"])):
            rows_by_field[member].append(row)
    return [
        {
            "path": path,
            "json_type": json_type,
            "declared": path in dict(members(make_trade())),
            "record_count": len(rows),
            "record_share": len(rows) / len(object_rows),
            "first_sent_at": min(row["sent_at"] for row in rows),
            "last_sent_at": max(row["sent_at"] for row in rows),
            "example_seq": min(row["seq"] for row in rows),
        }
        for (path, json_type), rows in rows_by_field.items()
    ]


@parametrize_queries(publishing.feed_field_discovery)
def test_discovers_feed_fields(result, table):
    assert_same_rows(result, compute_expected_fields(table("trade_feed")))


def test_handles_escapes_nesting_and_empty_objects(spark):
    records = [
        "{}",
        '{"": {"": {}}, "a/b~": [{"hidden": 1}], "\\u0041": true, "a": 1e400}',
        '{"a": {"b": {"c": {"d": null, "e": 1e400, "f": -0.5, "g": "7"}}}, "A": false}',
        '{"a": 1} {"a": 2}',
        "[{}]",
        None,
    ]
    feed = [
        {"seq": n, "record": text, "sent_at": at(f"1{n}:00")}
        for n, text in enumerate(records)
    ]
    actual_df = profile_fields(make_df(spark, feed, layers.FEED), trade_schema())
    assert_same_rows(actual_df, compute_expected_fields(feed))
