"""Slow, row-by-row reference implementations of the jobs, for results SQL can't express."""

from __future__ import annotations

import io
import json
import math
import re
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from importlib import resources

TRADE_SCHEMA = json.loads(
    resources.files("tapeline.schemas").joinpath("trade.avsc").read_text()
)
WINDOW = timedelta(minutes=15)


class SchemaMismatchError(Exception):
    """Raised when a value or encoded payload does not match its schema."""


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def flatten_record(record: dict) -> dict:
    top_level_fields = {
        name: value for name, value in record.items() if name != "metadata"
    }
    return top_level_fields | record["metadata"]


def encode_varint(value: int) -> bytes:
    remaining = 2 * value if value >= 0 else -2 * value - 1
    encoded = []
    while remaining >= 128:
        remaining, low_bits = divmod(remaining, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, remaining])


def encode(value, schema=TRADE_SCHEMA) -> bytes:
    match schema:
        case list():
            branch = next(b for b in schema if (b == "null") == (value is None))
            return encode_varint(schema.index(branch)) + encode(value, branch)
        case {"fields": fields}:
            return b"".join(encode(value[f["name"]], f["type"]) for f in fields)
        case {"symbols": symbols}:
            return encode_varint(symbols.index(value))
        case "string":
            raw = value if isinstance(value, bytes) else value.encode()
            return encode_varint(len(raw)) + raw
        case "double":
            return struct.pack("<d", math.nan if math.isnan(value) else value)
    return b"" if schema == "null" else encode_varint(value)


def encode_framed(value: dict, schema_id: int = 1, schema=TRADE_SCHEMA) -> bytes:
    return struct.pack(">BI", 0, schema_id) + encode(value, schema)


def decode(body: bytes, schema=TRADE_SCHEMA) -> dict | None:
    """Decode the Avro record at the start of ``body``, or return None if it is malformed."""
    stream = io.BytesIO(body)

    def read_bytes(size: int) -> bytes:
        if not 0 <= size <= len(body) - stream.tell():
            raise SchemaMismatchError
        return stream.read(size)

    def read_varint(valid_range: range) -> int:
        zigzag = 0
        for byte_index in range(10):
            (byte,) = read_bytes(1)
            zigzag += (byte % 128) * 128**byte_index
            if (
                byte < 128
                and (signed := -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2)
                in valid_range
            ):
                return signed
            if byte < 128:
                break
        raise SchemaMismatchError

    def read_value(avro_type):
        match avro_type:
            case list():
                return read_value(avro_type[read_varint(range(len(avro_type)))])
            case {"fields": fields}:
                return {f["name"]: read_value(f["type"]) for f in fields}
            case {"symbols": symbols}:
                return symbols[read_varint(range(len(symbols)))]
            case "string":
                return read_bytes(read_varint(range(2**63))).decode(errors="replace")
            case "double":
                return struct.unpack("<d", read_bytes(8))[0]
            case "int":
                return read_varint(range(-(2**31), 2**31))
            case "long":
                return read_varint(range(-(2**63), 2**63))

    try:
        return read_value(schema)
    except SchemaMismatchError:
        return None


def decode_registered(
    value: bytes | None, registry: list[dict]
) -> tuple[int, dict] | None:
    """Return a framed message's schema ID and record, or None if unregistered or malformed."""
    for entry in registry:
        if value is not None and value[:5] == struct.pack(">BI", 0, entry["schema_id"]):
            record = decode(value[5:], json.loads(entry["schema_json"]))
            return record and (entry["schema_id"], record)
    return None


def parse_json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def conform_to_schema(record: object) -> dict | None:
    """Return the record with defaults applied, or None if it doesn't match the trade schema."""

    def conform(value, schema):
        match schema, value:
            case list(), _:
                return None if value is None else conform(value, schema[1])
            case {"fields": fields}, dict():
                merged = {
                    f["name"]: f["default"] for f in fields if "default" in f
                } | value
                return {
                    f["name"]: conform(
                        merged.get(f["name"], SchemaMismatchError), f["type"]
                    )
                    for f in fields
                }
            case {"symbols": symbols}, str() if value in symbols:
                return value
            case _, bool():
                raise SchemaMismatchError
            case "string", str():
                return value
            case "double", int() | float():
                return float(value)
            case "int", int() if -(2**31) <= value < 2**31:
                return value
        raise SchemaMismatchError

    try:
        return conform(record, TRADE_SCHEMA)
    except SchemaMismatchError:
        return None


def parse_event_time(text: str | None) -> datetime | None:
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d[-+:.Z0-9]*", text or "", re.ASCII):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def window_start(instant: datetime) -> datetime:
    return instant - (instant - datetime(1970, 1, 1)) % WINDOW


def is_valid(trade: dict, ingestion_time: datetime) -> bool:
    """Return whether a decoded trade passes the standard validation rules."""
    event_time = parse_event_time(trade["trade_timestamp"])
    return (
        None not in (trade["trade_id"], trade["trader_id"], event_time)
        and event_time <= ingestion_time
        and 0 < (trade["price"] or 0) < math.inf
        and 0 < (trade["quantity"] or 0) < 2**31
        and trade["side"] in ("BUY", "SELL")
        and trade["exchange"] in ("NYSE", "NASDAQ", "BINANCE")
    )


def compute_closed_gold_rows(
    arrivals: Iterable[tuple[dict, datetime]], by_currency: bool = False
) -> list[dict]:
    """Compute Gold rows for closed windows from (trade, ingestion time) pairs in arrival order."""
    trades_by_id = {}
    for trade, ingestion_time in arrivals:
        if is_valid(trade, ingestion_time):
            event_time = parse_event_time(trade["trade_timestamp"])
            trades_by_id.setdefault(trade["trade_id"], trade | {"time": event_time})

    def round_to_cents(amount: Fraction) -> float:
        return math.floor(amount * 100 + Fraction(1, 2)) / 100

    def get_group_key(trade: dict) -> tuple:
        return (
            window_start(trade["time"]),
            trade["trader_id"],
            by_currency and trade["currency"],
        )

    rows = []
    max_event_time = max(
        (trade["time"] for trade in trades_by_id.values()), default=None
    )
    for (start, trader, currency), trades in group_rows(
        trades_by_id.values(), get_group_key
    ).items():
        fees = [
            t["fee"]
            for t in trades
            if t.get("fee") is not None and math.isfinite(t["fee"])
        ]
        prices = [Fraction(f"{t['price']:.6f}") for t in trades]
        quantities = [t["quantity"] for t in trades]
        if start + WINDOW + timedelta(minutes=10) <= max_event_time:
            rows.append(
                {
                    "window_start": start,
                    "window_end": start + WINDOW,
                    "trader_id": trader,
                    "total_quantity": sum(quantities),
                    "trade_count": len(trades),
                    "avg_price": round_to_cents(sum(prices) / len(trades)),
                    "total_trade_value": round_to_cents(
                        sum(p * q for p, q in zip(prices, quantities))
                    ),
                }
                | (
                    {"currency": currency, "total_fee": math.fsum(fees)}
                    if by_currency
                    else {}
                )
            )
    return rows


def average_cost(trades: list[dict]) -> dict:
    position, cost, flip_count = 0, None, 0
    for trade in sorted(
        trades, key=lambda t: (t["trade_timestamp"], t["trade_id"].encode())
    ):
        quantity = trade["quantity"]
        price = trade["price"]
        new_position = position + (quantity if trade["side"] == "BUY" else -quantity)
        flip_count += position * new_position < 0
        if position == 0 or position * new_position < 0:
            cost = price
        elif abs(new_position) > abs(position):
            cost = (cost * abs(position) + price * quantity) / abs(new_position)
        position = new_position
    final_cost = cost if position else None
    return {
        "net_quantity": position,
        "average_cost": final_cost,
        "flip_count": flip_count,
    }


def compute_clipped_band(prices: list[float]) -> dict:
    remaining, iterations = [Fraction(repr(price)) for price in prices], 0
    while True:
        mean = sum(remaining) / len(remaining)
        variance = sum((price - mean) ** 2 for price in remaining) / len(remaining)
        inliers = [price for price in remaining if (price - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining) or iterations == 10:
            break
        remaining, iterations = inliers, iterations + 1
    return {
        "rounds": iterations,
        "kept_count": len(remaining),
        "removed_count": len(prices) - len(remaining),
        "mean_price": float(mean),
        "low_price": float(min(remaining)),
        "high_price": float(max(remaining)),
    }
