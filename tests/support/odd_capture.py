"""A small capture of edge cases: nulls, ties, boundary values, hot keys and corrupt input.

All data is synthetic, including the malformed JSON and the corrupt bytes.
"""

from __future__ import annotations

import copy
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tapeline.schemas import layers
from tests.support import by_hand
from tests.support.rows import MIDNIGHT, message, make_trade, write_file

SCHEMAS = {
    "trade_feed": layers.FEED,
    "topic_messages": layers.MESSAGES,
    "bronze_trades": layers.BRONZE,
    "silver_trades": layers.SILVER,
    "reject_log": layers.REJECT_LOG,
    "trade_schemas": layers.REGISTRY,
    "listed_symbols": layers.LISTED_SYMBOLS,
}

LISTED_SYMBOLS = ["AAA", "BBB", "CCC", "IDLE"]
# The last two IDs sort in opposite orders in UTF-8 and UTF-16.
TRADERS = (
    ["T1"] * 8
    + [f"T{n}" for n in range(2, 12)]
    + ["", "null", "t1", " T1", "\uff21", "🦉"]
)
EDGE_CASE_TIMESTAMPS = [
    "",
    "2024",
    "10:00:00",
    "2024-05-06",
    "2024-05-06 10:00:00",
    "2024-02-30T10:00:00",
    "2024-05-06T10:61:00",
    " 2024-05-06T10:00:00",
    "2024-05-06T10:00:00\n",
    "2024-05-06T23:31",
    "2024-05-06T23:32:00Z",
    "2024-05-07T01:33:00.5+02:00",
    "2024-05-06T18:04:00-0530",
    "2098-01-01T00:00:00",
]
EDGE_CASE_JSON_VALUES = [
    *(
        "null",
        "true",
        '""',
        '"7"',
        '"buy"',
        '"UNKNOWN"',
        "[]",
        "{}",
        '{"source": null}',
    ),
    *(
        '{"version": 2.0}',
        "0",
        "-0.0",
        "7.0",
        "1e2",
        "2147483647",
        "2147483648",
        "-2147483648",
    ),
    *(
        "123456789012345678901234567890",
        "0.1234567890123456789",
        '"\\u00e9\\ud83e\\udd89\\n"',
    ),
]
EDGE_CASE_NUMERIC_STRINGS = [
    "12",
    "007",
    "-3",
    "12.5",
    "12.",
    ".5",
    " 12",
    "12\n",
    "1e3",
    "٣",
    "3000000000",
]


def write_edge_case_capture(output_dir: Path, seed: int = 0, size: int = 900) -> str:
    generator = _EdgeCaseGenerator(random.Random(seed))
    log_rows = [generator.log_row() for _ in range(size // 3)]
    tables = {
        "trade_feed": [generator.feed_row(seq) for seq in range(0, 3 * size, 3)],
        "topic_messages": [generator.message() for _ in range(size)],
        "bronze_trades": [generator.bronze_row() for _ in range(size)],
        "silver_trades": [
            generator.silver_row(f"ID{number}") for number in range(0, 2 * size, 2)
        ],
        "reject_log": generator.random.choices(log_rows, k=size // 2),
    }
    return _write_tables(output_dir, tables)


def write_empty_capture(output_dir: Path) -> str:
    return _write_tables(output_dir, {})


def make_registry_rows() -> list[dict]:
    """Build three schema versions: v2 appends two fields, and v3 also changes existing ones."""
    schema_v2 = copy.deepcopy(by_hand.TRADE_SCHEMA)
    schema_v2["fields"] += [
        {"name": "currency", "type": "string", "default": "USD"},
        {"name": "fee", "type": ["null", "double"], "default": None},
    ]
    schema_v3 = copy.deepcopy(schema_v2)
    field_types = {field["name"]: field["type"] for field in schema_v3["fields"]}
    field_types["quantity"][1] = "long"
    field_types["exchange"]["symbols"].append("OTC")
    region_field = {"name": "region", "type": "string", "default": "unassigned"}
    field_types["metadata"]["fields"].append(region_field)
    versions = [(1, by_hand.TRADE_SCHEMA), (4_000_000_000, schema_v2), (3, schema_v3)]
    return [
        {
            "schema_id": id_,
            "subject": "trades-value",
            "version": n,
            "schema_json": json.dumps(schema),
        }
        for n, (id_, schema) in enumerate(versions, start=1)
    ]


def _write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    reference_tables = {
        "trade_schemas": make_registry_rows(),
        "listed_symbols": [{"symbol": s} for s in LISTED_SYMBOLS],
    }
    for name, schema in SCHEMAS.items():
        write_file(
            (tables | reference_tables).get(name, []),
            schema,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self.random = rng
        self.pick = rng.choice
        self.offsets = {partition: 2**32 for partition in range(3)}

    def rarely(self, probability: float = 0.04) -> bool:
        return self.random.random() < probability

    def moment(self) -> datetime:
        """Pick a time on a coarse grid near midnight, so ties and window or date boundaries are common."""
        day_offset = timedelta(days=self.pick([1, 1, 2, 4]))
        jitter = timedelta(
            microseconds=self.pick([0, 0, 0, 1, 999, -1, 5_000_000, 5_000_001])
        )
        return (
            MIDNIGHT
            + day_offset
            + timedelta(minutes=5 * self.random.randint(-9, 9))
            + jitter
        )

    def lag(self) -> timedelta:
        return timedelta(minutes=self.pick([0, 0, 0, 0, 5, 10, 10, 15, 25, 1800]))

    def position(self) -> dict:
        partition = self.pick([0, 0, 1, 2])
        self.offsets[partition] += self.pick([2, 1000]) if self.rarely() else 1
        topic = "sandbox" if self.rarely() else "trades"
        return {
            "topic": topic,
            "partition": partition,
            "offset": self.offsets[partition],
        }

    def lineage(self, sent_at: datetime) -> dict:
        ingestion_delay = timedelta(
            minutes=self.pick([0, 0, 0, 5, 12]) if not self.rarely(0.01) else 2000
        )
        return self.position() | {
            "kafka_timestamp": sent_at,
            "ingestion_time": sent_at + ingestion_delay,
        }

    def sound_trade(self, sent_at: datetime) -> dict:
        price = self.pick([10.0, 10.0, 10.01, 10.005, 11.0, 11.000001, 9.0])
        return make_trade(
            "HOT" if self.rarely(0.3) else f"ID{self.random.randrange(500)}",
            symbol=self.pick(["AAA"] * 6 + ["BBB", "BBB", "CCC", "aaa", "AAA ", ""]),
            price=self.pick([0.0001, 500.25, 4e12, 1e15]) if self.rarely() else price,
            trader_id=self.pick(TRADERS),
            quantity=2**31 - 1 if self.rarely() else self.pick([1, 1, 2, 5]),
            trade_timestamp=(sent_at - self.lag()).isoformat(),
            exchange=self.pick(["NYSE"] * 4 + ["NASDAQ", "BINANCE"]),
            side=self.pick(["BUY", "SELL"]),
            broker=self.pick(["Elm"] * 8 + ["Oak", "elm", "", None, "霧🦉" * 900]),
            metadata={"source": self.pick(["web", "web", "api", ""]), "version": 1},
        )

    def typed_trade(self, sent_at: datetime) -> dict:
        """Generate a trade that conforms to the schema but may fail validation rules."""
        invalid_values = {
            "price": self.pick([0.0, -0.0, -1.0, math.nan, math.inf, -math.inf]),
            "quantity": self.pick([None, 0, -(2**31)]),
            "trade_timestamp": self.pick(EDGE_CASE_TIMESTAMPS),
            "side": "UNKNOWN",
            "exchange": "UNKNOWN",
        }
        clock_skew = timedelta(minutes=20 if self.rarely(0.1) else 0)
        trade = self.sound_trade(sent_at + clock_skew)
        if self.rarely(0.2):
            trade = make_trade(
                trade["trade_id"], "23:00", quantity=self.pick([1, 1, 1, 2])
            )
        return trade | {
            name: value for name, value in invalid_values.items() if self.rarely()
        }

    def silver_row(self, trade_id: str) -> dict:
        sent_at = self.moment()
        row = (
            by_hand.flatten_record(self.sound_trade(sent_at))
            | self.lineage(sent_at)
            | {"trade_id": trade_id}
        )
        nulls = {
            name: None for name in ("symbol", "source", "version") if self.rarely()
        }
        return (
            row
            | nulls
            | {"trade_timestamp": datetime.fromisoformat(row["trade_timestamp"])}
        )

    def bronze_row(self) -> dict:
        sent_at = self.moment()
        data = {
            k: None if self.rarely(0.01) else v
            for k, v in self.typed_trade(sent_at).items()
        }
        data |= {"side": "buy"} if self.rarely(0.01) else {}
        return {"data": None if self.rarely(0.01) else data} | self.lineage(sent_at)

    def message(self) -> dict:
        sent_at = self.moment()
        registry_row = self.pick(make_registry_rows())
        record = self.typed_trade(sent_at) | {
            "currency": "EUR",
            "fee": self.pick([None, 0.25]),
        }
        record["metadata"] = record["metadata"] | {"region": "north"}
        if registry_row["version"] == 3 and self.rarely(0.2):
            record |= self.pick(
                [{"exchange": "OTC"}, {"quantity": 2**63 - 1}, {"quantity": 2**31}]
            )
        if self.rarely():
            record["symbol"] = self.pick([b"A\xff", b"\xe2\x82", b"\xed\xa0\x80z"])
        value = by_hand.encode_framed(
            record, registry_row["schema_id"], json.loads(registry_row["schema_json"])
        )
        if self.rarely(0.15):
            truncated = value[: self.random.randrange(len(value))]
            corrupt_values = [
                None,
                b"",
                value[:5],
                truncated,
                b"\x01" + value[1:],
                b"\x00\xff" + value[2:],
            ]
            corrupt_values += [
                value[:5] + b"\xff" * 20,
                value[:5] + b"\x01",
                value + b"!",
            ]
            value = self.pick(corrupt_values)
        key = (
            None
            if self.rarely()
            else self.pick([record["trader_id"].encode()] * 9 + [b"\xff"])
        )
        return message(value, key=key, timestamp=sent_at, **self.position())

    def record(self, sent_at: datetime) -> str | None:
        fields = {
            name: json.dumps(value) for name, value in self.typed_trade(sent_at).items()
        }
        field_names = [*fields, "Price"]
        fields |= {
            name: self.pick(EDGE_CASE_JSON_VALUES)
            for name in field_names
            if self.rarely(0.025)
        }
        json_pairs = [
            f'"{name}": {text}'
            for name, text in fields.items()
            if not self.rarely(0.025)
        ]
        text = "{" + ", ".join(self.random.sample(json_pairs, len(json_pairs))) + "}"
        if not self.rarely(0.1):
            return text
        malformed = [text[:-1], text + text, f"{text},1", f"{text}]", f"[{text}]"]
        malformed.append(text.replace('"', "'"))
        return self.pick(
            [None, "", "null", "17", json.dumps(text), f" \n{text}\t", *malformed]
        )

    def feed_row(self, seq: int) -> dict:
        sent_at = self.moment()
        return {"seq": seq, "record": self.record(sent_at), "sent_at": sent_at}

    def log_row(self) -> dict:
        sent_at = self.moment()
        overrides = {
            n: self.pick(EDGE_CASE_NUMERIC_STRINGS)
            for n in ("price", "quantity")
            if self.rarely(0.5)
        }
        record = (by_hand.parse_json_object(self.record(sent_at)) or {}) | overrides
        errors = ["no price", f"bad value {self.random.random()}", "٣", "", 7]
        entry = {
            "error_message": self.pick(errors),
            "failed_record": json.dumps(record) if self.rarely() else record,
            "failed_at": (
                self.pick(EDGE_CASE_TIMESTAMPS)
                if self.rarely(0.2)
                else sent_at.isoformat()
            ),
        }
        line = json.dumps(
            {name: value for name, value in entry.items() if not self.rarely()}
        )
        line = (
            self.pick([None, "", line[:40], line + line, "[]"])
            if self.rarely(0.1)
            else line
        )
        return {"log_file": self.pick(["a.jsonl", "b.jsonl"]), "line": line}
