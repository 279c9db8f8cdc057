"""Test the Avro column functions against the Apache Avro Java library and a reference decoder.

The corrupt messages are synthetic.
"""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from tapeline.functions import avro_binary
from tapeline.schemas.avro import parse_schema, trade_schema
from tapeline.schemas.layers import BINARY, LONG, columns
from tests.support import by_hand
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.rows import make_df, make_trade

TRADES = [
    make_trade(),
    make_trade(
        "", quantity=None, broker=None, exchange="UNKNOWN", side="UNKNOWN", price=-0.0
    ),
    make_trade("🦉" * 5000, quantity=2**31 - 1, broker="", price=float("inf")),
    make_trade(
        "ñ",
        quantity=-(2**31),
        price=5e-324,
        metadata={"source": "x" * 64, "version": -65},
    ),
]
BODY_SCHEMA = columns(number=LONG, body=BINARY)


def encode_with_java(spark, record: dict) -> bytes:
    """Encode a record with the Java library via Avro JSON, which tags union values by type."""
    union_types = {"quantity": "int", "broker": "string"}
    tagged_values = {
        name: {union_types[name]: record[name]}
        for name in union_types
        if record[name] is not None
    }
    avro_json = json.dumps(record | tagged_values).replace("Infinity", "1e999")
    avro = spark._jvm.org.apache.avro
    out = spark._jvm.java.io.ByteArrayOutputStream()
    schema = avro.Schema.Parser().parse(json.dumps(by_hand.TRADE_SCHEMA))
    decoder = avro.io.DecoderFactory.get().jsonDecoder(schema, avro_json)
    datum = avro.generic.GenericDatumReader(schema).read(None, decoder)
    encoder = avro.io.EncoderFactory.get().directBinaryEncoder(out, None)
    avro.generic.GenericDatumWriter(schema).write(datum, encoder)
    return bytes(out.toByteArray())


def decode_bodies(
    spark, bodies: list[bytes | None], schema=trade_schema()
) -> list[dict]:
    df = make_df(
        spark,
        [{"number": index, "body": body} for index, body in enumerate(bodies)],
        BODY_SCHEMA,
    )
    body, writer_schemas = F.col("body"), {0: schema}
    return collect_rows(
        df.select(
            "number",
            avro_binary.decode(body, F.lit(0), writer_schemas, schema).alias("data"),
            avro_binary.is_decodable(body, F.lit(0), writer_schemas).alias(
                "is_decodable"
            ),
        ).orderBy("number")
    )


def test_encode_matches_java_library(spark):
    schema = trade_schema()
    df = make_df(
        spark, [{"data": trade} for trade in TRADES], columns(data=schema.spark_type)
    )
    bodies = [
        body
        for (body,) in df.select(avro_binary.encode(F.col("data"), schema)).collect()
    ]
    assert bodies == [encode_with_java(spark, record) for record in TRADES]


def test_decodes_java_encoded_bodies(spark):
    rows = decode_bodies(spark, [encode_with_java(spark, record) for record in TRADES])
    assert [row["data"] for row in rows] == TRADES


def test_rejects_truncated_bodies_and_ignores_trailing_bytes(spark):
    body = by_hand.encode(make_trade())
    rows = decode_bodies(
        spark, [None, *(body[:size] for size in range(len(body))), body + b"\xff"]
    )
    assert [row["data"] for row in rows] == [None] * (len(body) + 1) + [make_trade()]


def test_decode_matches_reference_decoder_on_fuzzed_bodies(spark):
    rng, bodies = random.Random(0), []
    for _ in range(5000):
        body = bytearray(by_hand.encode(rng.choice(TRADES[:2])))
        offset = rng.randrange(len(body))
        body[offset : offset + rng.randrange(3)] = rng.randbytes(rng.randrange(3))
        bodies.append(bytes(body))
    expected = [
        {"number": index, "data": data, "is_decodable": data is not None}
        for index, data in enumerate(map(by_hand.decode, bodies))
    ]
    assert_same_rows(decode_bodies(spark, bodies), expected)


def test_rejects_invalid_length_prefixes_without_allocating(spark):
    rows = decode_bodies(
        spark,
        [
            by_hand.encode_varint(2**62) + b"abc",
            by_hand.encode_varint(-5),
            b"\xff" * 11,
        ],
    )
    assert [row["data"] for row in rows] == [None] * 3


def test_decodes_union_with_null_as_second_branch(spark):
    schema_dict = {
        "type": "record",
        "name": "R",
        "fields": [{"name": "n", "type": ["long", "null"]}],
    }
    records = [{"n": None}, {"n": -(2**63)}, {"n": 2**63 - 1}]
    bodies = [by_hand.encode(record, schema_dict) for record in records]
    rows = decode_bodies(spark, bodies, parse_schema(json.dumps(schema_dict)))
    assert [row["data"] for row in rows] == records


@pytest.mark.parametrize(
    "avro_type", ["bytes", {"type": "array", "items": "int"}, ["int", "long"]]
)
def test_parse_schema_rejects_unsupported_types(avro_type):
    schema_dict = {
        "type": "record",
        "name": "R",
        "fields": [{"name": "odd", "type": avro_type}],
    }
    with pytest.raises(ValueError, match="'odd' has an unsupported"):
        parse_schema(json.dumps(schema_dict))
