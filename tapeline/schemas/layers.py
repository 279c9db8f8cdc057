"""Spark schemas for the topic and layer tables, and the allowed values for a valid trade."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tapeline.schemas.avro import Field, trade_schema

SIDES = ("BUY", "SELL")
EXCHANGES = ("NYSE", "NASDAQ", "BINANCE")
# Placeholders for a missing trader ID. The Avro schema defaults it to the string "null".
PLACEHOLDER_TRADERS = ("", "null")

# A message's position in the Kafka log, which uniquely identifies a Bronze row.
POSITION = ("topic", "partition", "offset")
# Sort key for arrival order. There are no ties, as positions are unique.
ARRIVAL_ORDER = ("ingestion_time", "kafka_timestamp", *POSITION)
# Event-time sort key for Silver trades. There are no ties, as trade IDs are unique.
EVENT_ORDER = ("trade_timestamp", "trade_id")

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(*bases: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``types``.

    A repeated name overrides the column's type but keeps its original position.
    """
    inherited = {field.name: field.dataType for base in bases for field in base}
    return StructType(
        [StructField(name, dtype) for name, dtype in (inherited | types).items()]
    )


# Raw records from producers, and the records rejected during publishing.
FEED = columns(seq=LONG, record=STRING, sent_at=TIMESTAMP)
REJECTED_RECORDS = columns(
    seq=LONG, error_message=STRING, failed_record=STRING, failed_at=STRING
)

# Lines from the producers' own dead-letter files.
REJECT_LOG = columns(log_file=STRING, line=STRING)

REGISTRY = columns(schema_id=LONG, subject=STRING, version=INT, schema_json=STRING)

LISTED_SYMBOLS = columns(symbol=STRING)

# Topic messages, with the columns of Spark's Kafka source.
MESSAGES = columns(
    key=BINARY,
    value=BINARY,
    topic=STRING,
    partition=INT,
    offset=LONG,
    timestamp=TIMESTAMP,
    timestamptype=INT,
)

# Lineage metadata: the source message's position and timestamp, and the Bronze ingestion time.
LINEAGE = columns(
    topic=STRING,
    partition=INT,
    offset=LONG,
    kafka_timestamp=TIMESTAMP,
    ingestion_time=TIMESTAMP,
)

BRONZE = columns(columns(data=trade_schema().spark_type), LINEAGE)

QUARANTINE = columns(LINEAGE, key=BINARY, value=BINARY, reason=STRING)

# Trade fields, with nested records flattened.
FLAT_TRADE = columns(
    trade_id=STRING,
    trader_id=STRING,
    symbol=STRING,
    price=DOUBLE,
    quantity=INT,
    trade_timestamp=STRING,
    ingestion_timestamp=STRING,
    exchange=STRING,
    side=STRING,
    broker=STRING,
    source=STRING,
    version=INT,
)

FLAT_BRONZE = columns(FLAT_TRADE, LINEAGE)

SILVER = columns(FLAT_BRONZE, trade_timestamp=TIMESTAMP)

DEAD_LETTERS = columns(FLAT_BRONZE, dlq_reason=STRING)

LATE_TRADES = columns(SILVER, watermark=TIMESTAMP)

GOLD = columns(
    window=columns(start=TIMESTAMP, end=TIMESTAMP),
    trader_id=STRING,
    total_quantity=LONG,
    trade_count=LONG,
    avg_price=DOUBLE,
    total_trade_value=DOUBLE,
)


def build_bronze_schema(avro_schema: Field) -> StructType:
    """Build the Bronze schema for any version of the trade schema."""
    return columns(BRONZE, data=avro_schema.spark_type)


def build_flat_schema(bronze_schema: StructType) -> StructType:
    """Flatten a Bronze schema. Fields added by later versions follow the version 1 fields."""
    return columns(FLAT_TRADE, _flatten_schema(bronze_schema["data"].dataType), LINEAGE)


def build_silver_schema(bronze_schema: StructType) -> StructType:
    """Build the Silver schema. A valid quantity fits in 32 bits, even if Bronze allows more."""
    return columns(
        build_flat_schema(bronze_schema), trade_timestamp=TIMESTAMP, quantity=INT
    )


def build_dead_letter_schema(bronze_schema: StructType) -> StructType:
    """Build the dead-letter schema, which preserves every value as it was received."""
    return columns(build_flat_schema(bronze_schema), dlq_reason=STRING)


def build_gold_schema(silver_schema: StructType) -> StructType:
    """Build the Gold schema, adding the currency key and fee total if Silver has those fields."""
    optional = {"currency": columns(currency=STRING), "fee": columns(total_fee=DOUBLE)}
    return columns(
        GOLD, *(optional[name] for name in optional if name in silver_schema.names)
    )


def _flatten_schema(schema: StructType) -> StructType:
    parts = (
        (
            _flatten_schema(f.dataType)
            if isinstance(f.dataType, StructType)
            else StructType([f])
        )
        for f in schema
    )
    return columns(*parts)
