"""Encode trades as framed Avro messages and decode messages into Bronze rows."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions import avro_binary, frames
from tapeline.operators.records import default_literal
from tapeline.scaling.evaluation import with_pushdown_barrier
from tapeline.schemas.avro import Field, trade_schema
from tapeline.schemas.layers import POSITION


@dataclass(frozen=True)
class Encoder:
    """Encodes messages with a single schema and its schema registry ID."""

    schema: Field = field(default_factory=trade_schema)
    schema_id: int = 1

    def value(self, data: Column) -> Column:
        """Encode a struct as a framed message. The struct must satisfy ``can_hold``."""
        return frames.add_frame_header(
            self.schema_id, avro_binary.encode(data, self.schema)
        )

    def can_hold(self, data: Column) -> Column:
        """Check that a typed struct meets the schema's nullability and enum constraints."""
        return _fits_declared_type(data, self.schema)


@dataclass(frozen=True)
class FixedDecoder:
    """Decodes every message body with a fixed schema, ignoring the schema ID in the header.

    Trailing bytes are ignored, so schema versions that only append fields stay readable.
    """

    schema: Field = field(default_factory=trade_schema)

    def data(self, value: Column) -> Column:
        """Decode a message value into a trade, or null if ``fault`` reports an error."""
        return avro_binary.decode(
            frames.extract_body(value), F.lit(0), {0: self.schema}, self.schema
        )

    def fault(self, value: Column) -> Column:
        """Return the decode error (null_value, no_body or bad_body), or null if there is none."""
        is_decodable = avro_binary.is_decodable(
            frames.extract_body(value), F.lit(0), {0: self.schema}
        )
        return (
            F.when(value.isNull(), "null_value")
            .when(F.length(value) <= frames.HEADER_BYTES, "no_body")
            .when(~is_decodable, "bad_body")
        )


@dataclass(frozen=True)
class RegistryDecoder:
    """Decodes each body into the reader ``schema``, using the writer schema ID in its header.

    Fields missing from the writer schema are null, or take their defaults with ``fill_defaults``.
    """

    writers: Mapping[int, Field]
    schema: Field
    fill_defaults: bool = False

    def data(self, value: Column) -> Column:
        """Decode a message value into a trade, or null if ``fault`` reports an error."""
        writer_id = frames.extract_schema_id(value)
        data = avro_binary.decode(
            frames.extract_body(value), writer_id, self.writers, self.schema
        )
        return self.with_defaults(data, writer_id) if self.fill_defaults else data

    def with_defaults(self, data: Column, writer_id: Column) -> Column:
        """Fill in defaults for the fields missing from a decoded trade's writer schema."""
        return F.coalesce(
            *(
                F.when(
                    writer_id == schema_id, widen_to_schema(data, writer, self.schema)
                )
                for schema_id, writer in self.writers.items()
            )
        )

    def fault(self, value: Column) -> Column:
        """Return the decode error (a frame error or bad_body), or null if there is none."""
        writer_id = frames.extract_schema_id(value)
        is_decodable = avro_binary.is_decodable(
            frames.extract_body(value), writer_id, self.writers
        )
        return F.coalesce(
            frames.get_frame_error(value),
            F.when(~writer_id.isin(list(self.writers)), frames.UNKNOWN_SCHEMA),
            F.when(~is_decodable, "bad_body"),
        )


Decoder = FixedDecoder | RegistryDecoder


def with_lineage(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Rename ``timestamp`` to ``kafka_timestamp`` and add an ``ingestion_time`` column.

    ``clock`` defaults to processing time. When replaying old messages, pass ``col("timestamp")``
    so that checks for future timestamps are relative to the original message time.
    """
    clock = F.current_timestamp() if clock is None else clock
    with_ingestion_time = messages.withColumn("ingestion_time", clock)
    return with_ingestion_time.withColumnRenamed("timestamp", "kafka_timestamp")


def decode_messages(
    messages: DataFrame, decoder: Decoder, strict: bool = False
) -> DataFrame:
    """Decode messages, replacing ``key`` and ``value`` with ``data`` and ``schema_id``.

    Undecodable messages are dropped, or fail the job if ``strict`` is set.
    """
    value = F.col("value")
    decoded = with_pushdown_barrier(messages, "data", decoder.data(value))
    is_decoded = F.col("data").isNotNull()
    if strict:
        error_message = F.format_string(
            "undecodable message in %s, partition %d, offset %d", *POSITION
        )
        is_decoded = F.when(is_decoded, True).otherwise(F.raise_error(error_message))
    return (
        decoded.filter(is_decoded)
        .withColumn("schema_id", frames.extract_schema_id(value))
        .drop("key", "value")
    )


def find_undecodable_messages(messages: DataFrame, decoder: Decoder) -> DataFrame:
    """Return the raw messages that ``decode_messages`` drops, with a ``reason`` column."""
    with_reason = with_pushdown_barrier(
        messages, "reason", decoder.fault(F.col("value"))
    )
    return with_reason.filter(F.col("reason").isNotNull())


def widen_to_schema(data: Column, writer: Field, reader: Field) -> Column:
    """Convert a value to the ``reader`` schema, widening numbers and defaulting added fields.

    Nulls are preserved, and no defaults are applied inside a null record.
    """
    if reader.kind != "record":
        return data.cast(reader.spark_type)
    writer_fields = {child.name: child for child in writer.fields}

    def resolve_field(child: Field) -> Column:
        if child.name not in writer_fields:
            return default_literal(child)
        return widen_to_schema(data[child.name], writer_fields[child.name], child)

    resolved_fields = [
        resolve_field(child).alias(child.name) for child in reader.fields
    ]
    return F.when(data.isNotNull(), F.struct(*resolved_fields))


def _fits_declared_type(value: Column, schema: Field) -> Column:
    checks = [
        value.isNotNull(),
        *(_fits_declared_type(value[f.name], f) for f in schema.fields),
    ]
    if schema.kind == "enum":
        checks.append(value.isin(*schema.symbols))
    is_valid = reduce(operator.and_, checks)
    return value.isNull() | is_valid if schema.nullable else is_valid
