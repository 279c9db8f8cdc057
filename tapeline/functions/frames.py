"""Message framing: a zero magic byte and a big-endian 4-byte schema ID precede the Avro body."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5
# Error code for a valid header whose schema ID isn't in the registry.
UNKNOWN_SCHEMA = "unknown_schema"


def add_frame_header(schema_id: int, body: Column) -> Column:
    """Build a message value by prepending the header for ``schema_id`` to the body."""
    return F.concat(F.lit(MAGIC_BYTE + schema_id.to_bytes(4, "big")), body)


def extract_body(value: Column) -> Column:
    """Return the bytes after the header, or empty bytes if the value is too short."""
    return F.substr(value, F.lit(HEADER_BYTES + 1))


def extract_schema_id(value: Column) -> Column:
    """Return the schema ID from the header, or null if the header is missing or invalid."""
    schema_id = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    return F.when((F.length(value) >= HEADER_BYTES) & _has_magic_byte(value), schema_id)


def get_frame_error(value: Column) -> Column:
    """Return the error code of the first failed header check, or null if the header is valid."""
    return (
        F.when(value.isNull(), "null_value")
        .when(F.length(value) < HEADER_BYTES, "too_short")
        .when(~_has_magic_byte(value), "bad_magic")
    )


def to_hex(data: Column | str) -> Column:
    """Format bytes as a lowercase hex string."""
    return F.lower(F.hex(data))


def _has_magic_byte(value: Column) -> Column:
    return F.substring(value, 1, 1) == F.lit(MAGIC_BYTE)
