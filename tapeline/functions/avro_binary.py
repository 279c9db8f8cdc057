"""Encode and decode Avro binary records as Spark columns.

``from_avro`` and ``to_avro`` require a jar that Spark doesn't ship. These functions need no jar and
bounds-check every length, so a corrupt message can't exhaust an executor's memory. They are
vectorized over Arrow batches, processing one field at a time across all messages in a batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType
from pyspark.sql.pandas.types import to_arrow_type

from tapeline.schemas import avro
from tapeline.schemas.avro import Field

# Pickle these modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(avro)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_VARINT_BYTES = 10


def decode(
    body: Column, writer_id: Column, writers: Mapping[int, Field], reader: Field
) -> Column:
    """Decode the record at the start of each body using the writer schema for ``writer_id``.

    Returns a struct with the ``reader`` schema; fields missing from the writer schema are null.
    The struct itself is null if the writer schema is unknown or the record is malformed.
    """
    result_type = to_arrow_type(reader.spark_type)

    def decode_avro(bodies: pa.Array, writer_ids: pa.Array) -> pa.Array:
        chunks = [pa.nulls(1, result_type)]
        take_indices = np.zeros(len(bodies), np.int64)
        for indices, writer, cursor in _split_by_writer(bodies, writer_ids, writers):
            take_indices[indices] = sum(map(len, chunks)) + np.arange(len(indices))
            chunks.append(
                _conform(cursor.read(writer, cursor.sound.copy()), result_type)
            )
            take_indices[indices[~cursor.sound]] = 0
        return pa.concat_arrays(chunks).take(take_indices)

    return F.arrow_udf(decode_avro, reader.spark_type)(body, writer_id)


def is_decodable(
    body: Column, writer_id: Column, writers: Mapping[int, Field]
) -> Column:
    """Check whether ``decode`` would succeed, without materializing strings or structs."""

    def check_avro(bodies: pa.Array, writer_ids: pa.Array) -> pa.Array:
        is_valid = np.zeros(len(bodies), bool)
        for indices, writer, cursor in _split_by_writer(bodies, writer_ids, writers):
            cursor.skip(writer, cursor.sound.copy())
            is_valid[indices] = cursor.sound
        return pa.array(is_valid)

    return F.arrow_udf(check_avro, BooleanType())(body, writer_id)


def encode(record: Column, schema: Field) -> Column:
    """Encode a struct as Avro binary. The struct must conform to the schema."""

    def encode_avro(records: pa.Array) -> pa.Array:
        return _encode_field(records, schema)

    return F.arrow_udf(encode_avro, BinaryType())(record)


class _Cursor:
    """Tracks the read position in each message of a batch.

    Each read takes a mask of the messages that contain the value. A message's ``sound`` flag is
    cleared at its first invalid value, and any later values read from it are undefined.
    """

    def __init__(self, bodies: pa.Array):
        _, offsets, data = bodies.cast(pa.large_binary()).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(bodies) + 1)
        self.data = np.concatenate(
            [np.frombuffer(data, np.uint8), np.zeros(16, np.uint8)]
        )
        self.at, self.end = bounds[:-1], bounds[1:]
        self.sound = bodies.is_valid().to_numpy(zero_copy_only=False, writable=True)

    def read(self, field: Field, present: np.ndarray) -> pa.Array:
        if field.nullable:
            present = present & (self._number(present, 0, 1) != field.null_branch)
        match field.kind:
            case "record":
                values = [self.read(child, present) for child in field.fields]
                names = [child.name for child in field.fields]
                return pa.StructArray.from_arrays(
                    values, names, mask=pa.array(~present)
                )
            case "string":
                return self._text(present)
            case "enum":
                index = self._number(present, 0, len(field.symbols) - 1)
                return pa.array(field.symbols).take(pa.array(index, mask=~present))
            case "double":
                raw = self.data[self._advance(present, 8)[:, None] + np.arange(8)]
                return pa.array(raw.view("<f8").ravel(), mask=~present)
        limits = np.iinfo(np.int32 if field.kind == "int" else np.int64)
        return pa.array(self._number(present, limits.min, limits.max), mask=~present)

    def skip(self, field: Field, present: np.ndarray) -> None:
        """Skip a value, advancing the cursor as ``read`` would."""
        if field.kind not in ("record", "string"):
            self.read(field, present)
            return
        if field.nullable:
            present = present & (self._number(present, 0, 1) != field.null_branch)
        if field.kind == "string":
            self._advance(present, self._number(present, 0, len(self.data)))
        for child in field.fields:
            self.skip(child, present)

    def _advance(self, present: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Advance by ``size`` bytes and return the starting offsets."""
        start = self.at
        self.sound &= ~present | (size <= self.end - start)
        self.at = start + np.where(present & self.sound, size, 0)
        return start

    def _number(self, present: np.ndarray, low: int, high: int) -> np.ndarray:
        """Read a zigzag varint and check that it is between ``low`` and ``high``, inclusive."""
        first = self.data[self.at]
        zigzag = (first & 0x7F).astype(np.uint64)
        size = np.ones(len(first), np.int64)
        pending = np.flatnonzero(present & (first >= 0x80))
        for byte_index in range(1, _MAX_VARINT_BYTES):
            byte = self.data[self.at[pending] + byte_index]
            zigzag[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(
                7 * byte_index
            )
            size[pending] += 1
            pending = pending[
                byte >= (0x80 if byte_index < _MAX_VARINT_BYTES - 1 else 2)
            ]
        self.sound[pending] = False
        self._advance(present, size)
        number = (zigzag >> np.uint64(1)).astype(np.int64) ^ -(zigzag & 1).astype(
            np.int64
        )
        self.sound &= ~present | ((low <= number) & (number <= high))
        return np.where(present & self.sound, number, 0)

    def _text(self, present: np.ndarray) -> pa.Array:
        start = self._advance(present, self._number(present, 0, len(self.data)))
        # Split the buffer at each string's start and end; even-indexed segments are the strings.
        offsets = np.column_stack([start, self.at]).ravel()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        raw_strings = segments.take(
            pa.array(np.arange(0, len(offsets), 2), mask=~present)
        )
        try:
            return raw_strings.cast(pa.string())
        except pa.ArrowInvalid:
            return _decode_utf8_lossy(raw_strings)


def _decode_utf8_lossy(values: pa.Array) -> pa.Array:
    """Decode UTF-8, replacing invalid bytes with U+FFFD. Only non-ASCII values go through Python."""
    non_ascii = pc.fill_null(pc.match_substring_regex(values, r"[\x80-\xff]"), False)
    repaired = [
        raw.decode(errors="replace").encode()
        for raw in values.filter(non_ascii).to_pylist()
    ]
    return pc.replace_with_mask(
        values, non_ascii, pa.array(repaired, values.type)
    ).cast(pa.string())


def _split_by_writer(
    bodies: pa.Array, writer_ids: pa.Array, writers: Mapping[int, Field]
) -> Iterator[tuple[np.ndarray, Field, _Cursor]]:
    """Yield the row indices, schema and cursor for each known writer schema in a batch."""
    ids = writer_ids.fill_null(-1).to_numpy()
    for writer_id in writers.keys() & set(pc.unique(writer_ids).to_pylist()):
        indices = np.flatnonzero(ids == writer_id)
        yield indices, writers[writer_id], _Cursor(bodies.take(indices))


def _conform(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast to the target type, matching struct fields by name and filling missing ones with null."""
    if not pa.types.is_struct(target_type):
        return values.cast(target_type)
    by_name = {child.name: values.field(child.name) for child in values.type}
    children = [
        (
            _conform(by_name[f.name], f.type)
            if f.name in by_name
            else pa.nulls(len(values), f.type)
        )
        for f in target_type
    ]
    return pa.StructArray.from_arrays(
        children, fields=list(target_type), mask=values.is_null()
    )


def _encode_field(values: pa.Array, field: Field) -> pa.Array:
    match field.kind:
        case "record":
            body = _concat_binary(
                *(_encode_field(values.field(f.name), f) for f in field.fields)
            )
        case "string":
            raw = values.cast(pa.binary()).fill_null(b"")
            body = _concat_binary(_encode_varints(pc.binary_length(raw)), raw)
        case "enum":
            body = _encode_varints(
                pc.index_in(values, value_set=pa.array(field.symbols))
            )
        case "double":
            numbers = values.fill_null(0.0).to_numpy()
            raw = np.where(np.isnan(numbers), np.nan, numbers).astype("<f8")
            body = _build_binary_array(raw, np.full(len(raw), 8))
        case _:
            body = _encode_varints(values)
    if not field.nullable:
        return body
    null_tag, value_tag = (
        (b"\x00", b"\x02") if field.null_branch == 0 else (b"\x02", b"\x00")
    )
    return pc.if_else(values.is_null(), null_tag, _concat_binary(value_tag, body))


def _encode_varints(values: pa.Array) -> pa.Array:
    numbers = values.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    byte_indices = np.arange(max(1, -(-int(zigzag.max(initial=0)).bit_length() // 7)))
    shifted = zigzag[:, None] >> (7 * byte_indices).astype(np.uint64)
    sizes = np.maximum(np.count_nonzero(shifted, axis=1), 1)
    raw = (shifted & 0x7F).astype(np.uint8) | (shifted > 0x7F).astype(np.uint8) << 7
    return _build_binary_array(raw[byte_indices < sizes[:, None]], sizes)


def _build_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _concat_binary(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")
