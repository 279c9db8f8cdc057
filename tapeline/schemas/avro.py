"""Avro record schemas: the single source of truth for field types, defaults and enum symbols."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from importlib import resources

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PRIMITIVE_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "long": LongType(),
    "double": DoubleType(),
}

FieldPath = tuple[str, ...]


@dataclass(frozen=True)
class Field:
    """A field in an Avro schema. The schema itself is a field of kind ``record``.

    ``null_branch`` is the index of ``null`` in a two-branch union, or None if the field is not
    nullable.
    """

    name: str
    kind: str
    null_branch: int | None = None
    has_default: bool = False
    default: object = None
    symbols: tuple[str, ...] = ()
    fields: tuple[Field, ...] = ()

    @property
    def nullable(self) -> bool:
        return self.null_branch is not None

    @property
    def spark_type(self) -> DataType:
        """The Spark data type of this field. Enums map to strings."""
        if self.kind == "record":
            return StructType([StructField(f.name, f.spark_type) for f in self.fields])
        return StringType() if self.kind == "enum" else PRIMITIVE_TYPES[self.kind]

    def can_read(self, writer: Field) -> bool:
        """Return whether the writer's type is compatible with this reader field.

        For records, all shared fields must be compatible, and any field missing from the writer
        schema must have a default.
        """
        if self.kind != "record" or writer.kind != "record":
            return self.kind == writer.kind or (writer.kind, self.kind) == (
                "int",
                "long",
            )
        writer_fields = {field.name: field for field in writer.fields}
        return all(
            (
                field.can_read(writer_fields[field.name])
                if field.name in writer_fields
                else field.has_default
            )
            for field in self.fields
        )

    def walk(self, parent: FieldPath = ()) -> Iterator[tuple[FieldPath, Field]]:
        """Yield ``(path, field)`` for each nested field in wire order, parents before children."""
        for field in self.fields:
            path = (*parent, field.name)
            yield path, field
            yield from field.walk(path)


def parse_schema(text: str) -> Field:
    """Parse an Avro record schema from JSON.

    Supports the types that trades need: string, int, long, double, enum, nested record, and a
    union of one of these with null. Any other type is rejected here, before a job starts.
    """
    definition = json.loads(text)
    if not isinstance(definition, dict) or definition.get("type") != "record":
        raise ValueError("a trade schema must be an Avro record")
    return _parse_type(definition["name"], definition)


def trade_schema() -> Field:
    """Load version 1 of the trade schema from the file bundled with the package."""
    return parse_schema(
        resources.files(__package__).joinpath("trade.avsc").read_text("utf-8")
    )


def _parse_field(declared: dict) -> Field:
    field = _parse_type(declared["name"], declared["type"])
    return replace(
        field, has_default="default" in declared, default=declared.get("default")
    )


def _parse_type(name: str, avro_type: str | list | dict) -> Field:
    match avro_type:
        case ["null", value_type]:
            return replace(_parse_type(name, value_type), null_branch=0)
        case [value_type, "null"]:
            return replace(_parse_type(name, value_type), null_branch=1)
        case {"type": "record", "fields": fields}:
            return Field(name, "record", fields=tuple(map(_parse_field, fields)))
        case {"type": "enum", "symbols": symbols}:
            return Field(name, "enum", symbols=tuple(symbols))
        case str(kind) | {"type": str(kind)} if kind in PRIMITIVE_TYPES:
            return Field(name, kind)
    raise ValueError(
        f"field {name!r} has an unsupported Avro type: {json.dumps(avro_type)}"
    )
