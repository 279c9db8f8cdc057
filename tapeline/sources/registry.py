"""Load Avro schemas from a schema registry table or from schema files."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.schemas.avro import Field, parse_schema
from tapeline.sources.tables import Table
from tapeline.storage import Location

TRADE_SUBJECT = "trades-value"
MAX_SCHEMAS = 10_000


@dataclass(frozen=True)
class SchemaRegistry:
    """A subject's latest schema and the writer schemas it can read, keyed by schema ID.

    Registries are often shared. Schemas from other subjects are skipped if they are incompatible
    or use unsupported types, so messages written with them are treated as having an unknown schema.
    """

    schemas: dict[int, Field]
    newest: Field

    @classmethod
    def load(
        cls, registry_df: DataFrame, subject: str = TRADE_SUBJECT
    ) -> SchemaRegistry:
        """Collect a registry snapshot. Schemas determine the query plan, so a join won't work."""
        rows = registry_df.take(MAX_SCHEMAS + 1)
        if len(rows) > MAX_SCHEMAS:
            raise ValueError(
                f"over {MAX_SCHEMAS} schemas; filter the registry to this topic's"
            )
        versions = sorted(
            (row for row in rows if row.subject == subject), key=lambda r: r.version
        )
        if not versions:
            raise ValueError(f"the registry has no schema for the subject {subject!r}")
        schemas = {row.schema_id: parse_schema(row.schema_json) for row in versions}
        latest = schemas[versions[-1].schema_id]
        for row in rows:
            if row.subject != subject and (
                schema := _parse_if_compatible(latest, row.schema_json)
            ):
                schemas[row.schema_id] = schema
        return cls(schemas, latest)

    def current(self) -> SchemaRegistry:
        """Return this registry, which is an immutable snapshot."""
        return self


@dataclass(frozen=True)
class LiveRegistry:
    """A registry table that is reloaded for each batch to pick up new schemas."""

    table: Table
    subject: str = TRADE_SUBJECT
    with_other_subjects: bool = True

    def current(self) -> SchemaRegistry:
        """Load a snapshot of the currently registered schemas."""
        subject_filter = F.lit(self.with_other_subjects) | (
            F.col("subject") == self.subject
        )
        return SchemaRegistry.load(
            self.table.read().filter(subject_filter), self.subject
        )

    def own_subject(self) -> LiveRegistry:
        """Return a copy of this registry that excludes schemas from other subjects."""
        return replace(self, with_other_subjects=False)


def load_schema_file(file: Location) -> Field:
    """Load an Avro record schema from an ``.avsc`` file."""
    return parse_schema(file.read_text())


def _parse_if_compatible(reader_schema: Field, schema_json: str) -> Field | None:
    try:
        writer_schema = parse_schema(schema_json)
    except (ValueError, KeyError, TypeError):
        return None
    return writer_schema if reader_schema.can_read(writer_schema) else None
