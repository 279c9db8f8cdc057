"""Access to a capture: the set of input tables for the built-in queries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tapeline.schemas import layers
from tapeline.sources.registry import SchemaRegistry
from tapeline.sources.tables import Table
from tapeline.sources.topics import FolderTopic
from tapeline.storage import Location


@dataclass(frozen=True)
class TableLayout:
    """Table locations, looked up by name in ``paths`` or defaulting to ``folder/<name>.parquet``."""

    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    layer_format: str = "parquet"


# The location of a query's input tables. A string is shorthand for ``TableLayout(folder)``.
DataDir = str | TableLayout


class Capture:
    """The tables in a ``TableLayout``. Each is a file or folder; only those in use must exist."""

    def __init__(self, spark: SparkSession, data_dir: DataDir):
        self._spark = spark
        self._layout = (
            data_dir
            if isinstance(data_dir, TableLayout)
            else TableLayout(str(data_dir))
        )

    @property
    def feed(self) -> Table:
        """Raw JSON records from producers."""
        return self._table("trade_feed", layers.FEED)

    @property
    def messages(self) -> Table:
        """The broker log, containing messages from all topics."""
        return self._table("topic_messages", layers.MESSAGES)

    @property
    def topic(self) -> FolderTopic:
        """The trades topic within ``messages``."""
        return FolderTopic(self.messages.location)

    @property
    def bronze(self) -> Table:
        """Decoded messages with lineage metadata."""
        return self._table("bronze_trades", layers.BRONZE, self._layout.layer_format)

    @property
    def silver(self) -> Table:
        """Validated, deduplicated trades."""
        return self._table("silver_trades", layers.SILVER, self._layout.layer_format)

    @property
    def reject_log(self) -> Table:
        """Lines from the producers' dead-letter files."""
        return self._table("reject_log", layers.REJECT_LOG)

    @property
    def schemas(self) -> Table:
        """The registered Avro schemas."""
        return self._table("trade_schemas", layers.REGISTRY)

    @property
    def listed_symbols(self) -> Table:
        """The instruments that may be traded."""
        return self._table("listed_symbols", layers.LISTED_SYMBOLS)

    def registry(self) -> SchemaRegistry:
        """Load the schema registry from the ``schemas`` table."""
        return SchemaRegistry.load(self.schemas.read())

    def _table(
        self, name: str, schema: StructType, table_format: str = "parquet"
    ) -> Table:
        if name in self._layout.paths:
            return Table(
                Location(self._spark, self._layout.paths[name]), schema, table_format
            )
        if self._layout.folder is None:
            raise ValueError(
                f"the query needs the table {name}, but has no path for it"
            )
        return Table(
            Location(self._spark, self._layout.folder) / f"{name}.parquet", schema
        )
