"""Append-only tables that serve as the sink of one job and the source of the next."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from tapeline.scaling.sizing import ensure_parallelism
from tapeline.storage import Location, OwnFolder

_Reader = TypeVar("_Reader", DataFrameReader, DataStreamReader)


@dataclass(frozen=True)
class Commit:
    """The ID of a write. A table applies each commit only once, so retries are idempotent."""

    writer: str
    number: int = 0

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", self.writer):
            raise ValueError(f"{self.writer!r} can't be part of a folder's name")

    def __str__(self) -> str:
        return f"{self.writer}-{self.number:010d}"

    @classmethod
    def unique(cls) -> Commit:
        """Generate a random commit ID for a write that won't be retried under the same ID."""
        return cls(uuid.uuid4().hex)


@dataclass(frozen=True)
class Table:
    """A path-based, append-only table in ``parquet``, ``json`` (JSON Lines) or ``delta`` format.

    A Parquet or JSON table is written in one of two ways: exclusively by one stream, through
    ``stream_writer`` and Spark's file sink, or by any number of jobs calling ``append``, with one
    folder per write. In both cases, readers never see a partial write.
    """

    location: Location
    schema: StructType
    format: str = "parquet"

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    def create(self) -> Table:
        """Create an empty table if none exists, so readers can start before the first write."""
        if self.format == "delta":
            empty_df = empty_dataframe(self.spark, self.schema)
            empty_df.write.format("delta").mode("ignore").save(self.location.path)
        elif not self.location.exists():
            self.location.make_folder()
        return self

    def is_new(self) -> bool:
        """Return True if nothing has been written yet."""
        return self.location.is_empty()

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._configured(self.spark.read).load(self.location.path)

    def as_stored(self) -> Table:
        """Return this table with the schema inferred from its files, if it has any."""
        if self.is_new():
            return self
        if self.format == "delta":
            return replace(self, schema=self.read().schema)
        path_row = self.read().select("_metadata.file_path").first()
        if path_row is None:
            return self
        return replace(
            self, schema=self.spark.read.load(unquote(path_row[0]), self.format).schema
        )

    def read_files(self, file_uris: Sequence[str]) -> DataFrame:
        """Read specific table files, identified by their ``_metadata.file_path`` URIs."""
        return self._configured(self.spark.read).load(list(map(unquote, file_uris)))

    def read_commit(self, commit: Commit) -> DataFrame:
        """Read the rows written by a single ``append`` to a Parquet or JSON table."""
        return replace(self, location=self.location / str(commit)).read()

    def read_stream(self, *, spread: bool = False, **options: str) -> DataFrame:
        """Read the table as a stream, passing ``options`` to the Spark source.

        With ``spread``, a single-file table is repartitioned as needed to parallelize costly work.
        """
        reader = self._configured(self.spark.readStream).options(**options)
        path = self.location.path
        if not self.location.is_file():
            return reader.load(path)
        # The file stream source requires a directory or a glob, so express the path as a glob.
        stream_df = reader.load(f"{path[:-1]}[{path[-1]}]")
        return ensure_parallelism(stream_df, self.read()) if spread else stream_df

    def stream_writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for this table that uses Spark's native exactly-once sink."""
        if self.format != "delta" and not (self.is_new() or self._has_file_sink()):
            raise ValueError(
                f"a file sink would hide the rows that {self.location.path} holds"
            )
        self.create()
        writer = stream_df.select(*self.schema.names).writeStream
        return writer.format(self.format).option("path", self.location.path)

    def append(self, df: DataFrame, commit: Commit | None = None) -> None:
        """Append rows atomically. Nothing is read or written if the commit already exists."""
        commit = commit or Commit.unique()
        df = df.select(*self.schema.names)
        if self.format == "delta":
            self.location.write(
                df, self.format, txnAppId=commit.writer, txnVersion=commit.number
            )
        elif self._has_file_sink():
            raise ValueError(f"{self.location.path} belongs to a stream's file sink")
        elif not (self.location / str(commit)).exists():
            staging_folder = OwnFolder.create(self.location, "_staged")
            staging_folder.write(df, self.format, ignoreNullFields=False)
            self.publish(staging_folder, commit)

    def publish(self, staging_folder: OwnFolder, commit: Commit) -> None:
        """Complete an ``append`` by making its staged files visible to readers."""
        staging_folder.publish_as(self.location / str(commit))

    def _has_file_sink(self) -> bool:
        """Check for a file sink metadata log, which limits readers to the files it lists."""
        return (self.location / "_spark_metadata").exists()

    def _configured(self, reader: _Reader) -> _Reader:
        if self.format == "delta":
            return reader.format("delta")
        return (
            reader.format(self.format)
            .schema(self.schema)
            .option("recursiveFileLookup", True)
        )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).filter(F.lit(False))
