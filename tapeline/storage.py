"""Paths on the cluster's shared storage, accessed through the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapeline.session import WRITE_DEFAULTS, applied_defaults


@dataclass(frozen=True)
class Location:
    """A file or directory on any file system accessible to the Spark session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, using the session's default scheme and working directory."""
        file_system, path = self._open()
        return file_system.makeQualified(path).toUri().toString()

    @property
    def is_local(self) -> bool:
        """Whether the path is on the local file system."""
        file_system, _ = self._open()
        return file_system.getUri().getScheme() == "file"

    def exists(self) -> bool:
        file_system, path = self._open()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._open()
        return file_system.isFile(path)

    def names(self) -> list[str]:
        """Return sorted directory entry names, excluding the hidden ones that Spark ignores."""
        return sorted(self._visible_names())

    def is_empty(self) -> bool:
        """Return whether the directory has no visible entries, stopping at the first one found."""
        return next(self._visible_names(), None) is None

    def size(self) -> int:
        """Return the total size of the file or directory in bytes."""
        file_system, path = self._open()
        return (
            file_system.getContentSummary(path).getLength()
            if file_system.exists(path)
            else 0
        )

    def make_folder(self) -> None:
        file_system, path = self._open()
        file_system.mkdirs(path)

    def write(self, rows: DataFrame, file_format: str = "parquet", **options) -> None:
        """Append rows to this directory. ``options`` are passed to ``DataFrameWriter.save``."""
        with applied_defaults(rows.sparkSession, WRITE_DEFAULTS):
            rows.write.save(self.path, file_format, mode="append", **options)

    def read_text(self) -> str:
        """Read a small UTF-8 file, such as a schema, into a string."""
        file_system, path = self._open()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _visible_names(self) -> Iterator[str]:
        file_system, path = self._open()
        statuses = file_system.listStatus(path) if file_system.exists(path) else []
        names = (status.getPath().getName() for status in statuses)
        return (name for name in names if not name.startswith(("_", ".")))

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class OwnFolder(Location):
    """A directory created and owned by this run. No other paths are ever moved or deleted."""

    @classmethod
    def create(cls, parent: Location, prefix: str) -> OwnFolder:
        """Create a uniquely named directory under ``parent``."""
        folder = cls(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)
        folder.make_folder()
        return folder

    def publish_as(self, target: Location) -> OwnFolder:
        """Atomically rename the directory to ``target``, so readers see all its files or none."""
        file_system, path = self._open()
        _, target_path = target._open()
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"can't publish {self.path} as {target.path}")
        return OwnFolder(self.spark, target.path)

    def part(self, name: str) -> OwnFolder:
        """Return a managed subdirectory."""
        return OwnFolder(self.spark, (self / name).path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        file_system, path = self._open()
        file_system.delete(path, True)
