"""Merge-on-read tables of running totals, updated incrementally without a full rewrite.

Each batch appends only its partial sums, which readers merge. Tiered compaction limits the number
of folders to read: every eighth write also merges the previous seven, every 64th the previous 63,
and so on. A row is thus rewritten about once per eightfold increase in the number of writes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tapeline.sources.tables import Commit, empty_dataframe
from tapeline.storage import Location, OwnFolder

FAN_IN = 8
# Folders superseded by compaction are retained for this many more writes, for in-flight readers.
_GRACE_WRITES = 20


@dataclass(frozen=True, eq=False)
class AggregateTable:
    """A single-writer table of partial sums, stored in ``<count>-<commit>`` folders.

    ``merge`` aggregates the partial sums into one row per key.
    """

    location: Location
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    _written: dict[int, OwnFolder] = field(default_factory=dict, init=False, repr=False)

    def is_new(self) -> bool:
        """Return True if nothing has been written yet."""
        return self.location.is_empty()

    def read(self) -> DataFrame:
        """Return the merged totals of all writes so far."""
        folders = self._folders()
        return self.merge(self._sums(folders, after=0, up_to=max(folders, default=0)))

    def add(self, sums_df: DataFrame, commit: Commit) -> None:
        """Append a batch's partial sums, unless ``commit`` is a retry of the latest write."""
        folders = self._folders()
        version = max(folders, default=0) + 1
        if folders and folders[version - 1].partition("-")[2] == str(commit):
            return
        sums_df = sums_df.select(*self.schema.names)
        if _writes_in_folder(version) > 1:
            sums_df = self.merge(
                sums_df.union(
                    self._sums(
                        folders, version - _writes_in_folder(version), version - 1
                    )
                )
            )
        staging_folder = OwnFolder.create(self.location, "_staged")
        staging_folder.write(sums_df)
        self._written[version] = staging_folder.publish_as(
            self.location / f"{version:010d}-{commit}"
        )
        self._retire_own_folders(version - _GRACE_WRITES)

    def _folders(self) -> dict[int, str]:
        return {int(name.partition("-")[0]): name for name in self.location.names()}

    def _sums(self, folders: dict[int, str], after: int, up_to: int) -> DataFrame:
        spark = self.location.spark
        paths = [
            (self.location / folders[v]).path for v in _covering_folders(after, up_to)
        ]
        if not paths:
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def _retire_own_folders(self, min_read_version: int) -> None:
        retained = set(_covering_folders(0, min_read_version))
        for version in [
            v for v in self._written if v <= min_read_version and v not in retained
        ]:
            self._written.pop(version).remove()


def _writes_in_folder(count: int) -> int:
    """Return how many writes are compacted into the folder for write number ``count``."""
    return 1 if count % FAN_IN else FAN_IN * _writes_in_folder(count // FAN_IN)


def _covering_folders(after: int, up_to: int) -> Iterator[int]:
    """Yield the folder numbers that cover each write in ``(after, up_to]`` exactly once."""
    while up_to > after:
        yield up_to
        up_to -= _writes_in_folder(up_to)
