"""Versioned Parquet tables with copy-on-write updates.

Plain Parquet can't be overwritten safely while it is being read, so each change goes to a new
version directory, ``<number>-<commit>/part=<value>/``, containing only the partitions it replaces.
Readers load each partition from the latest version that contains it.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeline.functions.times import HOUR, period_number, utc_date
from tapeline.scaling.evaluation import cached
from tapeline.session import UNSORTED_WRITE, applied_defaults
from tapeline.sources.tables import Commit, empty_dataframe
from tapeline.storage import Location, OwnFolder

# Retain a superseded directory for this many more versions so in-flight reads can finish.
_GRACE_VERSIONS = 20
_GRAINS_PER_BUCKET = 16


@dataclass(frozen=True, eq=False)
class Partitioning:
    """Maps rows to partitions. ``value`` must have low cardinality, e.g. dates or hash buckets.

    Rows are shuffled by the finer ``grain`` key so multiple tasks can write to one partition.
    """

    name: str
    value: Column
    grain: Column

    @classmethod
    def by_date(cls, name: str, timestamp_col: str) -> Partitioning:
        """Partition by the UTC date of a timestamp column."""
        return cls(name, utc_date(timestamp_col), period_number(timestamp_col, HOUR))

    @classmethod
    def by_hash(cls, key: str, buckets: int) -> Partitioning:
        """Partition by key hash. Directory names include the bucket count to detect changes."""
        grain = F.pmod(F.xxhash64(key), F.lit(buckets * _GRAINS_PER_BUCKET))
        return cls(f"bucket_of_{buckets}", grain % buckets, grain)


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A partitioned, single-writer table with atomic commits."""

    location: Location
    schema: StructType
    partitioning: Partitioning
    _written: list[OwnFolder] = field(default_factory=list, init=False, repr=False)
    # Cached partition listings by version. Versions are immutable, so each is listed only once.
    _listed: dict[str, list[str]] = field(default_factory=dict, init=False, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return self.location.is_empty()

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        values_df = rows.select(self.partitioning.value.cast("string")).distinct()
        return {value for (value,) in values_df.collect()}

    def has(self, commit: Commit) -> bool:
        """Return whether the commit has already been applied."""
        return any(
            name.partition("-")[2] == str(commit) for name in self.location.names()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given partitions."""
        paths = [
            (self.location / version / self._folder_name(value)).path
            for value, version in self._newest(self.location.names()).items()
            if partitions is None or value in partitions
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        commit: Commit | None = None,
        *,
        kept: DataFrame | None = None,
        sorted_by: Sequence[str] = (),
        in_order: bool = False,
    ) -> None:
        """Overwrite the given partitions (by default, the whole table) with ``rows`` and ``kept``.

        ``rows`` are rebalanced to produce evenly sized files. With ``sorted_by``, they are sorted
        within each task instead; with ``in_order``, they are written in their existing order.
        ``kept`` holds rows retained from the table itself, which are already well distributed and
        are never shuffled.
        """
        versions = self.location.names()
        partition_col = self.partitioning.name
        rows = (
            rows.select(*self.schema.names)
            if sorted_by or in_order
            else self._gathered(rows)
        )
        if kept is not None:
            rows = rows.union(kept.select(*self.schema.names))
        output_df = rows.withColumn(partition_col, self.partitioning.value)
        staging_dir = OwnFolder.create(self.location, "_staged")
        if in_order:
            with applied_defaults(rows.sparkSession, UNSORTED_WRITE):
                staging_dir.write(output_df, partitionBy=partition_col)
        else:
            staging_dir.write(
                output_df.sortWithinPartitions(partition_col, *sorted_by),
                partitionBy=partition_col,
            )
        for value in self._newest(versions) if partitions is None else partitions:
            # An empty directory acts as a tombstone, hiding older rows of a now-empty partition.
            (staging_dir / self._folder_name(value)).make_folder()
        if self.location.names() != versions:
            raise RuntimeError(f"{self.location.path} was changed by another writer")
        version_number = int(versions[-1].partition("-")[0]) + 1 if versions else 0
        version = self.location / f"{version_number:010d}-{commit or Commit.unique()}"
        self._written.append(staging_dir.publish_as(version))
        self._retire_own_versions([*versions, version.name])

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        commit: Commit | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes_df`` as ``merge_fn(existing, changes_df)``.

        This is a no-op if the commit has already been applied.
        """
        if commit and self.has(commit):
            return
        if self.is_new():
            self.replace(merge_fn(self.read(), changes_df), commit=commit)
            return
        with cached(changes_df):
            if affected_partitions := self.partitions_of(changes_df):
                self.replace(
                    merge_fn(self.read(affected_partitions), changes_df),
                    affected_partitions,
                    commit,
                )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by ``grain``. Spark splits skewed partitions and coalesces small ones."""
        keyed_df = rows.select(
            *self.schema.names, self.partitioning.grain.alias("_grain")
        )
        return keyed_df.hint("rebalance", "_grain").drop("_grain")

    def _folder_name(self, value: str) -> str:
        return f"{self.partitioning.name}={value}"

    def _newest(self, versions: Sequence[str]) -> dict[str, str]:
        """Map each partition value to the latest of ``versions`` that contains it."""
        latest_versions = {}
        expected_name = self.partitioning.name
        for version in versions:
            if version not in self._listed:
                self._listed[version] = (self.location / version).names()
            for partition_dir in self._listed[version]:
                name, _, value = partition_dir.partition("=")
                if name != expected_name:
                    raise ValueError(
                        f"{self.location.path} isn't partitioned by {expected_name}"
                    )
                latest_versions[value] = version
        return latest_versions

    def _retire_own_versions(self, versions: Sequence[str]) -> None:
        """Delete this run's superseded versions after the grace period to limit storage growth."""
        old_versions = versions[:-_GRACE_VERSIONS]
        expired_versions = set(old_versions) - set(self._newest(old_versions).values())
        for version in [
            version for version in self._written if version.name in expired_versions
        ]:
            version.remove()
            self._written.remove(version)
            del self._listed[version.name]


def find_superseded_versions(table: Location) -> list[Location]:
    """The version folders that no new reader needs, as later ones hold all their partitions."""
    superseded, seen_partitions = [], set()
    for version in reversed(table.names()):
        partitions = set((table / version).names())
        if not all("=" in name for name in partitions):
            raise ValueError(f"{table.path} isn't a table with version folders")
        if seen_partitions and partitions <= seen_partitions:
            superseded.append(table / version)
        seen_partitions |= partitions
    return superseded[::-1]
