"""Tests for atomic, idempotent table writes."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tapeline.schemas.layers import LONG, columns
from tapeline.sources import versioned
from tapeline.sources.tables import Commit, Table
from tapeline.sources.versioned import Partitioning, VersionedTable
from tapeline.storage import Location
from tests.support.crashes import inject_failure_on

ID_SCHEMA = columns(id=LONG)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.fixture
def by_tens(folder) -> VersionedTable:
    partition_expr = F.floor(F.col("id") / 10)
    return VersionedTable(
        folder / "numbers",
        ID_SCHEMA,
        Partitioning("tens", partition_expr, grain=partition_expr),
    )


@pytest.mark.parametrize("table_format", ["parquet", "json"])
def test_append_is_idempotent_and_atomic(spark, folder, table_format):
    table = Table(folder / "numbers", ID_SCHEMA, table_format).create()
    table.append(spark.range(3), Commit("load", 0))
    table.append(spark.range(3), Commit("load", 0))
    with pytest.raises(PySparkException, match="planned failure"):
        table.append(inject_failure_on(spark.range(3, 9), "id = 8"), Commit("load", 1))
    assert ids(table.read()) == [0, 1, 2]
    table.append(spark.range(3, 5), Commit("load", 1))
    assert ids(table.read()) == [0, 1, 2, 3, 4]


def test_commit_name_rejects_path_traversal():
    with pytest.raises(ValueError, match="folder's name"):
        Commit("../elsewhere")


def test_file_sink_table_rejects_batch_appends(spark, folder, run_once):
    source, sink = (
        Table(folder / name, ID_SCHEMA).create() for name in ("source", "sink")
    )
    source.append(spark.range(2))
    run_once(lambda runner: runner.start("copy", source.read_stream(), sink))
    with pytest.raises(ValueError, match="file sink"):
        sink.append(spark.range(2))


def test_file_sink_rejects_table_with_existing_batch_data(spark, folder):
    table = Table(folder / "numbers", ID_SCHEMA)
    table.append(spark.range(2))
    with pytest.raises(ValueError, match="would hide"):
        table.stream_writer(table.read_stream())


def test_replace_overwrites_only_specified_partitions_even_with_no_rows(spark, by_tens):
    by_tens.replace(spark.range(0, 30, 5))
    by_tens.replace(spark.range(11, 13), partitions={"1", "2"})
    assert ids(by_tens.read()) == [0, 5, 11, 12]
    assert ids(by_tens.read({"1"})) == [11, 12]
    by_tens.replace(spark.range(40, 41))
    assert ids(by_tens.read()) == [40]


def test_failed_replace_preserves_existing_rows(spark, by_tens):
    by_tens.replace(spark.range(3))
    with pytest.raises(PySparkException, match="planned failure"):
        by_tens.replace(inject_failure_on(spark.range(30), "id = 29"), sorted_by=["id"])
    assert ids(by_tens.read()) == [0, 1, 2]


def test_merge_is_idempotent_per_commit(spark, by_tens):
    for batch_id in (0, 1, 1):
        by_tens.merge(
            spark.range(9, 11),
            lambda target_df, source_df: target_df.union(source_df),
            Commit("load", batch_id),
        )
    assert ids(by_tens.read()) == [9, 9, 10, 10]


def test_read_lists_only_uncached_versions(spark, by_tens, monkeypatch):
    reader = VersionedTable(by_tens.location, ID_SCHEMA, by_tens.partitioning)
    by_tens.replace(spark.range(0, 20, 10))
    reader.read()
    by_tens.replace(spark.range(1, 2), {"0"})
    _, latest_version = by_tens.location.names()
    listed_dirs, original_names = [], Location.names

    def spy_names(location: Location) -> list[str]:
        listed_dirs.append(location.name)
        return original_names(location)

    monkeypatch.setattr(Location, "names", spy_names)
    assert ids(reader.read()) == [1, 10]
    assert listed_dirs == [by_tens.location.name, latest_version]


def test_run_removes_only_its_own_superseded_versions(spark, by_tens, monkeypatch):
    monkeypatch.setattr(versioned, "_GRACE_VERSIONS", 1)
    earlier_run = VersionedTable(by_tens.location, ID_SCHEMA, by_tens.partitioning)
    earlier_run.replace(spark.range(1))
    by_tens.replace(spark.range(10, 11), {"1"})
    for row_id in range(4):
        by_tens.replace(spark.range(row_id, row_id + 1), {"0"})
    version_numbers = [int(name.partition("-")[0]) for name in by_tens.location.names()]
    assert version_numbers == [0, 1, 4, 5]
    assert ids(by_tens.read()) == [3, 10]


def test_only_versions_without_current_partitions_are_superseded(
    spark, folder, by_tens
):
    by_tens.replace(spark.range(0, 20, 10))
    for row_id in (1, 2):
        by_tens.replace(spark.range(row_id, row_id + 1), {"0"})
    _, second_version, _ = by_tens.location.names()
    assert versioned.find_superseded_versions(by_tens.location) == [
        by_tens.location / second_version
    ]

    unversioned_table = Table(folder / "appended", ID_SCHEMA)
    unversioned_table.append(spark.range(1))
    with pytest.raises(ValueError, match="version folders"):
        versioned.find_superseded_versions(unversioned_table.location)
