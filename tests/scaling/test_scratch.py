"""Tests for scratch folder location and cleanup, and size-based broadcasting and repartitioning."""

from __future__ import annotations

import pytest

from tapeline.scaling import scratch, sizing


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(2))
    assert sorted(row.id for row in materialized_df.collect()) == [0, 1]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scope_removes_only_folders_created_inside_it(spark):
    before = scratch.create_scratch_folder(spark, "before")
    with scratch.scratch_scope():
        outer = scratch.create_scratch_folder(spark, "outer")
        with pytest.raises(RuntimeError), scratch.scratch_scope():
            inner = scratch.create_scratch_folder(spark, "inner")
            raise RuntimeError("planned failure")
        assert (outer.exists(), inner.exists()) == (True, False)
    after = scratch.create_scratch_folder(spark, "after")
    assert (before.exists(), outer.exists(), after.exists()) == (True, False, True)


def test_broadcasts_only_small_materialized_dataframes(spark, monkeypatch):
    materialized_df = scratch.materialize(spark.range(1000))
    lazy_df = spark.range(3)
    assert sizing.broadcast_if_small(materialized_df) is not materialized_df
    assert sizing.broadcast_if_small(lazy_df) is lazy_df
    for threshold_name in ("BROADCAST_FILE_BYTES", "BROADCAST_ROWS"):
        with monkeypatch.context() as patch:
            patch.setattr(sizing, threshold_name, 100)
            assert sizing.broadcast_if_small(materialized_df) is materialized_df


def test_repartitions_only_large_files_read_by_a_single_task(spark, monkeypatch):
    monkeypatch.setattr(sizing, "SPREAD_FILE_BYTES", 100_000)

    def is_repartitioned(row_count: int, files: int) -> bool:
        materialized_df = scratch.materialize(
            spark.range(0, row_count, numPartitions=files)
        )
        return sizing.ensure_parallelism(materialized_df) is not materialized_df

    assert is_repartitioned(150_000, files=1)
    assert not is_repartitioned(150_000, files=3)
    assert not is_repartitioned(100, files=1)
