"""Sliced aggregations must match per-group window functions regardless of slice boundaries."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapeline.operators.history import build_scd2_versions
from tapeline.scaling import slices
from tapeline.scaling.slices import SLICE_COLUMN, Slices
from tapeline.schemas.layers import LONG, STRING, columns
from tests.support import by_hand
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.rows import make_df

SCHEMA = columns(key=STRING, time=LONG, kind=STRING, value=LONG)


@pytest.fixture(params=[1, 7, 60], ids=lambda count: f"{count} slices")
def rows(request, spark, monkeypatch):
    """Build 600 rows, about half with one hot key. ``kind`` repeats in runs, some longer than a slice."""
    for size_name in ("SMALL_SLICE", "LARGE_SLICE"):
        monkeypatch.setattr(slices, size_name, 600 // request.param)
    rng = random.Random(request.param)
    kind = "a"
    records = []
    for time in range(600):
        if rng.random() < (0.3 if time % 200 < 60 else 0):
            kind = rng.choice(["a", "b", None])
        key = rng.choice(
            ["hot"] * 6 + [None, "", 'q"\\', "🦉", f"rare {time % 40}", "z"]
        )
        records.append(
            {"key": key, "time": time, "kind": kind, "value": rng.randint(-9, 9)}
        )
    rng.shuffle(records)
    return make_df(spark, records, SCHEMA)


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "one group"])
def test_sliced_aggregates_match_window_functions(rows, keys):
    def make_preceding_window(*extra_keys: str):
        window = Window.partitionBy(*keys, *extra_keys).orderBy("time")
        return window.rowsBetween(Window.unboundedPreceding, -1)

    value = F.col("value")
    expected_df = rows.withColumns(
        {
            "number": F.count("*").over(make_preceding_window()),
            "sum": F.coalesce(F.sum(value).over(make_preceding_window()), F.lit(0)),
            "kind_sum": F.coalesce(
                F.sum(value).over(make_preceding_window("kind")), F.lit(0)
            ),
            "max": F.max(value).over(make_preceding_window()),
            "total": F.sum(value).over(Window.partitionBy(*keys)),
        }
    )
    actual_df = Slices.cut(rows, keys, ["time"]).accumulate(
        slices.rows_before("number"),
        slices.sum_before("sum", value),
        slices.sum_before("kind_sum", value, within=["kind"]),
        slices.max_before("max", value),
        slices.group_sum("total", value),
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_scd2_versions_match_reference_implementation(rows):
    expected = []
    sorted_rows = sorted(collect_rows(rows), key=lambda row: row["time"])
    for history in by_hand.group_rows(sorted_rows, lambda row: row["key"]).values():
        runs = [
            list(run) for _, run in itertools.groupby(history, lambda row: row["kind"])
        ]
        ends = [run[0]["time"] for run in runs[1:]] + [None]
        for version_no, (run, end) in enumerate(zip(runs, ends), start=1):
            validity = {
                "valid_from": run[0]["time"],
                "valid_to": end,
                "is_current": end is None,
            }
            expected.append(
                run[0] | validity | {"version_no": version_no, "row_count": len(run)}
            )
    assert_same_rows(build_scd2_versions(rows, "key", ["time"], ["kind"]), expected)


def test_hot_key_is_split_across_slices(spark):
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 1000)
    skewed_df = spark.range(60_000).withColumn("key", key)
    slice_sizes_df = (
        Slices.cut(skewed_df, ["key"], ["id"]).rows.groupBy(SLICE_COLUMN).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 6


@pytest.mark.parametrize("size", [0, 20, 300, 10**7])
def test_inaccurate_size_hint_does_not_change_result(spark, size):
    numbered_df = Slices.cut(spark.range(300), [], ["id"], size).accumulate(
        slices.rows_before("n")
    )
    assert sorted(numbered_df.select("id", "n").collect()) == [
        (n, n) for n in range(300)
    ]
