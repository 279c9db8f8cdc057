"""Retrying tasks that fail near completion, as on executor loss, must not change results."""

from __future__ import annotations

from pyspark.sql import functions as F

from tapeline.scaling.scratch import materialize_with_metrics
from tapeline.scaling.slices import Slices, rows_before
from tapeline.schemas.layers import LONG, columns
from tapeline.sources.tables import Table
from tests.support.crashes import inject_failure_once_per_task

ROW_COUNT = 300


def test_append_writes_each_row_exactly_once(spark, folder):
    table = Table(folder / "numbers", columns(id=LONG))
    table.append(inject_failure_once_per_task(spark.range(ROW_COUNT)))
    assert sorted(row.id for row in table.read().collect()) == list(range(ROW_COUNT))


def test_write_metrics_count_each_row_exactly_once(spark):
    df = inject_failure_once_per_task(spark.range(ROW_COUNT))
    materialized_df, (observed_count,) = materialize_with_metrics(df, [F.count("*")])
    assert observed_count == materialized_df.count() == ROW_COUNT


def test_slices_number_rows_without_gaps(spark):
    slices = Slices.cut(
        inject_failure_once_per_task(spark.range(ROW_COUNT)), [], ["id"]
    )
    numbered_df = inject_failure_once_per_task(slices.accumulate(rows_before("number")))
    pairs = sorted((row.id, row.number) for row in numbered_df.collect())
    assert pairs == [(number, number) for number in range(ROW_COUNT)]
