"""Window aggregations over skewed groups that are too large for one task.

A window over ``partitionBy(trader)`` sends all rows of a hot key to one task. ``Slices`` instead
range-partitions the rows by group key and sort order into slices of roughly equal size. Each slice
runs in its own task, and windows are evaluated within it. The few groups that span a boundary are
merged using one summary row per slice, so the rows themselves are shuffled only once.

    slice    |        0        |        1        |        2        |
    group    | a a b c c c c c | c c c c c c c c | c c c d d e f f |
    edge     | 0 0 0 1 1 1 1 1 |       -1        |  -1   0 0 0 0 0 |
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tapeline.scaling.evaluation import with_pushdown_barrier
from tapeline.scaling.scratch import materialize
from tapeline.scaling.sizing import broadcast_if_small

SLICE_COLUMN = "_slice"
# -1 if the row's group contains the slice's lower boundary, else 1 if the upper one, else 0.
EDGE_COLUMN = "_edge"

# Target a few slices per core, while keeping the rows per slice between these two limits.
SMALL_SLICE = 20_000
LARGE_SLICE = 2_000_000
MAX_SLICES = 50_000
_SLICES_PER_CORE = 4
_SAMPLES_PER_SLICE = 20
_BOUNDARY_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True, eq=False)
class Measure:
    """A window aggregate for ``Slices.accumulate``, built with the factory functions below.

    ``aggregate`` is applied within each slice and then across slices; ``merge`` combines the two
    results. ``within`` lists additional partition columns for this measure only.
    """

    name: str
    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    frame_end: int = -1
    within: tuple[str, ...] = ()

    def over(self, value: Column, window: WindowSpec) -> Column:
        """Aggregate ``value`` over ``window`` using this measure's frame."""
        frame = window.rowsBetween(Window.unboundedPreceding, self.frame_end)
        return self.aggregate(value).over(frame)


def sum_before(name: str, value: Column, within: Sequence[str] = ()) -> Measure:
    """Return a measure for the sum of the group's preceding rows, or 0 if there are none."""
    return Measure(name, value, F.sum, _null_safe_add, within=tuple(within))


def rows_before(name: str) -> Measure:
    """Return a measure for the zero-based row number within the group."""
    return sum_before(name, F.lit(1))


def max_before(name: str, value: Column) -> Measure:
    """Return a measure for the maximum of the group's preceding rows, or null if there are none."""
    return Measure(name, value, F.max, F.greatest)


def group_sum(name: str, value: Column) -> Measure:
    """Return a measure for the sum over the whole group."""
    return Measure(name, value, F.sum, F.coalesce, frame_end=Window.unboundedFollowing)


@dataclass(frozen=True, eq=False)
class Slices:
    """Rows with ``SLICE_COLUMN`` and ``EDGE_COLUMN``, grouped by ``keys``, ordered by ``order``."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    count: int

    @classmethod
    def cut(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        size: int | None = None,
    ) -> Slices:
        """Assign rows to slices using sampled range boundaries.

        The boundaries affect only load balancing, not results. They are embedded in the plan as
        literals, so task retries are deterministic. ``rows`` is scanned several times, mostly for
        a few columns, and should be cheap to read. Pass its row count as ``size`` to save a scan.
        """
        sort_key = F.struct(*keys, *order)
        key_type = rows.select(sort_key.alias("point")).schema["point"].dataType
        bounds = _sample_boundaries(
            rows, rows.count() if size is None else size, sort_key, key_type
        )
        if not bounds:
            single_slice_df = rows.withColumns(
                {SLICE_COLUMN: F.lit(0), EDGE_COLUMN: F.lit(0)}
            )
            return cls(single_slice_df, tuple(keys), tuple(order), count=1)

        # Binary search, unrolled to support codegen: each step checks one level of boundaries.
        search_df = rows.withColumns({"_point": sort_key, "_passed": F.lit(0)})
        index = F.col("_passed")
        num_slices = len(bounds) + 1
        for level in reversed(range(len(bounds).bit_length())):
            midpoints = _array_literal(bounds[(1 << level) - 1 :: 2 << level], key_type)
            in_upper_half = (F.get(midpoints, index) <= F.col("_point")).eqNullSafe(
                True
            )
            search_df = search_df.withColumn(
                "_passed", index * 2 + in_upper_half.cast("int")
            )
        sliced_df = with_pushdown_barrier(search_df, SLICE_COLUMN, index).drop(
            "_point", "_passed"
        )
        if not keys:
            return cls(
                sliced_df.withColumn(EDGE_COLUMN, F.lit(-1)),
                (),
                tuple(order),
                num_slices,
            )

        group_key = F.struct(*keys)
        boundary_keys = _array_literal(bounds, key_type[: len(keys)])
        edge = (
            F.when(F.get(boundary_keys, F.col(SLICE_COLUMN) - 1) == group_key, -1)
            .when(F.get(boundary_keys, F.col(SLICE_COLUMN)) == group_key, 1)
            .otherwise(0)
        )
        return cls(
            sliced_df.withColumn(EDGE_COLUMN, edge),
            tuple(keys),
            tuple(order),
            num_slices,
        )

    def shuffled(self) -> DataFrame:
        """Repartition the rows into one partition per slice, ready for ``inside`` windows."""
        return self.rows.repartitionById(self.count, SLICE_COLUMN)

    def inside(self, *within: str) -> WindowSpec:
        """Return the window over a group's rows within one slice."""
        return Window.partitionBy(
            *self.keys, SLICE_COLUMN, EDGE_COLUMN, *within
        ).orderBy(*self.order)

    def across(self, *within: str) -> WindowSpec:
        """Return the window over a group's per-slice summaries (at most ``MAX_SLICES`` rows)."""
        return Window.partitionBy(*self.keys, *within).orderBy(SLICE_COLUMN)

    def summarize(
        self, rows: DataFrame, *aggs: Column, within: Sequence[str] = ()
    ) -> DataFrame:
        """Compute per-slice aggregates for groups that span a boundary (at most two per slice)."""
        return (
            rows.filter(F.col(EDGE_COLUMN) != 0)
            .groupBy(*self.keys, SLICE_COLUMN, EDGE_COLUMN, *within)
            .agg(*aggs)
        )

    def attach(self, rows: DataFrame, summary_df: DataFrame) -> DataFrame:
        """Broadcast-join the per-slice summaries (at most ``2 * MAX_SLICES``) to the rows."""
        return rows.join(F.broadcast(summary_df), [SLICE_COLUMN, EDGE_COLUMN], "left")

    def accumulate(self, *measures: Measure) -> DataFrame:
        """Add a column per measure, equivalent to evaluating a window over each whole group."""
        df = self.shuffled().withColumns(
            {m.name: m.over(m.value, self.inside(*m.within)) for m in measures}
        )
        if self.count == 1:
            null_col = F.lit(None)
            return df.withColumns(
                {m.name: m.merge(null_col, F.col(m.name)) for m in measures}
            )
        for within in dict.fromkeys(m.within for m in measures):
            df = self._carry(df, [m for m in measures if m.within == within], within)
        return df

    def _carry(
        self, rows: DataFrame, measures: list[Measure], within: Sequence[str]
    ) -> DataFrame:
        """Merge slice-local results with the partial aggregates from the group's other slices."""
        partial_aggs = [m.aggregate(m.value).alias(m.name) for m in measures]
        carry_cols = [
            m.over(F.col(m.name), self.across(*within)).alias(m.name) for m in measures
        ]
        summary_df = self.summarize(self.rows, *partial_aggs, within=within).select(
            SLICE_COLUMN, EDGE_COLUMN, *within, F.struct(*carry_cols).alias("_carried")
        )
        if within:
            # The number of subgroups is unbounded, so check the size before broadcasting.
            subgroup = F.struct(*within)
            summary_df = materialize(
                summary_df.withColumn("_subgroup", subgroup).drop(*within)
            )
            joined_df = rows.withColumn("_subgroup", subgroup).join(
                broadcast_if_small(summary_df),
                [SLICE_COLUMN, EDGE_COLUMN, "_subgroup"],
                "left",
            )
        else:
            joined_df = self.attach(rows, summary_df)
        merged_cols = {
            m.name: m.merge(F.col("_carried")[m.name], F.col(m.name)) for m in measures
        }
        return joined_df.withColumns(merged_cols).drop("_carried", "_subgroup")


def _null_safe_add(carried: Column, own: Column) -> Column:
    return F.coalesce(carried, F.lit(0)) + F.coalesce(own, F.lit(0))


def _sample_boundaries(
    rows: DataFrame, row_count: int, point: Column, key_type: StructType
) -> list[str]:
    """Return fewer than ``MAX_SLICES`` evenly spaced boundaries as JSON, in ascending order.

    One task sorts the bounded sample, spilling if necessary, and only the boundaries are collected.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_slices, max_slices = (
        math.ceil(row_count / size) for size in (LARGE_SLICE, SMALL_SLICE)
    )
    num_slices = min(
        max(min_slices, min(max_slices, _SLICES_PER_CORE * cores)), MAX_SLICES
    )
    if num_slices <= 1:
        return []
    stride = min(_SAMPLES_PER_SLICE, math.ceil(row_count / num_slices))
    sample_df = rows.sample(min(1.0, num_slices * stride / row_count), seed=0)
    sorted_df = (
        sample_df.select(F.to_json(point, _BOUNDARY_JSON_OPTIONS).alias("text"))
        .repartition(1)
        .sortWithinPartitions(F.from_json("text", key_type, _BOUNDARY_JSON_OPTIONS))
        .withColumn("number", F.monotonically_increasing_id())
    )
    boundary_rows = sorted_df.filter(f"number % {stride} = 0").collect()
    return [row.text for row in boundary_rows[1:MAX_SLICES]]


def _array_literal(items: Sequence[str], item_type: StructType) -> Column:
    return F.from_json(
        F.lit(f"[{','.join(items)}]"), ArrayType(item_type), _BOUNDARY_JSON_OPTIONS
    )
