"""SCD Type 2 histories: one row for each period in which the tracked values are unchanged.

A hot key's history is too large for one task, so it is computed in two steps. First, each slice
finds its own *runs* of consecutive equal values. Then one summary row per slice is used to merge
runs that span slice boundaries:

    values     a a b b | b b b b | b c c a
    runs       1   2   | 1       | 1 2   3
    versions   1   2   |         |   3   4
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.scaling.scratch import materialize
from tapeline.scaling.slices import EDGE_COLUMN, SLICE_COLUMN, Slices

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def build_scd2_versions(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    tracked_cols: Sequence[str],
    increment: Column | None = None,
) -> DataFrame:
    """Return the rows that start a version: each key's first, and any changing ``tracked_cols``.

    Adds ``version_no``, ``valid_from`` (the first ``order`` column), ``valid_to``, ``is_current``
    and ``row_count``. Each version increases the version number by ``increment``, 1 by default.
    To continue a stored history, use the stored version number as a key's first increment.
    """
    slices = Slices.cut(df, [key], order)
    runs = materialize(
        _find_runs_per_slice(
            slices,
            F.struct(*tracked_cols),
            F.lit(1) if increment is None else increment,
        )
    )
    joined = slices.attach(runs, _resolve_slice_boundaries(slices, runs))
    is_continuation = F.col("_continues").eqNullSafe(True) & (
        F.col("_opening.row") == 1
    )
    next_row = F.coalesce("_next.row", "_next_beyond.row", F.col("_rows") + 1)
    valid_to = F.coalesce("_next.time", "_next_beyond.time")
    return joined.filter(~is_continuation).select(
        *df.columns,
        (F.coalesce("_number_base", F.lit(0)) + F.col("_number"))
        .cast("int")
        .alias("version_no"),
        F.col("_opening.time").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        (next_row - F.col("_opening.row")).alias("row_count"),
    )


def _run_start(row_number: Column, timestamp: Column) -> Column:
    """Build a struct with the 1-based row number and timestamp of a run's first row."""
    return F.struct(row_number.cast("long").alias("row"), timestamp.alias("time"))


def _find_runs_per_slice(slices: Slices, state: Column, increment: Column) -> DataFrame:
    """Return the first row of each run, with version numbers local to its slice.

    Adds the local version number (``_number``), the start of this run (``_opening``) and of the
    next run in the slice (``_next``), and the key's row count in the slice (``_rows``).
    """
    slice_window = slices.inside()
    flagged = slices.shuffled().withColumns(
        {
            "_state": state,
            "_opens": ~state.eqNullSafe(F.lag(state).over(slice_window)),
            "_opening": _run_start(
                F.row_number().over(slice_window), F.col(slices.order[0])
            ),
            "_rows": F.count("*").over(slice_window.rowsBetween(*_UNBOUNDED_FRAME)),
        }
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return flagged.filter("_opens").withColumns(
        {
            "_number": F.sum(increment).over(running_window),
            "_next": F.lead("_opening").over(slice_window),
        }
    )


def _resolve_slice_boundaries(slices: Slices, runs: DataFrame) -> DataFrame:
    """Compute the per-slice values needed to merge a history that spans multiple slices.

    These are whether the slice's first run continues the previous version, the version number
    offset, and the next version start after the slice, with its row number relative to the slice.
    """
    summaries = slices.summarize(
        runs,
        F.max("_rows").alias("rows"),
        F.max("_number").alias("numbers"),
        F.min_by(F.struct("_state", "_opening", "_next"), "_number").alias("head"),
        F.max_by("_state", "_number").alias("last_state"),
    )
    window = slices.across()
    with_offsets = summaries.withColumns(
        {
            "_continues": F.col("head._state").eqNullSafe(
                F.lag("last_state").over(window)
            ),
            "rows_before": F.coalesce(
                F.sum("rows").over(window.rowsBetween(*_PRECEDING_FRAME)), F.lit(0)
            ),
            "all_rows": F.sum("rows").over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        }
    )
    continuation_flag = F.col("_continues").cast("int")
    row_offset = F.col("rows_before")
    version_offset = F.sum(F.col("numbers") - continuation_flag).over(
        window.rowsBetween(*_PRECEDING_FRAME)
    )
    local_start = F.when(F.col("_continues"), F.col("head._next")).otherwise(
        F.col("head._opening")
    )
    global_start = F.when(
        local_start.isNotNull(),
        _run_start(row_offset + local_start["row"], local_start["time"]),
    )
    next_start = F.min(global_start).over(
        window.orderBy(F.desc(SLICE_COLUMN)).rowsBetween(*_PRECEDING_FRAME)
    )
    next_start_row = F.coalesce(next_start["row"], F.col("all_rows") + 1) - row_offset
    return with_offsets.select(
        SLICE_COLUMN,
        EDGE_COLUMN,
        "_continues",
        (F.coalesce(version_offset, F.lit(0)) - continuation_flag).alias(
            "_number_base"
        ),
        _run_start(next_start_row, next_start["time"]).alias("_next_beyond"),
    )
