"""Control over how, and how often, Spark evaluates an expression or a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown for filters on it.

    Spark pushes a filter below ``withColumn`` by inlining the column's expression at each
    reference. It can't push one below a generator, so the expression is evaluated once per row.
    Filters on other columns are still pushed down to the scan.
    """
    return rows.select("*", F.explode(F.array(expr)).alias(name))


def without_whole_stage_codegen(expr: Column) -> Column:
    """Return an equivalent expression that is excluded from whole-stage code generation.

    Whole-stage codegen puts a large expression into a single Java method, and the JVM does not
    JIT-compile methods over 8,000 bytes, so they run several times slower. A projection containing
    a higher-order function is instead compiled separately, into many small methods.
    """
    return F.when(F.exists(F.array(F.lit(True)), lambda x: x), expr)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions in the context. Lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
