"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results are written there as Parquet. That cuts their lineage, survives the loss of
executors, and tells Spark how large they really are.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tapeline.session import applied_defaults, is_local_mode
from tapeline.storage import Location, OwnFolder

# Shuffle files are not read again once a result is materialized, so they can be deleted.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_innermost_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Create a scratch folder with the given name prefix.

    The folder is deleted when the enclosing ``scratch_scope`` exits. Outside a scope it is kept,
    because a DataFrame returned to the caller may still read from it.
    """
    folder = OwnFolder.create(Location(spark, _shared_folder(spark)), prefix)
    if scope := _innermost_scope.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Use as a context manager or decorator around work that writes all of its results elsewhere.
    """
    with ExitStack() as scope:
        scope.callback(_innermost_scope.reset, _innermost_scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a folder from ``create_scratch_folder`` and read it back."""
    folder = create_scratch_folder(df.sparkSession, "step")
    with applied_defaults(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        folder.write(df)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialize_with_metrics(
    df: DataFrame, metrics: Sequence[Column]
) -> tuple[DataFrame, list]:
    """Materialize a DataFrame and return it with aggregate metrics observed during the write."""
    observation = Observation()
    named_metrics = {
        f"aggregate_{index}": metric for index, metric in enumerate(metrics)
    }
    result_df = materialize(
        df.observe(observation, *(m.alias(n) for n, m in named_metrics.items()))
    )
    return result_df, [observation.get[name] for name in named_metrics]


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    """Return the fallback temporary directory for local mode, deleted at process exit."""
    folder = tempfile.mkdtemp(prefix="tapeline-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
