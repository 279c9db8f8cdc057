"""Broadcast and repartition decisions based on the measured size of file-backed DataFrames."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.storage import Location

BROADCAST_FILE_BYTES = 8 << 20
# Repetitive data can compress to very small files, so the row count is limited as well.
BROADCAST_ROWS = 1_000_000
_MAX_BROADCAST_FILES = 1000
# Below this input size, repartitioning costs more than the extra parallelism saves.
SPREAD_FILE_BYTES = 4 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if both the file size and the row count are within the limits.

    Larger DataFrames use a shuffle join, where adaptive query execution handles skewed keys.
    """
    size_bytes = _file_bytes(df, max_files=_MAX_BROADCAST_FILES)
    if (
        size_bytes is None
        or size_bytes > BROADCAST_FILE_BYTES
        or df.count() > BROADCAST_ROWS
    ):
        return df
    return F.broadcast(df)


def ensure_parallelism(rows: DataFrame, batch_df: DataFrame | None = None) -> DataFrame:
    """Repartition before expensive work if the scan would leave most cores idle.

    This happens when the input is a few files with one row group each, which Spark can't split.
    For a stream, pass a batch read of the same files as ``batch_df``.
    """
    batch_df = rows if batch_df is None else batch_df
    cores = batch_df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _file_bytes(batch_df, max_files=cores // 2)
    if size_bytes is None or size_bytes < SPREAD_FILE_BYTES:
        return rows
    nonempty_partitions = batch_df.select(F.spark_partition_id()).distinct().count()
    return rows.repartition(cores) if 2 * nonempty_partitions < cores else rows


def _file_bytes(df: DataFrame, max_files: int) -> int | None:
    """Return the total size of the input files, or None if there are none or over ``max_files``."""
    files = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(files) <= max_files:
        return None
    return sum(Location(df.sparkSession, unquote(uri)).size() for uri in files)
