"""Shared vector search helpers: validation, matrix conversion and top-k ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""
    return F.forall(
        vector, lambda x: F.abs(x.cast("double")) < float("inf")
    ).eqNullSafe(True)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: type) -> np.ndarray:
    """Convert vectors to a matrix with one row each, zero-padded to ``dim`` columns."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), dim), dtype)
    matrix[np.arange(dim) < lengths[:, None]] = np.asarray(pc.list_flatten(vectors))
    return matrix


def top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` results.

    Ties are broken by ascending ``vec_id``.
    """
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)
