"""Exact top-k search by inner product, with block-at-a-time pruning (Mallia et al., 2024).

Documents with adjacent ids form a block, which stores a forward index of their weights and each
term's maximum and minimum weight. Summed over a query's terms, these give an upper bound on the
block's scores; the minima handle negative query weights. Blocks are scored in descending bound
order, stopping at the first bound below the query's k-th score. Pruning is most effective when
similar documents have nearby ids. The result is exact either way.

Blocks are hash-partitioned into shards and queries into groups, and each task handles one shard and
one group. Neither side is broadcast, and task memory is bounded regardless of input size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tapeline.llm.vectors import as_matrix, top_k_per_query, is_finite
from tapeline.scaling.scratch import materialize_with_metrics

# Target number of weights per shard, and per query group including its results.
CELL_WEIGHTS = 2_000_000

_BLOCKS_SCHEMA = (
    "vec_ids array<long>, forward array<long>, maxima array<long>, minima array<long>"
)


class Hits(NamedTuple):
    """A query's top documents in one shard, and the number of blocks scored."""

    vec_ids: np.ndarray
    scores: np.ndarray
    blocks_scored: int


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Return integer weights ``floor(scale * x)``, or null if the vector fails ``is_finite``."""
    weights = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite(vector), weights)


def exact_top_k(
    docs: DataFrame, queries: DataFrame, k: int, block_size: int = 16
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an array of integer ``weights``. A query never matches the
    document with its own id, and returns all others if there are fewer than ``k``. Ties go to the
    smaller id. Rows with a null id, null weights or a null element are dropped. Shorter vectors are
    zero-padded, and duplicate rows count once. A result that overflows 64 bits raises an error.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and block_size must be at least 1")
    docs, doc_count, doc_width = _filter_valid_vectors(docs)
    queries, query_count, query_width = _filter_valid_vectors(queries)
    width = max(doc_width, query_width, 1)
    num_groups = max(math.ceil(query_count * (width + 3 * k) / CELL_WEIGHTS), 1)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = math.ceil(
        max(doc_count * width / CELL_WEIGHTS, parallelism / num_groups)
    )

    def group_by_cell(rows: DataFrame, shard: Column, group: Column) -> GroupedData:
        return rows.withColumns({"shard": shard, "group": group}).groupBy(
            "shard", "group"
        )

    def hash_bucket(num_buckets: int, vec_id: Column) -> Column:
        return F.pmod(F.hash(vec_id), F.lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    sorted_docs = docs.repartitionByRange("vec_id").sortWithinPartitions("vec_id")
    blocks = sorted_docs.mapInArrow(
        partial(build_blocks, block_size, width), _BLOCKS_SCHEMA
    )
    cells = group_by_cell(
        blocks,
        hash_bucket(num_shards, F.col("vec_ids")[0]),
        explode_buckets(num_groups),
    ).cogroup(
        group_by_cell(
            queries,
            explode_buckets(num_shards),
            hash_bucket(num_groups, F.col("vec_id")),
        )
    )

    def search(shard: pa.Table, query_group: pa.Table) -> pa.Table:
        return _search_cell(shard, query_group, width, k)

    return top_k_per_query(
        cells.applyInArrow(search, "query_id long, vec_id long, score long"), k
    )


def build_blocks(
    block_size: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one row per block of ``block_size`` documents. A batch's last block may be smaller."""
    for batch in batches:
        weights = as_matrix(batch["weights"], width, np.int64)
        starts = np.arange(0, len(batch), block_size)
        doc_offsets = np.append(starts, len(batch))
        bound_offsets = np.arange(len(starts) + 1) * width
        columns = {
            "vec_ids": (doc_offsets, batch["vec_id"]),
            "forward": (doc_offsets * width, weights.ravel()),
            "maxima": (bound_offsets, np.maximum.reduceat(weights, starts).ravel()),
            "minima": (bound_offsets, np.minimum.reduceat(weights, starts).ravel()),
        }
        yield pa.record_batch(
            {name: pa.ListArray.from_arrays(*v) for name, v in columns.items()}
        )


class BlockIndex:
    """In-memory block-max index for one shard."""

    def __init__(self, blocks: pa.Table, width: int) -> None:
        sizes = np.asarray(pc.list_value_length(blocks["vec_ids"]))
        max_block_size = int(sizes.max(initial=0))
        self._is_filled = np.arange(max_block_size) < sizes[:, None]
        self._vec_ids = as_matrix(blocks["vec_ids"], max_block_size, np.int64)
        forward = as_matrix(blocks["forward"], max_block_size * width, np.int64)
        self._forward = forward.reshape(len(blocks), max_block_size, width)
        self._maxima = as_matrix(blocks["maxima"], width, np.int64)
        self._minima = as_matrix(blocks["minima"], width, np.int64)
        extremes = np.vstack([self._maxima, self._minima], dtype=np.float64)
        self._peaks = np.abs(extremes).max(axis=0, initial=0)

    def search(self, query_id: int, query: np.ndarray, k: int) -> Hits:
        """Score blocks by descending upper bound, doubling the batch size to cut call overhead."""
        if np.abs(query.astype(np.float64)) @ self._peaks >= 2.0**62:
            query = query.astype(object)
        bounds = self._maxima @ np.maximum(query, 0) + self._minima @ np.minimum(
            query, 0
        )
        order = np.argsort(-bounds)
        vec_ids = np.zeros(0, np.int64)
        scores = np.zeros(0, query.dtype)
        blocks_scored = 0
        while True:
            block_ids = order[blocks_scored : 2 * blocks_scored + 1]
            if len(scores) == k:
                block_ids = block_ids[bounds[block_ids] >= scores[-1]]
            if not len(block_ids):
                return Hits(vec_ids, scores.astype(np.int64), blocks_scored)
            blocks_scored += len(block_ids)
            new_ids = self._vec_ids[block_ids]
            new_scores = self._forward[block_ids] @ query
            is_candidate = self._is_filled[block_ids] & (new_ids != query_id)
            if len(scores) == k:
                is_candidate &= new_scores >= scores[-1]
            vec_ids = np.append(vec_ids, new_ids[is_candidate])
            scores = np.append(scores, new_scores[is_candidate])
            top_indices = np.lexsort([vec_ids, -scores])[:k]
            vec_ids = vec_ids[top_indices]
            scores = scores[top_indices]


def _search_cell(blocks: pa.Table, queries: pa.Table, width: int, k: int) -> pa.Table:
    index = BlockIndex(blocks, width)
    results = [np.zeros((3, 0), np.int64)]
    weights = as_matrix(queries["weights"], width, np.int64)
    for query_id, query in zip(queries["vec_id"].to_pylist(), weights):
        hits = index.search(query_id, query, k)
        results.append(
            np.vstack([np.full(len(hits.scores), query_id), hits.vec_ids, hits.scores])
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _filter_valid_vectors(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the deduplicated valid rows, their count and the maximum vector length."""
    typed_rows = rows.select(
        F.col("vec_id").cast("long"), F.col("weights").cast("array<long>")
    )
    valid_rows, (count, width) = materialize_with_metrics(
        typed_rows.dropna().filter(is_finite("weights")).distinct(),
        [F.count("*"), F.max(F.size("weights"))],
    )
    return valid_rows, count, width or 0
