"""Approximate nearest neighbour cosine search using shifted Hilbert curves (Liao et al., 2001).

Each curve projects the vectors onto a few random axes, randomly shifts its grid, and sorts all rows
by Hilbert key, so similar vectors end up close together on some of the curves. Each ordering is
range-partitioned into pages. A query probes the pages around its position on every curve, the
candidates are reranked by exact cosine similarity, and the top results are merged across curves.

The required search window depends on the data, so it is calibrated: a bounded sample of queries is
answered by brute force, and the window is sized to reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.hilbert import hilbert_keys
from tapeline.llm.vectors import as_matrix, top_k_per_query, is_finite
from tapeline.scaling.scratch import materialize, materialize_with_metrics
from tapeline.scaling.slices import Slices, sum_before

AXES, BITS = 12, 5
# A task holds one page in memory. The page size is the window size, clamped to these bounds.
SMALL_PAGE, LARGE_PAGE = 32, 4096

_QUERY_BATCH_SIZE = 256
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


class Calibration(NamedTuple):
    """The number of rows to search on each side of a query, and the resulting sample recall."""

    window: int
    recall: float


def approximate_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    curves: int = 16,
    sample_size: int = 300,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The score is the double-precision cosine
    similarity of the original vectors. Ranks start at 1, and ties go to the smaller id. A query
    never matches the row with its own id, and returns all others if there are fewer than ``k``.
    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped.
    Shorter vectors are zero-padded, and duplicate rows count once.

    Every row is indexed. ``sample_size`` limits both the rows used to centre the grids and the
    queries answered by brute force. ``sample_recall`` is a lower bound on recall for those queries.
    """
    if not (k >= 1 and 0 < recall <= 1 and curves >= 1 and sample_size >= 1):
        raise ValueError(
            "k, curves and sample_size must be positive, and recall in (0, 1]"
        )
    index = CurveIndex.build(rows, queries, curves, sample_size, seed)
    window, sample_recall = index.calibrate(k, recall, sample_size, seed)
    return index.search(k, window).withColumn("sample_recall", F.lit(sample_recall))


@dataclass(frozen=True, eq=False)
class CurveIndex:
    """Indexed rows and queries. ``places`` holds the number of preceding rows on each curve."""

    rows: DataFrame
    queries: DataFrame
    row_count: int
    width: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        queries: DataFrame,
        curves: int,
        sample_size: int,
        seed: int,
    ) -> CurveIndex:
        """Order the rows along each curve. Only keys and ids are sorted, not the vectors."""
        is_row = ~F.col("is_query")
        points, (row_count, width) = materialize_with_metrics(
            _prepare_points(rows, is_query=False).union(
                _prepare_points(queries, is_query=True)
            ),
            [F.count_if(is_row), F.coalesce(F.max(F.size("embedding")), F.lit(1))],
        )
        sample = _vectors(
            _sample_points(points.filter(is_row), sample_size, seed), width
        )
        keys = points.mapInArrow(
            partial(_compute_curve_keys, *_build_random_grids(sample, curves, seed)),
            "vec_id long, is_query boolean, keys array<long>",
        )
        entries = materialize(keys).select(
            "vec_id", "is_query", F.posexplode("keys").alias("curve", "key")
        )
        # Break ties within a cell differently on each curve, so windows cover different rows.
        entries = entries.withColumn("draw", F.xxhash64("curve", "vec_id"))
        ordered = Slices.cut(entries, ["curve"], ["key", "draw", "is_query"])
        positions = (
            ordered.accumulate(sum_before("place", is_row.cast("long")))
            .groupBy("vec_id", "is_query")
            .agg(
                F.sort_array(F.collect_list(F.struct("curve", "place")))["place"].alias(
                    "places"
                )
            )
        )
        indexed = materialize(points.join(positions, ["vec_id", "is_query"]))
        return cls(indexed.filter(is_row), indexed.filter("is_query"), row_count, width)

    def calibrate(
        self, k: int, recall: float, sample_size: int, seed: int
    ) -> Calibration:
        """Find the smallest window that reaches the target recall@k on a sample of queries."""
        sample = _sample_points(self.queries, sample_size, seed)
        width = self.width

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _Page(pa.table(batch), width).nearest(sample, k)

        ground_truth = top_k_per_query(
            self.rows.mapInArrow(brute_force_search, _RESULT_SCHEMA), k
        )
        # Safe to broadcast and collect: the ground truth has at most ``sample_size * k`` rows.
        neighbours = self.rows.join(F.broadcast(ground_truth), "vec_id").select(
            "query_id", "places"
        )
        query_positions = dict(
            zip(sample["vec_id"].to_pylist(), sample["places"].to_pylist())
        )
        gaps = sorted(
            int(np.abs(np.subtract(positions, query_positions[query_id])).min()) + 1
            for query_id, positions in neighbours.collect()
        )
        if not gaps:
            return Calibration(k + 1, 1.0)
        window = max(gaps[math.ceil(recall * len(gaps)) - 1], k + 1)
        return Calibration(window, sum(gap <= window for gap in gaps) / len(gaps))

    def search(self, k: int, window: int) -> DataFrame:
        """Return each query's top ``k`` from the pages within ``window`` rows on any curve."""
        page_size = min(max(window, SMALL_PAGE), LARGE_PAGE)
        width = self.width

        def page_at(offset: int) -> Column:
            position = f"greatest(least(place + {offset}, {self.row_count - 1}), 0)"
            return F.expr(f"{position} div {page_size}")

        def assign_pages(points: DataFrame, page: Column) -> DataFrame:
            exploded = points.select(
                "*", F.posexplode("places").alias("curve", "place")
            )
            return exploded.select(
                "curve", page.alias("page"), "is_query", "vec_id", "embedding"
            )

        def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for page, query_batch in _iter_page_queries(batches, width):
                yield from page.nearest(query_batch, k)

        probes = assign_pages(
            self.queries, F.explode(F.sequence(page_at(-window), page_at(window)))
        )
        pages = (
            assign_pages(self.rows, page_at(0))
            .union(probes)
            .repartitionByRange("curve", "page")
            .sortWithinPartitions("curve", "page", "is_query")
        )
        candidates = pages.mapInArrow(rerank, _RESULT_SCHEMA).groupBy(
            "query_id", "vec_id"
        )
        return top_k_per_query(candidates.agg(F.max("score").alias("score")), k)


class _Page:
    """An in-memory page of rows that can be ranked against any number of queries."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        rows = rows.sort_by("vec_id")
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _vectors(rows, width)
        self._norms = np.linalg.norm(self._vectors, axis=1)

    def nearest(
        self, queries: pa.Table | pa.RecordBatch, k: int
    ) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            ids = np.asarray(batch["vec_id"])
            vectors = _vectors(batch, self._vectors.shape[1])
            # Unlike blocked matmul, einsum sums each pair in the same order, so equal vectors tie.
            cosines = np.einsum("qd,rd->qr", vectors, self._vectors)
            cosines /= np.outer(np.linalg.norm(vectors, axis=1), self._norms)
            cosines[ids[:, None] == self._ids] = -np.inf
            yield self._best(ids, cosines, min(k, len(self._ids)))

    def _best(
        self, query_ids: np.ndarray, cosines: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Select each query's top ``k`` by repeated argmax. Ties go to the first (smallest) id."""
        query_idx = np.arange(len(query_ids))
        row_idx = np.empty((k, len(query_idx)), int)
        scores = np.empty((k, len(query_idx)))
        for rank in range(k):
            row_idx[rank] = cosines.argmax(axis=1)
            scores[rank] = cosines[query_idx, row_idx[rank]]
            cosines[query_idx, row_idx[rank]] = -np.inf
        columns = [np.tile(query_ids, k), self._ids[row_idx.ravel()], scores.ravel()]
        results = pa.record_batch(columns, names=["query_id", "vec_id", "score"])
        return results.filter(np.isfinite(scores.ravel()))


def _iter_page_queries(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[_Page, pa.RecordBatch]]:
    """Yield (page, query batch) pairs from input sorted with each page's rows before its queries.

    Only the rows are buffered. Queries are streamed in batches, however many probe a page.
    """
    current_key, row_buffer, page = None, [], None
    for batch in batches:
        labels = np.array(
            [np.asarray(batch[name]) for name in ("curve", "page", "is_query")]
        )
        boundaries = [0, *np.flatnonzero(np.diff(labels).any(axis=0)) + 1, len(batch)]
        for start, end in zip(boundaries, boundaries[1:]):
            *key, is_query = labels[:, start].tolist()
            if key != current_key:
                current_key, row_buffer, page = key, [], None
            if is_query:
                page = page or _Page(
                    pa.Table.from_batches(row_buffer, batch.schema), width
                )
                yield page, batch[start:end]
            else:
                row_buffer.append(batch[start:end])


def _prepare_points(rows: DataFrame, is_query: bool) -> DataFrame:
    valid_rows = rows.filter(
        is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    )
    points = valid_rows.select(F.col("vec_id").cast("long"), "embedding").dropna()
    return points.dropDuplicates(["vec_id"]).withColumn("is_query", F.lit(is_query))


def _sample_points(points: DataFrame, sample_size: int, seed: int) -> pa.Table:
    return (
        points.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(sample_size).toArrow()
    )


def _vectors(points: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    """Return embeddings scaled by powers of two, preserving cosines so squares cannot overflow."""
    vectors = as_matrix(points["embedding"], width, np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_random_grids(
    sample: np.ndarray, curves: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all curves' axes, scaled to unit sample variance, and origins near the sample mean."""
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    bases = np.linalg.qr(rng.normal(size=(curves, max(width, AXES), AXES))).Q
    axes = np.hstack(bases[:, :width])
    shifts = rng.uniform(-0.5, 0.5, curves * AXES)
    if not len(sample):
        return axes, shifts
    projected = _normalize_vectors(sample) @ axes
    stddevs = np.maximum(projected.std(axis=0), 1e-6)
    return axes / stddevs, projected.mean(axis=0) / stddevs + shifts


def _compute_curve_keys(
    axes: np.ndarray, origins: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coordinates = _normalize_vectors(_vectors(batch, len(axes))) @ axes - origins
        # Approximate the normal CDF so that points are spread roughly evenly across cells.
        cdf_values = (1 + np.tanh(0.85 * coordinates)) / 2
        cells = np.minimum(cdf_values * 2**BITS, 2**BITS - 1).astype(np.uint8)
        keys = hilbert_keys(cells.reshape(-1, AXES).T.copy(), BITS)
        offsets = np.arange(len(batch) + 1) * (len(origins) // AXES)
        points = batch.select(["vec_id", "is_query"])
        yield points.append_column("keys", pa.ListArray.from_arrays(offsets, keys))
