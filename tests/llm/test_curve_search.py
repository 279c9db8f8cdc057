"""Tests for approximate nearest neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tapeline.llm.curve_search import CurveIndex, approximate_neighbours
from tests.llm.corpora import compute_recall, table, with_clashing_columns


def make_embeddings_df(spark, vectors):
    return table(spark, vec_id=range(len(vectors)), embedding=list(vectors))


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = 3 + rng.normal(size=(count // 20, 32))
    return centroids[rng.integers(len(centroids), size=count)] + rng.normal(
        0, 0.2, (count, 32)
    )


@pytest.mark.parametrize(
    "vectors",
    [
        generate_clustered_vectors(3000),
        np.random.default_rng(0).normal(size=(3000, 48)),
    ],
    ids=["clustered", "without structure"],
)
def test_recall_holds_for_out_of_sample_queries(spark, vectors):
    df = make_embeddings_df(spark, vectors)
    neighbours = approximate_neighbours(
        df, df.filter("vec_id % 5 = 0"), 5, sample_size=150
    ).collect()
    assert len(neighbours) == 600 * 5
    assert (
        neighbours[0].sample_recall >= 0.95
        and compute_recall(neighbours, vectors, 5) >= 0.9
    )


def test_clustered_vectors_calibrate_to_small_search_window(spark):
    df = make_embeddings_df(spark, generate_clustered_vectors(3000))
    index = CurveIndex.build(
        df, df.filter("vec_id % 20 = 0"), 16, sample_size=200, seed=0
    )
    positions = np.array([row.places for row in index.rows.collect()])
    assert (np.sort(positions, axis=0) == np.arange(3000)[:, None]).all()
    assert index.calibrate(5, recall=0.95, sample_size=200, seed=0).window <= 15


def test_handles_edge_case_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    vectors = [
        [1.0, 0.0],
        [3e200, 4e200],
        [2e-200],
        [-1.0, 0.0, 0.0],
        [4.0, 0.0],
        *invalid_vectors,
    ]
    df = with_clashing_columns(make_embeddings_df(spark, vectors))
    df = df.union(df)
    neighbours_df = approximate_neighbours(
        df, df.filter("vec_id = 0 OR vec_id > 4"), k=9
    )
    expected = [
        (0, 1, 2, 1.0),
        (0, 2, 4, 1.0),
        (0, 3, 1, pytest.approx(0.6)),
        (0, 4, 3, -1.0),
    ]
    assert sorted(neighbours_df.drop("sample_recall").collect()) == expected


def test_handles_heavily_duplicated_vector(spark):
    vectors = generate_clustered_vectors(900)
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, vectors)
    neighbours = approximate_neighbours(df, df.filter("vec_id % 30 = 0"), k=4).collect()
    assert len(neighbours) == 30 * 4 and all(
        row.score == pytest.approx(1) for row in neighbours
    )
    assert sum(row.vec_id <= 12 for row in neighbours) >= 0.9 * len(neighbours)


def test_returns_empty_without_candidates_or_queries(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [[1.0]])
    for df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
        (empty_df, empty_df),
    ):
        assert approximate_neighbours(df, queries_df, 3).collect() == []
