"""Tests for block-max top-k search against a brute-force reference."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tapeline.llm import block_max_search
from tapeline.llm.block_max_search import (
    BlockIndex,
    build_blocks,
    exact_top_k,
    quantize,
)
from tests.llm.corpora import table, with_clashing_columns


def brute_force_top_k(weights: list, query_ids, k: int) -> list[tuple]:
    valid_weights = {
        i: w for i, w in enumerate(weights) if w is not None and None not in w
    }
    rows = []
    for query_id in sorted(valid_weights.keys() & set(query_ids)):
        scores = {
            i: sum(map(math.prod, zip(valid_weights[query_id], w)))
            for i, w in valid_weights.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        rows += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        ]
    return rows


@pytest.mark.parametrize(("block_size", "k"), [(1, 3), (4, 10), (16, 500)])
def test_matches_brute_force_with_ties_and_edge_cases(
    spark, monkeypatch, block_size, k
):
    monkeypatch.setattr(block_max_search, "CELL_WEIGHTS", 400 + 30 * k)
    rng = random.Random(k)
    weights = [None, [], [1, None], [0] * 6, [3], [1] * 9]
    weights += [[rng.randint(-2, 2) for _ in range(6)] for _ in range(140)] + [
        [2] * 6
    ] * 70
    docs_df = with_clashing_columns(
        table(spark, vec_id=range(len(weights)), weights=weights)
    )
    query_ids = [*range(8), *range(10, len(weights), 10)]
    duplicated_df = docs_df.union(docs_df.filter("vec_id % 5 = 0"))
    result_df = exact_top_k(
        duplicated_df,
        duplicated_df.filter(duplicated_df.vec_id.isin(query_ids)),
        k,
        block_size,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(weights, query_ids, k)


def test_prunes_blocks_with_low_upper_bounds():
    rng = np.random.default_rng(0)
    weights = rng.integers(0, 3, (1600, 20))
    weights[np.arange(1600), np.arange(1600) // 80] += rng.integers(30, 60, 1600)
    batch = pa.record_batch({"vec_id": np.arange(1600), "weights": weights.tolist()})
    blocks = pa.Table.from_batches(build_blocks(16, 20, iter([batch])))
    hits = BlockIndex(blocks, 20).search(900, weights[900], k=10)
    assert hits.vec_ids.tolist() == [
        row[2] for row in brute_force_top_k(weights.tolist(), [900], 10)
    ]
    assert hits.blocks_scored <= 7 and len(blocks) == 100


def test_scores_are_exact_when_bounds_exceed_int64(spark):
    weights = [[2**40, 1], [2**22 + 1, 1], [2**22 + 1, 2], [-(2**22), 0]]
    docs_df = table(spark, vec_id=range(4), weights=weights)
    assert sorted(exact_top_k(docs_df, docs_df, 3).collect()) == brute_force_top_k(
        weights, range(4), 3
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001, 0.0], None, [1.0, None], [math.nan], [-math.inf]]
    weights = table(spark, embedding=vectors).select(quantize("embedding")).collect()
    assert [row[0] for row in weights] == [[512, -1, 0], None, None, None, None]


def test_returns_empty_without_candidates_or_queries(spark):
    empty_df = table(spark, vec_id=[], weights=[])
    single_row_df = table(spark, vec_id=[1], weights=[[1]])
    for docs_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
        (empty_df, empty_df),
    ):
        assert exact_top_k(docs_df, queries_df, 3).collect() == []
