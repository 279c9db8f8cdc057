"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tapeline.llm import jaccard_join
from tapeline.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_clashing_columns,
    tokenize,
)


def make_shingles(text: str | None, width: int) -> frozenset:
    words = tokenize(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: list[frozenset], min_similarity: float
) -> dict[tuple[int, int], int]:
    """Return the overlap of each pair meeting the threshold, keyed by (higher id, lower id)."""
    threshold = Fraction(str(min_similarity))
    overlaps = {
        (b, a): len(sets[a] & sets[b]) for a, b in combinations(range(len(sets)), 2)
    }
    return {
        (b, a): overlap
        for (b, a), overlap in overlaps.items()
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    }


def components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for high, low in edges:
        min_label, max_label = sorted((labels[high], labels[low]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def generate_corpus(seed: int) -> list[str | None]:
    """Generate chains of near-duplicates so that many pairs lie near the similarity threshold."""
    rng = random.Random(seed)
    shared_prefix = generate_words(rng, 60)
    texts = [generate_words(rng, rng.choice([4, 30, 90, 150])) for _ in range(40)]
    texts += [
        shared_prefix + generate_words(rng, rng.randint(0, 12)) for _ in range(25)
    ]
    for _ in range(160):
        variant = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            position = rng.randrange(len(variant) + 1)
            variant[position : position + rng.randint(0, 2)] = generate_words(
                rng, rng.randint(0, 2)
            )
        texts.append(variant)
    for length in (5, 20, 40, 80):
        template = generate_words(rng, length)
        texts += [template] * (length == 20)
        texts += [[*template, f"{length}-{n}", f"{n}-{length}"] for n in (0, 1, 2, 2)]
    corpus = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        "words two",
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("words", "similarity", "fragments"),
    [(3, 0.9, 8), (5, 0.8, 3), (1, 0.5, 1), (2, 1.0, 8)],
)
def test_pairs_and_components_match_brute_force(
    spark, monkeypatch, words, similarity, fragments
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    texts = generate_corpus(seed=words)
    shingle_sets = [make_shingles(text, words) for text in texts]
    edges = brute_force_similar_pairs(shingle_sets, similarity)
    representatives = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, texts))
    join = JaccardJoin.of(
        docs_df.union(docs_df.filter("doc_id % 7 = 0")), words, similarity, fragments
    )

    expected = zip(
        range(len(shingle_sets)),
        map(len, shingle_sets),
        representatives,
        components(len(shingle_sets), edges),
    )
    assert sorted(join.components().collect()) == list(expected)
    representative_pairs = [
        (*pair, n) for pair, n in edges.items() if set(pair) <= set(representatives)
    ]
    assert sorted(join.pairs().select("high", "low", "overlap").collect()) == sorted(
        representative_pairs
    )
    degrees = [(i, sum(i in pair for pair in edges)) for i in range(len(texts))]
    assert sorted(join.link_counts().select("doc_id", "n_links").collect()) == degrees


def test_threshold_is_inclusive_for_very_long_texts(spark):
    words = [f"w{i}" for i in range(100_002)]
    texts = [words, words[:90_002], words[10_001:]]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, [" ".join(text) for text in texts]), 3, 0.9
    )
    expected = [(0, 100_000, 0, 0), (1, 90_000, 1, 0), (2, 89_999, 2, 2)]
    assert sorted(groups_df.collect()) == expected


@pytest.mark.parametrize(
    ("length", "groups"), [(200, 1), (100, 8)], ids=["linked", "just apart"]
)
def test_large_near_duplicate_cluster_generates_few_candidates_per_document(
    spark, monkeypatch, length, groups
):
    candidate_counts = []
    original_links = JaccardJoin._links

    def links_spy(self, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_links(self, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_links", links_spy)
    texts = [
        " ".join(f"own{i}" if n == 10 + i % 8 * 10 else f"w{n}" for n in range(length))
        for i in range(600)
    ]
    join = JaccardJoin.of(make_documents_df(spark, texts), 3, 0.9)
    assert join.components().select("component_id").distinct().count() == groups
    assert join.link_counts().select("n_links").distinct().collect() == [
        (600 // groups - 1,)
    ]
    assert sum(candidate_counts) <= 3 * len(texts)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = " ".join(f"w{i}" for i in range(100))
    texts = ["other", text + " end", text, None, text.upper(), None]
    docs_df = with_clashing_columns(make_documents_df(spark, texts))
    expected = docs_df.filter("doc_id IN (0, 1, 3, 5)").collect()
    assert sorted(drop_near_duplicates(docs_df.union(docs_df)).collect()) == expected


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_has_no_near_duplicates(spark, texts):
    groups_df = find_near_duplicate_groups(make_documents_df(spark, texts))
    assert sorted(groups_df.collect()) == [(i, 0, i, i) for i in range(len(texts))]
