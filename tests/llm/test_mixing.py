"""Test source quotas, min-cost flow against brute force, and document sampling for mixtures."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest

from tapeline.llm import mixing, quota_flow
from tapeline.llm.mixing import mix_sources, apply_mixture
from tapeline.llm.quota_flow import compute_capped_quotas, min_cost_flow
from tests.llm.corpora import table, with_clashing_columns


def test_excess_quota_is_redistributed_until_all_sources_are_within_caps():
    sizes = {"tiny": 10, "small": 100, "large": 800, None: 90, "unwanted": 50}
    quotas = compute_capped_quotas(
        sizes, {"tiny": 4, "small": 3, "large": 2, None: 1}, 1000, 3
    )
    assert quotas == pytest.approx(
        {"tiny": 30, "small": 300, "large": 670 * 2 / 3, None: 670 / 3, "unwanted": 0}
    )


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_matches_brute_force_optimum(monkeypatch, seed):
    monkeypatch.setattr(quota_flow, "STEPS_PER_EPOCH", 1)
    rng = random.Random(seed)
    patterns = [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")]
    sizes = {pattern: rng.randint(1, 2) for pattern in rng.sample(patterns, 4)}
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def compute_objective(flow: dict) -> tuple:
        used, filled = Counter(), Counter()
        for (pattern, source), amount in flow.items():
            used[pattern] += amount
            filled[source] += amount
        if any(used[p] > 2 * sizes[p] for p in used) or any(
            filled[s] > quotas[s] for s in filled
        ):
            return 1, 0
        return -filled.total(), sum(
            token // sizes[p] for p in used for token in range(used[p])
        )

    candidates = product(*(range(min(2 * sizes[p], quotas[s]) + 1) for p, s in arcs))
    optimum = min(compute_objective(dict(zip(arcs, amounts))) for amounts in candidates)
    assert compute_objective(min_cost_flow(sizes, quotas, max_epochs=2)) == optimum


def test_shared_documents_are_allocated_to_source_with_unmet_quota():
    sizes = {("a",): 800, ("a", "b"): 800, ("b",): 80}
    flow = min_cost_flow(sizes, {"a": 800, "b": 880}, max_epochs=3)
    assert flow == {(("a",), "a"): 800, (("a", "b"), "b"): 800, (("b",), "b"): 80}


@pytest.fixture(scope="module")
def overlapping(spark):
    rng = random.Random(0)
    patterns = [["web"]] * 6 + [
        ["web", "code"],
        ["code", "web", "web"],
        ["books"],
        None,
        [],
        [None],
    ]
    sources = [rng.choice(patterns) for _ in range(600)]
    sizes = [None, 0, -4] + [rng.randint(1, 20) for _ in range(597)]
    return with_clashing_columns(
        table(spark, doc_id=range(600), size=sizes, sources=sources)
    )


WEIGHTS = {"web": 1, "code": 2, "books": 5, None: 1}


def test_sources_approximate_targets_with_even_upsampling(overlapping):
    rows = mix_sources(overlapping, WEIGHTS).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(
        sum({r.doc_id: r.size for r in rows}.values())
    )
    assert targets["code"] == pytest.approx(2 * targets["web"])
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 20
    copies = Counter()
    for row in rows:
        copies[row.doc_id] += row.copies
    assert len(copies) == 600 and copies[0] == copies[1] == copies[2] == 0
    assert {copies[r.doc_id] for r in rows if r.source == "books" and r.size} == {3}
    assert len({copies[r.doc_id] for r in rows if r.source == "code" and r.size}) == 2
    assert max(copies.values()) == 3


def test_sampling_depends_on_seed_not_partitioning(overlapping):
    baseline = set(mix_sources(overlapping, WEIGHTS).collect())
    assert baseline == set(mix_sources(overlapping.repartition(7), WEIGHTS).collect())
    assert baseline != set(mix_sources(overlapping, WEIGHTS, seed=1).collect())


def test_duplicate_rows_count_separately_and_keep_all_columns(spark):
    docs = table(
        spark, doc_id=[1, 1, 2], size=[5, 5, 10**12], sources=[["a"], ["a"], ["b"]]
    )
    docs = with_clashing_columns(docs)
    sampled_df = apply_mixture(docs, mix_sources(docs, {"a": 1}, total=25))
    assert (
        sampled_df.collect() == [docs.first()] * 5
        and sampled_df.columns == docs.columns
    )


def test_empty_input_returns_empty_mixture(spark):
    assert (
        mix_sources(table(spark, doc_id=[], size=[], sources=[]), WEIGHTS).collect()
        == []
    )


def test_exceeding_max_patterns_raises_instead_of_truncating(overlapping, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 3)
    with pytest.raises(ValueError, match="patterns"):
        mix_sources(overlapping, WEIGHTS)
