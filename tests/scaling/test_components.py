"""Compare connected components with a pure-Python reference implementation."""

from __future__ import annotations

import random

import pytest

from tapeline.scaling import components
from tapeline.scaling.components import connected_components
from tapeline.schemas.layers import STRING, columns
from tapeline.session import applied_defaults
from tests.support.rows import make_df


def compute_expected_components(edges: list[tuple[str, str]]) -> list[tuple[str, str]]:
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


@pytest.mark.parametrize(
    ("edges_per_batch", "per_task"), [(3, 2), (3, 20), (10_000, 250_000)]
)
def test_finds_components_in_chain_star_and_random_graphs(
    spark, monkeypatch, edges_per_batch, per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", per_task)
    rng = random.Random(0)
    chain = rng.sample([f"chain {n}" for n in range(100)], 100)
    pairs = [*zip(chain, chain[1:]), *(("the hub", f"spoke {n}") for n in range(100))]
    pairs += [rng.sample([f"tangle {n}" for n in range(150)], 2) for _ in range(90)]
    edges = sorted({(max(pair), min(pair)) for pair in pairs})
    rng.shuffle(edges)
    rows = [{"high": high, "low": low} for high, low in edges]
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_batch)}
    edges_df = make_df(spark, rows, columns(high=STRING, low=STRING))
    with applied_defaults(spark, arrow_conf):
        actual = connected_components(edges_df).collect()
    assert sorted(map(tuple, actual)) == compute_expected_components(edges)
