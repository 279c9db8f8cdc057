"""Mix sources to target weights, where a document may belong to several sources.

Sampling each source independently would oversample shared documents. Instead, Spark aggregates
document sizes by source membership pattern, and a min-cost flow allocates each pattern's tokens to
the source quotas (see ``quota_flow``). Spark then selects the documents: each pattern's documents
are arranged in a seeded cyclic order, and its sources are assigned consecutive ranges of the cycle.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.quota_flow import Source, compute_capped_quotas, min_cost_flow
from tapeline.llm.repeats import deduplicate_by_doc_id
from tapeline.scaling.scratch import materialize
from tapeline.scaling.sizing import broadcast_if_small
from tapeline.scaling.slices import Slices, sum_before

# The plan is built on the driver and broadcast, so inputs with more patterns are rejected.
MAX_PATTERNS = 100_000

_PLAN_SCHEMA = pa.schema(
    {
        "pattern": pa.string(),
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "circle": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    total: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute sampling counts for documents with ``doc_id``, ``size`` and a ``sources`` array.

    Returns one row per document and source: ``doc_id``, ``size``, ``source``, ``source_size``, the
    source's ``target``, and the number of ``copies`` sampled for it. Targets split ``total``
    (default: the total document size) according to ``weights``. Documents are never split and are
    sampled at most ``max_epochs`` times across all their sources, so a source may miss its target
    by up to one document per pattern. Larger shortfalls occur only when overlapping sources leave
    too little data to meet every target.

    Null is a valid source, and is assigned to documents whose array is null or empty. Null or
    negative sizes are treated as 0, and zero-size documents are never sampled. Duplicate rows are
    sampled separately, and rows with a null id are ignored.
    """
    if max_epochs < 1:
        raise ValueError(f"max_epochs must be at least 1, not {max_epochs}")
    sources = F.sort_array(F.array_distinct(F.col("sources").cast("array<string>")))
    rows = docs.filter(F.isnotnull("doc_id")).select(
        "doc_id",
        F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size"),
        F.when(F.size(sources) > 0, F.to_json(sources))
        .otherwise("[null]")
        .alias("pattern"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    rows = materialize(rows)
    pattern_sizes = dict(sorted(collect_bounded(rows.groupBy("pattern").sum("size"))))
    plan = _plan(
        pattern_sizes,
        weights,
        sum(pattern_sizes.values()) if total is None else total,
        max_epochs,
    )

    slices = Slices.cut(rows, ["pattern"], ["draw", "doc_id", "size"])
    with_offsets = slices.accumulate(sum_before("before", F.col("size")))
    copies = F.when(
        F.col("size") > 0, _count_passes("end") - _count_passes("start")
    ).otherwise(0)
    return with_offsets.join(
        F.broadcast(docs.sparkSession.createDataFrame(plan)), "pattern"
    ).select(
        "doc_id", "size", "source", "source_size", "target", copies.alias("copies")
    )


def apply_mixture(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """Repeat each document's full row by its total ``copies`` in the output of ``mix_sources``."""
    copy_counts = (
        mixture.filter("copies > 0")
        .groupBy("doc_id")
        .agg(F.sum("copies").alias("copies"))
    )
    rows = deduplicate_by_doc_id(docs).select("doc_id", F.struct("*").alias("row"))
    sampled = rows.join(broadcast_if_small(materialize(copy_counts)), "doc_id")
    return sampled.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def collect_bounded(df: DataFrame) -> list:
    """Collect per-source or per-pattern rows, raising if there are more than ``MAX_PATTERNS``."""
    rows = df.limit(MAX_PATTERNS + 1).collect()
    if len(rows) > MAX_PATTERNS:
        raise ValueError(
            f"there are over {MAX_PATTERNS} patterns of sources; merge small sources"
        )
    return rows


def _plan(
    pattern_sizes: Mapping[str, int],
    weights: Mapping[Source, float],
    total: int,
    max_epochs: int,
) -> pa.Table:
    """Assign each source a range in the cycle of each of its patterns, which are keyed by JSON."""
    patterns = {key: tuple(json.loads(key)) for key in pattern_sizes}
    source_sizes: Counter[Source] = Counter()
    for key, pattern in patterns.items():
        source_sizes.update(dict.fromkeys(pattern, pattern_sizes[key]))
    targets = compute_capped_quotas(source_sizes, weights, total, max_epochs)
    quotas = {source: round(target) for source, target in targets.items()}
    flow = min_cost_flow(
        {patterns[key]: size for key, size in pattern_sizes.items()}, quotas, max_epochs
    )

    allocations = []
    for key, pattern in patterns.items():
        end = 0
        for source in pattern:
            start = end
            end = end + flow.get((pattern, source), 0)
            source_fields = (source, source_sizes[source], float(targets[source]))
            allocations.append((key, *source_fields, pattern_sizes[key], start, end))
    rows = [dict(zip(_PLAN_SCHEMA.names, allocation)) for allocation in allocations]
    return pa.Table.from_pylist(rows, _PLAN_SCHEMA)


def _count_passes(point: str) -> Column:
    """Count how often a cyclic scan crosses a document's midpoint before the offset in ``point``."""
    return F.expr(f"(2 * (`{point}` - before + circle) - size - 1) div (2 * circle)")
