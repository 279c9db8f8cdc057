"""Connected components of a graph whose edges are rows of ``high`` and ``low``, with high > low.

Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). A chain of n nodes takes about log n iterations, and the edge
count never increases. Between iterations, edges are also contracted within each partition,
which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.scaling.scratch import materialize

# Approximate number of edges a task contracts at a time.
EDGES_PER_TASK = 250_000
_SALT_BUCKETS = 1024


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with the minimum node ID in its ``component``.

    The edges are counted first, so they should be cheap to read.
    """
    num_partitions = edges.count() // EDGES_PER_TASK + 1
    while True:
        stars = materialize(_contract_within_partitions(edges.coalesce(num_partitions)))
        if _is_star_forest(stars):
            break
        edges = _small_star(materialize(_large_star(stars)))
    roots = stars.select("low", "low").distinct()
    return stars.union(roots).toDF("node", "component")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``node`` and ``neighbour`` rows."""
    pairs = [
        F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))
        for node, neighbour in (("high", "low"), ("low", "high"))
    ]
    return edges.select(F.inline(F.array(*pairs)))


def with_group_aggregate(
    rows: DataFrame,
    key: str,
    salt_by: str,
    aggregate: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add ``group_value``: the sum, minimum or maximum of a value over the rows with the same key.

    The join back is salted by ``salt_by``, so the rows of a hot key are spread across tasks.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(_SALT_BUCKETS)))
    partials = salted.groupBy(key, "salt").agg(aggregate(value).alias("group_value"))
    group_value = aggregate(F.col("group_value")).over(Window.partitionBy(key))
    return salted.join(
        partials.withColumn("group_value", group_value), [key, "salt"]
    ).drop("salt")


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Link each node directly to the minimum node reachable within its chunk of the partition."""

    def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffered = [batch, *islice(batches, EDGES_PER_TASK // len(batch))]
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()

    def find_roots(high: np.ndarray, low: np.ndarray, node_count: int) -> np.ndarray:
        parent = np.arange(node_count)
        while (parent[high] != parent[low]).any():
            # Union-find: attach the higher root to the lower root, then compress all paths.
            lower_roots, higher_roots = np.sort([parent[high], parent[low]], axis=0)
            np.minimum.at(parent, higher_roots, lower_roots)
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return parent

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            endpoints = pa.concat_arrays(batch.columns)
            nodes = pc.unique(endpoints).sort()
            high, low = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            roots = find_roots(high, low, len(nodes))
            leaves = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(leaves), nodes.take(roots[leaves])], batch.schema
            )

    pairs = edges.select("high", "low")
    return pairs.mapInArrow(contract_edges, pairs.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the minimum of the node and its neighbours."""
    with_min = with_group_aggregate(
        symmetrize_edges(edges), "node", "neighbour", F.min, F.col("neighbour")
    )
    higher_neighbours = with_min.filter(F.col("neighbour") > F.col("node"))
    return higher_neighbours.select("neighbour", F.least("node", "group_value")).toDF(
        "high", "low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the minimum among them."""
    with_min = with_group_aggregate(edges, "high", "low", F.min, F.col("low"))
    new_high = F.when(F.col("low") == F.col("group_value"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_min.select(
        new_high.alias("high"), F.col("group_value").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with multiple neighbours is lower than all of them."""
    nodes = symmetrize_edges(edges).groupBy("node")
    degrees = nodes.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("lowest")
    )
    return degrees.filter("degree > 1 AND lowest < node").isEmpty()
