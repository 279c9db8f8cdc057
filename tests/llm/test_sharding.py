"""Test stratified sharding against a reference sort and check that output files match the input."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapeline.llm.sharding import assign_shards, with_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, with_clashing_columns

COUNTS = {"hot": 500, "a": 101, "b": 101, None: 60, "": 9, "rare": 2}


@pytest.fixture(scope="module")
def docs(spark):
    sources = list(Counter(COUNTS).elements())
    random.Random(0).shuffle(sources)
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000]
    return make_documents_df(
        spark, texts + ["text"] * (len(sources) - len(texts)), source=sources
    )


def test_rows_are_ordered_by_fractional_rank(docs):
    hashed_df = docs.select(F.xxhash64(F.lit(7), "doc_id"), "doc_id", "source")
    source_ranks, sort_keys = Counter(), []
    for _, doc_id, source in sorted(hashed_df.collect()):
        fractional_rank = Fraction(2 * source_ranks[source] + 1, COUNTS[source])
        sort_keys.append((fractional_rank, source is not None, source, doc_id))
        source_ranks[source] += 1
    assignments = (
        assign_shards(docs.repartition(5), 10, seed=7)
        .orderBy("shard", "slot")
        .collect()
    )
    assert [row.doc_id for row in assignments] == [key[-1] for key in sorted(sort_keys)]


@pytest.mark.parametrize("shards", [1, 7, 40, 1000])
def test_shards_are_balanced_and_stratified_by_source(docs, shards):
    rows = with_shards(with_clashing_columns(docs.drop("text")), shards).collect()
    assert sorted(row.doc_id for row in rows) == list(range(773))
    for shard in range(shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(len(shard_rows) - 773 / shards) < 1
        source_counts = Counter(row.source for row in shard_rows)
        assert all(
            abs(source_counts[source] - count / shards) < 3
            for source, count in COUNTS.items()
        )


def test_written_shards_contain_all_rows_including_duplicates_in_slot_order(
    docs, folder
):
    input_df = docs.union(docs.filter("doc_id < 5"))
    write_shards(input_df, folder / "shards", 4)
    written_rows = []
    for shard in range(4):
        files = sorted(Path(folder.path, "shards", f"shard={shard}").glob("*.parquet"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row.pop("slot") for row in shard_rows] == list(range(len(shard_rows)))
        written_rows += [tuple(row.values()) for row in shard_rows]
    assert Counter(written_rows) == Counter(map(tuple, input_df.collect()))


def test_empty_input_returns_no_shard_assignments(docs):
    assert with_shards(docs.limit(0), 4).collect() == []
