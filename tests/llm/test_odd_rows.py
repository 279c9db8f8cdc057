"""Test how each operator handles null IDs, all-null rows and invalid UTF-8."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tapeline.llm.block_max_search import exact_top_k
from tapeline.llm.curve_search import approximate_neighbours
from tapeline.llm.kneser_ney import KneserNey
from tapeline.llm.sharding import with_shards
from tapeline.llm.url_filter import (
    apply_url_rules,
    build_literal_rules,
    build_pattern_rules,
)
from tapeline.scaling.scratch import materialize
from tests.llm.corpora import table


@pytest.fixture(scope="module")
def docs(spark):
    return table(
        spark,
        doc_id=[1, 1, None, None, None],
        text=["some words", "some words", "some words", "some more words", None],
        lang=["en", "en", "en", None, None],
        source=["a", "a", "a", None, None],
        n_chars=[10, 10, 10, None, None],
    )


@pytest.mark.parametrize(
    ("stage", "named", "nameless"),
    [
        ("language_id", 2, 2),
        ("near_duplicates", 1, 3),
        ("secret_scan", 2, 3),
        ("mixing", 2, 0),
        ("packing", 2, 3),
    ],
)
def test_pipeline_stages_handle_duplicate_and_null_ids(
    spark, docs, stage, named, nameless
):
    rows = dict(corpus_pipeline.STAGES)[stage](spark, docs, "").collect()
    assert Counter(row.doc_id for row in rows) == Counter({1: named, None: nameless})


def test_pipeline_stages_tolerate_invalid_utf8(spark, docs):
    # The corrupted text and its password are fake test data.
    corrupted = F.lit(b"some \xff words passwd=twelve-chars").cast("string")
    df = docs.limit(1).withColumn("text", corrupted)
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        df = materialize(stage(spark, df, ""))
    assert [row.text for row in df.collect()] == ["some \ufffd words passwd=[SECRET]"]
    assert packing_stage(spark, df.withColumn("text", corrupted), "").count() == 1


def test_every_row_is_assigned_a_shard(docs):
    sharded_rows = with_shards(docs, 2).collect()
    assert Counter(row[:-2] for row in sharded_rows) == Counter(
        map(tuple, docs.collect())
    )
    assert sorted(row[-2:] for row in sharded_rows) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
    ]


def test_every_row_is_scored(docs):
    scores = KneserNey.train(docs).score(docs).select("doc_id", "n_known").collect()
    assert scores == [(1, 3), (1, 3), (None, 3), (None, 4), (None, 1)]


def test_every_url_gets_a_verdict(spark):
    pages = table(spark, page_id=[None] * 3, url=["a://b/?ad=1", "a://b/?x", None])
    rules = build_pattern_rules(
        build_literal_rules(spark, ["action", "pattern"], [("block", "?ad=")])
    )
    verdicts = [row.verdict for row in apply_url_rules(pages, rules).collect()]
    assert sorted(verdicts) == ["allow", "allow", "block"]


def test_vectors_with_null_ids_are_excluded_from_queries_and_results(spark):
    vectors_df = table(
        spark, vec_id=[1, 2, None], weights=[[1]] * 3, embedding=[[1.0]] * 3
    )
    for search in (exact_top_k, approximate_neighbours):
        neighbours_df = search(vectors_df, vectors_df, k=5).select("query_id", "vec_id")
        assert sorted(neighbours_df.collect()) == [(1, 2), (2, 1)]
