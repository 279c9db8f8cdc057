"""Compare the predefined queries with SQL or Python reference results on the sample tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tapeline.llm import queries, queries_sql
from tapeline.storage import Location
from tests.llm.corpora import make_documents_df, compute_recall, tokenize
from tests.support.comparing import assert_same_rows, run_duckdb_query

REFERENCE_SQL = {
    queries.top_inner_products: queries_sql.TOP_INNER_PRODUCTS_SQL,
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
    queries.url_verdicts: queries_sql.URL_VERDICTS_SQL,
}


@pytest.fixture(scope="module")
def beside_documents(spark, sample_dir):
    """Return a function that runs a query and pairs each document with its single result row."""
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return lambda query: list(
        zip(docs, sorted(query(spark, sample_dir).collect()), strict=True)
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_results_match_reference_sql(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir), run_duckdb_query(REFERENCE_SQL[query], sample_dir)
    )


@pytest.mark.parametrize("query", [queries.stratified_shards, queries.url_verdicts])
def test_sharding_and_url_filter_plans_avoid_python_and_cross_joins(
    spark, sample_dir, monkeypatch, capsys, query
):
    original_write = Location.write
    monkeypatch.setattr(
        Location, "write", lambda self, df: df.explain() or original_write(self, df)
    )
    query(spark, sample_dir).explain()
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


def test_secret_findings(beside_documents):
    assignment_regex = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    access_key_regex = "(AKIA[A-Z0-9]+)"
    hex_regex = "([0-9a-f]+)"
    patterns = [
        ("assign", assignment_regex, 12),
        ("access", access_key_regex, 18),
        ("hex", hex_regex, 16),
    ]
    totals = Counter()
    for doc, row in beside_documents(queries.secret_findings):
        spans = sorted(
            (match.start(), index, kind, match.end())
            for index, (kind, regex, min_length) in enumerate(patterns)
            for match in re.finditer(regex, doc["text"], re.ASCII)
            if len(match[1]) >= min_length
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        counts = Counter(span[2] for span in spans)
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"])
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        totals += counts
    assert totals["assign"] and totals["hex"]


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake test data.
    texts = ["😀 Token = 'AKIA" + "MADEUP0FORTEST00'", None]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    serialized_spans = "assign:2:31,access:11:31"
    assert [row[1:6] for row in rows] == [
        (
            1,
            1,
            0,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ),
        (0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_length_bucket_batches(spark, sample_dir, vocabulary):
    rows = queries.length_bucket_batches(spark, sample_dir).collect()
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    total_tokens = sum(row.n_tokens for row in rows)
    assert total_tokens == sum(vocabulary.count(text) + 1 for text in texts)
    assert sum(row.padded_length for row in rows) < 1.08 * total_tokens


def test_source_mixture(beside_documents):
    pairs = beside_documents(queries.source_mixture)
    assert all(row.size == len(tokenize(doc["text"])) for doc, row in pairs)
    assert all(0 <= row.taken <= 3 * row.size for _, row in pairs)
    sources = sorted({doc["source"] for doc, _ in pairs})
    weights = {source: 1 + index % 3 for index, source in enumerate(sources)}
    tokens_per_weight = sum(row.size for _, row in pairs) / sum(weights.values())
    for source, weight in weights.items():
        source_rows = [row for doc, row in pairs if doc["source"] == source]
        assert source_rows[0].target == pytest.approx(weight * tokens_per_weight)
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(r.size for r in source_rows) / 2
        )


def test_language_model_scores(beside_documents):
    pairs = beside_documents(queries.language_model_scores)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for _, row in pairs
    )
    training = [[*tokenize(doc["text"]), " "] for doc, row in pairs if not row.held_out]
    counts = Counter(token for tokens in training for token in tokens)
    total = counts.total()
    for doc, row in pairs:
        frequencies = np.array(
            [counts[token] for token in [*tokenize(doc["text"]), " "]]
        )
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(frequencies),
            (frequencies > 0).sum(),
            total,
        )
        probabilities = (frequencies + 1) / (total + len(counts) + 1)
        assert row.base_score == pytest.approx(np.log10(probabilities).sum())
    held_out = [row for _, row in pairs if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_language_predictions(beside_documents):
    pairs = beside_documents(queries.language_predictions)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for _, row in pairs
    )
    assert (
        np.mean([row.lang_pred == doc["lang"] for doc, row in pairs if row.held_out])
        >= 0.98
    )


def test_stratified_shards(beside_documents):
    pairs = beside_documents(queries.stratified_shards)
    for doc, row in pairs:
        content = doc["text"].encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
    expected_assignments = [
        (shard, slot) for shard in range(40) for slot in range(len(pairs) // 40)
    ]
    assert sorted((row.shard, row.slot) for _, row in pairs) == expected_assignments


def test_nearest_neighbours(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    neighbours = queries.nearest_neighbours(spark, sample_dir).collect()
    assert Counter(row.query_id for row in neighbours) == dict.fromkeys(
        range(0, len(embeddings), 50), 5
    )
    assert (
        compute_recall(neighbours, np.array(embeddings["embedding"].to_pylist()), 5)
        >= 0.9
    )
