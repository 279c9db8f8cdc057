"""Per-stage and end-to-end tests for the corpus pipeline, using injected edge-case documents."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tapeline.scaling.scratch import materialize
from tests.llm.corpora import with_clashing_columns

# Fake credential, used only for testing.
SECRET = "password=0123456789abcdefgh"
NULL, BLANK, FIGURES, NEAR_COPY, LEAK, UNLABELLED, VERY_LONG = range(10_000, 10_007)


@pytest.fixture(scope="module")
def planted(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").filter(
        "doc_id < 300"
    )
    text = docs_df.filter("lang = 'en' AND n_chars > 2000").first().text
    words = text.split()
    texts = [None, "", "12 345", text + " again", " ".join([*reversed(words), SECRET])]
    texts += [" ".join(sorted(words)), " ".join(words[::2] * 500)]
    rows = [
        (doc_id, text, None if doc_id == UNLABELLED else "en", None, len(text or ""))
        for doc_id, text in enumerate(texts, start=NULL)
    ]
    return materialize(docs_df.union(spark.createDataFrame(rows * 2, docs_df.schema)))


@pytest.fixture(scope="module")
def outputs(spark, planted) -> list:
    docs_df = with_clashing_columns(planted)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        results.append(docs_df)
    return results


def test_each_stage_transforms_previous_stage_output(planted, outputs, vocabulary):
    docs_df = with_clashing_columns(planted)
    *stage_dfs, batches_df = outputs
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs)

    assert {row.doc_id for row in set(docs_df.collect()) - set(filtered)} == {
        NULL,
        BLANK,
        FIGURES,
    }

    id_counts = Counter(row.doc_id for row in deduplicated)
    assert set(deduplicated) < set(filtered) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)
    assert [
        id_counts[doc_id] for doc_id in (NEAR_COPY, LEAK, UNLABELLED, VERY_LONG)
    ] == [0, 1, 1, 1]

    changed = set(redacted) - set(deduplicated)
    assert Counter(row.doc_id for row in redacted) == id_counts
    assert (
        LEAK in {row.doc_id for row in changed}
        and len(changed) < len(deduplicated) / 10
    )
    assert all(
        "[SECRET]" in row.text and row.n_chars == len(row.text) for row in changed
    )
    assert not any(SECRET in row.text or "AKIA" in row.text for row in redacted)

    assert set(mixed) < set(redacted) and set(Counter(mixed).values()) == {1, 2, 3}

    (total_tokens,) = batches_df.agg(F.sum("n_tokens")).first()
    assert total_tokens == sum(vocabulary.count(row.text) + 1 for row in mixed)


def test_run_matches_applying_stages_sequentially(spark, planted, outputs, folder):
    (folder / "documents.parquet").write(planted)
    result_df = corpus_pipeline.run(spark, folder.path)
    assert sorted(result_df.collect()) == sorted(outputs[-1].collect())


def test_exported_batches_decode_to_the_mixed_texts(
    spark, planted, outputs, vocabulary, folder
):
    (folder / "documents.parquet").write(planted)
    corpus_pipeline.export(spark, folder.path, (folder / "batches").path)
    *_, mixed_df, batch_plan_df = outputs
    rows = sorted(spark.read.parquet((folder / "batches").path).collect())
    assert [row[:-1] for row in rows] == sorted(batch_plan_df.collect())

    tokens_by_copy = defaultdict(list)
    for row in rows:
        tokens_by_copy[row.doc_id, row["copy"]] += row.input_ids[: row.n_tokens]
    assert {ids.pop() for ids in tokens_by_copy.values()} == {vocabulary.end_of_text}
    decode = vocabulary._encoding.value.decode
    decoded_counts = Counter(
        (doc_id, decode(ids)) for (doc_id, _), ids in tokens_by_copy.items()
    )
    assert decoded_counts == Counter(mixed_df.select("doc_id", "text").collect())


def test_empty_input_produces_no_batches(spark, planted, folder):
    (folder / "documents.parquet").write(planted.limit(0))
    assert corpus_pipeline.run(spark, folder.path).collect() == []
