"""Test length bucketing against brute force and check batch packing invariants."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapeline.llm.packing import (
    optimal_bucket_lengths,
    pack_batches,
    pack_tokens,
    write_batches,
)
from tests.llm.corpora import table, with_clashing_columns


def count_padded_tokens(histogram: dict[int, int], bucket_lengths) -> int:
    return sum(
        count * min(b for b in bucket_lengths if b >= n)
        for n, count in histogram.items()
    )


@pytest.mark.parametrize("seed", range(25))
def test_bucket_lengths_minimize_padding(seed):
    rng = random.Random(seed)
    histogram = {n: rng.choice([1, 1, 2, 50]) for n in rng.sample(range(1, 40), 13)}
    num_buckets = rng.randint(1, 6)
    *shorter, longest = sorted(histogram)
    candidates = (
        [*others, longest] for others in combinations(shorter, num_buckets - 1)
    )
    lengths = optimal_bucket_lengths(histogram, num_buckets)
    assert len(set(lengths)) == num_buckets and lengths == sorted(lengths)
    assert count_padded_tokens(histogram, lengths) == min(
        count_padded_tokens(histogram, c) for c in candidates
    )


def test_few_distinct_lengths_need_no_padding_and_ties_prefer_shorter_bucket():
    assert optimal_bucket_lengths({9: 1, 3: 5}, 4) == [3, 9]
    assert optimal_bucket_lengths({1: 1, 2: 1, 3: 1}, 2) == [1, 3]


def test_every_token_is_packed_once_within_token_budget(spark):
    rng = random.Random(1)
    lengths = (
        [rng.randint(1, 90) for _ in range(200)] + [17] * 100 + [5000, 64, None, 0, -3]
    )
    ids = [*range(len(lengths)), 0, 0]
    lengths += [lengths[0]] * 2
    docs = with_clashing_columns(table(spark, doc_id=ids, n_tokens=lengths))
    rows = pack_batches(docs, max_length=64, buckets=4, token_budget=300).collect()

    expected = Counter(
        (i, token) for i, n in zip(ids, lengths) for token in range(n or 0)
    )
    actual = (
        (r.doc_id, r.first_token + token) for r in rows for token in range(r.n_tokens)
    )
    assert Counter(actual) == expected
    assert {row["copy"] for row in rows if row.doc_id == 0} == {0, 1, 2}

    bucket_lengths = optimal_bucket_lengths(Counter(row.n_tokens for row in rows), 4)
    assert all(
        r.padded_length == min(b for b in bucket_lengths if b >= r.n_tokens)
        for r in rows
    )
    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for batch in batches.values():
        (length,) = {bucket_lengths[row.bucket] for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) * length <= 300
        partial_batch_counts[length] += len(batch) < 300 // length
    assert max(partial_batch_counts.values()) <= 1


def test_order_depends_on_seed_not_partitioning(spark):
    docs = table(spark, doc_id=range(60), n_tokens=[5] * 60)
    baseline = sorted(pack_batches(docs).collect())
    assert baseline == sorted(pack_batches(docs.repartition(5)).collect())
    assert baseline != sorted(pack_batches(docs, seed=1).collect())


def test_padded_sequences_preserve_document_tokens(spark):
    rng = random.Random(2)
    docs = [(i, rng.choices(range(1, 99), k=rng.randint(1, 40))) for i in range(80)]
    docs += [
        docs[0],
        docs[0],
        (80, list(range(1, 3000))),
        (81, None),
        (82, []),
        (83, [5, None, 6]),
    ]
    docs += [(None, [1, 2]), (None, [1, 2]), (None, [3, 4]), (None, None)]
    ids, tokens = zip(*docs)
    input_df = with_clashing_columns(
        table(spark, doc_id=ids, token_ids=tokens, n_tokens=ids)
    )
    rows = pack_tokens(
        input_df, pad_id=0, max_length=16, buckets=3, token_budget=50
    ).collect()

    expected = Counter()
    for doc_id, doc_tokens in docs:
        doc_tokens = tuple(token for token in doc_tokens or [] if token is not None)
        expected.update(
            (doc_id, start, doc_tokens[start : start + 16])
            for start in range(0, len(doc_tokens), 16)
        )
    actual = ((r.doc_id, r.first_token, tuple(r.input_ids[: r.n_tokens])) for r in rows)
    assert Counter(actual) == expected
    assert all(
        r.input_ids[r.n_tokens :] == [0] * (r.padded_length - r.n_tokens) for r in rows
    )
    assert len({(row.batch_id, row.slot) for row in rows}) == len(rows)


def test_output_files_contain_complete_batches_in_slot_order(spark, folder):
    docs = table(spark, doc_id=range(300), n_tokens=[1 + i % 30 for i in range(300)])
    plan_df = pack_batches(docs, max_length=32, buckets=4, token_budget=100)
    write_batches(plan_df, folder / "batches")
    written_batches = []
    for file in Path(folder.path, "batches").glob("*.parquet"):
        batches = groupby(pq.read_table(file).to_pylist(), lambda row: row["batch_id"])
        written_batches += [
            (batch_id, [row["slot"] for row in rows]) for batch_id, rows in batches
        ]
    sizes = sorted(plan_df.groupBy("batch_id").count().collect())
    assert sorted(written_batches) == [
        (batch_id, list(range(size))) for batch_id, size in sizes
    ]
    assert written_batches != sorted(written_batches)


def test_empty_input_returns_no_batches(spark):
    assert pack_batches(table(spark, doc_id=[], n_tokens=[])).collect() == []
    assert pack_tokens(table(spark, doc_id=[], token_ids=[]), pad_id=0).collect() == []


def test_token_budget_below_max_length_raises(spark):
    with pytest.raises(ValueError, match="room"):
        pack_batches(
            table(spark, doc_id=[], n_tokens=[]), max_length=100, token_budget=99
        )
