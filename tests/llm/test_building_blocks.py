"""Test word splitting, shuffles, hash arrays, Hilbert keys and token counts against references."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tapeline.llm import parcels
from tapeline.llm.hash_arrays import HashArrays, MemoryMappedTable
from tapeline.llm.hilbert import hilbert_keys
from tapeline.llm.words import (
    build_shingle_sets,
    split_words,
    iter_text_chunks,
    word_count,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, tokenize

TEXTS = [
    *EDGE_CASE_TEXTS,
    "A b a B a b",
    "É é",
    "x\x0by\x0cz\x1cw\x85v",
    "a b c " * 5000,
]


def test_words_are_split_on_ascii_whitespace(spark):
    words = split_words(pa.array(TEXTS))
    expected = [tokenize(text) for text in TEXTS]
    assert words.per_text.tolist() == [len(tokens) for tokens in expected]
    pairs = set(zip(words.distinct[words.codes].tolist(), itertools.chain(*expected)))
    assert len(pairs) == len(dict(pairs)) == len(set(itertools.chain(*expected)))
    word_counts = make_documents_df(spark, TEXTS).select(word_count("text")).collect()
    assert [count for (count,) in word_counts] == words.per_text.tolist()


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_set_sizes_match_python_sets(width):
    def count_shingles(words: list[str]) -> int:
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return len({tuple(words[start : start + width]) for start in starts})

    assert build_shingle_sets(pa.array(TEXTS), width).sizes.tolist() == [
        count_shingles(tokenize(t)) for t in TEXTS
    ]
    assert build_shingle_sets(pa.array([None, ""]), width).sizes.tolist() == [0, 0]


def test_chunking_does_not_split_texts():
    chunks = list(iter_text_chunks([pa.record_batch({"text": TEXTS * 3})]))
    assert len(chunks) == 3
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == TEXTS * 3


@pytest.mark.parametrize(("shards", "legs"), [(2, [1]), (5, [2]), (40, [18, 6, 2])])
def test_block_shuffle_produces_one_sum_per_key(spark, shards, legs):
    assert parcels.plan_shuffle_spans(shards) == legs
    shuffle = parcels.Shuffle(key_fields=1, fields=2, shards=shards)
    boundary_keys = [-(2**63), -1, 0, 255, 256, 2**63 - 1]
    keys = np.array([*boundary_keys, *range(100)] * 3 + [7] * 500)

    def emit_blocks(batches):
        for batch in batches:
            row_ids = batch["id"].to_numpy()
            yield from shuffle.send([np.vstack([keys[row_ids], -row_ids])])

    def emit_totals(shard_records):
        for _, records in shard_records:
            yield pa.record_batch(list(records), names=["key", "total"])

    expected = Counter()
    for row_id, key in enumerate(keys.tolist()):
        expected[key] -= row_id
    blocks_df = spark.range(len(keys)).mapInArrow(
        emit_blocks, parcels.SHUFFLE_BLOCK_SCHEMA
    )
    totals_df = shuffle.receive(blocks_df, emit_totals, "key long, total long")
    assert sorted(totals_df.collect()) == sorted(expected.items())


@pytest.mark.parametrize("count", [0, 1, 5000])
@pytest.mark.parametrize("tail_type", [np.uint32, np.uint64])
def test_memory_mapped_arrays_round_trip(tmp_path, count, tail_type):
    rng = np.random.default_rng(count)
    hashes = rng.integers(0, 2**64, count + 1000, np.uint64)
    values = np.vstack([rng.integers(1, 4, count), rng.integers(0, 2**40, count)])
    shard_masks = [
        parcels.hash_to_shard(hashes[:count], 5) == shard_id for shard_id in range(5)
    ]
    shards = [
        HashArrays.of(hashes[:count][mask], values[:, mask], tail_type)
        for mask in shard_masks
    ]
    HashArrays.joined(shards[:3]).write(tmp_path.as_uri(), last_shard=2)
    HashArrays.joined(shards[3:]).write(tmp_path.as_uri(), last_shard=4)
    files = sorted(tmp_path.iterdir())
    actual = MemoryMappedTable(files).lookup(hashes)
    assert (actual[:, :count] == values).all() and not actual[:, count:].any()
    mapped_arrays = list(map(HashArrays.mapped, files))
    assert (
        sum(arrays.palette[0] @ arrays.uses() for arrays in mapped_arrays)
        == values[0].sum()
    )
    assert not mapped_arrays[0].tails.flags.owndata


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes))).T
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(2 ** (axes * bits)))
    assert (np.abs(np.diff(cells[:, np.argsort(keys)])).sum(axis=0) == 1).all()


def test_chunked_token_count_matches_full_encoding(vocabulary):
    parts = ["word", " ", "  ", "\n", " \n ", "'s", "1234", "é日", "?!", " the"]
    text = "".join(random.Random(0).choices(parts, k=30_000))
    assert vocabulary.count(text) == len(
        vocabulary._encoding.value.encode_ordinary(text)
    )


@pytest.mark.parametrize("character", "a 7")
def test_token_count_handles_long_repeated_character_runs(vocabulary, character):
    assert 0 < vocabulary.count(character * 200_000) <= 200_000
