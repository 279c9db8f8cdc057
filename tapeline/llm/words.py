"""Word tokenization and shingling. Text is ASCII-lowercased and split on ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.arrays import (
    lengths_to_offsets,
    ranges,
    iter_runs,
    sliding_windows,
    hash_tuples,
)

# Approximate bytes of text a task processes per chunk. Longer texts are never split.
PIECE_BYTES = 1 << 20


class Words(NamedTuple):
    """Flattened, dictionary-encoded words of a batch. Word ``i`` has hash ``distinct[codes[i]]``."""

    distinct: np.ndarray
    codes: np.ndarray
    per_text: np.ndarray


class ShingleSets(NamedTuple):
    """Concatenated per-text shingle sets, each holding hashes below 2**63 in ascending order."""

    shingles: np.ndarray
    sizes: np.ndarray


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def decode_text(value: pa.StringScalar) -> str:
    """Decode an Arrow string, replacing invalid UTF-8 with U+FFFD and null with an empty string."""
    return (
        value.as_buffer().to_pybytes().decode(errors="replace")
        if value.is_valid
        else ""
    )


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    num_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.when(F.isnotnull(text), num_words).otherwise(0).cast("long")


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], scale: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows with about ``scale * PIECE_BYTES`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for _, row_slice in iter_runs(
            lengths_to_offsets(sizes)[:-1] // (scale * PIECE_BYTES)
        ):
            yield batch[row_slice]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words, hashing each distinct word once. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_counts = np.diff(lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()])
    return Words(hashes, encoded.indices.to_numpy(), word_counts)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Return each text's distinct hashed shingles of ``shingle_size`` words.

    A shorter text yields one padded shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    lengths = np.where(words.per_text > 0, np.maximum(words.per_text, shingle_size), 0)
    starts = lengths_to_offsets(lengths)
    padded = np.zeros(starts[-1], np.uint64)
    padded[ranges(starts[:-1], words.per_text)] = words.distinct[words.codes]

    counts = np.maximum(lengths - shingle_size + 1, 0)
    hashes = hash_tuples(sliding_windows(padded, shingle_size))[
        ranges(starts[:-1], counts)
    ]
    shingles = (hashes >> 1).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    unique_mask = np.diff(shingles, prepend=-1) != 0
    unique_mask[offsets[:-1][counts > 0]] = True
    return ShingleSets(
        shingles[unique_mask], np.diff(lengths_to_offsets(unique_mask)[offsets])
    )
