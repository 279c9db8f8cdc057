"""Count a corpus's n-grams in Spark and write them as the hash arrays of a Kneser-Ney model.

The model folder holds a ``words`` table, which maps each word to its count and id, and one table
per n-gram order. One shuffle counts the highest-order n-grams. Each n-gram then contributes to the
two (n-1)-grams it contains, which takes one more shuffle per order:

- its suffix gains one distinct preceding word (the continuation count);
- its context gains its count, and an increment to the matching count bin (1, 2, or 3 or more).

All these aggregates are sums, and every n-gram is partitioned by its own hash. This avoids skew:
the successors of a very frequent word never have to be grouped in one task. Nothing is pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.arrays import lengths_to_offsets, ranges, sliding_windows, hash_tuples
from tapeline.llm.hash_arrays import HashArrays, MemoryMappedTable
from tapeline.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    Batches,
    Shards,
    Shuffle,
    estimate_shard_count,
)
from tapeline.llm.words import split_words, iter_text_chunks
from tapeline.scaling.scratch import SHUFFLE_CLEANUP_SETTINGS
from tapeline.session import applied_defaults
from tapeline.storage import Location

# Reserved token ids. A lookup miss returns 0, so out-of-vocabulary words map to UNKNOWN.
UNKNOWN, START, END, FIRST_WORD = range(4)
# Values per n-gram: its count and, as a context, the total count of its successors and the number
# of successors with count 1, 2, and 3 or more. Highest-order n-grams store only their own count.
NUM_COUNT_BINS = 5
# A lookup touches every file of a table, so this many text chunks are batched into each lookup.
LOOKUP_CHUNK_SCALE = 4

_BYTES_PER_WORD = 6


class TableRef(NamedTuple):
    """A serializable reference to a model table, for use in tasks."""

    uri: str
    names: tuple[str, ...]

    def files(self) -> list[Path]:
        """Return the table's file paths on this worker. Call ``distribute_table`` first."""
        parsed_uri = urlparse(self.uri)
        path = Path(unquote(parsed_uri.path))
        folder = (
            path if parsed_uri.scheme == "file" else Path(SparkFiles.get(path.name))
        )
        return [folder / name for name in self.names]

    def mapped(self) -> MemoryMappedTable:
        return MemoryMappedTable(self.files())


class Tokens(NamedTuple):
    """Concatenated token ``ids``, with ``order - 1`` STARTs before each text and one END after it.

    ``places`` holds the positions of the word and END tokens. ``word_counts`` holds the training
    frequency of the word at each position of ``ids``.
    """

    ids: np.ndarray
    word_counts: np.ndarray
    places: np.ndarray
    per_text: np.ndarray


def tokenize(texts: pa.Array, vocabulary: MemoryMappedTable, order: int) -> Tokens:
    """Convert texts to token ids using the vocabulary table."""
    words = split_words(texts)
    entries = vocabulary.lookup(hash_tuples([words.distinct]))
    offsets = lengths_to_offsets(words.per_text + order)
    starts = offsets[:-1] + order - 1
    ids = np.full(offsets[-1], START)
    word_counts = np.zeros(offsets[-1], np.int64)
    word_positions = ranges(starts, words.per_text)
    word_counts[word_positions], ids[word_positions] = entries.take(words.codes, axis=1)
    ids[offsets[1:] - 1] = END
    return Tokens(
        ids, word_counts, ranges(starts, words.per_text + 1), words.per_text + 1
    )


def table_folder(model_dir: Location, order: int) -> Location:
    """Return the table folder for an order (0 is the vocabulary). Names are unique per model."""
    return model_dir / f"{model_dir.name}-{f'{order}grams' if order else 'words'}"


def distribute_table(folder: Location) -> TableRef:
    """Make a finished table available to memory-map on all current and future executors.

    A mounted folder is mapped in place. For any other storage, Spark downloads a copy.
    """
    if not folder.is_local:
        folder.spark.sparkContext.addFile(folder.uri, recursive=True)
    return TableRef(folder.uri, tuple(folder.names()))


def count_ngrams(docs: DataFrame, order: int, model_dir: Location) -> None:
    """Count n-grams in every row's full ``text`` and write the tables to a new ``model_dir``."""
    texts = docs.select(F.col("text").cast("string"))
    (total_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    shards = estimate_shard_count(texts, (total_bytes or 0) / _BYTES_PER_WORD)
    folders = [table_folder(model_dir, n) for n in range(order + 1)]
    for folder in folders:
        folder.make_folder()

    word_shuffle = Shuffle(key_fields=1, fields=2, shards=shards)
    word_blocks = texts.mapInArrow(
        partial(_emit_word_counts, word_shuffle), SHUFFLE_BLOCK_SCHEMA
    )
    _force_execution(
        word_shuffle.receive(word_blocks, partial(_store_words, folders[0].uri, shards))
    )

    shuffle = Shuffle(key_fields=order, fields=order + 1, shards=shards)
    blocks = texts.mapInArrow(
        partial(_emit_ngram_counts, distribute_table(folders[0]), shuffle),
        SHUFFLE_BLOCK_SCHEMA,
    )
    for n in range(order, 0, -1):
        next_shuffle = Shuffle(
            key_fields=n - 1, fields=n - 1 + NUM_COUNT_BINS, shards=shards
        )
        blocks = shuffle.receive(
            blocks, partial(_store_ngrams, folders[n].uri, next_shuffle)
        )
        shuffle = next_shuffle
    _force_execution(blocks)


def _force_execution(df: DataFrame) -> None:
    with applied_defaults(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        df.write.format("noop").mode("append").save()


def _emit_word_counts(shuffle: Shuffle, batches: Batches) -> Batches:
    def count_words(chunk: pa.RecordBatch) -> np.ndarray:
        words = split_words(chunk["text"])
        return np.vstack([words.distinct.view(np.int64), np.bincount(words.codes)])

    return shuffle.send(map(count_words, iter_text_chunks(batches, LOOKUP_CHUNK_SCALE)))


def _store_words(
    folder_uri: str, shard_total: int, shards: Shards
) -> list[pa.RecordBatch]:
    """Assign and write word ids per shard. Frequent words get small ids to shrink later blocks."""
    arrays = {}
    for shard, (hashes, counts) in shards:
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        entries = np.vstack([counts, FIRST_WORD + ranks * shard_total + shard])
        arrays[shard] = HashArrays.of(hash_tuples([hashes]), entries, np.uint64)
    HashArrays.joined(list(arrays.values())).write(folder_uri, max(arrays))
    return []


def _emit_ngram_counts(words: TableRef, shuffle: Shuffle, batches: Batches) -> Batches:
    vocabulary = words.mapped()
    order = shuffle.key_fields

    def extract_ngrams(chunk: pa.RecordBatch) -> np.ndarray:
        tokens = tokenize(chunk["text"], vocabulary, order)
        starts = tokens.places - (order - 1)
        fields = [ids[starts] for ids in sliding_windows(tokens.ids, order)]
        return np.vstack([*fields, np.ones_like(starts)])

    return shuffle.send(
        map(extract_ngrams, iter_text_chunks(batches, LOOKUP_CHUNK_SCALE))
    )


def _store_ngrams(folder_uri: str, shorter: Shuffle, shards: Shards) -> Batches:
    """Write the shards' n-grams and emit their contributions to the next lower order, if any."""
    arrays = {}
    for shard, records in shards:
        ids, counts = np.split(records, [shorter.key_fields + 1])
        arrays[shard] = HashArrays.of(hash_tuples(ids), counts)
        if shorter.key_fields:
            yield from shorter.send(_lower_order_records(ids, counts[0]))
    HashArrays.joined(list(arrays.values())).write(folder_uri, max(arrays))


def _lower_order_records(ids: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the count records for the n-grams' suffixes, then for their contexts."""
    # A run of START tokens is a context, but never occurs as an n-gram.
    ids = ids.compress(counts > 0, axis=1)
    counts = counts[counts > 0]
    zeros = np.zeros_like(counts)
    yield np.vstack([*ids[1:], zeros + 1, zeros, zeros, zeros, zeros])
    yield np.vstack([*ids[:-1], zeros, counts, counts == 1, counts == 2, counts >= 3])
