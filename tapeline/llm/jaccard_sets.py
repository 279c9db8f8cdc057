"""Prefilter a corpus down to the much smaller number of shingle sets a Jaccard join must compare.

Documents with identical sets are represented by the one with the smallest id. A set can only reach
similarity t with another if at most a fraction 1 - t of its shingles are exclusive to it. Most
documents can be pruned on this basis from the low end of the shingle hash range alone. Only that
range is shuffled for the full corpus, and full sets are kept only for the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.arrays import lengths_to_offsets
from tapeline.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    Shards,
    Shuffle,
    estimate_shard_count,
)
from tapeline.llm.words import build_shingle_sets, iter_text_chunks
from tapeline.scaling.scratch import materialize
from tapeline.scaling.sizing import broadcast_if_small

# The prefilter's hash range is sized to prune documents with this fraction of exclusive shingles.
_PREFILTER_SHARE = Fraction(2, 5)


def group_identical_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles`` and the ``representative`` of its set.

    Empty sets are never grouped, so a document without shingles is its own representative.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, sizes = build_shingle_sets(chunk["text"], shingle_size)
            digests = map(
                xxhash.xxh3_128_digest,
                np.split(shingles, lengths_to_offsets(sizes)[1:-1]),
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sizes,
                    "digest": list(digests),
                }
            )

    fingerprints = texts.mapInArrow(
        compute_fingerprints, "doc_id long, n_shingles long, digest binary"
    )
    grouped = with_min_doc_id(materialize(fingerprints), "digest", "lowest")
    representative = F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(
        F.col("doc_id")
    )
    return grouped.select(
        "doc_id", "n_shingles", representative.alias("representative")
    ).distinct()


def with_min_doc_id(
    materialized_df: DataFrame, key_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``doc_id`` per ``key_col`` as ``output_col``.

    Both sides of the join are read from files, so adaptive query execution can split a skewed key.
    """
    min_ids = materialize(
        materialized_df.groupBy(key_col).agg(F.min("doc_id").alias(output_col))
    )
    return materialized_df.join(min_ids, key_col)


def find_candidate_sets(
    texts: DataFrame, members: DataFrame, shingle_size: int, similarity: Fraction
) -> DataFrame:
    """Return ``doc_id``, ``size`` and sorted ``shingles`` for representatives that may have a match."""

    def build_full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, sizes = build_shingle_sets(chunk["text"], shingle_size)
            shingle_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), shingles
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "size": sizes, "shingles": shingle_lists}
            )

    hash_fraction = min(1, (1 - similarity) / _PREFILTER_SHARE)
    (posting_count,) = members.agg(F.sum("n_shingles")).first()
    exclusive_counts = _count_exclusive_shingles(
        texts,
        shingle_size,
        hash_fraction,
        estimate_shard_count(texts, (posting_count or 0) * hash_fraction),
    )
    size = F.col("n_shingles")
    n_exclusive = F.coalesce("n_own", F.lit(0))
    candidate_ids = (
        members.filter((F.col("doc_id") == F.col("representative")) & (size > 0))
        .join(exclusive_counts, "doc_id", "left")
        .filter(
            (size - n_exclusive) * similarity.denominator >= size * similarity.numerator
        )
        .select("doc_id")
    )
    candidate_texts = texts.join(
        broadcast_if_small(materialize(candidate_ids)), "doc_id", "left_semi"
    )
    deduplicated = candidate_texts.dropDuplicates(["doc_id"])
    return deduplicated.mapInArrow(
        build_full_sets, "doc_id long, size long, shingles array<long>"
    )


def _count_exclusive_shingles(
    texts: DataFrame, shingle_size: int, hash_fraction: Fraction, shard_count: int
) -> DataFrame:
    """Count shingles unique to each row (``n_own``) in the lowest ``hash_fraction`` of the hash range."""
    max_hash = int(hash_fraction * (2**63 - 1))
    shingle_shuffle = Shuffle(key_fields=1, fields=3, shards=shard_count)
    doc_shuffle = Shuffle(key_fields=1, fields=2, shards=shard_count)

    def build_postings(chunk: pa.RecordBatch) -> np.ndarray:
        shingles, sizes = build_shingle_sets(chunk["text"], shingle_size)
        in_range = shingles <= max_hash
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sizes)[in_range]
        return np.vstack([shingles[in_range], doc_ids, np.ones_like(doc_ids)])

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return shingle_shuffle.send(map(build_postings, iter_text_chunks(batches)))

    def emit_exclusive_postings(shards: Shards) -> Iterator[pa.RecordBatch]:
        # When the count is 1, the summed doc id is the id of the only document with that shingle.
        return doc_shuffle.send(
            records[1:].compress(records[2] == 1, axis=1) for _, records in shards
        )

    def emit_doc_counts(shards: Shards) -> Iterator[pa.RecordBatch]:
        for _, records in shards:
            yield pa.record_batch(list(records), names=["doc_id", "n_own"])

    partial_counts = shingle_shuffle.receive(
        texts.mapInArrow(emit_postings, SHUFFLE_BLOCK_SCHEMA), emit_exclusive_postings
    )
    return doc_shuffle.receive(
        partial_counts, emit_doc_counts, "doc_id long, n_own long"
    )
