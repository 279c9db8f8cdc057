"""Build training batches with minimal padding for a given number of length buckets.

Accelerators perform best with few distinct shapes, so each sequence is padded to its bucket length.
Bucket lengths are chosen by dynamic programming over the sequence length histogram. Only the
histogram is collected, and it has at most ``max_length`` rows regardless of corpus size.

``pack_batches`` plans batches from lengths alone, ``pack_tokens`` also joins the tokens to that
plan, and ``write_batches`` writes the result for a trainer.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.arrays import lengths_to_offsets
from tapeline.scaling.scratch import materialize
from tapeline.scaling.slices import Slices, rows_before
from tapeline.storage import Location

MAX_LENGTH = 2048


def pack_batches(
    docs: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = 16,
    token_budget: int = 65536,
    seed: int = 0,
) -> DataFrame:
    """Split documents, given as ``doc_id`` and ``n_tokens``, into sequences and assign batches.

    Returns one row per sequence: ``doc_id``, ``copy``, ``first_token``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id`` and ``slot``. Indices are zero-based and contiguous.
    Each bucket's sequences are shuffled using the seed, and each batch holds as many as fit in
    ``token_budget`` including padding, so only a bucket's last batch can be partial.

    Documents longer than ``max_length`` are split, never truncated. Each duplicate row gets its
    own ``copy`` index. Documents with a null or zero token count produce no sequences.
    """
    if not (1 <= max_length <= token_budget and buckets >= 1):
        raise ValueError(
            "there must be a bucket, and a batch must have room for max_length tokens"
        )
    sequences = materialize(_split_into_sequences(docs, max_length, seed))
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    lengths = np.array(optimal_bucket_lengths(histogram, buckets) or [max_length])
    bucket_counts = np.zeros_like(lengths)
    np.add.at(
        bucket_counts,
        np.searchsorted(lengths, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = token_budget // lengths
    batch_offsets = lengths_to_offsets(-(-bucket_counts // batch_sizes))

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return F.lit(values.tolist()).cast("array<long>")[F.col("bucket")]

    bucket = F.size(
        F.filter(F.lit(lengths.tolist()), lambda length: length < F.col("n_tokens"))
    )
    sort_cols = ["draw", "doc_id", "copy", "first_token"]
    slices = Slices.cut(sequences.withColumn("bucket", bucket), ["bucket"], sort_cols)
    ranked = slices.accumulate(rows_before("place")).withColumn(
        "capacity", lookup_by_bucket(batch_sizes)
    )
    return ranked.select(
        "doc_id",
        "copy",
        "first_token",
        "n_tokens",
        "bucket",
        lookup_by_bucket(lengths).alias("padded_length"),
        (lookup_by_bucket(batch_offsets) + F.expr("place div capacity")).alias(
            "batch_id"
        ),
        (F.col("place") % F.col("capacity")).alias("slot"),
    )


def pack_tokens(
    docs: DataFrame, pad_id: int, max_length: int = MAX_LENGTH, **options: int
) -> DataFrame:
    """Run ``pack_batches`` on ``doc_id`` and ``token_ids``, adding each sequence's ``input_ids``.

    ``input_ids`` holds the tokens, padded to ``padded_length`` with ``pad_id``. ``options`` are
    passed to ``pack_batches``. Null tokens are skipped, and null or empty arrays produce no
    sequences. Rows with a null id are distinguished by a hash of their tokens.

    Documents are split before the only token shuffle, so no shuffled row exceeds one sequence.
    """
    token_ids = F.array_compact(F.col("token_ids").cast("array<int>"))
    doc_key = F.struct(
        "doc_id", F.when(F.isnull("doc_id"), F.xxhash64(token_ids)).alias("digest")
    )
    keyed = docs.select(doc_key, token_ids, F.array_size(token_ids)).toDF(
        "doc_id", "tokens", "n_tokens"
    )
    tokens_df = materialize(keyed)
    plan = pack_batches(tokens_df, max_length, **options)

    def slice_chunk(offset: Column) -> Column:
        tokens = F.slice("tokens", offset + 1, max_length)
        return F.struct(
            offset.cast("long").alias("first_token"), tokens.alias("tokens")
        )

    offsets = F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(max_length))
    chunks = tokens_df.filter("n_tokens > 0").select(
        "doc_id", F.inline(F.transform(offsets, slice_chunk))
    )
    join_keys = ["doc_id", "first_token"]
    padding = F.array_repeat(F.lit(pad_id), F.expr("int(padded_length - n_tokens)"))
    return (
        plan.join(chunks.dropDuplicates(join_keys), join_keys)
        .select(*plan.columns, F.concat("tokens", padding).alias("input_ids"))
        .withColumn("doc_id", F.col("doc_id.doc_id"))
    )


def write_batches(sequences: DataFrame, folder: Location, seed: int = 0) -> None:
    """Write packed sequences to a new folder, sorted so a trainer can read each file sequentially.

    Each file holds complete batches in slot order. Batches are shuffled using the seed to mix
    short and long sequence lengths.
    """
    shuffle_key = F.xxhash64(F.lit(seed), "batch_id")
    ordered = sequences.repartition(shuffle_key).sortWithinPartitions(
        shuffle_key, "batch_id", "slot"
    )
    ordered.write.parquet(folder.path)


def optimal_bucket_lengths(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending lengths that minimize padding for a length histogram.

    Ties are broken in favour of shorter buckets.
    """
    lengths = sorted(histogram)
    if len(lengths) <= buckets:
        return lengths
    prefix_sums = lengths_to_offsets(
        np.array([histogram[length] for length in lengths])
    )
    # cost[end]: minimum padded token count for the first ``end`` lengths with the buckets so far.
    cost = prefix_sums * [0, *lengths]
    backpointers = []
    for _ in range(buckets - 1):
        cost, starts = _compute_next_cost_row(cost, prefix_sums, lengths)
        backpointers.append(starts)
    ends = [len(lengths)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends)]


def _compute_next_cost_row(
    cost: np.ndarray, prefix_sums: np.ndarray, lengths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next row of the cost table and the last bucket's optimal start for each end.

    The start is non-decreasing in the end, so divide and conquer takes O(n log n), not O(n^2).
    """
    new_cost = np.zeros_like(cost)
    starts = np.zeros_like(cost)
    stack = [(1, len(lengths), 0, len(lengths) - 1)]
    while stack:
        min_end, max_end, min_start, max_start = stack.pop()
        if min_end > max_end:
            continue
        end = (min_end + max_end) // 2
        candidates = slice(min_start, min(max_start + 1, end))
        totals = (
            cost[candidates]
            + (prefix_sums[end] - prefix_sums[candidates]) * lengths[end - 1]
        )
        new_cost[end], starts[end] = totals.min(), min_start + totals.argmin()
        stack.append((min_end, end - 1, min_start, starts[end]))
        stack.append((end + 1, max_end, starts[end], max_start))
    return new_cost, starts


def _split_into_sequences(docs: DataFrame, max_length: int, seed: int) -> DataFrame:
    length = F.col("length")
    doc_lengths = docs.select("doc_id", F.col("n_tokens").cast("long").alias("length"))
    # Filter on length after grouping to avoid evaluating an expensive token count twice.
    copy_counts = doc_lengths.groupBy("doc_id", "length").agg(
        F.count_if(length > 0).alias("copies")
    )
    return (
        copy_counts.filter("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .withColumn(
            "first_token",
            F.explode(F.sequence(F.lit(0), length - 1, F.lit(max_length))),
        )
        .withColumn(
            "n_tokens", F.least(length - F.col("first_token"), F.lit(max_length))
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "copy", "first_token"))
        .drop("length", "copies")
    )
