"""Perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

N-gram counts are computed in Spark (see ``ngram_counts``). Scoring needs no shuffle: each worker
memory-maps the model's sorted hash arrays and looks up n-grams locally. The files take about six
bytes per distinct n-gram, and scoring is fast as long as they fit in each machine's page cache.

A text is tokenized into its words followed by an end token. All out-of-vocabulary words share one
extra vocabulary entry, so every text has a finite score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.arrays import sliding_windows, hash_tuples
from tapeline.llm.hash_arrays import HashArrays, MemoryMappedTable
from tapeline.llm.ngram_counts import (
    END,
    LOOKUP_CHUNK_SCALE,
    TableRef,
    Tokens,
    count_ngrams,
    distribute_table,
    table_folder,
    tokenize,
)
from tapeline.llm.words import select_id_and_text, iter_text_chunks
from tapeline.scaling.scratch import create_scratch_folder
from tapeline.storage import Location, OwnFolder

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


class CountStats(NamedTuple):
    """A table's total count and its counts of counts for 1, 2, 3, 4 and 5+."""

    total: int
    ones: int
    twos: int
    threes: int
    fours: int
    more: int

    @property
    def distinct(self) -> int:
        return sum(self[1:])

    def discounts(self) -> tuple[float, ...]:
        """Estimate the discounts for counts of 1, 2 and 3+."""
        if not (self.ones and self.twos and self.threes):
            return FALLBACK_DISCOUNTS
        ratio = self.ones / (self.ones + 2 * self.twos)
        estimates = tuple(
            c - (c + 1) * ratio * self[c + 1] / self[c] for c in (1, 2, 3)
        )
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class KneserNey:
    """A persisted Kneser-Ney model.

    ``tables`` holds the vocabulary followed by one table per n-gram order, and ``censuses`` holds
    the corresponding count statistics.
    """

    folder: Location
    tables: tuple[TableRef, ...]
    censuses: tuple[CountStats, ...]

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 3, parent: Location | None = None
    ) -> KneserNey:
        """Train on ``text`` and write the model to a new folder in ``parent`` or in scratch space.

        Null text is treated as empty and contributes a single end token. Rows are not deduplicated.
        If the input is empty, all tokens are out of vocabulary and every score is 0.
        """
        if order < 1:
            raise ValueError(f"the order must be at least 1, not {order}")
        name = "ngram-model"
        folder = (
            OwnFolder.create(parent, name)
            if parent
            else create_scratch_folder(docs.sparkSession, name)
        )
        count_ngrams(docs, order, folder)
        return cls.load(folder)

    @classmethod
    def load(cls, folder: Location) -> KneserNey:
        """Load a trained model from ``folder``."""
        tables = tuple(
            distribute_table(table_folder(folder, order))
            for order in range(len(folder.names()))
        )
        return cls(folder, tables, _collect_count_stats(folder.spark, tables))

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return self.censuses[-1].total

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full ``text`` of each row, treating null text as empty.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10
        probability of the text), ``perplexity`` and a baseline ``unigram_score`` (the log10
        probability under a unigram model with add-one smoothing).
        """
        texts = select_id_and_text(docs)
        scores = texts.mapInArrow(
            partial(_score_batches, self.tables, self.censuses), _SCORES_SCHEMA
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )


def _collect_count_stats(
    spark: SparkSession, tables: Sequence[TableRef]
) -> tuple[CountStats, ...]:
    """Compute per-file count statistics on the executors and sum them by table."""

    def compute_file_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_indices = [index for batch in batches for index in batch["id"].to_pylist()]
        for order, files in enumerate(table.files() for table in tables):
            for arrays in (HashArrays.mapped(files[index]) for index in file_indices):
                counts, frequencies = arrays.palette[0].astype(np.int64), arrays.uses()
                counts_of_counts = (
                    frequencies[np.minimum(counts, 5) == count].sum()
                    for count in range(1, 6)
                )
                stats = CountStats(counts @ frequencies, *counts_of_counts)
                yield pa.RecordBatch.from_pylist([{"length": order} | stats._asdict()])

    schema = ", ".join(f"{name} long" for name in ("length", *CountStats._fields))
    file_stats = spark.range(len(tables[0].names)).mapInArrow(
        compute_file_stats, schema
    )
    totals = file_stats.groupBy("length").sum(*CountStats._fields)
    return tuple(CountStats(*row[1:]) for row in sorted(totals.collect()))


def _score_batches(
    tables: Sequence[TableRef],
    censuses: Sequence[CountStats],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocabulary, *ngram_tables = (table.mapped() for table in tables)
    train_tokens = censuses[-1].total
    end_token_count = train_tokens - censuses[0].total
    vocab_size = censuses[0].distinct + (end_token_count > 0) + 1
    for chunk in iter_text_chunks(batches, LOOKUP_CHUNK_SCALE):
        tokens = tokenize(chunk["text"], vocabulary, len(ngram_tables))
        counts = np.where(tokens.ids == END, end_token_count, tokens.word_counts)[
            tokens.places
        ]
        sum_by_doc = partial(
            np.bincount, np.repeat(np.arange(len(chunk)), tokens.per_text)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": tokens.per_text,
                "n_known": sum_by_doc(counts > 0).astype(np.int64),
                "unigram_score": sum_by_doc(
                    np.log10((counts + 1) / (train_tokens + vocab_size))
                ),
                "score": sum_by_doc(
                    np.log10(
                        _interpolate_probabilities(
                            tokens, ngram_tables, censuses[1:], vocab_size
                        )
                    )
                ),
            }
        )


def _interpolate_probabilities(
    tokens: Tokens,
    ngram_tables: Sequence[MemoryMappedTable],
    censuses: Sequence[CountStats],
    vocab_size: int,
) -> np.ndarray:
    """Interpolate each token's probability from the uniform distribution up to the highest order."""
    probability = np.full(len(tokens.places), 1 / vocab_size)
    # Start with the statistics of the empty context, which all unigrams share.
    context_total, *successor_counts = (*censuses[0][:3], sum(censuses[0][3:]))
    for order, (table, stats) in enumerate(zip(ngram_tables, censuses), start=1):
        ngram_stats = table.lookup(hash_tuples(sliding_windows(tokens.ids, order)))
        starts = tokens.places - (order - 1)
        count, discounts = ngram_stats[0][starts], stats.discounts()
        discounted_count = count - np.array([0, *discounts])[np.minimum(count, 3)]
        backoff_mass = sum(
            discount * n for discount, n in zip(discounts, successor_counts)
        )
        np.divide(
            discounted_count + backoff_mass * probability,
            context_total,
            out=probability,
            where=context_total > 0,
        )
        if order < len(ngram_tables):
            context_total, *successor_counts = (
                field[starts - 1] for field in ngram_stats[1:]
            )
    return probability
