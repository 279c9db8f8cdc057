"""Mixing and batching defaults shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.bpe import Vocabulary
from tapeline.llm.mixing import collect_bounded, mix_sources
from tapeline.llm.packing import pack_batches, pack_tokens
from tapeline.llm.words import word_count

SOURCE_WEIGHTS = (1, 2, 3)


def standard_mixture(docs: DataFrame) -> DataFrame:
    """Run ``mix_sources`` with one ``source`` per document and ``text``'s word count as the budget.

    Sources are sorted by code point, nulls last, and assigned ``SOURCE_WEIGHTS`` round-robin.
    """
    sources = [
        source for (source,) in collect_bounded(docs.select("source").distinct())
    ]
    sources.sort(key=lambda source: (source is None, source))
    doc_sizes = docs.select("doc_id", word_count("text"), F.array("source"))
    weights = dict(zip(sources, cycle(SOURCE_WEIGHTS)))
    return mix_sources(doc_sizes.toDF("doc_id", "size", "sources"), weights)


def standard_batches(docs: DataFrame) -> DataFrame:
    """Run ``pack_batches`` on the BPE token count of each ``text`` plus one end-of-text token."""
    n_tokens = Vocabulary(docs.sparkSession).token_count("text") + 1
    return pack_batches(docs.select("doc_id", n_tokens.alias("n_tokens")))


def standard_token_batches(docs: DataFrame) -> DataFrame:
    """Return the ``standard_batches`` rows plus ``input_ids``, padded with end-of-text tokens."""
    vocabulary = Vocabulary(docs.sparkSession)
    tokens = F.array_append(vocabulary.token_ids("text"), vocabulary.end_of_text)
    return pack_tokens(
        docs.select("doc_id", tokens.alias("token_ids")), vocabulary.end_of_text
    )
