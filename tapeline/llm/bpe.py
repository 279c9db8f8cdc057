"""Tokenization and token counting with a byte-level BPE vocabulary in tiktoken format."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.words import decode_text

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex of the default vocabulary, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer slows down or fails on very long unbroken runs, so text is encoded in chunks. Where
# possible, a chunk ends before a word's leading space, which is already a token boundary.
_CHUNK_PATTERN = re.compile(r".{1,4096}(?= \S|\Z)|.{4096}", re.DOTALL)


class Vocabulary:
    """A BPE vocabulary, loaded from a rank file on the driver and broadcast to the executors.

    ``path`` defaults to ``DEFAULT_FILE`` in the directory set by ``TOKENIZER_DIR``.
    ``end_of_text`` is the file's highest token id plus one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        split_pattern: str = SPLIT_PATTERN,
    ) -> None:
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a rank file, or set TOKENIZER_DIR")
        rank_file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        encoding = tiktoken.Encoding(
            rank_file.name,
            pat_str=split_pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._encoding = spark.sparkContext.broadcast(encoding)
        self.end_of_text = max(ranks.values()) + 1

    def count(self, text: str) -> int:
        """Count tokens, forcing a token boundary after 4,096 characters without a word break."""
        return sum(map(len, self._encoded_stretches(text)))

    def token_count(self, text: Column | str) -> Column:
        """Apply ``count`` to a text column, returning 0 for null."""

        @F.arrow_udf("long")
        def token_count(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.count(decode_text(text)) for text in texts], pa.int64()
            )

        return token_count(text)

    def token_ids(self, text: Column | str) -> Column:
        """Return the token ids that ``token_count`` counts, or an empty array for null text."""

        @F.arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            encoded = (
                chain.from_iterable(self._encoded_stretches(decode_text(t)))
                for t in texts
            )
            return pa.array(
                [np.fromiter(ids, np.int32) for ids in encoded], pa.list_(pa.int32())
            )

        return token_ids(text)

    def _encoded_stretches(self, text: str) -> Iterator[list[int]]:
        return map(self._encoding.value.encode_ordinary, _CHUNK_PATTERN.findall(text))
