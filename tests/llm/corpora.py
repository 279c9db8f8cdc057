"""Small synthetic corpora and Python reference implementations shared across tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "row guess score rank size count copies draw place pattern shard slot token host path rule "
    "verdict fit group curve page key is_query places bucket length component_id _slice _edge"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "two words",
    "Ünï 日本語 😀\u00a0x",
    "a\x00b c",
    "\n x y z ",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_COLUMN_TYPES = {
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "url": pa.string(),
    "sources": pa.list_(pa.string()),
    "embedding": pa.list_(pa.float64()),
    "weights": pa.list_(pa.int64()),
    "token_ids": pa.list_(pa.int32()),
}


def table(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a DataFrame, looking up each column's type by name and defaulting to long."""
    arrays = {
        name: pa.array(v, _COLUMN_TYPES.get(name, pa.int64()))
        for name, v in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays))


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], **extra_columns: Iterable
) -> DataFrame:
    return table(spark, doc_id=range(len(texts)), text=texts, **extra_columns)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    missing_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit("extra")))


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def generate_words(rng: random.Random, length: int, vocabulary: int = 400) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution, as in natural language."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(length)]


def compute_recall(results: list, vectors: np.ndarray, k: int) -> float:
    """Return the fraction of results in the true top k, asserting scores are cosine similarities."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for row in results:
        similarities = unit_vectors @ unit_vectors[row.query_id]
        similarities[row.query_id] = -np.inf
        assert abs(row.score - similarities[row.vec_id]) <= 1e-14
        hits += row.vec_id in np.argsort(-similarities)[:k]
    return hits / len(results)
