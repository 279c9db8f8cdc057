"""Language identification with a string kernel and kernel ridge regression.

The blended-spectrum presence kernel counts the character n-grams of length up to
``MAX_NGRAM_LENGTH`` that two strings share, normalized so that self-similarity is 1. The model
fits a one-vs-rest regression per language. Using the Nystrom approximation, each regression is a
weighted sum of kernel values against a few landmark strings. These sums are precomputed into one
weight matrix, so scoring a batch of binary feature vectors is a matrix product with no shuffle.

Presence features become less informative as strings get longer, so each text is split into
windows and the scores of all windows are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm.words import decode_text
from tapeline.scaling.evaluation import with_pushdown_barrier

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
WINDOW = 1000
# Train on several window lengths so that short texts are also scored accurately.
TRAINING_WINDOWS = (30, 150, WINDOW)

_FEATURE_BITS = 14
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_WINDOWS = 64
# Weights quantized to this step sum exactly in float32, so scores don't depend on batch position.
_WEIGHT_STEP = 2.0**-14


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """A language classifier. ``weights`` has one row per hashed n-gram and one column per language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        sample_size: int = 4000,
        landmarks: int = 512,
        ridge: float = 0.05,
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Fit on the ``text`` and ``lang`` of at most ``sample_size`` documents.

        The sample is seeded and stratified evenly by language. Each sampled document contributes
        one window of each length, at a seeded offset. Rows with a null id, a null language or no
        letters are ignored, and duplicate rows count once. If there are no usable rows, the model
        always predicts ``UNDETERMINED``.
        """
        examples = _sample_training_windows(docs, sample_size, seed)
        if not examples:
            return cls((), np.zeros((1 << _FEATURE_BITS, 0), np.float32))
        labels, windows = zip(*examples)
        languages = tuple(sorted(set(labels)))
        targets = np.eye(len(languages))[[languages.index(label) for label in labels]]
        basis = _normalize_rows(build_ngram_features(windows[:landmarks]))
        kernel = np.vstack(
            [
                _normalize_rows(
                    build_ngram_features(windows[start : start + landmarks])
                )
                @ basis.T
                for start in range(0, len(windows), landmarks)
            ],
            dtype=np.float64,
        )
        normal_matrix = kernel.T @ kernel + ridge * kernel[: len(basis)]
        coefficients = np.linalg.lstsq(normal_matrix, kernel.T @ targets, rcond=1e-10)[
            0
        ]
        weights = basis.T @ coefficients.astype(np.float32)
        return cls(
            languages, np.round(weights / _WEIGHT_STEP) * np.float32(_WEIGHT_STEP)
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the predicted ``lang`` of the full text and its ``score``.

        The score is the regression output clipped to [0, 1]. Ties go to the first language by name.
        Text that is null or has no letters is ``UNDETERMINED`` with score 0.
        """
        labels = (*self.languages, UNDETERMINED)
        weights = self.weights

        @F.arrow_udf("struct<lang: string, score: double>")
        def language(texts: pa.Array) -> pa.Array:
            label_indices, scores = _predict_languages(texts, weights)
            fields = [pa.array(labels).take(label_indices), scores]
            return pa.StructArray.from_arrays(fields, ["lang", "score"])

        return language(text)

    def accepted(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Keep rows whose ``text`` is classified as one of ``languages`` with at least ``min_score``.

        All columns are preserved, and ``languages`` defaults to every trained language. A score of
        0.5 means the model rates the language as likely as all others combined.
        """
        rows = docs.select(F.struct("*").alias("row"))
        predictions = with_pushdown_barrier(
            rows, "guess", self.predict(F.col("row.text"))
        )
        is_allowed = F.col("guess.lang").isin(
            *(self.languages if languages is None else languages)
        )
        return predictions.filter(
            is_allowed & (F.col("guess.score") >= min_score)
        ).select("row.*")


def build_ngram_features(windows: Sequence[str]) -> np.ndarray:
    """Build one row of binary hashed n-gram features per string. Row dot products give the kernel.

    Text is lowercased, and all non-letter ASCII characters are treated as spaces.
    """
    padded = [f" {window.lower()}{' ' * MAX_NGRAM_LENGTH}" for window in windows]
    code_points = np.array(padded).view(np.uint32).reshape(len(windows), -1)
    code_points = np.where(
        (code_points > 127) | (code_points - ord("a") < 26), code_points, ord(" ")
    )
    features = np.zeros(len(windows) << _FEATURE_BITS, np.float32)
    row_starts = np.arange(len(windows))[:, None] << _FEATURE_BITS
    hashes = np.zeros_like(code_points)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:, : code_points.shape[1] - offset] + code_points[:, offset:]
        ) * _FIBONACCI_MULTIPLIER
        features[(hashes >> (32 - _FEATURE_BITS)) + row_starts] = 1
    return features.reshape(len(windows), -1)


def _normalize_rows(features: np.ndarray) -> np.ndarray:
    features /= np.sqrt(features.sum(axis=1, keepdims=True))
    return features


def _iter_text_windows(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield ``(text_index, window)`` pairs, skipping texts with no letters.

    A text's windows are evenly sized and overlap so that every n-gram is covered.
    """
    for text_index, value in enumerate(texts):
        text = decode_text(value)
        if any(map(str.isalpha, text)):
            step = math.ceil(len(text) / math.ceil(len(text) / WINDOW))
            for start in range(0, len(text), step):
                yield text_index, text[start : start + step + MAX_NGRAM_LENGTH - 1]


def _predict_languages(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's best label index and score. Undetermined texts get ``weights.shape[1]``."""
    # Append a column of ones so the same matrix product also counts each window's n-grams.
    augmented_weights = np.hstack([weights, np.ones((len(weights), 1), np.float32)])
    sums = np.zeros((len(texts), augmented_weights.shape[1]))
    windows = _iter_text_windows(texts)
    while batch := list(islice(windows, _BATCH_WINDOWS)):
        text_indices, batch_windows = zip(*batch)
        products = (build_ngram_features(batch_windows) @ augmented_weights).astype(
            np.float64
        )
        # A window's scores are its products divided by sqrt(n-gram count). Weighting the average by
        # the same factor downweights windows that are mostly digits or whitespace.
        products[:, -1] **= 0.5
        np.add.at(sums, list(text_indices), products)
    has_windows = sums[:, -1] > 0
    scores = sums / np.where(has_windows, sums[:, -1], 1)[:, None]
    scores[:, -1] = -np.inf
    label_indices = np.where(has_windows, scores.argmax(axis=1), weights.shape[1])
    return label_indices, scores.max(axis=1).clip(0, 1)


def _sample_training_windows(
    docs: DataFrame, sample_size: int, seed: int
) -> list[tuple[str, str]]:
    """Sample ``(language, window)`` pairs, interleaved by language so that any prefix is balanced."""
    labelled = (
        docs.select("doc_id", "lang", "text")
        .dropna()
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    counts = dict(labelled.groupBy("lang").count().limit(sample_size + 1).collect())
    if len(counts) > sample_size:
        raise ValueError(
            f"a sample of {sample_size} documents can't cover all the languages"
        )
    if not counts:
        return []
    quota = sample_size // len(counts)
    # Downsample to about twice the quota so that a common language doesn't skew one task.
    sample_fractions = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit([(2 * quota + 20) / count for count in counts.values()]),
    )
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) / (1 << 52)

    def sample_window(length: int) -> Column:
        offset_count = F.greatest(F.length("text") - length + 1, F.lit(1))
        start = F.pmod(F.hash(F.lit(seed), F.lit(length), "doc_id"), offset_count)
        return F.substring("text", start + 1, length)

    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "windows"))
    sample = (
        labelled.filter(sample_key < sample_fractions[F.col("lang")])
        .select("lang", sample_key, F.array(*map(sample_window, TRAINING_WINDOWS)))
        .toDF("lang", "draw", "windows")
        .distinct()
        .select(rank.alias("turn"), "lang", "windows")
        .filter(F.col("turn") <= quota)
    )
    return [
        (lang, text)
        for _, lang, windows in sorted(sample.collect())
        for text in windows
    ]
