"""Compare the distributed Kneser-Ney model with an in-memory reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tapeline.llm import parcels
from tapeline.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNey
from tapeline.storage import Location
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_clashing_columns,
    tokenize,
)
from tests.support.crashes import inject_failure_once_per_task

START, END = " start", " end"


class ReferenceKneserNey:
    def __init__(self, texts: list, order: int) -> None:
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.tokens = Counter(ngram[-1] for ngram in counts.elements())
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[length] = [0, *FALLBACK_DISCOUNTS]
            if n[1] and n[2] and n[3]:
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
                self.discounts[length] = [
                    0,
                    *(estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS),
                ]
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [*[START] * (self.order - 1), *tokenize(text), END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        lower_order_prob = self.probability(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        total_discount = sum(discounts[min(n, 3)] for n in followers.values())
        return (
            count - discounts[min(count, 3)] + total_discount * lower_order_prob
        ) / sum(followers.values())

    def row(self, text: str | None) -> tuple:
        ngrams = self.ngrams(text)
        counts = [self.tokens[ngram[-1]] for ngram in ngrams]
        smoothed_total = self.tokens.total() + len(self.tokens) + 1
        score = sum(
            n * math.log10(self.probability(g)) for g, n in Counter(ngrams).items()
        )
        unigram_score = sum(
            math.log10((count + 1) / smoothed_total) for count in counts
        )
        return (
            len(ngrams),
            sum(map(bool, counts)),
            unigram_score,
            score,
            10 ** (-score / len(ngrams)),
        )


def generate_sentences(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(generate_words(rng, rng.randint(1, 60), vocabulary=900))
        for _ in range(count)
    ]


def assert_scores(
    spark, model: KneserNey, reference: ReferenceKneserNey, texts: list
) -> None:
    rows = sorted(
        model.score(with_clashing_columns(make_documents_df(spark, texts))).collect()
    )
    assert [row[1:] for row in rows] == [
        pytest.approx(reference.row(t), rel=1e-9) for t in texts
    ]


@pytest.mark.parametrize(
    ("order", "shard_records"), [(1, 9000), (2, 900), (3, 200), (5, 9000)]
)
def test_scores_match_reference_model(spark, monkeypatch, order, shard_records):
    monkeypatch.setattr(parcels, "SHARD_RECORDS", shard_records)
    training = [
        *generate_sentences(0, 150),
        *generate_sentences(0, 40),
        *generate_sentences(0, 15),
        *generate_sentences(0, 5),
    ]
    training += EDGE_CASE_TEXTS
    model = KneserNey.train(
        with_clashing_columns(make_documents_df(spark, training)), order
    )
    reference = ReferenceKneserNey(training, order)
    assert model.train_tokens == reference.tokens.total()
    assert model.censuses[-1].discounts() != FALLBACK_DISCOUNTS
    texts = [
        *training[:5],
        *generate_sentences(1, 12),
        *EDGE_CASE_TEXTS,
        "W1 unseen w2",
        "w1 w2 w9 " * 100_000,
    ]
    assert_scores(spark, model, reference, texts)


@pytest.mark.parametrize("context", [(START, START), ("w1", "w1"), ("unseen", "w2")])
def test_reference_probabilities_sum_to_one(context):
    reference = ReferenceKneserNey(generate_sentences(0, 60), 3)
    total = sum(
        reference.probability((*context, token))
        for token in [*reference.tokens, "unseen"]
    )
    assert total == pytest.approx(1)


@pytest.mark.parametrize("training", [[], [None], ["a a a"] * 3])
def test_tiny_corpora_give_finite_scores(spark, training):
    model = KneserNey.train(make_documents_df(spark, training))
    assert_scores(spark, model, ReferenceKneserNey(training, 3), [None, "a b a"])
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_shuffling_held_out_text_increases_perplexity(spark):
    rng = random.Random(0)
    phrases = [" ".join(generate_words(rng, 6)) for _ in range(40)]
    *training, held_out = (" ".join(rng.choices(phrases, k=8)) for _ in range(100))
    shuffled = " ".join(rng.sample(held_out.split(), 48))
    model = KneserNey.train(make_documents_df(spark, training))
    original_row, shuffled_row = sorted(
        model.score(make_documents_df(spark, [held_out, shuffled])).collect()
    )
    assert original_row.unigram_score == pytest.approx(shuffled_row.unigram_score)
    assert original_row.perplexity * 10 < shuffled_row.perplexity


def test_model_trained_with_task_retries_can_be_reloaded(spark, folder):
    training = generate_sentences(0, 30)
    trained = KneserNey.train(
        inject_failure_once_per_task(make_documents_df(spark, training)),
        3,
        folder / "a b",
    )
    assert_scores(
        spark,
        KneserNey.load(trained.folder),
        ReferenceKneserNey(training, 3),
        generate_sentences(1, 3),
    )


def test_loads_model_from_remote_storage(spark, folder):
    training = generate_sentences(0, 30)
    trained = KneserNey.train(make_documents_df(spark, training), 2, folder)
    mount_key = "fs.viewfs.mounttable.models.link./store"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, folder.uri)
    remote = KneserNey.load(
        Location(spark, f"viewfs://models/store/{trained.folder.name}")
    )
    assert remote.tables[0].files() != trained.tables[0].files()
    assert_scores(
        spark, remote, ReferenceKneserNey(training, 2), generate_sentences(1, 3)
    )
