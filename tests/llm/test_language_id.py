"""Test language identification accuracy and kernel correctness on synthetic languages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tapeline.llm import language_id
from tapeline.llm.language_id import (
    UNDETERMINED,
    LanguageIdentifier,
    build_ngram_features,
)
from tests.llm.corpora import make_documents_df, with_clashing_columns

SYLLABLES = {
    "aa": "ka ri to na mi su ke lo".split(),
    "bb": "ak ir ot an im us ek ol".split(),
    "cc": "sch ung ber ä ei cht ö ver".split(),
    "dd": "да не ро ли ст во ка ть".split(),
}


def generate_text(lang: str, num_words: int, rng: random.Random) -> str:
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables)).capitalize() + "."


def generate_labelled_texts(seed: int, count: int) -> tuple[list, list]:
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), weights=[12, 2, 1, 1], k=count)
    return [generate_text(lang, rng.choice([5, 30, 400]), rng) for lang in langs], langs


@pytest.fixture(scope="module")
def training(spark):
    texts, langs = generate_labelled_texts(0, 400)
    docs = make_documents_df(
        spark, [*texts, None, "123", "no label"], lang=[*langs, "xx", "yy", None]
    )
    return with_clashing_columns(docs)


@pytest.fixture(scope="module")
def model(training) -> LanguageIdentifier:
    return LanguageIdentifier.train(training, landmarks=100)


def predict_languages(spark, model: LanguageIdentifier, texts: list) -> list[tuple]:
    return [
        row[0]
        for row in make_documents_df(spark, texts)
        .select(model.predict("text"))
        .collect()
    ]


def test_classifies_held_out_texts_including_rare_languages(spark, model):
    texts, langs = generate_labelled_texts(1, 300)
    predictions = predict_languages(spark, model, texts)
    assert model.languages == tuple(SYLLABLES)
    assert (
        sum(prediction.lang == lang for prediction, lang in zip(predictions, langs))
        >= 297
    )
    assert all(0.3 < prediction.score <= 1 for prediction in predictions)


def test_feature_dot_products_count_shared_ngrams():
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text}    "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    texts = ["banana", "bandana", "ананас"]
    features = build_ngram_features(["BaNaNa", *texts[1:]])
    assert (features @ features.T).tolist() == [
        [len(extract_ngrams(a) & extract_ngrams(b)) for b in texts] for a in texts
    ]


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark, monkeypatch
):
    monkeypatch.setattr(language_id, "TRAINING_WINDOWS", (1000,))
    rng = random.Random(2)
    langs = list(SYLLABLES) * 6
    texts = [generate_text(lang, 12, rng) for lang in langs]
    model = LanguageIdentifier.train(
        make_documents_df(spark, texts[:20], lang=langs[:20]), ridge=0.3
    )
    features = build_ngram_features(texts).astype(float)
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    kernel = features @ features[:20].T
    dual_coefs = np.linalg.solve(
        kernel[:20] + 0.3 * np.eye(20), np.tile(np.eye(4), (5, 1))
    )
    scores = [
        prediction.score for prediction in predict_languages(spark, model, texts[20:])
    ]
    assert scores == pytest.approx((kernel[20:] @ dual_coefs).max(axis=1), abs=1e-3)


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(3)
    text = generate_text("aa", 40_000, rng) + generate_text("bb", 90_000, rng)
    (prediction,) = predict_languages(spark, model, [text])
    assert prediction.lang == "bb" and 0.55 < prediction.score < 0.85


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " \n", "12 + 3!", "😀"])
        == [(UNDETERMINED, 0.0)] * 5
    )


def test_predictions_are_invariant_to_row_order_duplicates_and_partitioning(
    spark, training, model
):
    retrained = LanguageIdentifier.train(
        training.union(training).repartition(5), landmarks=100
    )
    texts, _ = generate_labelled_texts(4, 150)
    assert predict_languages(spark, retrained, texts[::-1])[::-1] == predict_languages(
        spark, model, texts
    )


def test_ties_are_broken_alphabetically(spark):
    model = LanguageIdentifier.train(
        make_documents_df(spark, ["same"] * 2, lang=["zz", "aa"])
    )
    assert predict_languages(spark, model, ["same"])[0].lang == "aa"


def test_training_sample_is_bounded_and_balanced_across_languages(training):
    windows = language_id._sample_training_windows(training, sample_size=20, seed=0)
    assert sorted(lang for lang, _ in windows) == sorted(list(SYLLABLES) * 5 * 3)


def test_filter_drops_rejected_documents_and_leaves_others_unchanged(spark, model):
    rng = random.Random(5)
    unknown_language_text = "".join(
        chr(rng.randrange(0x4E00, 0x5E00)) for _ in range(300)
    )
    texts = [
        generate_text("aa", 20, rng),
        generate_text("dd", 20, rng),
        None,
        "404",
        unknown_language_text,
    ]
    docs = with_clashing_columns(make_documents_df(spark, texts))
    assert model.accepted(docs).collect() == docs.take(2)
    assert model.accepted(docs, languages=["dd"]).collect() == docs.take(2)[1:]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = make_documents_df(spark, [], lang=[])
    model = LanguageIdentifier.train(empty_df)
    assert predict_languages(spark, model, ["some text"]) == [(UNDETERMINED, 0.0)]
    assert model.accepted(empty_df).collect() == []
