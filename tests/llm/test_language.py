"""Tests for language identification on held-out texts in synthetic languages."""

import random
from collections import Counter

import numpy as np
import pytest

from snapgrid.llm.ftrl import FtrlOptimizer, SparseRows, fit_temperature, softmax
from snapgrid.llm.language import (
    count_ngrams,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import table

SYLLABLES = {
    "north": "ka ki sk ul an en or",
    "south": "la mi ño ra an en os",
    "east": "жи ко ла ни ст",
}
SCHEMA = "doc_id long, text string, lang string"


def make_sentence(language, seed, num_words=12):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def make_training_rows():
    languages = ["north"] * 10 + ["south", "south", "east"]
    rows = [
        (i, make_sentence(language, i), language)
        for i, language in enumerate(languages * 30)
    ]
    return [
        *rows,
        rows[0],
        (None, None, "north"),
        (900, "unlabelled", None),
        (901, "", "east"),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        table(spark, make_training_rows(), SCHEMA), max_examples=150
    )


def test_identifies_language_of_unseen_texts_of_varying_length(spark, model):
    cases = [
        (language, length)
        for language in SYLLABLES
        for length in (4, 4, 12, 40, 40_000)
    ]
    rows = [
        (i, make_sentence(language, -i, length).upper())
        for i, (language, length) in enumerate(cases)
    ]
    predictions = sorted(identify_languages(table(spark, rows), model).collect())
    assert [row.lang_pred for row in predictions] == [language for language, _ in cases]
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_score_is_independent_of_sentence_order(model):
    north = make_sentence("north", 1, 30)
    east = make_sentence("east", 2, 30)
    _, scores = model.predict([f"{north} {east}".encode(), f"{east} {north}".encode()])
    assert scores[0] == scores[1]


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    text = make_sentence("east", 5)
    docs = table(
        spark, [(1, None), (2, ""), (3, "12 + 3 😀 \u0301"), (None, text), (None, text)]
    )
    predictions = identify_languages(docs, model).selectExpr(
        "doc_id", "lang_pred", "score > 0"
    )
    assert_same_rows(
        predictions,
        [*[(i, "und", False) for i in (1, 2, 3)], *[(None, "east", True)] * 2],
    )
    assert_same_rows(
        filter_by_language_score(docs, model), docs.filter("doc_id IS NULL")
    )


def test_training_is_independent_of_row_order(spark, model):
    docs = table(spark, make_training_rows()[::-1], SCHEMA).repartition(5)
    retrained = train_language_model(docs, max_examples=150)
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.temperature == model.temperature
    )


def test_document_frequencies_include_unsampled_texts(model):
    texts = [
        text
        for _, text, language in make_training_rows()
        if text is not None and language
    ]
    frequencies = np.bincount(count_ngrams(texts).features, minlength=len(model.idf))
    assert np.allclose(model.idf, np.log((1 + len(texts)) / (1 + frequencies)) + 1)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(table(spark, [], SCHEMA))
    assert_same_rows(
        identify_languages(table(spark, [(1, "word")]), empty_model), [(1, "und", 0.0)]
    )
    assert identify_languages(table(spark, []), empty_model).isEmpty()


def test_ngrams_do_not_cross_word_boundaries():
    padded_words = [f" {word} " for word in ("añana", "a", "nana")]
    ngrams = Counter(
        w[i : i + n]
        for w in padded_words
        for n in (1, 2, 3)
        for i in range(len(w) - n + 1)
    )
    del ngrams[" "]
    actual = count_ngrams(["", "AÑana, a--nana", "7"])
    assert actual.bounds.tolist() == [0, 0, len(ngrams), len(ngrams)]
    assert sorted(actual.values) == sorted(ngrams.values())


def test_elastic_net_zeroes_uninformative_feature_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=600)
    features = np.column_stack([labels, rng.integers(3, 200, size=600)]).ravel()
    rows = SparseRows(features, np.ones(1200, np.float32), np.arange(601) * 2)
    weights = FtrlOptimizer(l1=1.0).fit(rows, labels, np.arange(600), (200, 3))
    assert np.array_equal(rows.times(weights).argmax(1), labels)
    assert np.count_nonzero(weights[3:]) <= 3


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3))
    labels = (rng.random((4000, 1)) > softmax(logits).cumsum(1)).sum(1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
