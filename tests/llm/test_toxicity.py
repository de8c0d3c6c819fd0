"""Check that positive-unlabelled (PU) learning detects toxic texts when only some are labelled."""

import random

import numpy as np
import pytest

from snapgrid.llm.pu_learning import (
    PuExamples,
    NonNegativePuLearner,
    compute_risk_gradient,
    compute_risks,
)
from snapgrid.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity_model
from tests.llm.corpus import EDGE_CASE_TEXTS, edited, random_words, table

# Made-up words that stand in for insults.
INSULTS = ["zorkhead", "blurgle", "ärgwump", "snarf"]


def text(seed, is_toxic):
    words = random_words(seed, 40) + random.Random(seed).sample(INSULTS, is_toxic)
    return edited(sorted(words))


def ids(spark, doc_ids):
    return table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


@pytest.fixture(
    scope="module", params=[TrainingConfig(), TrainingConfig(max_examples=700)]
)
def model(spark, request):
    rows = [(i, text(i, i % 5 == 0)) for i in range(2000)]
    docs = table(
        spark, [*rows, *rows[:3], *enumerate(EDGE_CASE_TEXTS, 2000), (None, "no id")]
    )
    positive_ids = ids(spark, [*range(0, 2000, 15), 0, None, -1])
    return train_toxicity_model(docs, positive_ids, 0.2, request.param)


def test_classifies_held_out_texts(spark, model):
    docs = table(spark, [(i, text(i, i % 2)) for i in range(3000, 3400)])
    scores = score_toxicity(docs, model).collect()
    assert sum((score >= 0.3) == doc_id % 2 for doc_id, score in scores) >= 392


def test_edge_cases_score_low_and_long_text_with_trailing_insult_scores_high(
    spark, model
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "calm " * 200_000 + "ÄRGWUMP!"),
        (3, "x"),
    ]
    scores = score_toxicity(table(spark, rows), model).collect()
    assert len(scores) == len(rows)
    assert all(
        0 < score < 0.1 if doc_id is not None else score > 0.5
        for doc_id, score in scores
    )


def test_score_equals_prior_without_labelled_positives(spark):
    docs = table(spark, [(1, text(1, True))])
    for training_docs in (docs, table(spark, [])):
        model = train_toxicity_model(training_docs, ids(spark, []), 0.25)
        assert score_toxicity(docs, model).first().score == pytest.approx(0.25)
    assert score_toxicity(table(spark, []), model).isEmpty()


def test_pu_risk_estimate_matches_supervised_risk():
    margins = np.array([2.0, -1.0])
    toxic_counts = np.array([30, 10])
    clean_counts = np.array([5, 155])
    examples = PuExamples(
        np.arange(2), np.arange(3), toxic_counts // 10, toxic_counts + clean_counts
    )
    scores = 1 / (1 + np.exp(-margins))
    supervised_risks = toxic_counts @ (1 - scores) / 200, clean_counts @ scores / 200
    assert compute_risks(margins, examples, 0.2) == pytest.approx(supervised_risks)
    risk_delta = sum(compute_risks(margins + [1e-6, 0], examples, 0.2)) - sum(
        supervised_risks
    )
    assert compute_risk_gradient(margins, examples, 0.2)[0] == pytest.approx(
        risk_delta / 1e-6, rel=1e-4
    )


def test_overfitting_positives_does_not_make_risk_negative():
    # Each of the 50 positives has a unique feature; the 500 unlabelled examples have no features.
    positive = np.append(np.ones(50), 0)
    unlabelled = np.append(np.zeros(50), 500)
    examples = PuExamples(
        np.arange(50), np.append(np.arange(51), 50), positive, unlabelled
    )
    weights, bias = NonNegativePuLearner(l1=0).fit(examples, 50, 0.3)
    assert compute_risks(np.append(weights, 0) + bias, examples, 0.3)[1] > -0.03
