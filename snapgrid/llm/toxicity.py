"""Toxicity scoring trained on confirmed toxic documents and unlabelled text.

Features are binary indicators of words and word prefixes. Term frequency and document length are
ignored, since a single insult makes a long text toxic. Corpus-wide counts select the features that
are overrepresented in confirmed documents, and positive-unlabelled (PU) learning fits the weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.llm.arrays import (
    GOLDEN_GAMMA,
    from_list_array,
    segment_ids,
    run_starts,
    mix64,
    sums,
    to_list_array,
)
from snapgrid.llm.pu_learning import PuExamples, NonNegativePuLearner, sigmoid
from snapgrid.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    bincount_texts,
    iter_text_chunks,
)
from snapgrid.llm.text import utf8_bytes
from snapgrid.llm.words import PUNCTUATION_SPLIT_TABLE, WordBatch
from snapgrid.operators.lookups import broadcast_if_small
from snapgrid.storage import materialize_with_count

_PREFIX_BYTES = (6, 7)
_MIN_SUPPORT = 2
# Chi-squared critical value for a p-value of roughly 0.001.
_MIN_EVIDENCE = 10.0
# In a large corpus even common words are significant, so also require a minimum odds ratio.
_MIN_ODDS_RATIO = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on the training data collected to the driver; counts and scores cover all documents.

    Up to ``max_candidates`` features are counted, of which at most ``max_features`` are selected.
    Training uses a hash-based sample of up to ``max_examples`` confirmed documents and as many
    unlabelled ones.
    """

    max_candidates: int = 300_000
    max_features: int = 5_000
    max_examples: int = 100_000
    learner: NonNegativePuLearner = NonNegativePuLearner()


@dataclass(frozen=True)
class Lexicon:
    """An indexed list of 64-bit feature hashes."""

    hashes: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def find(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature indices of each text, along with per-text bounds."""
        text_indices, features = _extract_features(texts)
        return _distinct_per_text(
            text_indices, self._index.get_indexer(features), len(texts)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per lexicon feature and a bias term."""

    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a score from 0 to 1 for each text, without truncating it."""
        feature_indices, bounds = self.lexicon.find(texts)
        return sigmoid(sums(self.weights[feature_indices], bounds) + self.bias)


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train with the ``doc_id`` values in ``confirmed`` as positives and all ``docs`` unlabelled.

    ``prior`` is the fraction of ``docs`` that are toxic. Confirmed ids are deduplicated, and null
    or unmatched ids are ignored. With no positives, the model predicts the prior for every text.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    labels = confirmed.select("doc_id", F.lit(True).alias("confirmed")).distinct()
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    labels = broadcast_if_small(*materialize_with_count(sampled_labels))
    texts = docs.select("doc_id", utf8_bytes())
    lexicon = _select_features(
        texts, texts.join(labels, "doc_id", "semi"), prior, config
    )
    if not len(lexicon.hashes):
        return ToxicityModel(lexicon, np.zeros(0), np.log(prior / (1 - prior)))
    examples = _build_training_examples(texts, labels, lexicon, config.max_examples)
    weights, bias = config.learner.fit(examples, len(lexicon.hashes), prior)
    return ToxicityModel(
        Lexicon(lexicon.hashes[weights > 0]), weights[weights > 0], bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``doc_id`` and toxicity ``score`` of each row.

    A null or empty text has no features and gets the lowest score. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input produces no rows.
    """
    return map_texts(
        docs, ["doc_id"], lambda texts: [model.score(texts)], "score double"
    )


def _select_features(
    texts: DataFrame, positives: DataFrame, prior: float, config: TrainingConfig
) -> Lexicon:
    """Select features that are strongly overrepresented in positive documents, using a G-test."""
    frequent = (
        map_batches(positives, _count_features, "feature long, n long")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= _MIN_SUPPORT)
    )
    candidates = (
        frequent.orderBy(F.desc("n"), "feature").limit(config.max_candidates).toArrow()
    )
    lexicon = Lexicon(candidates["feature"].to_numpy())
    if not len(candidates):
        return lexicon
    hits = candidates["n"].to_numpy()
    doc_freqs = bincount_texts(
        texts, lambda batch: lexicon.find(batch)[0], len(candidates)
    )
    expected = doc_freqs * positives.count() / (texts.count() + 1)
    misses = doc_freqs - hits
    expected_misses = doc_freqs - expected
    log_likelihood_ratio = hits * np.log(hits / expected) + misses * np.log(
        misses.clip(1) / expected_misses
    )
    min_lift = _MIN_ODDS_RATIO / (1 + (_MIN_ODDS_RATIO - 1) * prior)
    g_statistic = 2 * log_likelihood_ratio * (hits >= min_lift * expected)
    top_indices = np.argsort(-g_statistic, kind="stable")[: config.max_features]
    return Lexicon(
        lexicon.hashes[top_indices[g_statistic[top_indices] >= _MIN_EVIDENCE]]
    )


def _build_training_examples(
    texts: DataFrame, confirmed: DataFrame, lexicon: Lexicon, limit: int
) -> PuExamples:
    """Count feature sets in the confirmed documents and in a sample of about ``limit`` texts."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    is_sampled = uniform_hash * texts.count() < limit
    flagged_texts = texts.join(confirmed, "doc_id", "left").withColumn(
        "drawn", is_sampled
    )
    featurized = map_texts(
        flagged_texts.where("confirmed OR drawn"),
        ["confirmed", "drawn"],
        lambda batch: [to_list_array(*lexicon.find(batch))],
        "features array<int>",
    )
    label_counts = featurized.groupBy("features").agg(
        F.count_if("confirmed").alias("positive"),
        F.count_if("drawn").alias("unlabelled"),
    )
    feature_sets = (
        label_counts.orderBy(F.xxhash64("features")).limit(2 * limit).toArrow()
    )
    counts = (feature_sets[name].to_numpy() for name in ("positive", "unlabelled"))
    return PuExamples(*from_list_array(feature_sets["features"]), *counts)


def _count_features(batches: Batches) -> Iterator[Sequence]:
    for _, texts in iter_text_chunks(batches, piece_bytes=2 << 20):
        text_indices, features = _extract_features(texts)
        codes, unique_features = pd.factorize(features)
        yield unique_features, np.bincount(
            _distinct_per_text(text_indices, codes, len(texts))[0]
        )


def _extract_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and word prefix as parallel arrays."""
    normalized = [
        t if t.isascii() else t.decode(errors="replace").lower().encode() for t in texts
    ]
    words = WordBatch.split(normalized, PUNCTUATION_SPLIT_TABLE)
    word_to_text = segment_ids(words.bounds)
    text_indices = [word_to_text]
    features = [words.hashes()]
    prefixes = words.first_bytes(8)
    for length in _PREFIX_BYTES:
        long_words = np.flatnonzero(words.lengths > length)
        text_indices.append(word_to_text[long_words])
        features.append(
            mix64((prefixes[long_words] & (1 << 8 * length) - 1) + GOLDEN_GAMMA)
        )
    return np.concatenate(text_indices), np.concatenate(features).view(np.int64)


def _distinct_per_text(
    text_indices: np.ndarray, feature_indices: np.ndarray, text_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the non-negative feature indices by text and deduplicate them."""
    valid = np.flatnonzero(feature_indices >= 0)
    pairs = np.sort(text_indices[valid] << 32 | feature_indices[valid])
    pairs = pairs[run_starts(pairs)]
    return pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(text_count + 1) << 32)
