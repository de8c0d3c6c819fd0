"""Language identification by calibrated logistic regression on TF-IDF character n-grams.

The executors count document frequencies over all labelled texts and score each text in full.
Only the regression is fitted on the driver, using a sample of bounded size.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.llm.arrays import from_list_array, run_starts, sums, to_list_array
from snapgrid.llm.ftrl import FtrlOptimizer, SparseRows, fit_temperature, softmax
from snapgrid.llm.tasks import (
    Batches,
    filter_by_text,
    map_batches,
    map_texts,
    bincount_texts,
    iter_text_chunks,
)
from snapgrid.llm.text import utf8_bytes
from snapgrid.operators.columns import create_local_table
from snapgrid.operators.ordering import top_n_per_group

UNDETERMINED = "und"

_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
# All Unicode letters are in the first four planes.
_LETTER_LIMIT = 0x40000
_SNIPPET_WORDS = 6
_CALIBRATION_SHARE = 5


@dataclass(frozen=True)
class LanguageModel:
    """Stores only n-gram buckets with nonzero weights: at most 262,144 rows for any corpus."""

    languages: Sequence[str]
    idf: np.ndarray
    row_of_bucket: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: Sequence[bytes]) -> tuple[list[str], np.ndarray]:
        """Return each text's most likely language and its probability, breaking ties by name."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        decoded = _decode_texts(texts)
        vectors = _tf_idf(decoded, self.idf)
        rows = SparseRows(
            self.row_of_bucket.take(vectors.features), vectors.values, vectors.bounds
        )
        probs = softmax(rows.times(self.weights).astype(np.float64) / self.temperature)
        has_letter = [any(map(str.isalpha, text)) for text in decoded]
        predictions = np.where(
            has_letter, np.array(self.languages)[probs.argmax(1)], UNDETERMINED
        )
        return predictions.tolist(), probs.max(1) * has_letter


def train_language_model(
    docs: DataFrame,
    max_examples: int = 6000,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageModel:
    """Train a language classifier on the rows with non-null ``text`` and ``lang``.

    The regression uses at most ``max_examples`` distinct full texts, sampled by hash with an equal
    quota per language, plus a snippet of each so that it handles short texts. A fifth of the sample
    is held out for temperature scaling. If there are no such rows, the model has no languages.
    """
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", utf8_bytes()
    )
    counts = sorted(labelled.groupBy("lang").count().limit(max_examples + 1).collect())
    if len(counts) > max_examples:
        raise ValueError(f"There are more languages than max_examples, {max_examples}")
    languages = [language for language, _ in counts]
    doc_freqs = bincount_texts(labelled, _extract_ngram_buckets, _BUCKETS)
    idf = (np.log((1 + sum(n for _, n in counts)) / (1 + doc_freqs)) + 1).astype(
        np.float32
    )
    row_of_bucket = np.zeros(_BUCKETS, np.int32)
    if not languages:
        return LanguageModel([], idf, row_of_bucket, np.zeros((1, 0), np.float32), 1.0)

    examples = _build_training_examples(
        _sample_per_language(labelled, counts, max_examples // len(counts)), idf
    ).toArrow()
    buckets, bounds = from_list_array(examples["buckets"])
    used_buckets = np.flatnonzero(np.bincount(buckets, minlength=_BUCKETS))
    row_of_bucket[used_buckets] = np.arange(len(used_buckets))
    rows = SparseRows(
        row_of_bucket[buckets], from_list_array(examples["values"])[0], bounds
    )
    labels, ranks, is_full_text = (
        examples[name].to_numpy() for name in ("label", "place", "whole")
    )
    order = np.lexsort((is_full_text, labels, ranks))
    is_holdout = ranks[order] % _CALIBRATION_SHARE == 0
    weights = optimizer.fit(
        rows, labels, order[~is_holdout], (len(used_buckets), len(languages))
    )
    temperature = fit_temperature(
        rows.times(weights)[order[is_holdout]], labels[order[is_holdout]]
    )

    # Row 0 is all zeros and is shared by every bucket whose weights were regularised to zero.
    is_nonzero = weights.any(1)
    row_of_bucket[used_buckets] = is_nonzero.cumsum() * is_nonzero
    pruned_weights = np.asfortranarray(np.pad(weights[is_nonzero], ((1, 0), (0, 0))))
    return LanguageModel(languages, idf, row_of_bucket, pruned_weights, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language (``lang_pred``) and probability (``score``).

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. Duplicate rows and null ids are kept, other columns are ignored, and empty
    input returns no rows.
    """
    return map_texts(docs, ["doc_id"], model.predict, "lang_pred string, score double")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows with an identified language scoring at least ``min_score``, columns unchanged."""

    def is_identified(texts: list[bytes]) -> np.ndarray:
        scores = model.predict(texts)[1]
        return (scores > 0) & (scores >= min_score)

    return filter_by_text(docs, is_identified)


def _sample_per_language(
    labelled: DataFrame, counts: Sequence[tuple[str, int]], quota: int
) -> DataFrame:
    """Return the ``quota`` lowest-hash texts per language, with ``label`` and rank (``place``).

    Texts are prefiltered by hash during the scan, so no task receives an entire language.
    """
    records = [
        (name, label, 3 * quota / count) for label, (name, count) in enumerate(counts)
    ]
    fractions = create_local_table(
        labelled.sparkSession, records, "lang string, label int, share double"
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    hashed = labelled.join(F.broadcast(fractions), "lang").withColumn(
        "draw", uniform_hash
    )
    candidates = (
        hashed.filter("draw < share").select("label", "draw", "text").distinct()
    )
    return top_n_per_group(candidates, ["label"], ["draw"], quota, "place")


def _build_training_examples(sample: DataFrame, idf: np.ndarray) -> DataFrame:
    def vectorise(batches: Batches) -> Iterator[Sequence]:
        for rows, texts in iter_text_chunks(batches):
            decoded = _decode_texts(texts)
            for is_full_text, variant in (
                (True, decoded),
                (False, [_sample_snippet(text) for text in decoded]),
            ):
                vectors = _tf_idf(variant, idf)
                list_arrays = to_list_array(
                    vectors.features, vectors.bounds
                ), to_list_array(vectors.values, vectors.bounds)
                yield rows["label"], rows["place"], [is_full_text] * len(
                    texts
                ), *list_arrays

    schema = (
        "label int, place long, whole boolean, buckets array<int>, values array<float>"
    )
    return map_batches(sample, vectorise, schema)


def _sample_snippet(text: str) -> str:
    words = text.split()
    text_hash = zlib.crc32(text.encode())
    start = text_hash // _SNIPPET_WORDS % max(len(words), 1)
    return " ".join(words[start : start + 1 + text_hash % _SNIPPET_WORDS])


def _decode_texts(texts: Sequence[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _extract_ngram_buckets(texts: list[bytes]) -> np.ndarray:
    return count_ngrams(_decode_texts(texts)).features


def _tf_idf(texts: Sequence[str], idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors, using sublinear term frequency (1 + log count)."""
    counts = count_ngrams(texts)
    values = (1 + np.log(counts.values)) * idf.take(counts.features)
    values /= np.repeat(np.sqrt(sums(values**2, counts.bounds)), np.diff(counts.bounds))
    return SparseRows(counts.features, values, counts.bounds)


def count_ngrams(texts: Sequence[str]) -> SparseRows:
    """Count hashed character 1- to 3-grams of lower-cased words, space-padded on both sides."""
    padded = "".join(f" {text} " for text in texts).encode("utf-32-le")
    letters = _build_letter_table().take(np.frombuffer(padded, "<u4"), mode="clip")
    key_type = np.min_scalar_type((len(texts) + 1) * _BUCKETS)
    key_offsets = np.arange(len(texts) + 1, dtype=key_type) << _BUCKET_BITS
    key_prefixes = np.repeat(key_offsets[:-1], [len(text) + 2 for text in texts])
    is_letter = letters != _SPACE
    within_word = is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1]
    hashes = np.zeros(len(letters) + 1, np.uint32)
    keys = []
    for shift, mask in enumerate(within_word):
        hashes = ((hashes ^ hashes >> 15)[:-1] + letters[shift:]) * _MULTIPLIER
        keys.append((key_prefixes[: len(hashes)] | hashes >> 32 - _BUCKET_BITS)[mask])
    sorted_keys = np.sort(np.concatenate(keys))
    starts = run_starts(sorted_keys)
    unique_keys = sorted_keys[starts]
    counts = np.diff(starts, append=len(sorted_keys)).astype(np.float32)
    buckets = (unique_keys & _BUCKETS - 1).astype(np.intp)
    return SparseRows(buckets, counts, np.searchsorted(unique_keys, key_offsets))


@cache
def _build_letter_table() -> np.ndarray:
    """Map letters and combining marks to lower case, and every other code point to a space."""
    characters = map(chr, range(_LETTER_LIMIT))
    folded = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.fromiter(map(ord, folded), np.uint32)
