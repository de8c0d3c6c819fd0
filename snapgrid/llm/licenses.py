"""Detect licence names and notices in documents using one suffix automaton over all templates.

Streaming a document through the automaton gives the longest template substring ending at each word.
Names and short notices must match in full. For long notices, partial matches are chained in
template order, which tolerates filled-in names, edits and omissions.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgrid.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from snapgrid.llm.suffix_automaton import ROOT, SuffixAutomaton
from snapgrid.llm.tasks import map_texts
from snapgrid.llm.words import PUNCTUATION_SPLIT_TABLE, WordBatch

_SPAN_SCHEMA = (
    "label string, is_name boolean, first_word long, end_word long, coverage double"
)
# The automaton is shipped to every task; this limit fits the full texts of roughly 100 licences.
_MAX_TEMPLATE_WORDS = 500_000
_UNKNOWN_TOKEN = -1


@dataclass(frozen=True)
class ChainingConfig:
    """Matches of at least ``min_match`` words are chained across up to ``max_gap`` document words.

    A chain must cover at least ``min_coverage`` of its notice and at least ``min_words`` words.
    """

    min_match: int = 4
    max_gap: int = 25
    min_coverage: float = 0.6
    min_words: int = 15


class Span(NamedTuple):
    """A zero-based word range in a document, and the fraction of a template that it covers."""

    label: str
    is_name: bool
    first_word: int
    end_word: int
    coverage: float


def scan_licenses(
    docs: DataFrame,
    names: Sequence[LicenseTemplate] = LICENSE_NAMES,
    notices: Sequence[LicenseTemplate] = LICENSE_NOTICES,
    chaining: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and all matched ``spans``, in text order.

    Words are runs of ASCII letters and digits and of other scripts, with A-Z lower-cased. A null or
    empty text has no words and no spans. Overlapping and repeated names are all reported. Duplicate
    rows and null ids are kept, other columns are ignored, and empty input returns no rows.
    """
    scanner = LicenseScanner(names, notices, chaining)
    return map_texts(
        docs,
        ["doc_id"],
        scanner.scan,
        f"n_words long, spans array<struct<{_SPAN_SCHEMA}>>",
    )


def summarize_spans(scanned: DataFrame) -> DataFrame:
    """Summarise :func:`scan_licenses` output as name positions, labels and maximum coverage."""
    name_spans = F.filter("spans", lambda span: span["is_name"])

    def join_labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(name_spans).cast("long").alias("n_base"),
        F.array_min(name_spans["first_word"]).alias("first_word"),
        F.array_max(name_spans["first_word"]).alias("last_word"),
        join_labels(name_spans).alias("base_labels"),
        join_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


class _Match(NamedTuple):
    """An exact match that ends at ``end`` in a document and at ``template_end`` in a template."""

    end: int
    template_end: int
    length: int


class _Chain(NamedTuple):
    """A sequence of matches ending in ``last``, in the same order in document and template."""

    covered: int
    first_word: int
    last: _Match


class LicenseScanner:
    """Matches batches of texts against a suffix automaton built from the templates."""

    def __init__(
        self,
        names: Sequence[LicenseTemplate],
        notices: Sequence[LicenseTemplate],
        chaining: ChainingConfig,
    ) -> None:
        templates = [*names, *notices]
        words = WordBatch.split(
            [template.text.encode() for template in templates], PUNCTUATION_SPLIT_TABLE
        )
        if words.bounds[-1] > _MAX_TEMPLATE_WORDS or np.any(words.counts < 2):
            raise ValueError(
                f"Templates need two words each, {_MAX_TEMPLATE_WORDS} at most in all"
            )
        tokens, vocabulary = pd.factorize(words.hashes())
        self._vocabulary = pd.Index(vocabulary)
        self._pairs = pd.Index(np.unique(_encode_bigrams(tokens, words.bounds)[1]))
        self._automaton = SuffixAutomaton(
            [tokens[a:b].tolist() for a, b in pairwise(words.bounds)]
        )
        self._labels = [label for label, _ in templates]
        self._sizes = words.counts.tolist()
        self._name_count = len(names)
        self._chaining = chaining

    def scan(self, texts: Sequence[bytes]) -> tuple[np.ndarray, list[list[Span]]]:
        """Return the word count and matched spans of each text."""
        words = WordBatch.split(texts, PUNCTUATION_SPLIT_TABLE)
        spans: list[set[Span]] = [set() for _ in texts]
        matches: dict[tuple[int, int], list[_Match]] = defaultdict(list)
        for text_id, end, state, length, is_maximal in self._stream(words):
            for template_id in self._automaton.completed(state, length):
                spans[text_id].add(
                    self._span(template_id, end - self._sizes[template_id], end, 1.0)
                )
            if is_maximal and length >= self._chaining.min_match:
                for template_id, template_end in self._automaton.occurrences(state):
                    matches[text_id, template_id].append(
                        _Match(end, template_end, length)
                    )
        for (text_id, template_id), template_matches in matches.items():
            if template_id >= self._name_count:
                spans[text_id].update(
                    self._covered_spans(template_id, template_matches)
                )
        return words.counts, [
            sorted(text_spans, key=lambda s: (s.first_word, s)) for text_spans in spans
        ]

    def _stream(self, words: WordBatch) -> Iterator[tuple[int, int, int, int, bool]]:
        """Yield ``(text_id, end, state, length, is_maximal)`` for matches of two or more words.

        A match cannot extend across a bigram that is in no template, so each run of words outside
        known bigrams is replaced by a single unknown token to save automaton steps.
        """
        tokens = self._vocabulary.get_indexer(words.hashes())
        starts, bigrams = _encode_bigrams(tokens, words.bounds)
        starts = starts[self._pairs.get_indexer(bigrams) >= 0]
        positions = np.union1d(starts, starts + 1)
        breaks = np.flatnonzero(~np.isin(positions - 1, starts))
        stream = np.insert(tokens[positions], breaks, _UNKNOWN_TOKEN).tolist()
        positions = np.insert(positions, breaks, 0)
        text_ids = np.searchsorted(words.bounds, positions, "right") - 1
        ends = positions + 1 - words.bounds[text_ids]
        steps = pairwise(
            chain(self._automaton.matching_statistics(stream), [(ROOT, 0)])
        )
        for text_id, end, ((state, length), (_, next_length)) in zip(
            text_ids.tolist(), ends.tolist(), steps
        ):
            if length > 1:
                yield text_id, end, state, length, next_length <= length

    def _covered_spans(
        self, template_id: int, matches: Sequence[_Match]
    ) -> Iterator[Span]:
        """Yield spans for the best non-overlapping chains that meet the coverage thresholds."""
        size = self._sizes[template_id]
        min_covered = max(self._chaining.min_words, self._chaining.min_coverage * size)
        chains = _chain_matches(matches, self._chaining.max_gap)
        eligible = [
            candidate for candidate in chains if candidate.covered >= min_covered
        ]
        used_positions: set[int] = set()
        for covered, first_word, last in sorted(eligible, reverse=True):
            if used_positions.isdisjoint(positions := range(first_word, last.end)):
                used_positions.update(positions)
                yield self._span(template_id, first_word, last.end, covered / size)

    def _span(
        self, template_id: int, first_word: int, end_word: int, coverage: float
    ) -> Span:
        is_name = template_id < self._name_count
        return Span(self._labels[template_id], is_name, first_word, end_word, coverage)


def _encode_bigrams(
    tokens: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and packed code of each bigram of known tokens within a text."""
    is_last = np.zeros(len(tokens) + 1, bool)
    is_last[bounds - 1] = True
    is_known = tokens != _UNKNOWN_TOKEN
    starts = np.flatnonzero(is_known[:-1] & is_known[1:] & ~is_last[:-2])
    return starts, tokens[starts] << 32 | tokens[starts + 1]


def _chain_matches(matches: Iterable[_Match], max_gap: int) -> Iterator[_Chain]:
    """For each match in document order, yield the highest-coverage chain that ends with it."""
    window: deque[_Chain] = deque()
    for match in matches:
        start = match.end - match.length
        while window and window[0].last.end + max_gap < start:
            window.popleft()
        best = _Chain(match.length, start, match)
        for covered, first_word, last in window:
            gain = min(
                match.length,
                match.end - last.end,
                match.template_end - last.template_end,
            )
            if gain > 0:
                best = max(best, _Chain(covered + gain, first_word, match))
        window.append(best)
        yield best
