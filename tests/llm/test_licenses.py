"""Tests for the suffix automaton against brute-force search, and for fuzzy license matching."""

from hypothesis import given, settings
from hypothesis import strategies as st

from snapgrid.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from snapgrid.llm.licenses import (
    ChainingConfig,
    LicenseScanner,
    scan_licenses,
    summarize_spans,
)
from snapgrid.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, edited, plain_words, random_words, table

SCANNER = LicenseScanner(LICENSE_NAMES, LICENSE_NOTICES, ChainingConfig())
MIT_WORDS = plain_words(next(text for label, text in LICENSE_NOTICES if label == "mit"))
TEXT_FRAGMENTS = "GNU General Public,general,License,Apache,MIT,cc,BY,the,of,nc,licenseé,\n,-,.".split(
    ","
)

deterministic_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
tokens = st.lists(st.integers(0, 2), max_size=12)


@deterministic_settings
@given(st.lists(tokens, max_size=4), st.lists(st.integers(0, 3), max_size=20))
def test_matching_statistics_equal_brute_force_suffix_search(sequences, text):
    def find_occurrences(pattern):
        candidates = (
            (n, end)
            for n, s in enumerate(sequences)
            for end in range(len(pattern), len(s) + 1)
        )
        return [
            (n, end)
            for n, end in candidates
            if sequences[n][end - len(pattern) : end] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        assert length == max(
            n for n in range(end + 1) if not n or find_occurrences(text[end - n : end])
        )
        full_matches = [
            n for n, s in enumerate(sequences) if s and text[:end][-len(s) :] == s
        ]
        assert sorted(automaton.completed(state, length)) == full_matches
        if length:
            assert sorted(automaton.occurrences(state)) == find_occurrences(
                text[end - length : end]
            )


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map(" ".join), max_size=5
    )
)
def test_finds_all_contiguous_license_name_matches(texts):
    word_counts, spans = SCANNER.scan([text.encode() for text in texts])
    for words, word_count, doc_spans in zip(
        map(plain_words, texts), word_counts, spans, strict=True
    ):
        names = [(label, plain_words(name)) for label, name in LICENSE_NAMES]
        expected = [
            (i, label)
            for i in range(word_count)
            for label, w in names
            if words[i : i + len(w)] == w
        ]
        assert word_count == len(words)
        assert [
            (span.first_word, span.label) for span in doc_spans if span.is_name
        ] == expected


def test_matches_edited_notice_as_one_span_and_ignores_scattered_fragments():
    padding = random_words(0, 50)
    edited_notice = [
        *MIT_WORDS[:20],
        "acme",
        "corporation",
        *MIT_WORDS[22:50],
        *MIT_WORDS[55:],
    ]
    reversed_fragments = [
        word for start in range(78, -1, -6) for word in MIT_WORDS[start : start + 6]
    ]
    split_notice = [*MIT_WORDS[:40], *padding, *MIT_WORDS[40:]]
    texts = [
        [*padding, *edited_notice, *padding, *MIT_WORDS],
        reversed_fragments,
        split_notice,
        MIT_WORDS[:30] * 5,
    ]
    _, spans = SCANNER.scan([edited(words).encode() for words in texts])
    second_start = 100 + len(edited_notice)
    assert spans[0] == [
        (
            "mit",
            False,
            50,
            50 + len(edited_notice),
            (len(MIT_WORDS) - 7) / len(MIT_WORDS),
        ),
        ("mit", False, second_start, second_start + len(MIT_WORDS), 1.0),
    ]
    assert spans[1:] == [[], [], []]


def test_summary_handles_edge_cases_duplicates_and_long_texts(spark):
    long_text = edited(random_words(0, 200_000)) + " CC BY-NC 4.0; MIT license"
    rows = [
        (1, long_text),
        (None, edited(MIT_WORDS)),
        (None, edited(MIT_WORDS)),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    expected = [
        (1, 200_007, 2, 200_000, 200_005, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
        *[(None, len(MIT_WORDS), 0, None, None, "", "mit", 1.0)] * 2,
        *[
            (i, len(plain_words(text)), 0, None, None, "", "", 0.0)
            for i, text in rows[3:]
        ],
    ]
    assert_same_rows(summarize_spans(scan_licenses(table(spark, rows))), expected)
    assert summarize_spans(scan_licenses(table(spark, []))).isEmpty()
