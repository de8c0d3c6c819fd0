"""Tests for chunk-based exact duplicate detection against brute-force text comparison."""

from hashlib import sha256

import pytest

from snapgrid.llm.exact_copies import find_exact_duplicates, split_chunks
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, edited, lower_ascii, random_words, table

SENTENCES = [edited(random_words(seed, 8)) + ". " for seed in range(3000)]


def brute_force_exact_duplicates(rows):
    docs = {(doc_id, lower_ascii(text)) for doc_id, text in rows}
    for doc_id, text in docs:
        group_ids = [other_id for other_id, other_text in docs if other_text == text]
        canonical_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, canonical_id, len(group_ids), doc_id == canonical_id, sha256(
            text.encode()
        ).hexdigest()


@pytest.mark.parametrize("hash_bits", [64, 1])
def test_duplicate_groups_match_brute_force_despite_hash_collisions(spark, hash_bits):
    long_text = "".join(SENTENCES)
    undelimited_text = "ab" * 100_000
    reordered_text = "".join([*SENTENCES[1500:], *SENTENCES[:1500]])
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        "x ",
        "É",
        "é",
        "aÉ",
        "AÉ",
        "a.",
        "a..",
        "a.\n",
        "\n",
        "\n\n",
    ]
    texts += [
        long_text,
        long_text.encode().upper().decode(),
        long_text + "x",
        reordered_text,
        undelimited_text,
        undelimited_text + "a",
    ]
    rows = [
        *enumerate(texts),
        (3, "x"),
        (4, "shares an id"),
        (None, "x"),
        (None, "alone"),
    ]
    actual = find_exact_duplicates(table(spark, rows), hash_bits=hash_bits).drop(
        "n_chunks"
    )
    assert_same_rows(actual, brute_force_exact_duplicates(rows))


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    texts = ["".join(SENTENCES[:250]), "Something new. " + "".join(SENTENCES[:250])]
    rows = split_chunks(
        table(spark, enumerate(texts)).select("doc_id", "text")
    ).collect()
    chunks = [[row.chunk for row in sorted(rows) if row.doc_id == i] for i in range(2)]
    assert ["".join(doc_chunks) for doc_chunks in chunks] == texts
    assert len(chunks[0]) > 5
    assert len(set(chunks[0]) - set(chunks[1])) <= 1


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(table(spark, [])).isEmpty()
