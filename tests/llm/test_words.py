"""Check vectorised word splitting against a regex reference implementation."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from snapgrid.llm.arrays import label_components
from snapgrid.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WHITE_SPACE_SPLIT_TABLE,
    WordBatch,
)
from tests.llm.corpus import plain_words, spaced_words

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(st.lists(st.text("aaaaaaAB.-_ \t\x0b\x00é日", max_size=40)))
def test_words_and_hashes_match_regex_splitting(texts):
    for split_table, reference_split in (
        (WHITE_SPACE_SPLIT_TABLE, spaced_words),
        (PUNCTUATION_SPLIT_TABLE, plain_words),
    ):
        words = WordBatch.split([text.encode() for text in texts], split_table)
        expected = [word.encode() for text in texts for word in reference_split(text)]
        assert words.counts.tolist() == [len(reference_split(text)) for text in texts]
        assert words.spell(np.arange(len(expected))) == expected
        hashes = words.hashes().tolist()
        assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hash_depends_on_every_byte_and_its_position():
    variants = [b"a" * i + b"b" + b"a" * (299 - i) for i in range(300)]
    assert len(set(WordBatch.split(variants, WHITE_SPACE_SPLIT_TABLE).hashes())) == 300


def test_permuted_chain_forms_one_connected_component():
    chain = np.random.default_rng(0).permutation(np.arange(2, 5000))
    assert label_components(5001, chain[:-1], chain[1:]).tolist() == [
        0,
        1,
        *[2] * 4998,
        5000,
    ]
