"""Check that token shards round-trip the exact token IDs from tokenizing each full text."""

import zlib
from dataclasses import replace
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snapgrid import session
from snapgrid.llm import token_shards, tokenizing
from snapgrid.llm.jobs import load_word_vocabulary
from snapgrid.llm.token_shards import Shard, write_token_shards
from snapgrid.llm.tokenizing import Encoder, Vocabulary, encoder_for
from snapgrid.llm.wavelet import BitPlane, WaveletMatrix
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, edited, random_words, table

TEXT_FRAGMENTS = [
    *"aZ09 \n\t.,!'|é\u0301\u030c\u00a0\x00\x1fJΣ日😀",
    "'s",
    "the",
    "x" * 23,
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_word_vocabulary()


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def stored(spark, vocabulary, ids_of, tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        edited(random_words(0, 30_000)),
        *(edited(random_words(i, 90)) for i in range(60)),
    ]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    shard_dir = tmp_path_factory.mktemp("tokens") / "shards"
    store = write_token_shards(
        table(spark, rows[::-1]), str(shard_dir), vocabulary, shard_tokens=2000
    )
    return store, shard_dir, [(doc_id, ids_of(text)) for doc_id, text in rows]


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 70_000])
@pytest.mark.parametrize("bit_count", [1, 5, 17])
def test_wavelet_matrix_queries_match_source_array(length, bit_count):
    values = np.random.default_rng(length).zipf(1.3, length).astype(np.uint32) % (
        1 << bit_count
    )
    original = WaveletMatrix.build(values, bit_count)
    matrix = WaveletMatrix(
        [BitPlane.from_buffer(length, p.to_bytes()) for p in original.planes]
    )
    assert np.array_equal(matrix.decode(), values)
    assert np.array_equal(matrix.access(range(length)), values)
    for value in (-1, 0, 1, 3, (1 << bit_count) - 1, (1 << bit_count) + 1):
        positions = np.flatnonzero(values == np.int64(value))
        ends = np.arange(0, length + 1, 7)
        assert np.array_equal(
            matrix.rank(value, ends), np.searchsorted(positions, ends)
        )
        assert np.array_equal(
            matrix.select(value, range(matrix.count(value))), positions
        )
    with pytest.raises(IndexError):
        matrix.access([length])


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join) | st.text()
    )
)
def test_cached_word_encoding_matches_full_text_encoding(vocabulary, ids_of, texts):
    ids, lengths = encoder_for(vocabulary).encode([text.encode() for text in texts])
    assert ids.tolist() == list(chain.from_iterable(map(ids_of, texts)))
    assert lengths.tolist() == [len(ids_of(text)) for text in texts]


@pytest.mark.parametrize("length", [24, 255, 256, 279, 535])
def test_cache_distinguishes_long_word_from_its_prefix(vocabulary, ids_of, length):
    encoder = Encoder(vocabulary)
    for text in ("-" * length, "-" * 23, "-" * (length + 1)):
        assert encoder.encode([text.encode()])[0].tolist() == ids_of(text)


def test_latin_word_encoding_matches_full_text_encoding(vocabulary, ids_of):
    letters = [chr(code_point) for code_point in range(0x41, 0x260)]
    text = " ".join(
        "".join(word) for word in np.random.default_rng(0).choice(letters, (20_000, 3))
    )
    assert encoder_for(vocabulary).encode([text.encode()])[0].tolist() == ids_of(text)


@pytest.mark.parametrize(
    "files, is_shuffled",
    [
        ([[21, 20, 20], [3, 1], [9, 7]], False),
        ([[1, 9], [5, 12]], True),
        ([[1], [None, 5]], True),
    ],
)
def test_shuffles_only_when_file_id_ranges_overlap(
    spark, vocabulary, tmp_path, files, is_shuffled
):
    for file_index, ids in enumerate(files):
        columns = {"doc_id": ids, "text": ["two words"] * len(ids)}
        pq.write_table(pa.table(columns), tmp_path / f"{file_index}.parquet")
    with session.settings(spark, {"spark.sql.files.maxPartitionNum": "2"}):
        docs = spark.read.parquet(str(tmp_path))
        assert (
            "Exchange" in get_physical_plan(token_shards._sort_for_sharding(docs, True))
        ) == is_shuffled
        store = write_token_shards(
            docs, f"{tmp_path}/_shards", vocabulary, from_files=True
        )
    sorted_ids = sorted(chain(*files), key=lambda doc_id: doc_id or 0)
    expected = [(doc_id, 3 * i) for i, doc_id in enumerate(sorted_ids)]
    assert_same_rows(store.checksums().select("doc_id", "start"), expected)


def test_cache_collisions_and_overflow_do_not_change_token_ids(
    vocabulary, ids_of, monkeypatch
):
    for name, value in {
        "_SLOT_BITS": 4,
        "_CACHED_WORDS": 200,
        "_CACHED_IDS": 300,
    }.items():
        monkeypatch.setattr(tokenizing, name, value)
    encoder = Encoder(vocabulary)
    for seed, length in enumerate([20, 20, 900, 20, 50, 50, 50]):
        text = edited(random_words(seed % 2, length))
        assert encoder.encode([text.encode()])[0].tolist() == ids_of(text)


def test_documents_round_trip_in_order_with_checksums(stored):
    store, _, docs = stored
    starts = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [(doc_id, start, ids) for (doc_id, ids), start in zip(docs, starts)]
    assert_same_rows(store.documents(), expected)
    checksums = [
        (*row[:2], len(row[2]), zlib.crc32(np.array(row[2], "<u4"))) for row in expected
    ]
    assert_same_rows(store.checksums(), checksums)


def test_store_reads_counts_and_locates_tokens(stored):
    store, _, docs = stored
    token_rows = [
        (token, doc_id, offset)
        for doc_id, ids in docs
        for offset, token in enumerate(ids)
    ]
    tokens = [token for token, _, _ in token_rows]
    start = len(tokens) - 5000
    query_ids = [1, tokens[500], 49_000]
    assert_same_rows(
        store.tokens(start, len(tokens) + 9), list(enumerate(tokens))[start:]
    )
    assert_same_rows(
        store.counts(query_ids), [(token, tokens.count(token)) for token in query_ids]
    )
    occurrences = [
        (i, doc, offset)
        for i, (token, doc, offset) in enumerate(token_rows)
        if token == query_ids[1]
    ]
    assert_same_rows(store.occurrences(query_ids[1]), occurrences)


def test_each_shard_is_a_single_file_readable_without_spark(stored):
    _, shard_dir, docs = stored
    shards = [Shard.open(str(file)) for file in sorted(shard_dir.glob("part-*"))]
    assert len(shards) > 5
    decoded = np.concatenate([shard.tokens.decode() for shard in shards])
    assert decoded.tolist() == [token for _, ids in docs for token in ids]


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark, tmp_path):
    byte_bpe = Vocabulary.load("byte_bpe_50k.json", end_id=50_256)
    store = write_token_shards(
        table(spark, [(1, "Two  words\n")]), f"{tmp_path}/a", byte_bpe
    )
    *ids, end_id = store.documents().first().ids
    assert ids == Tokenizer.from_str(byte_bpe.definition).encode("Two  words\n").ids
    assert end_id == 50_256


def test_tie_breaking_is_independent_of_input_order(spark, vocabulary, tmp_path):
    rows = [(7, word) for word in random_words(1, 20)]
    forward_store, reversed_store = (
        write_token_shards(
            table(spark, input_rows), f"{tmp_path}/{i}", replace(vocabulary, end_id=9)
        )
        for i, input_rows in enumerate([rows, rows[::-1]])
    )
    assert_same_rows(forward_store.documents(), reversed_store.documents())


def test_empty_input_returns_empty_store(spark, vocabulary, tmp_path):
    assert (
        write_token_shards(table(spark, []), f"{tmp_path}/a", vocabulary)
        .checksums()
        .isEmpty()
    )
