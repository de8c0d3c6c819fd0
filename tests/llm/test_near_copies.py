"""Check the LSH forest and exact Jaccard verification against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from snapgrid.llm import minhash
from snapgrid.llm.families import JaccardVerifier
from snapgrid.llm.lsh_forest import LshForest
from snapgrid.llm.minhash import ShingleSets, find_similar_pairs
from snapgrid.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, edited, random_words, spaced_words, table


def shingles(text):
    words = spaced_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, len(words) > 0))}


def brute_force_near_duplicates(rows, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if components[a] is not components[b] and (overlap := len(set_a & set_b)):
            if 100 * overlap >= threshold_pct * (len(set_a) + len(set_b) - overlap):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingle_sets[i]), min(components[i]), i == min(components[i]))
        for i in shingle_sets
    ]


def make_edge_case_corpus():
    rng = random.Random(0)
    base = random_words(1, 120)
    long_words = random_words(2, 20_000)
    word_pool = random_words(3, 700)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "a b",
        "A  b",
        "b a",
        "a b c d e",
        "a " * 5,
        "a " * 900,
    ]
    texts += [
        edited(long_words),
        edited(long_words, 10_000),
        edited(long_words[:16_000]),
    ]
    # Threshold boundary: 17 of 20 shingles is exactly 85%, and 16 of 19 is just below it.
    texts += [
        edited(random_words(s, n)) for s, n in ((4, 24), (4, 21), (5, 23), (5, 20))
    ]
    texts += [edited(word_pool[start : start + 200]) for start in range(0, 500, 12)]
    texts += [
        edited(base, *rng.sample(range(120), rng.randint(0, 3))) for _ in range(400)
    ]
    texts += [
        edited(word_pool[:80] + random_words(seed, 15)) for seed in range(100, 250)
    ]
    texts += ["One of a great many identical documents"] * 300
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize(
    "percent, block_shingles", [(85, 1 << 20), (85, 1 << 15), (80, 1 << 15)]
)
def test_components_match_brute_force(spark, at_scale, percent, block_shingles):
    rows = make_edge_case_corpus()
    config = SimilarityConfig(percent / 100, block_shingles=block_shingles)
    actual_df = find_near_duplicates(table(spark, rows), config).drop("n_rows")
    assert_same_rows(actual_df, brute_force_near_duplicates(rows, percent))


def test_docs_sharing_only_a_template_are_not_compared_across_blocks(
    spark, monkeypatch
):
    template = random_words(0, 100)
    rows = [
        (seed, edited(template + random_words(seed, 12 + seed % 3)))
        for seed in range(1, 1500)
    ]
    rows += [(-seed, edited(template + random_words(seed, 15))) for seed in range(1, 6)]
    probe_nodes = set()
    original_stray_tiles = JaccardVerifier.stray_tiles

    def spy_stray_tiles(verifier, members):
        tiles = original_stray_tiles(verifier, members)
        probe_nodes.update(row.node for row in tiles.filter("probes").collect())
        return tiles

    monkeypatch.setattr(JaccardVerifier, "stray_tiles", spy_stray_tiles)
    dropped_df = find_near_duplicates(
        table(spark, rows), SimilarityConfig(0.85)
    ).filter("NOT kept")
    assert_same_rows(
        dropped_df.select("doc_id", "component_id"), [(i, -i) for i in range(1, 6)]
    )
    assert set() < probe_nodes <= set(range(-5, 6))


def test_finds_near_duplicates_among_many_docs_sharing_a_passage(spark, at_scale):
    passage, last_id = random_words(0, 104), 4001
    rows = [
        (seed, edited(passage + random_words(seed, 80))) for seed in range(2, last_id)
    ]
    pair = [(seed, edited(passage + random_words(seed, 8))) for seed in (1, last_id)]
    assert brute_force_near_duplicates(pair, 85)[1] == (last_id, 108, 1, False)
    dropped_df = find_near_duplicates(
        table(spark, rows + pair), SimilarityConfig(0.85)
    ).filter("NOT kept")
    assert_same_rows(dropped_df.select("doc_id", "component_id"), [(last_id, 1)])


@pytest.mark.parametrize("size", [2, 16, 17, 18, 200])
@pytest.mark.parametrize("step", [0, 1 << 16], ids=["equal keys", "equal prefixes"])
def test_first_and_last_nodes_are_paired_for_any_branch_size(
    spark, at_scale, size, step
):
    sketches = [random.Random(node % (size - 1)).randbytes(63) for node in range(size)]
    rows = [
        (n, [0x00_55555555_000000 + n * step], sketch)
        for n, sketch in enumerate(sketches)
    ]
    signatures_df = spark.createDataFrame(
        rows, "node long, keys array<long>, sketch binary"
    )
    assert (size - 1, 0) in LshForest().candidates(signatures_df, 0.85).select(
        "node", "least"
    ).collect()


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    words = random_words(0, 200)
    other_text = edited(random_words(1, 30))
    rows = [
        (2, edited(words)),
        (3, edited(words, 9)),
        (5, other_text),
        (5, other_text),
        (6, other_text),
    ]
    rows += [
        (7, None),
        (8, None),
        (None, other_text),
        (9, "one version"),
        (9, "another version"),
    ]
    docs = table(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(2,), (5,), (7,), (8,), (9,), (None,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).isEmpty()


def test_minhash_agreement_estimates_jaccard_similarity():
    texts = [
        edited(random_words(seed, n)).encode() for seed in range(200) for n in (104, 89)
    ]
    signatures = ShingleSets.of(texts, 5).signatures(126)
    agreement = (signatures[::2] == signatures[1::2]).mean(1)
    assert agreement.mean() == pytest.approx(0.85, abs=0.01)
    assert agreement.std() == pytest.approx((0.85 * 0.15 / 126) ** 0.5, rel=0.2)


def test_dense_region_requires_longer_prefix_than_sparse_region():
    sparse_keys = [0x00_11111111_000000, 0x00_11111111_FF0000, 0x00_11111122_000000]
    dense_keys = [0x00_55555555_000000 + (group << 16) for group in (1, 1, 1, 2, 2, 2)]
    keys = np.array([*sparse_keys, *dense_keys, 0x01_55555555_020000], np.uint64)
    actual = {
        pair
        for endpoints in LshForest(neighbours=2).neighbour_pairs(keys)
        for pair in zip(*endpoints)
    }
    assert actual == {(0, 1), *combinations([3, 4, 5], 2), *combinations([6, 7, 8], 2)}


def test_intersections_computed_in_column_chunks_are_exact(monkeypatch):
    monkeypatch.setattr(minhash, "_MATRIX_CELLS", 100)
    texts = [
        edited(random_words(0, 90)[start : start + 50]) for start in range(0, 40, 2)
    ]
    shingle_sets = ShingleSets.of([text.encode() for text in texts], 5).split()
    reference_sets = list(map(shingles, texts))
    probes = [3, 11]
    expected = {
        (a, b)
        for a in probes
        for b, set_b in enumerate(reference_sets)
        if 4 * len(reference_sets[a] & set_b) >= 3 * len(reference_sets[a] | set_b)
    }
    assert (
        set(zip(*find_similar_pairs(shingle_sets, np.array(probes), Fraction(3, 4))))
        == expected
    )
