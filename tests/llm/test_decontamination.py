"""Tests for spaced-seed overlap detection against a brute-force search of all alignments."""

import random
from itertools import combinations

from snapgrid.llm import decontamination
from snapgrid.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, edited, plain_words, random_words, table

BENCHMARK_ITEMS = [
    random_words(1000 + i, length)
    for i, length in enumerate([8, 11, 12, 14, 16, 30, 60])
]


def make_benchmark(spark, rows=None):
    items = [*enumerate(map(edited, BENCHMARK_ITEMS))] if rows is None else rows
    return table(spark, items, "item_id long, text string")


def brute_force_contamination(rows, items):
    for doc_id, text in set(rows):
        words = dict(enumerate(plain_words(text)))
        for item_id, item in (
            (item_id, plain_words(text)) for item_id, text in set(items)
        ):
            min_matches = min(len(item), 12)
            for offset in range(-len(item), len(words)) if len(item) >= 8 else ():
                matches = [
                    i + offset
                    for i, word in enumerate(item)
                    if words.get(i + offset) == word
                ]
                window_starts = [
                    i
                    for i, (a, b) in enumerate(zip(matches, matches[min_matches - 1 :]))
                    if b - a < 16
                ]
                if window_starts:
                    overlap = matches[
                        window_starts[0] : window_starts[-1] + min_matches
                    ]
                    yield doc_id, item_id, overlap[0], overlap[-1], len(overlap), len(
                        item
                    )


def make_contaminated_rows():
    rng = random.Random(0)
    for doc_id in range(150):
        item = rng.choice(BENCHMARK_ITEMS)[rng.choice([0, 0, 3]) :]
        num_edits = len(item) * rng.randrange(5) // 10
        passage = edited(item, *rng.sample(range(len(item)), num_edits))
        prefix, suffix = (
            edited(random_words(rng.random(), rng.choice([0, 3, 40]))) for _ in "12"
        )
        yield doc_id, f"{prefix} {passage}. {suffix} {passage * (doc_id % 10 == 0)}"


def test_masks_cover_every_twelve_of_sixteen_match_pattern():
    masks = [
        int(mask, 2) << shift
        for mask in OverlapConfig().masks
        for shift in range(17 - len(mask))
    ]
    for match_positions in combinations(range(16), 12):
        pattern = sum(1 << position for position in match_positions)
        assert any(pattern & mask == mask for mask in masks)
    assert min(map(len, OverlapConfig().masks)) <= OverlapConfig().min_item_words


def test_overlaps_match_brute_force(spark, at_scale, monkeypatch):
    # A filter this small passes nearly every seed, simulating saturation by a huge benchmark.
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 64)
    rows = [
        *make_contaminated_rows(),
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, edited(BENCHMARK_ITEMS[5])),
    ]
    items = [
        *enumerate(
            [
                *map(edited, BENCHMARK_ITEMS),
                *EDGE_CASE_TEXTS,
                edited(BENCHMARK_ITEMS[3]),
                edited(BENCHMARK_ITEMS[6][:7]),
            ]
        )
    ]
    rows = [*rows, *rows[:9]]
    items = [*items, items[4], (None, edited(BENCHMARK_ITEMS[4]))]
    expected = list(brute_force_contamination(rows, items))
    assert len(expected) > 60
    assert_same_rows(
        find_overlaps(table(spark, rows), make_benchmark(spark, items)), expected
    )


def test_flags_edited_passages_but_not_clean_documents(spark):
    item = BENCHMARK_ITEMS[6]
    long_text = edited(random_words(0, 100_000))
    contaminated = [
        f"{long_text} {edited(item)}",
        edited(item, *range(3, 60, 4)),
        "!! ".join(item).title(),
    ]
    clean = [
        long_text,
        edited(item[:11]),
        edited(item[11:22]),
        edited(sorted(item)),
        *EDGE_CASE_TEXTS,
    ]
    docs = table(spark, enumerate([*contaminated, *clean]))
    flags = flag_contaminated(docs, make_benchmark(spark)).select(
        "doc_id", "contaminated", "item_id"
    )
    assert_same_rows(
        flags, [(i, i < 3, 6 if i < 3 else None) for i in range(3 + len(clean))]
    )
    assert_same_rows(
        drop_contaminated(docs, make_benchmark(spark)), docs.filter("doc_id >= 3")
    )


def test_empty_inputs_return_no_overlaps(spark):
    flags = flag_contaminated(
        table(spark, [(1, edited(BENCHMARK_ITEMS[6]))]), make_benchmark(spark, [])
    )
    assert_same_rows(flags, [(1, False, 0, None, 0)])
    assert flag_contaminated(table(spark, []), make_benchmark(spark)).isEmpty()
