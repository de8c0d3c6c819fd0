"""Check source targets against a water-filling reference, and sampled sizes against the targets."""

import random
from collections import Counter, defaultdict

import pytest

from snapgrid.llm.mixing import (
    MixtureConfig,
    cyclic_weights,
    fixed_weights,
    mix_sources,
    plan_mix,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, spaced_words, table

SCHEMA = "doc_id long, text string, source string"
MIXTURE = MixtureConfig(cyclic_weights([5, 2, 1]))


def make_corpus():
    rng = random.Random(0)
    counts = {
        "hot": 900,
        "B": 3,
        "a": 40,
        "a1": 150,
        "é": 200,
        "😀": 60,
        "\uffff": 90,
        None: 70,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [("w " * int(rng.lognormvariate(3, 1)), source) for source in sources]
    rows += [
        *((text, "a1") for text in EDGE_CASE_TEXTS),
        ("", "blank"),
        ("w\n" * 30_000, "hot"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def allocate_by_water_filling(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        level = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            n: 3 * sizes[n]
            for n, weight in uncapped.items()
            if weight * level > 3 * sizes[n]
        }
        if not over_cap:
            return capped | {name: weight * level for name, weight in uncapped.items()}
        capped |= over_cap


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(table(spark, make_corpus(), SCHEMA), MIXTURE).collect()


def test_each_source_is_within_one_document_of_target(plan):
    sizes = [(doc_id, len(spaced_words(text))) for doc_id, text, _ in make_corpus()]
    assert_same_rows([row[:2] for row in plan], sizes)
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    totals = {name: sum(row.size for row in rows) for name, rows in by_source.items()}
    for name, target in allocate_by_water_filling(totals).items():
        rows, rate = by_source[name], target / max(totals[name], 1)
        assert all(row[2:4] == (totals[name], pytest.approx(target)) for row in rows)
        assert all(
            abs(row.copies - rate) < 1 and row.taken <= 3 * row.size for row in rows
        )
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_plan_depends_on_seed_but_not_row_order_or_partitioning(spark, at_scale, plan):
    docs = table(spark, make_corpus()[::-1], SCHEMA).repartition(5)
    assert_same_rows(plan_mix(docs, MIXTURE), plan)
    assert set(plan_mix(docs, MixtureConfig(MIXTURE.weigh, seed=1)).collect()) != set(
        plan
    )


def test_mix_replicates_full_rows_according_to_plan(spark, plan):
    docs = table(spark, make_corpus(), SCHEMA)
    mixed_df = mix_sources(docs, MIXTURE)
    copies = {row.doc_id: row.copies for row in plan}
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.collect()) == +Counter(
        {row: copies[row.doc_id] for row in docs.collect()}
    )


def test_fixed_weights_with_duplicate_rows_and_null_ids(spark):
    rows = [*[(1, "a b", "wanted")] * 2, (None, "c", "wanted"), (2, "d " * 50, "not")]
    mixed_df = mix_sources(
        table(spark, rows, SCHEMA), MixtureConfig(fixed_weights({"wanted": 1}))
    )
    assert_same_rows(mixed_df.select("doc_id"), [(1,)] * 3 + [(None,)] * 3)


def test_duplicate_rows_do_not_cause_oversampling(spark, plan):
    rows = [(*row, None) for row in make_corpus()]
    duplicates = [(*row, crawl) for row in make_corpus()[:700:7] for crawl in range(7)]
    docs = table(spark, rows + duplicates, f"{SCHEMA}, crawl int")
    mixed_df = mix_sources(
        docs.selectExpr("*", "map('crawl', crawl) AS n_rows"), MIXTURE
    )
    planned_copies = Counter({row.doc_id: row.copies for row in plan})
    assert Counter(row.doc_id for row in mixed_df.collect()) == +planned_copies


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, [], SCHEMA), MIXTURE).isEmpty()
