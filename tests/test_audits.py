"""Tests for data quality audits, sampling and market statistics on hand-verifiable inputs."""

import string
import unicodedata
from collections import Counter
from datetime import date

import pytest

from snapgrid import Snapshots
from snapgrid.market import ratings, sectors
from snapgrid.operators.periods import resolve_period
from snapgrid.quality import jobs, keys
from snapgrid.reports.directory import sample_entities_by_sector
from snapgrid.sources.tables import LISTINGS, RATINGS, VALUATIONS
from tests.compare import assert_same_rows
from tests.samples import (
    INF,
    NAN,
    make_edge_case_tables,
    make_df,
    parse_day,
    write_tables,
)


def test_orphan_keys_match_brute_force(spark, tmp_path):
    tables = make_edge_case_tables()
    tables["ratings"].append({"target_date": "20250801", "code": "never listed"})

    def count_keys(table_name):
        pairs = (
            (parse_day(row["target_date"]), row["code"]) for row in tables[table_name]
        )
        return Counter(pair for pair in pairs if None not in pair)

    def normalize_code(code):
        ascii_upper = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
        return unicodedata.normalize("NFKC", code).strip().translate(ascii_upper)

    def classify_orphan(day, code):
        codes_on_day = [
            listed_code for listed_day, listed_code in listing_keys if listed_day == day
        ]
        if not codes_on_day:
            return "date_unlisted", None
        if matches := [
            c for c in codes_on_day if normalize_code(c) == normalize_code(code)
        ]:
            return "spelling", min(matches)
        return (
            "missing_day"
            if any(code == c for _, c in listing_keys)
            else "code_unlisted"
        ), None

    listing_keys = count_keys("listings")
    expected = [
        (table_name, *key, count, *classify_orphan(*key))
        for table_name in ("valuations", "ratings")
        for key, count in count_keys(table_name).items()
        if key not in listing_keys
    ]
    assert len({row[4] for row in expected}) == 4
    assert_same_rows(
        jobs.orphan_metric_keys(spark, write_tables(tmp_path, tables)), expected
    )


def test_reports_large_fanout_without_materializing_join(spark):
    days = [f"{day:%Y%m%d}" for day in resolve_period("20240101-1231").days()]
    listing_keys = [(day, "huge") for day in days] + [
        (day, "limit") for day in days[:12]
    ]
    sources = Snapshots(
        make_df(spark, LISTINGS, "target_date code", listing_keys * 5),
        make_df(spark, VALUATIONS, "target_date code", listing_keys * 2),
        make_df(spark, RATINGS, "", []),
    )
    expected = [("huge", 366, 10, None, 366.0), ("limit", 12, 10, 10**12, 12.0)]
    assert_same_rows(
        keys.compute_report_fanout(sources).drop("name", "sector"), expected
    )


def test_sigma_clipping_removes_outliers_iteratively(spark):
    pe_ratios = {
        "layers": [9.0, 11.0] * 15 + [1e3, 1e6, 1e17, INF, NAN, -1.0],
        "equal": [0.1] * 30,
        None: [5.0],
    }
    rows = [
        ("20250801", f"{s}{i}", s, ratio)
        for s in pe_ratios
        for i, ratio in enumerate(pe_ratios[s])
    ]
    actual_df = sectors.sigma_clip_pe_ratios(
        make_df(spark, VALUATIONS, "target_date code sector per", rows)
    )
    expected = [
        ("layers", 30, 3, 3, 10.0, 9.0, 11.0),
        ("equal", 30, 0, 0, 0.1, 0.1, 0.1),
        (None, 1, 0, 0, 5.0, 5.0, 5.0),
    ]
    assert_same_rows(actual_df, [(date(2025, 8, 1), *row) for row in expected])


def test_sigma_clipping_keeps_values_differing_only_by_rounding_error(spark):
    pe_ratios = {"noise": [0.3] * 1000 + [0.1 + 0.2] * 300, "tiny": [1e-200, 2e-200]}
    rows = [
        ("20250801", f"{s}{i}", s, ratio)
        for s in pe_ratios
        for i, ratio in enumerate(pe_ratios[s])
    ]
    actual_df = sectors.sigma_clip_pe_ratios(
        make_df(spark, VALUATIONS, "target_date code sector per", rows)
    )
    assert_same_rows(
        actual_df.select("sector", "kept_count"), [("noise", 1300), ("tiny", 2)]
    )


def test_min_long_is_treated_as_finite_score(spark):
    key = ("20250801", "1")
    sources = Snapshots(
        make_df(spark, LISTINGS, "target_date code", [key]),
        make_df(spark, VALUATIONS, "target_date code price", [(*key, -INF)]),
        make_df(spark, RATINGS, "target_date code risk", [(*key, -(2**63))]),
    )
    actual_df = ratings.latest_known_metrics(sources).select("metric", "value")
    assert_same_rows(actual_df, [("risk", -(2.0**63))])


@pytest.fixture(scope="module")
def two_sectors(spark):
    """Build 60 entities in one sector (the first with 1,000 duplicates) and two with no sector."""
    sector_rows = [("20250801", "1", str(n)) for n in [*range(60), *[0] * 1000]]
    unmatched_rows = [
        ("20250801", None, "x"),
        ("20250801", "x", None),
        ("20250832", "y", "y"),
    ]
    return (
        make_df(spark, LISTINGS, "target_date code name", sector_rows + unmatched_rows),
        make_df(
            spark, VALUATIONS, "target_date code sector", [("20250801", "1", "a")] * 2
        ),
    )


def test_samples_distinct_entities_regardless_of_row_order(two_sectors):
    listings, valuations = two_sectors
    sampled_rows = sample_entities_by_sector(listings, valuations).collect()
    expected = [("a", n, 60) for n in range(1, 21)] + [(None, 1, 2), (None, 2, 2)]
    assert_same_rows(
        [(row.sector, row.draw, row.entity_count) for row in sampled_rows], expected
    )
    assert len({(row.code, row.name) for row in sampled_rows}) == 22
    assert_same_rows(
        sample_entities_by_sector(listings.repartition(7), valuations), sampled_rows
    )


def test_duplicate_rows_do_not_increase_sampling_probability(two_sectors):
    listings, valuations = two_sectors
    samples = [
        sample_entities_by_sector(listings, valuations, seed=seed).collect()
        for seed in (1, 2)
    ]
    assert set(samples[0]) != set(samples[1])
    assert_same_rows(
        sample_entities_by_sector(listings.distinct(), valuations.distinct(), seed=1),
        samples[0],
    )
