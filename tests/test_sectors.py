"""Tests for ranking and sigma clipping with tied or nearly equal values."""

from snapgrid.market import sectors
from snapgrid.sources.tables import VALUATIONS
from tests.compare import assert_same_rows, get_physical_plan
from tests.samples import make_df


def valuations(spark, ratios_by_sector):
    pairs = [
        (sector, pe_ratio)
        for sector, pe_ratios in ratios_by_sector.items()
        for pe_ratio in pe_ratios
    ]
    records = [("20250801", str(code), *pair) for code, pair in enumerate(pairs)]
    return make_df(spark, VALUATIONS, "target_date code sector per", records)


def test_sigma_clipping_removes_tiny_outliers_and_keeps_equal_values(spark):
    nearly_equal = [10.0] * 20 + [10.000000001]
    groups = {
        "near": nearly_equal,
        "last digit": [0.3] * 20 + [0.1 + 0.2],
        "far, then near": [*nearly_equal, 1e9],
        "equal": [0.1] * 21,
        "single": [5.0],
    }
    clipped_df = sectors.sigma_clip_pe_ratios(valuations(spark, groups))
    expected_counts = [(20, 1, 1), (20, 1, 1), (20, 2, 2), (21, 0, 0), (1, 0, 0)]
    expected = [(sector, *counts) for sector, counts in zip(groups, expected_counts)]
    assert_same_rows(
        clipped_df.select("sector", "kept_count", "removed_count", "rounds"), expected
    )


def test_ties_across_partitions_share_rank_without_sort_merge_join(spark, at_scale):
    groups = {"a": [1.0] * 3 + [2.0] * 200 + [3.0], None: [2.0] * 2 + [4.0] * 40}
    ranks_df = sectors.valuation_ranks(valuations(spark, groups))
    expected = [("a", 1.0, 1, 1), ("a", 2.0, 4, 4), ("a", 3.0, 206, 204)]
    expected += [(None, 2.0, 4, 1), (None, 4.0, 207, 3)]
    assert "SortMergeJoin" not in get_physical_plan(ranks_df)
    distinct_df = ranks_df.select(
        "sector", "per", "market_rank", "sector_rank"
    ).distinct()
    assert_same_rows(distinct_df, expected)
