"""Test ordering, smoothing and connected components against Python, with groups spanning partitions."""

import random
import statistics
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import Window

from snapgrid.operators.columns import create_local_table
from snapgrid.operators.components import find_connected_components
from snapgrid.operators.ordering import (
    with_position_and_successor,
    compute_medians,
    nulls_last,
    number_rows,
    top_n_per_group,
    value_counts,
)
from snapgrid.operators.smoothing import with_exponential_smoothing
from tests.compare import assert_same_rows, get_physical_plan

_rng = random.Random(0)
GROUPS = {
    "spread": [_rng.uniform(-5, 5) for _ in range(300)],
    "tied": [float(_rng.randrange(3)) for _ in range(101)],
    "halves": [1.0, 1.0, 4.0, 4.0],
    None: [7.0],
}


@pytest.fixture
def values(spark, at_scale):
    records = [(group, value) for group, numbers in GROUPS.items() for value in numbers]
    return create_local_table(
        spark, [*records, ("tied", None), ("void", None)], "g string, v double"
    )


def test_medians_are_exact(values):
    expected = [
        (g, len(numbers), statistics.median(numbers)) for g, numbers in GROUPS.items()
    ]
    assert_same_rows(compute_medians(values, ["g"], "v"), expected)


def test_value_counts_include_cumulative_and_total_counts(values):
    expected = [
        (
            group,
            value,
            numbers.count(value),
            sum(n < value for n in numbers),
            len(numbers),
        )
        for group, numbers in GROUPS.items()
        for value in set(numbers)
    ]
    counts_df = value_counts(values, ["g"], "v")
    assert_same_rows(counts_df.select("g", "v", "n", "n_below", "n_total"), expected)


def test_rows_are_numbered_without_gaps(values):
    sorted_values = [
        *sorted(value for numbers in GROUPS.values() for value in numbers),
        None,
        None,
    ]
    numbered_df = number_rows(values.select("v"), nulls_last(["v"]))
    assert_same_rows(numbered_df.select("position", "v"), enumerate(sorted_values, 1))


def test_successors_are_found_across_partitions(values):
    expected = [
        (group, value, position, successor)
        for group, numbers in GROUPS.items()
        for position, (value, successor) in enumerate(
            pairwise([*sorted(set(numbers)), None]), 1
        )
    ]
    result_df = with_position_and_successor(
        values.filter("v IS NOT NULL").distinct(), ["g"], ["v"]
    )
    assert_same_rows(result_df.select("g", "v", "position", "successor.v"), expected)


def test_top_n_applies_partial_limit_before_shuffle(values):
    top_df = top_n_per_group(values.filter("v IS NOT NULL"), ["g"], ["v"], 2, "place")
    expected = [
        (g, v, rank) for g in GROUPS for rank, v in enumerate(sorted(GROUPS[g])[:2], 1)
    ]
    assert "2, Partial" in get_physical_plan(top_df)
    assert_same_rows(top_df, expected)


@pytest.mark.parametrize("weight", [0.2, 0.001, 1.0])
def test_smoothing_matches_recurrence_on_long_series(spark, weight):
    series = [1e200, *(random.Random(step).uniform(1, 2) for step in range(5000))]
    expected = accumulate(
        series, lambda acc, value: weight * value + (1 - weight) * acc
    )
    df = create_local_table(
        spark, [(0, *pair) for pair in enumerate(series)], "g int, t int, v double"
    )
    smoothed_df = with_exponential_smoothing(
        df, Window.partitionBy("g").orderBy("t"), "v", weight, "s"
    )
    assert_same_rows(smoothed_df.select("t", "s"), enumerate(expected))


def test_connected_components_handle_long_chains_cycles_and_stars(spark):
    chain_nodes = random.Random(0).sample(range(300), 300)
    cycle_edges = [(401, 400), (400, 402), (402, 401), (401, 400), (500, 500)]
    star_edges = [(999, leaf) for leaf in range(600, 700)]
    roots_df = find_connected_components(
        create_local_table(
            spark, [*pairwise(chain_nodes), *cycle_edges, *star_edges], "a int, b int"
        )
    )
    expected = [(node, 0) for node in range(1, 300)] + [(401, 400), (402, 400)]
    assert_same_rows(
        roots_df, expected + [(node, 600) for node in [*range(601, 700), 999]]
    )
