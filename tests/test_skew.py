"""Test that skew handling distributes hot keys across partitions without changing results."""

import random
from datetime import date
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from snapgrid import STOCK_REPORT, Snapshots, build_report, long_table
from snapgrid.operators.columns import create_local_table
from snapgrid.operators.joins import (
    JoinKeyStats,
    SampledJoinKeyStats,
    align_snapshots,
    enrich,
)
from snapgrid.operators.lookups import lookup
from snapgrid.operators.ordering import sort_rows
from snapgrid.operators.periods import resolve_period
from snapgrid.operators.pivot import Pivot, pivot_by_date
from snapgrid.operators.repeats import subtract_rows
from snapgrid.operators.sizing import (
    ROWS_PER_TASK_KEY,
    bounded_partitions,
    estimate_task_count,
)
from snapgrid.operators.skew import PART_COLUMN, ROWS_PER_SALT_BUCKET_KEY
from snapgrid.plans.layout import sort_report
from snapgrid.session import settings
from snapgrid.sources.tables import LISTINGS, RATINGS, VALUATIONS
from tests.compare import assert_same_rows, get_physical_plan
from tests.samples import make_df

DATES = [date(2025, 8, day) for day in (1, 4, 5)]
KEYS = ["hot", "hot", "hot", "warm", "a", "b", "c", None]


def largest_share(rows):
    partition_sizes = [
        row[1] for row in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("seed", range(3))
def test_salted_joins_match_nested_loop_reference(spark, at_scale, seed):
    rng = random.Random(seed)
    tables = [
        [(rng.choice(KEYS), rng.randrange(4)) for _ in range(n)] for n in (25, 12, 8)
    ]

    def find_matches(key, table):
        return [
            value for row_key, value in table if key is not None and row_key == key
        ] or [None]

    expected = [
        (key, value, *fact_values)
        for key, value in tables[0]
        for fact_values in product(
            find_matches(key, tables[1]), find_matches(key, tables[2])
        )
    ]
    base_df, *fact_dfs = (
        create_local_table(spark, t, f"k string, v{i} int")
        for i, t in enumerate(tables)
    )
    assert_same_rows(enrich(base_df, fact_dfs, ["k"]), expected)


@pytest.mark.parametrize("seed", range(3))
def test_salted_pivot_returns_each_combination_once(spark, at_scale, seed):
    rng = random.Random(seed)
    records = [
        (rng.choice(KEYS), rng.choice(DATES), rng.randrange(4)) for _ in range(40)
    ]

    def get_values(key, day):
        return [value for *row_key, value in records if row_key == [key, day]] or [None]

    expected = [
        (key, *cells)
        for key in {key for key, _, _ in records}
        for cells in product(*(get_values(key, day) for day in DATES))
    ]
    df = create_local_table(spark, records, "k string, day date, v int")
    snapshot_dfs = [
        df.where(F.col("day") == day).selectExpr("k", f"v AS v{day.day}")
        for day in DATES
    ]
    assert_same_rows(pivot_by_date(df, ["k"], "day", DATES, ["v"]), expected)
    assert_same_rows(align_snapshots(snapshot_dfs, ["k"]), expected)


def test_join_pivot_and_sort_distribute_hot_key_across_partitions(spark, at_scale):
    df = spark.range(0, 9000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, id, -1) AS k", f"DATE '{DATES[0]}' AS day", "1 AS v"
    )
    fact_dfs = [df.select("k", F.col("v").alias(name)).distinct() for name in "ab"]
    with settings(spark, {ROWS_PER_SALT_BUCKET_KEY: "200"}):
        joined_df = enrich(df, fact_dfs, ["k"]).where("a = b")
        pivoted_df = pivot_by_date(df, ["k"], "day", DATES, ["v"])
    assert largest_share(df.repartition("k")) > 2 / 3
    assert max(map(largest_share, [joined_df, pivoted_df, sort_rows(df, ["k"])])) < 0.4


def test_long_table_salts_sampled_hot_key_and_keeps_null_codes(spark, at_scale):
    listings_df = spark.range(0, 9000, numPartitions=12).selectExpr(
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN '20250832' ELSE '20250801' END AS target_date",
        "if(id % 10 = 9, NULL, 'hot') AS code",
        "string(id) AS name",
    )
    day = 20250801
    prices = [(day, "hot", 1.0), (day, "hot", 2.0), (day, None, 3.0), (0, "hot", 4.0)]
    valuations_df = create_local_table(
        spark, prices, "target_date int, code string, price double"
    )
    with settings(spark, {ROWS_PER_SALT_BUCKET_KEY: "200"}):
        long_df = long_table(listings_df, valuations_df)
    assert largest_share(long_df) < 0.4
    assert_same_rows(
        long_df.groupBy("price").count(), [(1.0, 8098), (2.0, 8098), (None, 900)]
    )


def test_aqe_skew_join_applies_to_lookup_on_unmaterialized_aggregate(spark, at_scale):
    low_thresholds = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    df = spark.range(0, 90000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, id, NULL) AS k", "id"
    )
    with settings(spark, low_thresholds):
        joined_df = lookup(df, df.groupBy("k").count(), ["k"])
        assert joined_df.toArrow().num_rows == 90000
    assert "skew=true" in get_physical_plan(joined_df)


def test_pivot_distributes_moderate_duplicates_with_high_fan_out(spark, at_scale):
    df = create_local_table(
        spark, list(product([1], DATES, range(30))), "k int, day date, v int"
    )
    with settings(spark, {ROWS_PER_SALT_BUCKET_KEY: "50"}):
        wide_df = pivot_by_date(df, ["k"], "day", DATES, ["v"])
    assert largest_share(wide_df) < 0.4
    assert_same_rows(wide_df, product([1], range(30), range(30), range(30)))


def test_fan_out_over_many_dates_is_balanced_before_and_after_sort(spark):
    days = resolve_period("20250801-0817").days()
    listings = [(f"{day:%Y%m%d}", "1") for day in days]
    prices = [(*key, price) for key in listings for price in (1.0, 2.0)]
    sources = Snapshots(
        make_df(spark, LISTINGS, "target_date code", listings),
        make_df(spark, VALUATIONS, "target_date code price", prices),
        make_df(spark, RATINGS, "target_date code", []),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = build_report(sources, days)
        for df in (report_df, sort_report(report_df, STOCK_REPORT)):
            row_partitions = df.select(
                F.spark_partition_id(), F.xxhash64(*df.columns)
            ).toPandas()
            assert len(row_partitions) == row_partitions.iloc[:, 1].nunique() == 2**17
            assert row_partitions.iloc[:, 0].value_counts(normalize=True).max() < 0.4


def test_key_stats_distinguish_many_names_per_code_from_duplicate_entities(spark):
    distinct_name_rows = [(day, "wide", str(n)) for day in DATES for n in range(50)]
    duplicate_rows = [(day, "deep", "x") for day in DATES for _ in range(2)]
    base_df = create_local_table(
        spark, distinct_name_rows + duplicate_rows, "day date, code string, name string"
    )
    fact_df = create_local_table(
        spark, [(DATES[0], "deep")] * 3, "day date, code string"
    )
    with settings(spark, {ROWS_PER_SALT_BUCKET_KEY: "10"}):
        stats = JoinKeyStats.take([base_df, fact_df], ["day", "code"], ["code", "name"])
    assert stats.fan_out == 6 * 2 * 2
    assert_same_rows(stats.hot.table.select("day", "code"), product(DATES, ["wide"]))


@pytest.mark.parametrize("row_group, is_shuffled", [(100, False), (4000, True)])
def test_key_stats_aggregate_single_file_across_multiple_tasks(
    spark, tmp_path, monkeypatch, row_group, is_shuffled
):
    keys = pa.table(
        {"day": [n % 2 for n in range(4000)], "code": [n // 4 for n in range(4000)]}
    )
    pq.write_table(keys, tmp_path / "keys.parquet", row_group_size=row_group)
    base_df = spark.read.parquet(str(tmp_path))
    original_group_by = type(base_df).groupBy
    recorded_calls = []

    def spy_group_by(rows, *cols):
        if PART_COLUMN in map(str, cols):
            recorded_calls.append(
                (largest_share(rows) < 0.15, "Exchange" in get_physical_plan(rows))
            )
        return original_group_by(rows, *cols)

    monkeypatch.setattr(type(base_df), "groupBy", spy_group_by)
    single_split_config = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, {ROWS_PER_TASK_KEY: "200", **single_split_config}):
        stats = JoinKeyStats.take([base_df], ["day", "code"], ["code"])
    assert recorded_calls == [(True, is_shuffled)]
    assert (stats.hot, stats.fan_out, stats.repeated.count()) == (None, 2 * 2, 2000)


@pytest.mark.parametrize("length, copies", [(0, 1), (400, 1), (400, 40)])
def test_sampled_key_stats_count_all_rows_with_or_without_hot_keys(
    spark, length, copies
):
    df = spark.range(length).selectExpr(f"if(id < {copies}, NULL, id) AS k")
    with settings(spark, {ROWS_PER_SALT_BUCKET_KEY: "10", ROWS_PER_TASK_KEY: "2"}):
        stats = SampledJoinKeyStats.take([df], ["k"])
        assert stats.tasks == estimate_task_count([df])
    assert_same_rows(
        stats.hot.table.select("k") if stats.hot else [], [(None,)] * (copies > 1)
    )


@pytest.mark.parametrize("rows_per_lane, large", [("5", [None]), ("6", [])])
def test_large_entities_match_with_and_without_summary(spark, rows_per_lane, large):
    records = (
        [(None, DATES[0], "old")] * 3
        + [(None, DATES[1], None)] * 2
        + [("a", DATES[2], "")]
    )
    df = create_local_table(spark, records, "k string, day date, v string")
    pivot = Pivot("day", DATES, [])
    with settings(spark, {ROWS_PER_SALT_BUCKET_KEY: rows_per_lane}):
        summary = pivot.summarize(df, ["k"], ["v"])
        results = [
            pivot.large_entities(df, ["k"], summary_arg)
            for summary_arg in (summary, None)
        ]
    from_summary, from_count = (
        hot_keys.table.collect() if hot_keys else [] for hot_keys in results
    )
    assert from_summary == from_count
    assert [row["k"] for row in from_count] == large
    assert_same_rows(summary.rows.select("k", "day", "v"), records[-2:])


def test_bounded_partitions_keep_hot_key_distributed(spark):
    df = spark.range(0, 2400, numPartitions=12).selectExpr("'hot' AS k", "id")
    with settings(spark, {ROWS_PER_TASK_KEY: "50"}), bounded_partitions(
        df, ["k"], 48
    ) as bounded_df:
        assert bounded_df.rdd.getNumPartitions() == 48
        assert largest_share(bounded_df) < 0.4
        assert_same_rows(bounded_df, df)


def test_pivot_combinations_are_distinct_across_batches(spark):
    df = create_local_table(
        spark, list(product([1], DATES, range(20))), "k int, day date, v int"
    )
    wide_df = Pivot("day", DATES, ["v"]).whole(df, ["k"], ["k"])
    assert_same_rows(wide_df, product([1], range(20), range(20), range(20)))


def test_pivot_raises_on_too_many_combinations(spark):
    days = resolve_period("20250101-0331").days()
    df = create_local_table(
        spark, list(product([1], days, range(2))), "k int, day date, v int"
    )
    with pytest.raises(PySparkException, match="too many combinations"):
        pivot_by_date(df, ["k"], "day", days, ["v"]).collect()


def test_subtract_rows_removes_one_occurrence_per_row(spark):
    df = create_local_table(spark, [(1,)] * 5000 + [(None,), (None,), (2,)], "v int")
    to_remove_df = create_local_table(spark, [(1,), (None,), (2,), (3,)], "v int")
    assert_same_rows(subtract_rows(df, to_remove_df), [(1,)] * 4999 + [(None,)])
