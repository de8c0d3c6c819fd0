"""Tests for the wide report's rows, column layout and query plan."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from snapgrid import (
    STOCK_REPORT,
    MissingColumnsError,
    ReportSpec,
    Snapshots,
    build_report,
    long_table,
    read_snapshots,
    reshape,
)
from snapgrid.operators import ordering
from snapgrid.operators.calendar import collect_snapshot_dates
from snapgrid.operators.columns import create_local_table
from snapgrid.operators.periods import resolve_period
from snapgrid.operators.sizing import ROWS_PER_TASK_KEY
from snapgrid.plans.layout import (
    build_column_dictionary,
    paginate,
    sort_report,
    unpivot_report,
)
from snapgrid.plans.long_table import build_long_table_for_pivot
from snapgrid.reports import jobs, steps
from snapgrid.session import settings
from snapgrid.sources.tables import LISTINGS, SNAPSHOT_TABLES, VALUATIONS
from tests.compare import assert_same_rows, get_physical_plan
from tests.samples import make_df, make_small_market

DATES = [date(2025, 8, 1), date(2025, 8, 4)]
SELECTED_COLUMNS = "コード 企業名 セクター 株価_20250804 規模_20250804 株価_20250801 規模_20250801 ref_url_1".split()
EXPECTED_ROWS = [
    ("1001", "Alpha", "Tech", 101.5, 4, 100.0, 3, "a2"),
    ("1002", "Beta", "Bank", None, None, 50.0, None, None),
    ("1002", "Beta", None, None, 2, None, None, None),
    ("1003", "Gamma", "Food", None, None, 10.0, None, "g2"),
    ("1003", "GammaHD", "Food", 11.0, None, None, None, "g2"),
    ("1005", "Eps", None, None, 5, None, 1, "e2"),
    ("130A", "Delta", "Tech", None, None, 12345678.9, None, "d1"),
]


@pytest.fixture(scope="module")
def market(spark):
    return make_small_market(spark)


def test_name_changes_and_missing_valuations_produce_separate_rows(market):
    report = sort_report(build_report(market, DATES), STOCK_REPORT)
    assert report.select("日付", *SELECTED_COLUMNS).collect() == [
        ("20250804,20250801", *r) for r in EXPECTED_ROWS
    ]


def test_column_order_is_keys_then_metrics_by_descending_date_then_urls(market):
    columns = build_report(market, DATES).columns
    assert len(columns) == 7 + 20 * len(DATES)
    assert columns[:6] == [
        "日付",
        "コード",
        "企業名",
        "セクター",
        "株価_20250804",
        "予想PER_20250804",
    ]
    assert columns[23:25] == ["テクニカル_20250804", "株価_20250801"]
    assert columns[-3:] == ["ref_url_1", "ref_url_2", "ref_url_3"]
    dictionary_df = build_column_dictionary(
        market.on(DATES).listings, STOCK_REPORT
    ).orderBy("position")
    assert [row.header for row in dictionary_df.collect()] == columns


def test_order_and_sort_steps_preserve_metrics_and_duplicates(spark, market, tmp_path):
    conflicting_df = market.valuations.filter("code = '1001'").withColumn(
        "price", F.lit(1.0)
    )
    sources = market._replace(valuations=market.valuations.union(conflicting_df))
    for table, df in zip(SNAPSHOT_TABLES, sources):
        df.write.parquet(table.location(tmp_path))
    report = build_report(sources, collect_snapshot_dates(sources.listings)).drop(
        "日付"
    )

    ordered_df = steps.order_columns(spark, str(tmp_path))
    assert ordered_df.columns[3:5] == ["price_20250805", "per_20250805"]
    assert_same_rows(ordered_df, report)
    numbered_rows = (
        steps.sort_report(spark, str(tmp_path)).orderBy("position").collect()
    )
    keys = [row[:3] for row in sort_report(report, STOCK_REPORT).collect()]
    assert [(row.position, row[:3]) for row in numbered_rows] == list(
        enumerate(keys, 1)
    )
    assert keys.count(("1001", "Alpha", "Tech")) == 8


def test_rows_are_numbered_before_pivot_columns_are_expanded(
    spark, market, tmp_path, monkeypatch
):
    for table, source_df in zip(SNAPSHOT_TABLES, market):
        source_df.write.parquet(table.location(tmp_path))
    column_counts = []
    original_materialize = ordering.materialize

    def materialize_spy(df):
        column_counts.append(len(df.columns))
        return original_materialize(df)

    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    numbered_df = steps.sort_report(spark, str(tmp_path))
    assert numbered_df.columns == [
        *steps.localize_headers(spark, str(tmp_path)).columns,
        "position",
    ]
    assert max(column_counts) < len(STOCK_REPORT.metrics)


def test_duplicate_keys_produce_cartesian_product_across_dates(spark, market):
    duplicate_rows = [
        ("20250801", "1001", "Tech", 1.0),
        ("20250804", "1001", "Tech", 2.0),
    ]
    duplicates_df = make_df(
        spark, VALUATIONS, "target_date code sector price", duplicate_rows
    )
    valuations = market.valuations.union(duplicates_df)
    report = build_report(market._replace(valuations=valuations), DATES).filter(
        "`コード` = '1001'"
    )
    prices = report.select("株価_20250801", "株価_20250804")
    assert_same_rows(prices, [(100.0, 101.5), (100.0, 2.0), (1.0, 101.5), (1.0, 2.0)])


def test_null_codes_never_join_but_are_grouped_together(spark, market):
    listing_rows = [
        ("20250801", "x", "u9"),
        ("20250804", "x", "u1"),
        ("20250804", "y", "u2"),
    ]
    sources = Snapshots(
        make_df(spark, LISTINGS, "target_date name nikkeiurl", listing_rows),
        make_df(
            spark, VALUATIONS, "target_date sector price", [("20250801", "Tech", 1.0)]
        ),
        market.ratings,
    )
    report = build_report(sources, DATES).select(
        "企業名", "セクター", "株価_20250801", "ref_url_1"
    )
    assert_same_rows(report, [("x", None, None, "u2"), ("y", None, None, "u2")])


def test_integer_dates_produce_same_report(market):
    int_date_dfs = [
        df.withColumn("target_date", F.expr("int(target_date)")) for df in market
    ]
    assert_same_rows(
        build_report(Snapshots(*int_date_dfs), DATES).select(*SELECTED_COLUMNS),
        EXPECTED_ROWS,
    )


def test_error_lists_missing_key_and_url_columns_in_order(market):
    with pytest.raises(MissingColumnsError) as exc_info:
        reshape(long_table(*market).drop("sector", "ref_url_2", "name", "price"))
    assert exc_info.value.names == ["name", "ref_url_2", "sector"]


def test_missing_metrics_are_skipped_and_unknown_columns_dropped(market):
    long_df = long_table(*market.on(DATES)).drop("price").withColumn("note", F.lit("x"))
    columns = reshape(long_df).columns
    assert len(columns) == 45
    assert not [name for name in columns if name.startswith(("株価", "note"))]


def test_custom_report_includes_only_metrics_present_in_source(spark, market, tmp_path):
    market.listings.write.parquet(LISTINGS.location(tmp_path))
    market.valuations.drop("pbr").write.parquet(VALUATIONS.location(tmp_path))
    metrics = ["pbr", "price:Close", "per"]
    report = jobs.custom_metric_report(spark, str(tmp_path), "20250803-0804", metrics)
    assert report.columns[4:-3] == ["Close_20250804", "per_20250804"]
    fixed_dates_df = jobs.custom_metric_report(
        spark, str(tmp_path), "20250803-0804", metrics, ["20250803"]
    )
    metric_columns = [
        "Close_20250804",
        "per_20250804",
        "Close_20250803",
        "per_20250803",
    ]
    assert (fixed_dates_df.columns[4:-3], fixed_dates_df.first().period) == (
        metric_columns,
        "20250804",
    )


def test_empty_date_selection_keeps_fixed_columns(market):
    report = build_report(market, [])
    assert (len(report.columns), report.count()) == (7, 0)


def test_pivot_round_trips_with_special_characters_in_labels(spark):
    spec = ReportSpec(
        ["shop"], ["a.b", "c"], {"a.b": "c", "c": "x `y`.z"}, date_column="day"
    )
    rows = [(DATES[0], 1, 1.5, "p"), (DATES[1], 1, 2.5, "q")]
    report = reshape(
        create_local_table(spark, rows, "day date, shop int, `a.b` double, c string"),
        spec,
    )
    assert report.columns[:3] == ["shop", "c_20250804", "x `y`.z_20250804"]
    assert_same_rows(unpivot_report(report, spec), rows)


def test_spec_rejects_colliding_labels_and_invalid_latest_keys():
    with pytest.raises(ValueError, match="different labels"):
        ReportSpec(["code"], ["a", "b"], {"a": "B"})
    with pytest.raises(ValueError, match="latest_keys"):
        replace(STOCK_REPORT, latest_keys=("price",))


def test_pagination_follows_report_sort_order(market, at_scale):
    pages = paginate(
        build_report(market, DATES).select(*SELECTED_COLUMNS),
        STOCK_REPORT,
        rows_per_page=3,
    )
    expected = [
        (*row, i + 1, i // 3 + 1, i % 3 + 1) for i, row in enumerate(EXPECTED_ROWS)
    ]
    assert_same_rows(pages, expected)


def test_skewed_key_is_spread_across_partitions_without_shuffle_after_pivot(
    spark, at_scale
):
    long_df = spark.range(3000).selectExpr(
        "DATE '2025-08-01' + int(id % 2) AS day",
        "'hot' AS code",
        "id AS name",
        "id AS url",
        "id",
    )
    spec = ReportSpec(["code", "name"], ["id"], {}, ["url"], ["code"], "day")
    report = reshape(long_df, spec)
    partition_sizes = report.groupBy(F.spark_partition_id(), "url").count().collect()

    assert {row.url for row in partition_sizes} == {2999}
    assert max(row["count"] for row in partition_sizes) < 1200
    post_pivot_plan, _ = get_physical_plan(report).split("ObjectHashAggregate", 1)
    assert "SortMergeJoin" in post_pivot_plan and "Exchange" not in post_pivot_plan


def test_partition_count_scales_with_row_count(spark, market):
    listings = spark.range(4000).selectExpr(
        "if(id % 2 = 0, '20250801', '20250804') AS target_date",
        *[f"string(id) AS {name}" for name in market.listings.columns[1:]],
    )
    with settings(
        spark, {ROWS_PER_TASK_KEY: "200", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        report = build_report(market._replace(listings=listings), DATES)
        partition_counts = re.findall(
            r"hashpartitioning\(target_date.*, (\d+)\)", get_physical_plan(report)
        )
        partition_sizes = report.groupBy(F.spark_partition_id()).count().collect()

    assert len(partition_counts) == 3 and min(map(int, partition_counts)) >= 20
    assert sum(row["count"] for row in partition_sizes) == 4000
    assert max(row["count"] for row in partition_sizes) < 300


def test_skewed_key_uses_more_partitions_as_input_grows(spark, market):
    listings = spark.range(4000).selectExpr(
        "'20250801' AS target_date",
        "'hot' AS code",
        *[f"string(id) AS {name}" for name in market.listings.columns[2:]],
    )
    with settings(
        spark, {ROWS_PER_TASK_KEY: "100", "spark.sql.shuffle.partitions": "1"}
    ):
        report = build_report(market._replace(listings=listings), DATES)
        partition_sizes = (
            report.groupBy(F.spark_partition_id(), "ref_url_1").count().collect()
        )

    assert {row.ref_url_1 for row in partition_sizes} == {"999"}
    assert sum(row["count"] for row in partition_sizes) == 4000
    assert max(row["count"] for row in partition_sizes) < 400


@pytest.mark.parametrize("step", ["localize_headers", "order_columns", "pivot_by_date"])
def test_layout_steps_scale_shuffle_partitions_with_row_count(
    spark, market, tmp_path, step
):
    for table, df in zip(SNAPSHOT_TABLES, market):
        df.write.parquet(table.location(tmp_path))
    with settings(
        spark, {ROWS_PER_TASK_KEY: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        plan = get_physical_plan(getattr(steps, step)(spark, str(tmp_path)))
    partition_counts = [
        int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
    ]
    assert (
        len(partition_counts) > len(market)
        and min(partition_counts) >= market.listings.count()
    )


def test_pivot_columns_are_expanded_only_in_final_projection(market):
    operators = re.split(r"\n\(\d+\) ", get_physical_plan(build_report(market, DATES)))
    pivot_column_operators = [
        text.split()[0] for text in operators if "_20250801#" in text
    ]
    assert pivot_column_operators == ["Project", "AdaptiveSparkPlan"]


@pytest.mark.parametrize("name_count, is_large", [(12, False), (1, True)])
def test_entity_is_flagged_large_based_only_on_its_own_duplicates(
    spark, market, name_count, is_large
):
    listing_rows = [
        (f"202508{day:02}", None, str(day % name_count)) for day in range(1, 13)
    ] * 2
    sources = market._replace(
        listings=make_df(spark, LISTINGS, "target_date code name", listing_rows)
    )
    assert build_long_table_for_pivot(sources, STOCK_REPORT.entity_keys)[1] == is_large


def test_plan_does_not_grow_with_date_count(spark, awkward_dir):
    def get_plan_operators(period):
        report = build_report(
            read_snapshots(spark, awkward_dir), resolve_period(period).days()
        )
        return re.findall(
            r"\n\(\d+\) (\w*(?:Join|Exchange|Scan|Python))", get_physical_plan(report)
        )

    assert get_plan_operators("20250801-0802") == get_plan_operators("20250801-0831")
