"""Tests for export output, including after empty, invalid and interrupted runs."""

import csv
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from snapgrid import (
    CsvSheet,
    build_report,
)
from snapgrid.operators.columns import create_local_table
from snapgrid.operators.periods import with_valid_dates
from snapgrid.reports import jobs
from snapgrid.reports.backfill import WeeklyReports
from snapgrid.reports.rolling import RollingReport
from snapgrid.session import settings
from snapgrid.sinks.partitioned import PartitionedTable
from tests.compare import assert_same_rows, with_read_counter, get_data_file_mtimes
from tests.samples import make_small_market, write_tables

FIRST_WEEK = date(2025, 7, 28)
SECOND_WEEK = date(2025, 8, 4)


@pytest.fixture(scope="module")
def market(spark):
    return make_small_market(spark)


def read_sheet_rows(sheet_dir):
    """Read CSV part files without Spark and return their shared header and all rows in file order."""
    headers, rows = set(), []
    for part_path in sorted(Path(sheet_dir).glob("part-*")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        headers.add(tuple(header))
        rows += records
    (header,) = headers
    return header, rows


def test_sheet_round_trips_text_and_distinguishes_null_from_empty(spark, tmp_path):
    rng, special_chars = random.Random(0), '"",,\\\n\r \t#a\'\0\ufeff\x1a\x85𠮷'

    def make_cell():
        text = "".join(rng.choices(special_chars, k=rng.randint(0, 5)))
        return text if rng.random() < 0.85 else None

    records = [
        ("x" * 100_000, None, ""),
        *((make_cell(), make_cell(), make_cell()) for _ in range(5000)),
    ]
    sheet = CsvSheet(str(tmp_path))
    sheet.replace(create_local_table(spark, records, "a string, b string, c string"))
    assert_same_rows(sheet.read(spark), records)
    assert_same_rows(
        read_sheet_rows(tmp_path)[1], [[text or "" for text in row] for row in records]
    )


@pytest.mark.parametrize(
    "records", [[], [(None, None), ("", "a.b"), ("", "a.b"), ("x\ny", "`")]]
)
def test_sheet_read_with_explicit_header_skips_schema_inference(
    spark, tmp_path, records
):
    sheet = CsvSheet(str(tmp_path))
    header = ["コード", "a.b"]
    sheet.replace(create_local_table(spark, records, "`コード` string, `a.b` string"))
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    df = sheet.read(spark, header)

    assert set(tracker.getJobIdsForGroup()) <= job_ids_before
    assert df.schema == sheet.read(spark).schema
    assert_same_rows(df, records)
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        sheet.read(spark, header[::-1]).collect()


def test_single_day_export_rejects_date_range(spark, awkward_dir):
    with pytest.raises(ValueError, match="single day"):
        jobs.export_single_day(spark, awkward_dir, "20250804-0805")


def test_export_preserves_raw_values(spark, tmp_path):
    # Synthetic raw input, with some deliberately malformed lines.
    csv_lines = [
        '20250916,7,Tech,"1,234.0円",--,NaN,100,,',
        "20250916,7,cut",
        "20250918,7,,1,,,,,",
    ]
    json_lines = [
        '{"target_date":20250917,"code":"7","scale":1,"scale":4.50,"risk":[0, 1],"trend":null}',
        '{"code":"7","target_date":"20250916","rating":"\\u0041","sales":1e3,"x":{"risk":1}}',
        '{"target_date":"20250916","code":7,"scale":9}',
        '{"target_date":"20250916","code":"7","scale":9',
    ]
    records = {
        "listings": [
            {"target_date": f"202509{day}", "code": "7"} for day in (15, 16, 17)
        ],
        "valuation_lines": [{"raw_line": line} for line in csv_lines],
        "rating_lines": [{"raw_line": line} for line in json_lines],
    }
    data_dir = write_tables(tmp_path / "data", records)
    output_dir = str(tmp_path / "sheet")
    cells_df = jobs.export_values_as_delivered(spark, data_dir, output_dir)
    first_day_values = dict(
        price="1,234.0円",
        per="--",
        yield_rate="NaN",
        pbr="100",
        rating="A",
        sales="1e3",
    )
    expected = [
        (date(2025, 9, 16), "7", "", "Tech", *cell) for cell in first_day_values.items()
    ]
    second_day_values = dict(scale="4.50", risk="[0, 1]")
    expected += [
        (date(2025, 9, 17), "7", "", "", *cell) for cell in second_day_values.items()
    ]
    assert_same_rows(cells_df, expected)
    assert {row[0] for row in read_sheet_rows(output_dir)[1]} == {"20250917,20250916"}

    mtimes_before = get_data_file_mtimes(output_dir)
    jobs.export_values_as_delivered(
        spark, write_tables(tmp_path / "empty", {}), output_dir
    )
    assert get_data_file_mtimes(output_dir) == mtimes_before


def test_backfill_rewrites_only_incomplete_weeks_and_weeks_with_new_dates(
    spark, market, tmp_path
):
    reports = WeeklyReports(spark, str(tmp_path))
    assert reports.backfill(market.within("20250701-0804")) == {
        FIRST_WEEK: 5,
        SECOND_WEEK: 4,
    }
    first_week_dir, second_week_dir = (
        Path(reports.sheet(week).path) for week in (FIRST_WEEK, SECOND_WEEK)
    )
    mtimes_before = get_data_file_mtimes(first_week_dir)

    assert reports.backfill(market) == {SECOND_WEEK: 5}
    assert reports.backfill(market) == {}

    (second_week_dir / "_finished").unlink()
    (second_week_dir / "part-99999-left-over.csv").write_text("id\n1\n")
    assert reports.finished_weeks() == [FIRST_WEEK]
    assert reports.backfill(market) == {SECOND_WEEK: 5}
    assert len(read_sheet_rows(second_week_dir)[1]) == 5
    assert get_data_file_mtimes(first_week_dir) == mtimes_before


def test_backfill_scans_fact_table_and_staged_week_only_twice(
    spark, market, tmp_path, monkeypatch
):
    fact_reads, staged_reads = (spark.sparkContext.accumulator(0) for _ in range(2))
    original_read = PartitionedTable.read
    monkeypatch.setattr(
        PartitionedTable,
        "read",
        lambda *args: with_read_counter(original_read(*args), "name", staged_reads),
    )
    sources = market._replace(
        ratings=with_read_counter(market.ratings, "scale", fact_reads)
    )
    WeeklyReports(spark, str(tmp_path)).backfill(sources)

    scan_counts = (
        fact_reads.value / market.ratings.count(),
        staged_reads.value / market.listings.count(),
    )
    assert scan_counts == (2, 2)


def test_backfill_handles_min_and_max_dates(spark, tmp_path):
    listings = [{"target_date": day, "code": "1"} for day in ("00010101", "99991231")]
    weeks_df = jobs.export_weekly_backfill(
        spark, write_tables(tmp_path, {"listings": listings})
    )
    expected = [
        (date.min, "00010101", 27, 1, 0),
        (date(9999, 12, 27), "99991231", 27, 1, 0),
    ]
    assert_same_rows(weeks_df, expected)


def test_rolling_report_advance_is_incremental_and_idempotent(spark, market, tmp_path):
    RollingReport(spark, str(tmp_path), 2).add(market.within("20250731-0801"))
    new_day = date(2025, 8, 4)
    altered_name = F.expr("if(target_date = '20250804', name, 'changed since')")
    sources = market._replace(listings=market.listings.withColumn("name", altered_name))
    expected = build_report(market, [date(2025, 8, 1), new_day])

    for _ in range(2):
        report = RollingReport(spark, str(tmp_path), 2)
        report.advance(sources, new_day)
        assert report.target.read(spark).columns == expected.columns
        assert_same_rows(report.target.read(spark), expected)
