"""Tests for date keys, date range specs and date filters."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from snapgrid.functions.dates import date_key, format_period_label, try_key_to_date
from snapgrid.operators.calendar import collect_snapshot_dates
from snapgrid.operators.columns import create_local_table
from snapgrid.operators.periods import (
    filter_by_period,
    filter_by_dates,
    resolve_period,
    split_at_date,
    with_date_ranges,
    with_valid_dates,
)
from tests.compare import assert_same_rows, get_physical_plan

RANGES = {
    "20250825": (date(2025, 8, 25), date(2025, 8, 25), 1),
    "20250801-20250831": (date(2025, 8, 1), date(2025, 8, 31), 31),
    "20250801-0831": (date(2025, 8, 1), date(2025, 8, 31), 31),
    "\t20250801\u3000- 0831\n": (date(2025, 8, 1), date(2025, 8, 31), 31),
    "20241228-20250105": (date(2024, 12, 28), date(2025, 1, 5), 9),
    "20251228-0105": (date(2025, 12, 28), date(2025, 1, 5), 0),
    "20240201-0229": (date(2024, 2, 1), date(2024, 2, 29), 29),
    "00010101-99991231": (date.min, date.max, 3652059),
}
MALFORMED_SPECS = [
    *(
        "",
        " ",
        "20250230",
        "20250201-0229",
        "2025825",
        "2025-08-01",
        "20250801-",
        "-0831",
    ),
    *(
        "20250801--0831",
        "2025 0801",
        "２０２５０８０１",
        "00000101",
        "\u200b20250801",
        "2025W321",
    ),
]


def test_with_date_ranges_parses_valid_specs_and_returns_null_otherwise(spark):
    specs_df = create_local_table(
        spark, [(spec,) for spec in [*RANGES, *MALFORMED_SPECS, None]], "spec string"
    )
    expected = [(spec, *bounds) for spec, bounds in RANGES.items()]
    expected += [(spec, None, None, None) for spec in [*MALFORMED_SPECS, None]]
    assert_same_rows(with_date_ranges(specs_df, "spec"), expected)


@pytest.mark.parametrize("spec", RANGES)
def test_resolve_period_matches_column_parsing(spec):
    period = resolve_period(spec)
    assert period == RANGES[spec][:2]
    assert resolve_period(str(period)) == period


@pytest.mark.parametrize("spec", MALFORMED_SPECS)
def test_resolve_period_rejects_malformed_spec(spec):
    with pytest.raises(ValueError, match="Invalid date range"):
        resolve_period(spec)


def test_date_keys_match_gregorian_calendar(spark):
    def make_expected_row(year, month, day):
        key = f"{year:04}{month:02}{day:02}"
        try:
            return key, date(year, month, day), key
        except ValueError:
            return key, None, None

    years = (0, 1, 4, 1582, 1900, 2000, 2024, 2025, 9999)
    cases = [
        make_expected_row(*date_parts)
        for date_parts in product(years, range(14), range(33))
    ]
    cases += [make_expected_row(year, 2, 29) for year in range(10000)]
    parsed_date = try_key_to_date(F.col("key"))
    keys_df = create_local_table(spark, cases, "key string")
    assert_same_rows(keys_df.select("key", parsed_date, date_key(parsed_date)), cases)


@pytest.mark.parametrize("stored", ["key", "int(key)", "try_to_date(key, 'yyyyMMdd')"])
def test_date_filters_are_pushed_down_for_each_supported_type(spark, tmp_path, stored):
    keys = [
        ("20250731",),
        ("20250801",),
        ("20250832",),
        ("20250901",),
        ("20250902",),
        (None,),
    ]
    source_df = create_local_table(spark, keys, "key string").selectExpr(
        f"{stored} AS target_date"
    )
    source_df.write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    dates_in_range = [date(2025, 8, 1), date(2025, 9, 1)]

    assert (
        collect_snapshot_dates(filter_by_period(df, "20250801-0901")) == dates_in_range
    )
    assert collect_snapshot_dates(filter_by_dates(df, dates_in_range)) == dates_in_range
    assert [
        len(collect_snapshot_dates(part))
        for part in split_at_date(df, date(2025, 8, 1))
    ] == [1, 3]
    assert "GreaterThanOrEqual(target_date" in get_physical_plan(
        filter_by_period(df, "20250801-0901")
    )
    assert "In(target_date" in get_physical_plan(filter_by_dates(df, dates_in_range))


def test_unsupported_date_type_raises_type_error(spark):
    with pytest.raises(TypeError, match="target_date must be"):
        with_valid_dates(create_local_table(spark, [(1.5,)], "target_date double"))


def test_period_label_lists_distinct_dates_newest_first():
    assert (
        format_period_label([date(2025, 8, 1), date(2025, 8, 4)] * 2)
        == "20250804,20250801"
    )
