"""Tests for reading source tables from data directories and JDBC databases."""

import pytest
from snapgrid.operators.columns import create_local_table
from snapgrid.operators.periods import filter_by_period, with_valid_dates
from snapgrid.sources.jdbc import read_jdbc
from snapgrid.sources.tables import LISTINGS, VALUATIONS
from tests.compare import assert_same_rows, get_physical_plan
from tests.samples import make_small_market

PERIOD = "20250801-0804"


def test_unused_columns_are_pruned(spark, awkward_dir):
    plan = get_physical_plan(
        with_valid_dates(LISTINGS.read(spark, awkward_dir)).select("code")
    )
    assert "ReadSchema: struct<target_date:string,code:string>" in plan


def test_jdbc_read_is_partitioned_by_date_and_code_range(spark):
    # Derby ships with Spark and runs in-process.
    url = "jdbc:derby:memory:market;create=true"
    valuations_df = make_small_market(spark).valuations
    column_types = "TARGET_DATE VARCHAR(10), CODE VARCHAR(10), SECTOR VARCHAR(10)"
    uppercase_df = valuations_df.toDF(*map(str.upper, valuations_df.columns)).coalesce(
        1
    )
    uppercase_df.write.option("createTableColumnTypes", column_types).jdbc(
        url, "valuations"
    )
    uppercase_df.drop("CODE").write.jdbc(url, "valuations", mode="append")
    stored_df = valuations_df.unionByName(
        valuations_df.drop("code"), allowMissingColumns=True
    )

    result_df = read_jdbc(spark, VALUATIONS, url, PERIOD, code_splits=["1002", "130A"])
    assert result_df.rdd.getNumPartitions() == 3 * 3
    assert_same_rows(result_df, filter_by_period(stored_df, PERIOD))
    assert read_jdbc(spark, VALUATIONS, url, "20240101").isEmpty()
