"""Tests for reading the collector's SQLite file and building the long table from it."""

import sqlite3
from contextlib import closing

import pytest

from snapgrid import MissingColumnsError, long_table
from snapgrid.operators.periods import filter_by_period
from snapgrid.session import settings
from snapgrid.sources.sqlite import SqliteFile, _to_string_array
from snapgrid.sources.tables import LISTINGS, VALUATIONS
from tests.compare import assert_same_rows, get_physical_plan
from tests.samples import make_small_market

PERIOD = "20250801-0804"
TABLE_NAMES = {"listings": "pages", "valuations": "daily quotes", "ratings": "views"}


@pytest.fixture(scope="module")
def market(spark):
    return make_small_market(spark)


def write_database(db_path, market, *statements, date_type=""):
    with closing(sqlite3.connect(db_path)) as conn, conn:
        for name, df in zip(TABLE_NAMES.values(), market):
            other_columns, placeholders = ", ".join(df.columns[1:]), ", ".join(
                "?" * len(df.columns)
            )
            conn.execute(
                f"CREATE TABLE `{name}` (target_date {date_type}, {other_columns})"
            )
            conn.executemany(
                f"INSERT INTO `{name}` VALUES ({placeholders})", df.collect()
            )
        for statement in statements:
            conn.execute(statement)
    return str(db_path)


def test_unindexed_table_is_partitioned_by_rowid_range(spark, market, tmp_path):
    sparse_rowids_sql = (
        "UPDATE `daily quotes` SET rowid = rowid + 1e15 WHERE code = '130A'"
    )
    db_path = write_database(
        tmp_path / "market #1.db", market, sparse_rowids_sql, date_type="INT"
    )
    database = SqliteFile(spark, db_path, rows_per_task=3)
    df = database.read(VALUATIONS, PERIOD, "daily quotes")

    assert df.rdd.getNumPartitions() == 4
    assert_same_rows(df, filter_by_period(market.valuations, PERIOD))
    assert "Broadcast" not in get_physical_plan(
        market.valuations.join(df, "code", "left")
    )
    with pytest.raises(MissingColumnsError):
        database.read(LISTINGS, PERIOD, "daily quotes")


@pytest.mark.parametrize("date_type", ["", "INT", "TEXT"])
def test_date_index_limits_partitions_to_selected_rows(
    spark, market, tmp_path, date_type
):
    index_sql = "CREATE INDEX by_key ON pages (target_date, code)"
    db_path = write_database(
        tmp_path / "market.db", market, index_sql, date_type=date_type
    )
    df = SqliteFile(spark, db_path, rows_per_task=1).read(LISTINGS, "20250804", "pages")
    assert df.rdd.getNumPartitions() == 4
    assert_same_rows(df, filter_by_period(market.listings, "20250804"))


def test_planning_does_not_scan_index_on_driver(spark, market, tmp_path, monkeypatch):
    index_sql = "CREATE INDEX by_date ON pages (target_date)"
    inserts = ["INSERT INTO pages SELECT * FROM pages"] * 10
    mixed_types_sql = "UPDATE pages SET target_date = 20250804 WHERE target_date = '20250804' AND rowid % 3"
    db_path = write_database(
        tmp_path / "market.db", market, *inserts, mixed_types_sql, index_sql
    )
    vm_steps, original_connect = [], sqlite3.connect

    def connect_spy(*args, **kwargs):
        conn = original_connect(*args, **kwargs)
        conn.set_progress_handler(lambda: vm_steps.append(1), 1)
        return conn

    monkeypatch.setattr(sqlite3, "connect", connect_spy)
    df = SqliteFile(spark, db_path, rows_per_task=5000).read(LISTINGS, PERIOD, "pages")
    assert 0 < len(vm_steps) < 1000
    assert_same_rows(df, filter_by_period(market.listings, PERIOD).collect() * 1024)


@pytest.mark.parametrize(
    "values",
    [(None,), ("", "é", None), (-(2**63), None, 2**63 - 1), (4, 3.5, "--", b"a", 1e16)],
)
def test_to_string_array_matches_str_and_preserves_nulls(values):
    assert _to_string_array(values).to_pylist() == [
        v if v is None else str(v) for v in values
    ]


def test_snapshots_are_fetched_only_once(spark, market, tmp_path):
    db_path = write_database(tmp_path / "market.db", market)
    snapshots = SqliteFile(spark, db_path).snapshots(PERIOD, TABLE_NAMES)
    (tmp_path / "market.db").write_bytes(b"")
    assert_same_rows(long_table(*snapshots), long_table(*market.within(PERIOD)))


def test_database_on_remote_storage_produces_same_long_table(spark, market, tmp_path):
    write_database(tmp_path / "market.db", market)
    with settings(spark, {"fs.viewfs.mounttable.remote.link./data": tmp_path.as_uri()}):
        database = SqliteFile(spark, "viewfs://remote/data/market.db")
    actual = long_table(*database.snapshots(PERIOD, TABLE_NAMES))
    expected = long_table(*market.within(PERIOD))
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)
