"""Tests that writes to stored tables are incremental, crash-safe and idempotent."""

import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapgrid import long_table, read_snapshots, storage
from snapgrid.operators.columns import create_local_table
from snapgrid.plans.long_table import LONG_SCHEMA
from snapgrid.reports import jobs as reports
from snapgrid.sinks import batches
from snapgrid.sinks.partitioned import PartitionedTable
from snapgrid.sources.tables import (
    LISTINGS,
    VALUATION_LINES,
    VALUATION_UPDATES,
    VALUATIONS,
    filter_invalid_rows,
    filter_valid_rows,
)
from snapgrid.store import corrections, jobs
from snapgrid.store.snapshots import SnapshotStore
from tests.compare import assert_same_rows, get_data_file_mtimes, get_physical_plan
from tests.samples import make_df, make_small_market


def make_updates(spark, *rows):
    """Build corrections from (hour, date, code, price) tuples. A None price marks a withdrawal."""
    records = [
        (hour, datetime(2025, 8, 8, hour, tzinfo=UTC), price is None, day, code, price)
        for hour, day, code, price in rows
    ]
    columns = "update_id fetched_at withdrawn target_date code price"
    return make_df(spark, VALUATION_UPDATES, columns, records)


def get_changed_dates(before, after):
    changed_paths = [
        path for path, _ in before.items() ^ after.items() if not path.startswith("_")
    ]
    return {re.search("target_date=([^/]*)", path)[1] for path in changed_paths}


def test_snapshot_store_can_be_read_as_data_folder(spark, awkward_dir, tmp_path):
    raw = read_snapshots(spark, awkward_dir)
    store = SnapshotStore(spark, str(tmp_path))
    store.load(raw)
    store.load(raw)

    store_df = reports.merged_long(spark, store.path)
    plan = get_physical_plan(store_df)
    pruned_scans = re.findall(r"PartitionFilters.*>= 2025-08-01.*<= 2025-08-31", plan)
    assert len(pruned_scans) == plan.count("ReadSchema") >= 3
    assert_same_rows(store_df, reports.merged_long(spark, awkward_dir))
    bad_dates_df = (
        filter_invalid_rows(raw.listings).filter("reason = 'bad_date'").drop("reason")
    )
    assert_same_rows(store.quarantine(LISTINGS).read(spark), bad_dates_df)


def test_invalid_lines_are_quarantined_with_raw_text(spark, awkward_dir, tmp_path):
    status_df = jobs.ingest_valuation_csv(spark, awkward_dir, str(tmp_path))
    invalid_df = VALUATION_LINES.read(spark, awkward_dir).join(
        status_df.filter("status != 'ok'"), "line_id"
    )
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert quarantine.columns == ["line_id", "file_name", "raw_line", "reason"]
    assert_same_rows(
        quarantine, invalid_df.select("line_id", "file_name", "raw_line", "status")
    )


def test_stale_correction_does_not_overwrite_newer_or_restore_withdrawn_rows(
    spark, tmp_path
):
    table = corrections.CorrectedValuations(spark, str(tmp_path))
    table.create(make_small_market(spark).valuations)
    before = get_data_file_mtimes(tmp_path)
    table.merge(
        make_updates(spark, (5, "20250731", "1001", None), (6, "20250802", "1001", 6.0))
    )
    table.merge(
        make_updates(spark, (1, "20250731", "1001", 1.0), (2, "20250802", "1001", 2.0))
    )
    table.create(make_small_market(spark).valuations)

    assert get_changed_dates(before, get_data_file_mtimes(tmp_path)) == {
        "2025-07-31",
        "2025-08-02",
    }
    prices = table.read().filter("code = '1001'").select("price", "update_id")
    assert_same_rows(prices, [(100.0, None), (6.0, 6), (101.5, None)])


def test_merge_writes_each_affected_partition_once(spark, tmp_path):
    table = corrections.CorrectedValuations(spark, str(tmp_path))
    table.create(make_small_market(spark).valuations)
    before = get_data_file_mtimes(tmp_path)
    table.merge(make_updates(spark, (1, "20250801", "1001", 1.0)))
    after = get_data_file_mtimes(tmp_path)
    assert before.items() < after.items() and len(after) == len(before) + 1


def test_merge_interrupted_during_commit_loses_no_data(spark, tmp_path, monkeypatch):
    valuations = make_small_market(spark).valuations
    updates = make_updates(spark, (1, "20250801", "1001", 1.0))
    table = corrections.CorrectedValuations(spark, str(tmp_path))
    table.create(valuations)

    def fail_mid_write(session, path, text):
        storage.write_bytes(session, path, text[: len(text) // 2].encode())
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "write_note", fail_mid_write)
        table.merge(updates)
    assert_same_rows(
        table.read().drop("update_id", "fetched_at"), filter_valid_rows(valuations)
    )
    table.merge(updates)

    merged_df = table.read().drop("update_id", "fetched_at")
    assert_same_rows(merged_df, corrections.apply_updates(valuations, updates))


def test_running_aggregate_writes_each_batch_and_compacts_older_ones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "_FOLDED_AT_ONCE", 2)
    schema = StructType.fromDDL("key long, n long")
    table = batches.RunningAggregate(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("key").sum("n").toDF("key", "n"),
    )
    for batch_id in (0, 1, 2, 3, 3, 4):
        table.add(
            create_local_table(spark, [(batch_id, 1), (None, 1)], schema), batch_id
        )
    create_local_table(spark, [(9, 9)], schema).write.parquet(f"{tmp_path}/batch=5")

    assert_same_rows(
        table.read(), [(None, 5), *((batch_id, 1) for batch_id in range(5))]
    )
    batch_counts = (
        spark.read.parquet(str(tmp_path)).filter("batch < 5").groupBy("batch").count()
    )
    assert_same_rows(batch_counts, enumerate([2, 3, 2, 5, 2]))


def test_out_of_order_refreshes_match_full_rebuild(spark, awkward_dir, tmp_path):
    fetch_dates = ("20250812", "20250808")
    for fetch_date in fetch_dates:
        refreshed_df = jobs.refresh_long_table(
            spark, awkward_dir, fetched_on=fetch_date, output=str(tmp_path)
        )
    before = get_data_file_mtimes(tmp_path)
    jobs.refresh_long_table(
        spark, awkward_dir, fetched_on="20240101", output=str(tmp_path)
    )
    assert get_data_file_mtimes(tmp_path) == before

    listings, valuations, ratings = read_snapshots(spark, awkward_dir).within(
        "20250801-0831"
    )
    fetch_date_filter = F.date_format("fetched_at", "yyyyMMdd").isin(*fetch_dates)
    updates = VALUATION_UPDATES.read(spark, awkward_dir).filter(fetch_date_filter)
    rebuilt_df = long_table(
        listings, corrections.apply_updates(valuations, updates), ratings
    )
    assert_same_rows(refreshed_df, rebuilt_df)


def test_refresh_rewrites_only_partitions_with_corrected_listings(spark, tmp_path):
    market = make_small_market(spark)
    updates = make_updates(
        spark, (1, "20250804", "1001", None), (2, "20250801", "unlisted", 2.0)
    )
    table = PartitionedTable(spark, str(tmp_path), LONG_SCHEMA)
    table.overwrite(long_table(*market))
    before = get_data_file_mtimes(tmp_path)

    for _ in range(2):
        assert corrections.refresh_long_table(table, market, updates) == [
            date(2025, 8, 4)
        ]
    assert get_changed_dates(before, get_data_file_mtimes(tmp_path)) == {"2025-08-04"}
    corrected_df = corrections.apply_updates(market.valuations, updates)
    assert_same_rows(
        table.read(), long_table(market.listings, corrected_df, market.ratings)
    )


def test_deduplication_accounts_for_every_input_row(spark, awkward_dir, tmp_path):
    deduplicated_rows = jobs.deduplicate_valuations(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    reasons = [
        row.reason for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    ]
    assert reasons.count("repeated_key") == sum(
        row.dropped_rows for row in deduplicated_rows
    )
    assert (
        len(deduplicated_rows) + len(reasons)
        == VALUATIONS.read(spark, awkward_dir).count()
    )


def test_upsert_quarantines_invalid_rows_from_both_inputs(spark, awkward_dir, tmp_path):
    jobs.upsert_valuations(spark, awkward_dir, str(tmp_path))
    tables = (VALUATIONS, VALUATION_UPDATES)
    expected = [
        (t.name, filter_invalid_rows(t.read(spark, awkward_dir)).count())
        for t in tables
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_same_rows(quarantine.groupBy("source_table").count(), expected)
