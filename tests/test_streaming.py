"""Tests that streams match batch results across arrival orders, batch boundaries and restarts."""

import threading
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from snapgrid import crosscheck
from snapgrid.catalog import JOBS
from snapgrid.sources.tables import LISTINGS, RATINGS, VALUATION_UPDATES, VALUATIONS
from snapgrid.streaming import jobs, listings
from snapgrid.streaming.runner import StreamJob, read_table_stream
from tests.compare import assert_matches_sql, assert_same_rows, get_data_file_mtimes
from tests.running import in_background
from tests.samples import make_edge_case_tables, write_file, write_tables

REFERENCE_QUERIES = crosscheck.load_sql_statements("snapgrid.streaming")
DELIVERY_COUNT = 3


@pytest.fixture(scope="module")
def delivered_in_parts(spark, tmp_path_factory):
    """Run each job after every delivery. The second run fails between writing and committing."""
    records = make_edge_case_tables()
    root = tmp_path_factory.mktemp("streams")
    fault_injection = threading.local()
    original_start = StreamJob.start

    def start_with_fault_injection(job):
        def store_then_fail(batch_df, batch_id):
            job.store(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        return original_start(
            replace(job, store=store_then_fail) if fault_injection.on else job
        )

    def run_job(session, name):
        data_dir = root / name / "data"
        output_dir = str(root / name / "output")
        streamed_tables = [LISTINGS, VALUATION_UPDATES]
        if name == "stream_snapshot_readiness":
            streamed_tables += [VALUATIONS, RATINGS]
        write_tables(data_dir, records | {table.name: [] for table in streamed_tables})
        for delivery_index in range(DELIVERY_COUNT):
            for table in streamed_tables:
                write_file(
                    data_dir, table, records[table.name][delivery_index::DELIVERY_COUNT]
                )
            fault_injection.on = delivery_index == 1
            if fault_injection.on:
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    JOBS[name](session, str(data_dir), output_dir)
            else:
                result = JOBS[name](session, str(data_dir), output_dir)
        return result.toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "start", start_with_fault_injection)
        with in_background(spark, REFERENCE_QUERIES, run_job) as futures:
            for future in futures.values():
                future.exception()
    return root, futures


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_incremental_runs_match_batch_result_after_failure(
    delivered_in_parts, awkward_dir, name
):
    _, futures = delivered_in_parts
    assert_matches_sql(futures[name].result(), REFERENCE_QUERIES[name], awkward_dir)


def test_wide_report_tracks_latest_dates_and_ignores_older_ones(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    write_tables(data_dir, {})

    def ingest_dates(*days):
        write_file(
            data_dir, LISTINGS, [{"target_date": day, "code": "1"} for day in days]
        )
        jobs.stream_wide_report(spark, str(data_dir), str(output_dir))
        return spark.read.parquet(f"{output_dir}/report").first()[
            "日付"
        ], get_data_file_mtimes(output_dir / "report")

    initial_state = ingest_dates("20250804", "20250805")
    assert initial_state[0] == "20250805,20250804"
    assert ingest_dates("20250801", "not a date") == initial_state
    assert ingest_dates("20250806")[0] == "20250806,20250805"


def test_running_stream_reads_files_in_bounded_micro_batches(spark, tmp_path):
    data_dir = tmp_path / "data [1]"
    stream_df = read_table_stream(spark, LISTINGS, str(data_dir), batch_bytes=1)
    job = listings.build_distinct_listings_job(stream_df, str(tmp_path / "output"))
    for codes in ("12", "23"):
        write_file(
            data_dir,
            LISTINGS,
            [{"target_date": "20250801", "code": code} for code in codes],
        )
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert (
            len(
                [progress for progress in query.recentProgress if progress.numInputRows]
            )
            == 2
        )
    finally:
        query.stop()
    assert_same_rows(job.result().select("code"), ["1", "2", "3"])
