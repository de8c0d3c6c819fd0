"""Streaming jobs for listings and the valuations and ratings that enrich them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.operators.calendar import collect_snapshot_dates
from snapgrid.operators.periods import DATE_COLUMN, has_valid_date, with_valid_dates
from snapgrid.plans.daily import union_keys_with_source_flags, sum_counts
from snapgrid.plans.long_table import LONG_SCHEMA, long_table, with_report_names
from snapgrid.plans.spec import REPORT_URL_COLUMNS
from snapgrid.reports.readback import dated_rows
from snapgrid.reports.rolling import RollingReport
from snapgrid.session import run_concurrently
from snapgrid.sinks.batches import BatchLog, BatchTable, RunningAggregate
from snapgrid.sources.tables import Snapshots
from snapgrid.streaming.runner import StreamJob


def merged_long(sources: Snapshots, output_dir: str) -> StreamJob:
    """Build a job that joins streamed listings to static valuations and ratings.

    Each batch reads the static tables only for its own dates and is appended to the long table.
    Listings without a valid date are written to ``{output_dir}/quarantine``.
    """
    table = BatchTable(sources.spark, f"{output_dir}/table", LONG_SCHEMA)
    quarantine = BatchLog(
        sources.spark, f"{output_dir}/quarantine", sources.listings.schema
    )

    def enrich_and_append(batch_df: DataFrame, batch_id: int) -> None:
        batch_sources = sources._replace(listings=batch_df).on(
            collect_snapshot_dates(batch_df)
        )
        table.write(long_table(*batch_sources), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.filter(~has_valid_date(batch_df))
        writes = [
            partial(enrich_and_append, batch_df, batch_id),
            partial(quarantine.write, invalid_df, batch_id),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    return StreamJob(sources.listings, output_dir, process_batch, table.read)


def build_wide_report_job(
    sources: Snapshots, output_dir: str, num_dates: int = 2
) -> StreamJob:
    """Build a job that updates the typed report of the latest ``num_dates`` dates from listings."""
    report = RollingReport(sources.spark, output_dir, num_dates)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        report.add(sources._replace(listings=batch_df), batch_id)

    def read_result() -> DataFrame:
        return dated_rows(sources.spark, report.target)

    return StreamJob(sources.listings, output_dir, process_batch, read_result)


def build_distinct_listings_job(listings: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that deduplicates listings across batches, however late duplicates arrive."""
    valid_df = with_valid_dates(listings)
    table = BatchTable(listings.sparkSession, f"{output_dir}/table", valid_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write_unseen(batch_df, batch_id, batch_df.columns)

    return StreamJob(valid_df, output_dir, process_batch, table.read)


def build_latest_urls_job(listings: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that maintains each code's latest URLs and row count.

    Older listings never overwrite newer URLs.
    """

    def merge_partials(partials: DataFrame) -> DataFrame:
        latest = F.max(F.struct(DATE_COLUMN, *REPORT_URL_COLUMNS)).alias("newest")
        per_code_df = partials.groupBy("code").agg(
            latest, F.sum("listing_rows").alias("listing_rows")
        )
        return per_code_df.select("code", "newest.*", "listing_rows")

    valid_df = with_report_names(with_valid_dates(listings))
    urls_df = valid_df.selectExpr(
        "code", DATE_COLUMN, *REPORT_URL_COLUMNS, "1L AS listing_rows"
    )
    table = RunningAggregate(
        listings.sparkSession, f"{output_dir}/table", urls_df.schema, merge_partials
    )
    return StreamJob(urls_df, output_dir, table.add, table.read)


def build_snapshot_readiness_job(sources: Snapshots, output_dir: str) -> StreamJob:
    """Build a job that tracks which listed keys have both a valuation and a rating.

    A running count over the union of the three streams matches rows regardless of arrival order.
    It stores three counts per key, whereas a stream-stream join would keep every row as state.
    """
    keys_df = union_keys_with_source_flags(sources)
    table = RunningAggregate(
        sources.spark, f"{output_dir}/table", keys_df.schema, sum_counts
    )

    def read_result() -> DataFrame:
        listed_df = (
            table.read()
            .filter("code IS NOT NULL AND listing_rows > 0")
            .drop("listing_rows")
        )
        return listed_df.withColumn(
            "ready", F.expr("valuation_rows > 0 AND rating_rows > 0")
        )

    return StreamJob(keys_df, output_dir, table.add, read_result)
