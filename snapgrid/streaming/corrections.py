"""Streaming jobs for valuation corrections, which may be redelivered or arrive out of order."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapgrid.functions.dates import utc_day, utc_interval_index
from snapgrid.functions.numbers import positive
from snapgrid.operators.calendar import collect_snapshot_dates
from snapgrid.operators.lookups import lookup
from snapgrid.operators.periods import DATE_COLUMN, filter_by_dates, parse_date_column
from snapgrid.plans.daily import get_daily_prices
from snapgrid.sinks.batches import BatchLog, BatchTable
from snapgrid.sources.tables import KEY_COLUMNS, filter_invalid_rows, filter_valid_rows
from snapgrid.storage import materialize
from snapgrid.store.corrections import CorrectedValuations
from snapgrid.streaming.runner import StreamJob

_ALERT_SCHEMA = (
    f"update_id long, {DATE_COLUMN} date, code string, fetched_at timestamp, "
    "published_price double, new_price double, change_rate double"
)


def build_valuation_upsert_job(
    valuations: DataFrame, updates: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that upserts corrections into a table seeded from ``valuations`` on first run.

    Corrections without a code or a valid date are written to ``{output_dir}/quarantine``.
    """
    spark = updates.sparkSession
    table = CorrectedValuations(spark, f"{output_dir}/table")
    table.create(valuations)
    quarantine = BatchLog(
        spark, f"{output_dir}/quarantine", filter_invalid_rows(updates).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge_batch(batch_df, batch_id)
        quarantine.write(filter_invalid_rows(batch_df), batch_id)

    return StreamJob(updates, output_dir, process_batch, table.read)


def build_price_alerts_job(
    valuations: DataFrame, updates: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that writes one alert per correction changing a published price by over 10%."""
    alerts = BatchTable(
        updates.sparkSession, f"{output_dir}/table", StructType.fromDDL(_ALERT_SCHEMA)
    )
    price_updates = (
        filter_valid_rows(updates.filter("NOT withdrawn"))
        .select(
            "update_id",
            *KEY_COLUMNS,
            "fetched_at",
            positive("price").alias("new_price"),
        )
        .filter("new_price IS NOT NULL")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prices = get_daily_prices(
            filter_by_dates(valuations, collect_snapshot_dates(batch_df))
        )
        published_prices = prices.withColumnRenamed("price", "published_price")
        large_changes = (
            lookup(batch_df.distinct(), published_prices, KEY_COLUMNS, "inner")
            .filter("10 * abs(new_price - published_price) > published_price")
            .withColumn("change_rate", F.expr("new_price / published_price - 1"))
        )
        alerts.write_unseen(materialize(large_changes), batch_id, ["update_id"])

    return StreamJob(price_updates, output_dir, process_batch, alerts.read)


def build_hourly_counts_job(updates: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that counts total, withdrawn, unusable and backdated corrections per UTC hour."""
    snapshot_date = F.when(F.isnotnull("code"), parse_date_column(updates))
    count_exprs = {
        "update_count": F.count("*"),
        "withdrawal_count": F.count_if("withdrawn"),
        "unusable_count": F.count_if(F.isnull(DATE_COLUMN)),
        "backdated_count": F.count_if(F.col(DATE_COLUMN) < utc_day("fetched_at")),
    }

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        by_hour = batch_df.groupBy(
            F.window("fetched_at", "1 hour")["start"].alias("hour_start")
        )
        return by_hour.agg(*[expr.alias(name) for name, expr in count_exprs.items()])

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy("hour_start").agg(
            *[F.sum(name).alias(name) for name in count_exprs]
        )

    input_df = updates.select(
        "update_id", "fetched_at", "withdrawn", snapshot_date.alias(DATE_COLUMN)
    )
    return _build_deduplicated_summary_job(
        input_df, output_dir, aggregate_batch, merge_partials
    )


def build_correction_bursts_job(
    updates: DataFrame, output_dir: str, max_gap: timedelta = timedelta(hours=6)
) -> StreamJob:
    """Build a job that sessionizes each code's corrections into bursts.

    A burst ends after more than ``max_gap`` without a correction. Corrections in the same time
    bucket of that length always share a burst, so each batch is pre-aggregated to one interval per
    code and bucket. A late correction can still merge two bursts, since intervals are only merged
    across buckets at read time.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        intervals = batch_df.selectExpr(
            "code",
            "fetched_at AS burst_start",
            "fetched_at AS burst_end",
            "1L AS update_count",
            f"{DATE_COLUMN} AS first_date",
            f"{DATE_COLUMN} AS last_date",
        )
        return aggregate_by_bucket(intervals)

    def aggregate_by_bucket(intervals: DataFrame) -> DataFrame:
        return _merge_intervals(
            intervals.withColumn("part", utc_interval_index("burst_start", max_gap))
        )

    def merge_partials(intervals: DataFrame) -> DataFrame:
        code_window = Window.partitionBy("code").orderBy("burst_start")
        gap_micros = F.unix_micros("burst_start") - F.unix_micros(
            F.lag("burst_end").over(code_window)
        )
        flagged_df = aggregate_by_bucket(intervals).withColumn(
            "is_new", gap_micros > max_gap // timedelta.resolution
        )
        return _merge_intervals(
            flagged_df.withColumn("part", F.count_if("is_new").over(code_window))
        )

    input_df = filter_valid_rows(updates).select(
        "update_id", "fetched_at", *KEY_COLUMNS
    )
    return _build_deduplicated_summary_job(
        input_df, output_dir, aggregate_batch, merge_partials
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    merged_df = intervals.groupBy("code", "part").agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("update_count").alias("update_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return merged_df.drop("part")


def _build_deduplicated_summary_job(
    updates: DataFrame,
    output_dir: str,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_partials: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Build a job that deduplicates updates, writes per-batch aggregates and merges them on read."""
    spark = updates.sparkSession
    updates_with_week = updates.withColumn(
        "fetched_week", F.trunc(utc_day("fetched_at"), "week")
    )
    seen_updates = BatchTable(
        spark, f"{output_dir}/seen", updates_with_week.schema, "fetched_week"
    )
    summaries = BatchLog(
        spark, f"{output_dir}/summaries", aggregate_batch(updates_with_week).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        summaries.write(
            aggregate_batch(
                seen_updates.write_unseen(batch_df, batch_id, ["update_id"])
            ),
            batch_id,
        )

    return StreamJob(
        updates_with_week,
        output_dir,
        process_batch,
        lambda: merge_partials(summaries.read()),
    )
