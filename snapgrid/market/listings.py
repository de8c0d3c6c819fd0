"""Change detection and history for security listings across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.operators.calendar import calendar_table, collect_snapshot_dates
from snapgrid.operators.components import find_connected_components
from snapgrid.operators.lookups import lookup
from snapgrid.operators.periods import DATE_COLUMN
from snapgrid.plans.daily import code_history_window, get_daily_names, get_listing_keys
from snapgrid.sources.tables import filter_valid_rows
from snapgrid.storage import materialize


def listing_calendar(listings: DataFrame) -> DataFrame:
    """Return the calendar of the dates on which any code is listed."""
    return calendar_table(
        listings.sparkSession, collect_snapshot_dates(filter_valid_rows(listings))
    )


def listing_changes(listings: DataFrame) -> DataFrame:
    """List the codes that were added, returned, removed or renamed since the previous snapshot."""
    daily_listings = (
        get_daily_names(listings)
        .join(listing_calendar(listings), DATE_COLUMN)
        .select(
            "*",
            F.lag(DATE_COLUMN).over(code_history_window()).alias("listed_before"),
            F.lag("name").over(code_history_window()).alias("name_before"),
            F.lead(DATE_COLUMN).over(code_history_window()).alias("listed_after"),
        )
    )
    in_previous_snapshot = F.col("listed_before") == F.col("previous_date")
    current_date_change = (
        F.when(F.isnull("previous_date"), None)
        .when(F.isnull("listed_before"), "added")
        .when(~in_previous_snapshot, "returned")
        .when(~F.equal_null("name", "name_before"), "renamed")
    )
    next_date_change = F.when(~F.equal_null("listed_after", "next_date"), "removed")
    # Each listing can emit two change events: one on its own date and one on the next.
    changes = F.stack(
        F.lit(2),
        *(
            DATE_COLUMN,
            "code",
            current_date_change,
            F.when(in_previous_snapshot, F.col("name_before")),
            "name",
        ),
        *("next_date", "code", next_date_change, "name", F.lit(None)),
    )
    events = daily_listings.select(
        changes.alias(DATE_COLUMN, "code", "change", "old_name", "new_name")
    )
    return events.filter("change IS NOT NULL")


def name_history(listings: DataFrame) -> DataFrame:
    """Return each code's SCD Type 2 name history; a version is valid until the next one starts."""
    daily_names = get_daily_names(listings).filter("name IS NOT NULL")
    name_changed = ~F.equal_null("name", F.lag("name").over(code_history_window()))
    versions = (
        daily_names.withColumn("starts_run", name_changed)
        .withColumn("run", F.count_if("starts_run").over(code_history_window()))
        .groupBy("code", "run", "name")
        .agg(F.min(DATE_COLUMN).alias(DATE_COLUMN), F.count("*").alias("date_count"))
    )
    return versions.select(
        "code",
        F.col(DATE_COLUMN).alias("valid_from"),
        F.lead(DATE_COLUMN).over(code_history_window()).alias("valid_to"),
        "name",
        "date_count",
    )


def listing_gaps(listings: DataFrame) -> DataFrame:
    """Return the ranges of missing snapshot dates between each code's consecutive listings."""
    next_position = F.lead("position").over(code_history_window())
    return (
        get_listing_keys(listings)
        .join(listing_calendar(listings), DATE_COLUMN)
        .select(
            "code",
            F.col("next_date").alias("gap_start"),
            F.lead("previous_date").over(code_history_window()).alias("gap_end"),
            (next_position - F.col("position") - 1).alias("missed_dates"),
        )
        .filter("missed_dates > 0")
    )


def build_lineages(listings: DataFrame) -> DataFrame:
    """Group codes into lineages: connected components of codes that share an issuer URL.

    A lineage is identified by its smallest code. Its current code is the most recently listed one.
    """
    code_urls = materialize(
        filter_valid_rows(listings)
        .groupBy("code", "quickurl")
        .agg(F.max(DATE_COLUMN).alias("last_date"))
    )
    # An edge from each code to its URL's smallest code connects them without generating all pairs.
    codes_with_url = code_urls.filter("quickurl != ''")
    hubs = codes_with_url.groupBy("quickurl").agg(F.min("code").alias("hub"))
    components = find_connected_components(
        lookup(codes_with_url, hubs, ["quickurl"], "inner").select("code", "hub")
    )
    members = (
        code_urls.groupBy("code")
        .agg(F.max("last_date").alias("last_date"))
        .join(components.toDF("code", "root"), "code", "left")
        .withColumn("lineage_code", F.coalesce("root", "code"))
    )
    recency_sort_key = F.struct(-F.unix_date("last_date"), "code")
    summaries = members.groupBy("lineage_code").agg(
        F.count("*").alias("lineage_size"),
        F.min(recency_sort_key)["code"].alias("current_code"),
    )
    return lookup(members.select("code", "lineage_code"), summaries, ["lineage_code"])
