"""Report entity lookups: distinct entities, latest URLs and stratified samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.functions.names import row_hash
from snapgrid.operators.lookups import latest_per_key, lookup
from snapgrid.operators.ordering import top_n_per_group
from snapgrid.operators.periods import DATE_COLUMN, with_valid_dates
from snapgrid.plans.long_table import get_entities_by_date, with_report_names
from snapgrid.plans.spec import ENTITY_KEYS, REPORT_URL_COLUMNS


def get_distinct_entities(
    listings_df: DataFrame, valuations_df: DataFrame
) -> DataFrame:
    """Return each distinct (code, name, sector) with its first date, last date and date count."""
    return (
        get_entities_by_date(listings_df, valuations_df)
        .groupBy(*ENTITY_KEYS)
        .agg(
            F.min(DATE_COLUMN).alias("first_date"),
            F.max(DATE_COLUMN).alias("last_date"),
            F.count("*").alias("date_count"),
        )
    )


def get_latest_urls(listings_df: DataFrame) -> DataFrame:
    """Return the date and three URLs of a single latest listing per code, keeping null URLs."""
    valid_df = with_report_names(with_valid_dates(listings_df))
    return latest_per_key(valid_df, ["code"], [DATE_COLUMN, *REPORT_URL_COLUMNS])


def sample_entities_by_sector(
    listings_df: DataFrame,
    valuations_df: DataFrame,
    sample_size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``sample_size`` entities uniformly from each sector.

    Selects the entities with the lowest seeded hashes, so the sample is deterministic regardless
    of row order or partitioning.
    """
    entities_df = (
        get_entities_by_date(listings_df, valuations_df).select(*ENTITY_KEYS).distinct()
    )
    sort_keys = [row_hash(ENTITY_KEYS, seed), "code", "name"]
    sample_df = top_n_per_group(entities_df, ["sector"], sort_keys, sample_size, "draw")
    sector_counts_df = entities_df.groupBy("sector").agg(
        F.count("*").alias("entity_count")
    )
    return lookup(sample_df, sector_counts_df, ["sector"]).select(
        "sector", "draw", "code", "name", "entity_count"
    )
