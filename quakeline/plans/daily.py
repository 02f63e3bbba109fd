"""Daily reports over the operational table.

Each job reads ``quake_ods`` from ``root`` and returns one row per UTC date
(or per date and group). Only the columns a report needs are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quakeline.operators import marts, profiles, transforms
from quakeline.session import ensure_utc
from quakeline.sources.tables import read_table


# Default day of the one-day jobs below.
REPORT_DAY = dt.date(2026, 7, 1)

# DuckDB reference query of ``filter_day``, used as a test.
FILTER_DAY_SQL = f"SELECT * FROM quake_ods WHERE CAST(timezone('UTC', time) AS DATE) = DATE '{REPORT_DAY}'"


def _ods(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "quake_ods")


def daily_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows per UTC event date, every copy and type counted: the count mart's values."""
    return marts.daily_count(_ods(spark, root))


def daily_avg_mag(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded mean magnitude per UTC event date: the average mart's values."""
    return marts.daily_avg_mag(_ods(spark, root))


def daily_event_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean magnitude per UTC date in one scan and one aggregation."""
    return marts.daily_summary(_ods(spark, root))


def daily_count_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Counts per date and kind of event, so blasts and other non-earthquakes stand apart."""
    return profiles.daily_count_by_type(_ods(spark, root))


def daily_magnitude_bands(spark: SparkSession, root: str) -> DataFrame:
    """Largest magnitude and rows in the felt and significant bands per date."""
    return profiles.daily_magnitude_bands(_ods(spark, root))

def daily_count_by_network(spark: SparkSession, root: str) -> DataFrame:
    """Counts per date and contributing network, with each network's share of the day."""
    return profiles.daily_count_by_network(_ods(spark, root))


def daily_avg_mag_by_mag_type(spark: SparkSession, root: str) -> DataFrame:
    """Mean magnitude per date and magnitude scale, since the marts mix scales."""
    return profiles.daily_avg_mag_by_mag_type(_ods(spark, root))


def daily_distinct_events(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct event ids per date, unaffected by repeated loads and revisions."""
    return profiles.daily_distinct_events(_ods(spark, root))


def approx_distinct_events_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct event estimate per date, for feeds too large for exact counts."""
    return profiles.approx_distinct_events_per_day(_ods(spark, root))


def approx_mag_quantiles_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile magnitude per date."""
    return profiles.approx_mag_quantiles_per_day(_ods(spark, root))


def latest_event_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The current row of every event id across all loads."""
    return profiles.latest_event_revisions(_ods(spark, root))


def daily_summary_latest_revision(spark: SparkSession, root: str) -> DataFrame:
    """Daily count and mean magnitude over the current revision of each event."""
    return profiles.daily_summary_latest_revision(_ods(spark, root))


def duplicate_loads(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical operational rows left by retried appends."""
    return profiles.duplicate_loads(_ods(spark, root))


def filter_day(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Operational rows whose origin time has UTC date ``day``; rows without a time drop out."""
    return transforms.filter_day(_ods(spark, root), day)
