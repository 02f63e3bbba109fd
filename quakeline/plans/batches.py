"""Reports on landed raw batches and on the run log of the daily stages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quakeline.operators import profiles, runlog, transforms
from quakeline.session import ensure_utc
from quakeline.sources.tables import read_table

# Default parameters of the jobs below.
PREVIEW_BATCH = "20260115T000000Z"
RANGE_START = dt.datetime(2026, 7, 1, 0, 0, tzinfo=dt.timezone.utc)
RANGE_END = dt.datetime(2026, 7, 8, 0, 0, tzinfo=dt.timezone.utc)

# DuckDB reference queries for the jobs below, used as tests.
PROJECT_RENAME_SQL = """
SELECT time, latitude, longitude, depth, mag, magType AS mag_type, nst, gap, dmin, rms, net, id,
       updated, place, type, horizontalError AS horizontal_error, depthError AS depth_error,
       magError AS mag_error, magNst AS mag_nst, status, locationSource AS location_source,
       magSource AS mag_source
FROM quake_raw
"""

FILTER_TIME_RANGE_SQL = f"""
SELECT * FROM quake_raw
WHERE time >= TIMESTAMPTZ '{RANGE_START.isoformat()}' AND time < TIMESTAMPTZ '{RANGE_END.isoformat()}'
"""


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)


def events_in_several_batches(spark: SparkSession, root: str) -> DataFrame:
    """Events delivered by more than one batch, with their number of distinct versions."""
    return profiles.events_in_several_batches(_read(spark, root, "quake_raw"))


def batch_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw batch: rows, distinct ids, repeats, missing and negative magnitudes, late rows."""
    return profiles.batch_quality_report(_read(spark, root, "quake_raw"))


def late_rows_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose origin time lies outside their batch's window."""
    return profiles.late_rows_by_batch(_read(spark, root, "quake_raw"))


def dates_touched_by_batches(spark: SparkSession, root: str) -> DataFrame:
    """The event dates each raw batch touches: the mart dates a refresh must recompute."""
    return profiles.dates_touched_by_batches(_read(spark, root, "quake_raw"))


def latest_batch_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state and number of tries of every stage of every batch."""
    return runlog.latest_batch_state(_read(spark, root, "batch_runs"))


def batch_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and stage: tries, first successful end and its lag behind the window end."""
    return runlog.batch_freshness(_read(spark, root, "batch_runs"))

def ready_batches(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of batches whose landing finished successfully."""
    return runlog.ready_batches(_read(spark, root, "quake_raw"), _read(spark, root, "batch_runs"))


def window_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods no landed window covers, and periods two landed windows both cover."""
    return runlog.window_coverage_gaps(_read(spark, root, "batch_runs"))


def project_rename(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows as the 22 operational columns with snake-case names."""
    return transforms.project_rename(_read(spark, root, "quake_raw"))


def filter_time_range(
    spark: SparkSession, root: str, start: dt.datetime = RANGE_START, end: dt.datetime = RANGE_END,
    closed: bool = False,
) -> DataFrame:
    """Raw rows whose origin time falls in a load window, half-open by default."""
    return transforms.filter_time_range(_read(spark, root, "quake_raw"), start, end, closed)


def preview_limit(spark: SparkSession, root: str, batch_id: str = PREVIEW_BATCH, n: int = 5) -> DataFrame:
    """At most ``n`` rows of one raw batch, logged as a readability check."""
    from pyspark.sql import functions as F

    batch = _read(spark, root, "quake_raw").where(F.col("batch_id") == batch_id)
    return transforms.preview_limit(batch, n, label=batch_id)
