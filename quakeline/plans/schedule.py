"""Jobs that replay the original daily schedule over the event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quakeline.operators import windows
from quakeline.session import ensure_utc
from quakeline.sources.tables import read_table


def assign_windows(spark: SparkSession, root: str) -> DataFrame:
    """Raw events tagged with every schedule window (02:00 Kyiv, closed) that contains them."""
    ensure_utc(spark)
    raw = read_table(spark, root, "quake_raw")
    return windows.assign_feed_windows(raw, windows.schedule_windows(spark), closed=True)


def kyiv_schedule_replay(spark: SparkSession, root: str) -> DataFrame:
    """Daily mart values the 02:00 Kyiv schedule yields once every window is loaded."""
    ensure_utc(spark)
    ods = read_table(spark, root, "quake_ods")
    return windows.schedule_replay(ods, windows.schedule_windows(spark), closed=True)


def sequential_catchup_replay(spark: SparkSession, root: str) -> DataFrame:
    """Final marts of the original day-by-day catch-up, each run seeing only what was loaded before it."""
    ensure_utc(spark)
    ods = read_table(spark, root, "quake_ods")
    return windows.sequential_catchup(ods, windows.schedule_windows(spark), closed=True)
