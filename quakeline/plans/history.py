"""Reports on the history of loads, and on events in their surroundings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quakeline.operators import activity, aftershocks, history, swarms
from quakeline.session import checkpoint_root, ensure_utc, new_run_dir
from quakeline.sources.tables import read_table


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    checkpoint_root(spark)
    return read_table(spark, root, name)


def event_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of every event: what was known about it from when to when."""
    return history.event_version_history(_read(spark, root, "event_loads"))


def review_status_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per event, how long its automatic solution stayed current before a reviewed one was loaded."""
    return history.review_status_lag(_read(spark, root, "event_loads"))


def marts_as_of(spark: SparkSession, root: str, instants: Iterable[dt.datetime] | None = None) -> DataFrame:
    """Both daily marts as they would have stood at past instants, by default at the end of each day with a load."""
    return history.marts_as_of(_read(spark, root, "event_loads"), instants)


def mark_aftershocks(spark: SparkSession, root: str) -> DataFrame:
    """Every current earthquake with the strongest larger one that it is an aftershock of."""
    return aftershocks.mark_aftershocks(aftershocks.current_earthquakes(_read(spark, root, "quake_ods")))


def find_swarms(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Earthquake swarms over the current version of every event, one row each.

    The events of each swarm are written to the new folder ``folder``, by default one of this run.
    """
    events = aftershocks.current_earthquakes(_read(spark, root, "quake_ods"))
    folder = folder or f"{new_run_dir(spark, 'swarms')}/members"
    swarms.find_swarms(events).write.parquet(folder)
    return swarms.summarize_swarms(spark.read.parquet(folder))


def daily_strongest_event(spark: SparkSession, root: str) -> DataFrame:
    """The strongest event of each date, with its place, network and magnitude scale."""
    return activity.daily_strongest_event(_read(spark, root, "quake_ods"))


def daily_depth_profile(spark: SparkSession, root: str) -> DataFrame:
    """Shallow, intermediate and deep rows per date, with their mean depths."""
    return activity.daily_depth_profile(_read(spark, root, "quake_ods"))


def daily_counts_by_grid_cell(spark: SparkSession, root: str) -> DataFrame:
    """Rows per date and one-degree cell, for maps of activity."""
    return activity.daily_counts_by_grid_cell(_read(spark, root, "quake_ods"))


def magnitude_completeness_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The magnitude down to which each date's catalogue is complete, about."""
    return activity.magnitude_completeness_by_day(_read(spark, root, "quake_ods"))
