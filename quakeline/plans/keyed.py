"""Keyed mart maintenance over the stored count mart.

The stage is the day-by-day count of the operational table; these jobs show
each step of the replace (match, delete, insert) and the replace itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeline.operators import marts
from quakeline.session import ensure_utc
from quakeline.sources.tables import read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return read_table(spark, root, "count_mart"), marts.daily_count(read_table(spark, root, "quake_ods"))


def match_staged_keys(spark: SparkSession, root: str) -> DataFrame:
    """Count-mart rows whose date is among the staged dates."""
    mart, stage = _inputs(spark, root)
    return marts.match_staged_keys(mart, stage)


def delete_staged_keys(spark: SparkSession, root: str) -> DataFrame:
    """Count-mart rows that survive deleting the staged dates."""
    mart, stage = _inputs(spark, root)
    return marts.delete_staged_keys(mart, stage)


def insert_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Count mart plus the stage appended by column position; the stage's names do not matter."""
    mart, stage = _inputs(spark, root)
    positional = stage.select(F.col("date").alias("day"), F.col("event_count").alias("n"))
    return marts.insert_by_position(mart, positional)


def replace_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Count mart after the idempotent upsert of the stage."""
    mart, stage = _inputs(spark, root)
    return marts.replace_by_key(mart, stage)


def reconcile_marts(spark: SparkSession, root: str) -> DataFrame:
    """Mart dates that disagree with a fresh recomputation from the operational table."""
    ensure_utc(spark)
    return marts.reconcile_marts(
        read_table(spark, root, "quake_ods"), read_table(spark, root, "count_mart"), read_table(spark, root, "avg_mart")
    )
