"""Upkeep of a lake's stored operational table: withdraw events the feed deleted, and batch it by UTC day.

Each job takes a ``folder`` with a lake that lasts. By default a new one takes over the tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeline.functions.columns import utc_date
from quakeline.operators import marts
from quakeline.operators.profiles import LATEST_EVENT_REVISIONS_SQL, latest_event_revisions
from quakeline.plans import pipeline as P
from quakeline.schema import BATCH_ID, EVENT_DATE, ODS_SCHEMA
from quakeline.session import ensure_utc, new_run_dir
from quakeline.sources import lake as L

# DuckDB reference queries, used as tests.
WITHDRAW_DELETED_EVENTS_SQL = f"""
WITH gone AS (SELECT id AS gone FROM ({LATEST_EVENT_REVISIONS_SQL}) WHERE status = 'deleted')
SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(gone) AS removed_rows,
       count(*) FILTER (WHERE gone IS NULL) AS event_count, avg(mag) FILTER (WHERE gone IS NULL) AS avg_mag
FROM quake_ods LEFT JOIN gone ON id = gone WHERE time IS NOT NULL GROUP BY 1 HAVING count(gone) > 0
"""

REBATCH_ODS_BY_DAY_SQL = """
SELECT DISTINCT * REPLACE (CAST(timezone('UTC', time) AS DATE) AS event_date,
  coalesce(strftime(timezone('UTC', time), '%Y%m%dT000000Z'), batch_id) AS batch_id) FROM quake_ods
"""


def withdrawn_layer(lake: P.Lake) -> L.PartitionedTable:
    """The rows taken out of the operational table of a lake, as they were."""
    return L.PartitionedTable(lake.spark, f"{lake.root}/meta/withdrawn", ODS_SCHEMA, [BATCH_ID]).create()


def deleted_events(ods: DataFrame) -> DataFrame:
    """The ``id`` of every event whose current version has the status ``deleted``."""
    # only events with any such version need all of theirs compared
    marked = ods.where("status = 'deleted'").select("id").distinct()
    leading = ods.columns[: ods.columns.index("status") + 1]
    current = latest_event_revisions(ods.join(marked, "id", "left_semi").select(*leading, BATCH_ID))
    return current.where("status = 'deleted'").select("id")


def withdraw_deleted(lake: P.Lake) -> DataFrame:
    """Take every row of deleted events out of the operational table, and correct both marts.

    Returns a row for each UTC date that lost rows: ``removed_rows``, and what is left as
    ``event_count`` and ``avg_mag``. Marts lose a date without any row left. The removed rows are
    kept first, and the operational table changes last. So a run that stopped halfway can be
    repeated, and one after a complete run removes nothing.
    """
    ids = deleted_events(lake.ods.read()).checkpoint(eager=True)
    removed = lake.ods.read().join(ids, "id", "left_semi").select(*ODS_SCHEMA.fieldNames()).checkpoint(eager=True)
    kept = withdrawn_layer(lake)
    batches = P.distinct_values(removed, BATCH_ID)
    # rows that a stopped run kept already are not added again
    earlier = kept.read().where(F.col(BATCH_ID).isin(batches)).exceptAll(removed)
    kept.overwrite_partitions(earlier.unionByName(removed).checkpoint(eager=True))

    lost = removed.where("time IS NOT NULL").groupBy(utc_date("time").alias("date")).agg(F.count("*").alias("removed_rows"))
    dates = P.distinct_values(lost, "date")
    left = marts.daily_summary(lake.rows_of_dates(dates).join(ids, "id", "left_anti")).checkpoint(eager=True)
    lake.count_mart.overwrite_partitions(left.select("date", "event_count"), {"date": dates})
    lake.avg_mart.overwrite_partitions(left.select("date", "avg_mag"), {"date": dates})
    lake.ods.remove(ids)
    return lost.join(left, "date", "left").select("date", "removed_rows", F.coalesce("event_count", F.lit(0)).alias("event_count"), "avg_mag")


def rebatch_by_day(lake: P.Lake) -> P.Lake:
    """Move the operational table to one batch per UTC day, without rows stored twice, and renew both marts.

    Rows without a time keep their batch. Rows that are then equal become one; different versions of
    an event all stay. The lake turns to the new table when it is complete, as in ``compact_ods``.
    """
    day = F.date_format(EVENT_DATE, "yyyyMMdd'T000000Z'")
    rows = lake.ods.read().withColumn(EVENT_DATE, utc_date("time")).withColumn(BATCH_ID, F.coalesce(day, BATCH_ID))
    lake = P.rewrite_ods(lake, rows.distinct())
    P.publish_stage(lake, marts.daily_summary(lake.ods.read()))
    return lake


def _lake(spark: SparkSession, root: str, folder: str | None, label: str) -> P.Lake:
    ensure_utc(spark)
    return P.lasting_lake(spark, root, folder or new_run_dir(spark, label))


def withdraw_deleted_events(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Take events that the feed has deleted out of a lake; one row per date that lost rows."""
    return withdraw_deleted(_lake(spark, root, folder, "withdraw"))


def rebatch_ods_by_day(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Move a lake's operational table from load windows to whole UTC days; read it back."""
    return rebatch_by_day(_lake(spark, root, folder, "rebatch")).ods.read()
