"""A lake that lasts: one raw layer for all feed headers, catch-up in place, refreshes that read few partitions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from quakeline.plans import pipeline as P
from quakeline.schema import  ODS_SCHEMA
from quakeline.session import new_run_dir
from quakeline.sources.tables import read_table


CATCH_UP_SQL = """
WITH loaded AS (SELECT time, mag, batch_id FROM fresh),
stored AS (SELECT timezone('UTC', time) AS time, mag, batch_id FROM quake_ods),
after AS (SELECT * FROM loaded UNION ALL SELECT * FROM stored WHERE batch_id NOT IN (SELECT batch_id FROM loaded)),
touched AS (SELECT CAST(time AS DATE) AS date FROM loaded
            UNION SELECT CAST(time AS DATE) FROM stored WHERE batch_id IN (SELECT batch_id FROM loaded))
SELECT CAST(time AS DATE) AS date, count(*), avg(mag) FROM after WHERE CAST(time AS DATE) IN (SELECT date FROM touched) GROUP BY 1
"""


def test_windows_without_a_common_date_run_together(spark):
    """Days of made-up rows: what is stored with its date, what is loaded, and a row stored under a wrong date."""
    rows = lambda *days: spark.createDataFrame([(b, dt.datetime(2026, 1, d, 12, tzinfo=dt.timezone.utc)) for b, d in days], "batch_id string, time timestamp")
    full = lambda df: df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in ODS_SCHEMA])
    stored = full(rows(("a", 1), ("b", 2), ("x", 9)).withColumn("event_date", F.expr("CASE batch_id WHEN 'x' THEN DATE '2026-01-05' ELSE CAST(time AS DATE) END")))
    lake = P.Lake.open(spark, new_run_dir(spark, "apart")).seed(ods=stored)
    # b had the date that c gets; d reads the date under which a row of the 9th is stored, and e writes it
    groups = P.batches_apart(lake, rows(("a", 1), ("b", 3), ("c", 2), ("d", 9), ("e", 5)), "abcde")
    assert groups == [["a", "b", "d"], ["c", "e"]]


def test_refresh_reads_the_partitions_that_hold_a_date(spark, data_dir):
    ods = read_table(spark, os.path.join(data_dir, "odd"), "quake_ods").where("time IS NOT NULL")
    # event dates made wrong or missing for the test
    strayed = ods.selectExpr("* EXCEPT (event_date, batch_id)", "CASE hash(id) % 3 WHEN 0 THEN event_date WHEN 1 THEN DATE '2020-01-01' END AS event_date", "batch_id")
    lake = P.Lake.open(spark, new_run_dir(spark, "strays")).seed(ods=strayed)
    days = [dt.date(2026, 7, 1), dt.date(2026, 7, 2)]
    rows = lake.rows_of_dates(days)
    assert rows.count() == ods.where("CAST(time AS DATE) IN (DATE '2026-07-01', DATE '2026-07-02')").count() > 0
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "event_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
