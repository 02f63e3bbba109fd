"""The run log of the daily stages: latest tries, ready batches, coverage of landed windows.

The run log has one row per try of a stage for a window. It grows with the
calendar (four stages a day, a few tries each), not with the event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakeline.schema import BATCH_ID

# DuckDB reference queries, used as tests.
_LATEST_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY stage, batch_id ORDER BY try_number DESC, run_id DESC) AS rn
  FROM batch_runs) WHERE rn = 1
"""

LATEST_BATCH_STATE_SQL = f"""
SELECT l.stage, l.batch_id, l.state, t.tries, l.ended_at AS last_ended_at
FROM ({_LATEST_SQL}) l
JOIN (SELECT stage, batch_id, count(*) FILTER (WHERE try_number >= 1) AS tries
      FROM batch_runs GROUP BY 1, 2) t USING (stage, batch_id)
"""

READY_BATCHES_SQL = f"""
SELECT * FROM quake_raw WHERE batch_id IN (
  SELECT batch_id FROM ({_LATEST_SQL}) WHERE stage = 'land' AND state = 'success')
"""

BATCH_FRESHNESS_SQL = """
SELECT batch_id, stage, min(window_end) AS window_end,
       count(*) FILTER (WHERE try_number >= 1) AS tries,
       min(ended_at) FILTER (WHERE state = 'success') AS first_success_at,
       (epoch_us(min(ended_at) FILTER (WHERE state = 'success')) - epoch_us(min(window_end))) / 1000000.0
         AS lag_seconds
FROM batch_runs GROUP BY 1, 2
"""


def latest_tries(runs: DataFrame) -> DataFrame:
    """Per (stage, batch_id): the latest try (greatest try_number, then run_id) and the number of tries.

    ``max(struct(...))`` keeps one row per key in each task before the
    shuffle; no window sort is needed.
    """
    latest = F.max(F.struct("try_number", "run_id", "state", "ended_at", "window_start", "window_end"))
    return runs.groupBy("stage", BATCH_ID).agg(
        latest.alias("latest"),
        F.count(F.when(F.col("try_number") >= 1, F.lit(1))).alias("tries"),
    )


def latest_batch_state(runs: DataFrame) -> DataFrame:
    """Current state, number of started tries and last end time of every stage of every batch."""
    return latest_tries(runs).select(
        "stage",
        BATCH_ID,
        F.col("latest.state").alias("state"),
        F.col("tries"),
        F.col("latest.ended_at").alias("last_ended_at"),
    )


def succeeded(runs: DataFrame, stage: str) -> DataFrame:
    """Batches whose latest try of ``stage`` succeeded, with their window bounds."""
    return (
        latest_tries(runs)
        .where((F.col("stage") == stage) & (F.col("latest.state") == "success"))
        .select(
            BATCH_ID,
            F.col("latest.window_start").alias("window_start"),
            F.col("latest.window_end").alias("window_end"),
        )
    )


def ready_batches(rows: DataFrame, runs: DataFrame, stage: str = "land") -> DataFrame:
    """Rows whose batch has a successful latest try of ``stage``; failed, running or unknown batches drop out."""
    return rows.join(succeeded(runs, stage).select(BATCH_ID), on=BATCH_ID, how="left_semi").select(
        rows.columns
    )


def pending_batches(runs: DataFrame, done_stage: str = "land", todo_stage: str = "load") -> DataFrame:
    """Batches whose ``done_stage`` succeeded but whose ``todo_stage`` has no successful latest try."""
    todo_ok = succeeded(runs, todo_stage).select(BATCH_ID)
    return succeeded(runs, done_stage).join(todo_ok, on=BATCH_ID, how="left_anti")


def window_coverage_gaps(runs: DataFrame, stage: str = "land") -> DataFrame:
    """Maximal periods inside the run log's span covered by no landed window, or by two or more.

    A sweep over window bounds: +1 at each landed start, -1 at each end;
    the running sum is the coverage of the segment up to the next bound.
    Runs of segments of the same kind merge into one period. The sweep runs
    over bounds only (two per landed window, bounded by the calendar), not
    over events, so one ordered pass is small at any data volume.
    """
    landed = succeeded(runs, stage)
    span = runs.select(
        F.least(F.min("window_start"), F.min("window_end")).alias("lo"),
        F.greatest(F.max("window_start"), F.max("window_end")).alias("hi"),
    )
    bounds = (
        landed.select(F.col("window_start").alias("t"), F.lit(1).alias("delta"))
        .unionByName(landed.select(F.col("window_end").alias("t"), F.lit(-1).alias("delta")))
        .unionByName(span.select(F.col("lo").alias("t"), F.lit(0).alias("delta")))
        .unionByName(span.select(F.col("hi").alias("t"), F.lit(0).alias("delta")))
        .groupBy("t")
        .agg(F.sum("delta").alias("delta"))
    )
    ordered = Window.orderBy("t")
    segments = (
        bounds.select(
            "t",
            F.lead("t").over(ordered).alias("t_next"),
            F.sum("delta").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("cover"),
        )
        .where(F.col("t_next").isNotNull())
        .withColumn(
            "kind",
            F.when(F.col("cover") <= 0, F.lit("gap")).when(F.col("cover") >= 2, F.lit("overlap")),
        )
    )
    islands = segments.withColumn(
        "starts",
        F.when(F.lag("kind").over(ordered).eqNullSafe(F.col("kind")), 0).otherwise(1),
    ).withColumn("island", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        islands.where(F.col("kind").isNotNull())
        .groupBy("kind", "island")
        .agg(F.min("t").alias("period_start"), F.max("t_next").alias("period_end"))
        .where(F.col("period_end") > F.col("period_start"))
        .select("kind", "period_start", "period_end")
    )


def batch_freshness(runs: DataFrame) -> DataFrame:
    """Per (batch_id, stage): tries run, end of the first successful try, and its lag behind the window end.

    ``tries`` counts tries that ran (try 0 marks a stage skipped because an
    upstream stage failed). ``lag_seconds`` is NULL while the stage has no
    success. One partial aggregation per task, then a shuffle by key; the
    run log grows with the calendar, not with the events.
    """
    success_end = F.min(F.when(F.col("state") == "success", F.col("ended_at")))
    out = runs.groupBy(BATCH_ID, "stage").agg(
        F.min("window_end").alias("window_end"),
        F.count(F.when(F.col("try_number") >= 1, F.lit(1))).alias("tries"),
        success_end.alias("first_success_at"),
    )
    lag = (F.unix_micros("first_success_at") - F.unix_micros("window_end")) / F.lit(1_000_000.0)
    return out.withColumn("lag_seconds", lag)
