"""Daily marts and the keyed replace that keeps them idempotent.

Aggregates group by the UTC date of ``time``. Spark plans them as a partial
``HashAggregate`` per task, one exchange and a final aggregate, so a swarm
day with a third of all rows still leaves one row per task before the
shuffle. A day without events gives no row, never a zero.

The replace is the storage-free form of "delete the staged keys, insert
the stage": an anti join (NULL keys never match, so they survive) and a
union. On stored marts the same effect is a dynamic partition overwrite by
``date`` (see ``sources.lake.PartitionedTable``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakeline.functions.columns import cast_double, utc_date

# DuckDB reference queries over the operational table, used as tests.
DAILY_COUNT_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(*) AS event_count
FROM quake_ods WHERE time IS NOT NULL GROUP BY 1
"""

DAILY_AVG_MAG_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS date, avg(CAST(mag AS DOUBLE)) AS avg_mag
FROM quake_ods WHERE time IS NOT NULL GROUP BY 1
"""

DAILY_EVENT_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(*) AS event_count,
       avg(CAST(mag AS DOUBLE)) AS avg_mag
FROM quake_ods WHERE time IS NOT NULL GROUP BY 1
"""

_STAGE_KEYS_SQL = "SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS d FROM quake_ods WHERE time IS NOT NULL"

MATCH_STAGED_KEYS_SQL = f"""
SELECT date, event_count FROM count_mart WHERE date IN ({_STAGE_KEYS_SQL})
"""

DELETE_STAGED_KEYS_SQL = f"""
SELECT date, event_count FROM count_mart m
WHERE NOT EXISTS (SELECT 1 FROM ({_STAGE_KEYS_SQL}) k WHERE k.d = m.date)
"""

INSERT_BY_POSITION_SQL = f"""
SELECT date, event_count FROM count_mart
UNION ALL
{DAILY_COUNT_SQL}
"""

REPLACE_BY_KEY_SQL = f"""
{DELETE_STAGED_KEYS_SQL}
UNION ALL
{DAILY_COUNT_SQL}
"""


def _dated(ods: DataFrame, time_col: str) -> DataFrame:
    return ods.where(F.col(time_col).isNotNull())


def daily_count(ods: DataFrame, time_col: str = "time") -> DataFrame:
    """Rows per UTC date: repeats, revisions, NULL magnitudes and every type count."""
    return (
        _dated(ods, time_col)
        .groupBy(utc_date(time_col).alias("date"))
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def daily_avg_mag(ods: DataFrame, time_col: str = "time", mag_col: str = "mag") -> DataFrame:
    """Unrounded mean magnitude per UTC date; NULLs skipped, NULL for an all-NULL day."""
    return (
        _dated(ods, time_col)
        .groupBy(utc_date(time_col).alias("date"))
        .agg(F.avg(cast_double(mag_col)).alias("avg_mag"))
    )


def daily_summary(ods: DataFrame, time_col: str = "time", mag_col: str = "mag") -> DataFrame:
    """Both mart measures in one scan and one aggregation: ``date, event_count, avg_mag``."""
    return (
        _dated(ods, time_col)
        .groupBy(utc_date(time_col).alias("date"))
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.avg(cast_double(mag_col)).alias("avg_mag"),
        )
    )


def stage_keys(stage: DataFrame, key: str = "date") -> DataFrame:
    """The key column of a stage. Semi and anti joins ignore repeats, so no distinct."""
    return stage.select(key)


def match_staged_keys(target: DataFrame, stage: DataFrame, key: str = "date") -> DataFrame:
    """Target rows whose key occurs in the stage, each once per occurrence in the target."""
    return target.join(stage_keys(stage, key), on=key, how="left_semi").select(target.columns)


def delete_staged_keys(target: DataFrame, stage: DataFrame, key: str = "date") -> DataFrame:
    """Target rows whose key is NULL or absent from the stage; an empty stage keeps all."""
    return target.join(stage_keys(stage, key), on=key, how="left_anti").select(target.columns)


def insert_by_position(target: DataFrame, stage: DataFrame) -> DataFrame:
    """Append the stage to the target, binding columns by position and casting to the target's types."""
    if len(stage.columns) != len(target.columns):
        raise ValueError(
            f"stage has {len(stage.columns)} columns, target has {len(target.columns)}"
        )
    aligned = stage.select(
        [
            F.col(f"`{src}`").cast(dtype).alias(dst)
            for src, (dst, dtype) in zip(stage.columns, target.dtypes)
        ]
    )
    return target.unionByName(aligned)


def replace_by_key(target: DataFrame, stage: DataFrame, key: str = "date") -> DataFrame:
    """Idempotent upsert: staged keys replace all their old rows, other keys keep theirs."""
    return insert_by_position(delete_staged_keys(target, stage, key), stage.select(target.columns))


RECONCILE_MARTS_SQL = """
WITH exp AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(*) AS n, avg(CAST(mag AS DOUBLE)) AS m
  FROM quake_ods WHERE time IS NOT NULL GROUP BY 1),
cm AS (SELECT date, count(*) AS k, any_value(event_count) AS v FROM count_mart
       WHERE date IS NOT NULL GROUP BY 1),
am AS (SELECT date, count(*) AS k, any_value(avg_mag) AS v FROM avg_mart
       WHERE date IS NOT NULL GROUP BY 1),
c AS (SELECT 'count' AS mart, coalesce(cm.date, exp.date) AS date,
        CASE WHEN cm.k > 1 THEN 'duplicate' WHEN cm.k IS NULL THEN 'missing'
             WHEN exp.n IS NULL THEN 'extra' WHEN cm.v <> exp.n THEN 'wrong_value' END AS issue
      FROM cm FULL JOIN exp ON cm.date = exp.date),
a AS (SELECT 'avg' AS mart, coalesce(am.date, exp.date) AS date,
        CASE WHEN am.k > 1 THEN 'duplicate' WHEN am.k IS NULL THEN 'missing'
             WHEN exp.n IS NULL THEN 'extra'
             WHEN (am.v IS NULL) <> (exp.m IS NULL) THEN 'wrong_value'
             WHEN abs(am.v - exp.m) > 1e-9 * greatest(abs(am.v), abs(exp.m)) THEN 'wrong_value' END AS issue
      FROM am FULL JOIN exp ON am.date = exp.date)
SELECT * FROM c WHERE issue IS NOT NULL
UNION ALL
SELECT * FROM a WHERE issue IS NOT NULL
"""


def _mart_issues(name: str, mart: DataFrame, measure: str, expected: DataFrame, exp_col: str,
                 differs) -> DataFrame:
    per_date = (
        mart.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("k"), F.first(measure).alias("v"))
    )
    joined = per_date.join(expected, "date", "full_outer")
    issue = (
        F.when(F.col("k") > 1, "duplicate")
        .when(F.col("k").isNull(), "missing")
        .when(F.col("n").isNull(), "extra")
        .when(differs(F.col("v"), F.col(exp_col)), "wrong_value")
    )
    return joined.select(F.lit(name).alias("mart"), "date", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def reconcile_marts(ods: DataFrame, count_mart: DataFrame, avg_mart: DataFrame,
                    rel_tol: float = 1e-9) -> DataFrame:
    """Mart dates that disagree with a fresh recomputation: duplicate, missing, extra or wrong.

    Every side is aggregated to one row per date before the full outer join,
    so the join is over a few hundred rows whatever the event volume.
    """
    expected = daily_summary(ods).select("date", F.col("event_count").alias("n"), F.col("avg_mag").alias("m"))

    def count_differs(v, e):
        return v != e

    def avg_differs(v, e):
        one_null = v.isNull() != e.isNull()
        far = F.abs(v - e) > F.lit(rel_tol) * F.greatest(F.abs(v), F.abs(e))
        return one_null | F.coalesce(far, F.lit(False))

    return _mart_issues("count", count_mart, "event_count", expected, "n", count_differs).unionByName(
        _mart_issues("avg", avg_mart, "avg_mag", expected, "m", avg_differs)
    )
