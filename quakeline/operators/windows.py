"""Load windows of a daily schedule, and events tagged with the windows that load them.

A daily run at ``hour`` local time in ``tz`` on run date R owns the 24 hours
ending at that instant. Around clock changes the instant moves in UTC, so
consecutive windows overlap by an hour in spring and leave an hour
unloaded in autumn; events exactly on a bound fall in two closed windows.

Tagging events with windows is a range join. It is planned as an equi join
on the UTC dates a window touches (at most three per 24-hour window) with
the time range as a residual filter, so Spark uses a hash join instead of a
nested loop. The window table has one row per run date, so its size is
bounded by the date range, never by the events. It is broadcast after a
row-count check, and joined by a shuffle beyond it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeline.functions.columns import batch_id_of, utc_date, window_start
from quakeline.operators.marts import daily_summary
from quakeline.schema import BATCH_ID

# Schedule of the original daily loader: 02:00 Europe/Kyiv, run dates of 2026.
SCHEDULE_FIRST = dt.date(2026, 1, 1)
SCHEDULE_LAST = dt.date(2026, 12, 31)
SCHEDULE_HOUR = 2
SCHEDULE_TZ = "Europe/Kyiv"

# Run ends of the original schedule for DuckDB reference queries: 02:00 local,
# i.e. 00:00 UTC in winter and 23:00 UTC the day before in summer.
_RUNS_SQL = """
SELECT r::DATE AS run_date,
       (r::DATE + INTERVAL 2 HOUR) AT TIME ZONE 'Europe/Kyiv' AS we
FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(r)
"""

ASSIGN_WINDOWS_SQL = f"""
WITH w AS (SELECT we - INTERVAL 24 HOUR AS ws, we FROM ({_RUNS_SQL}))
SELECT time, latitude, longitude, depth, mag, magType, nst, gap, dmin, rms, net, id, updated,
       place, type, horizontalError, depthError, magError, magNst, status, locationSource,
       magSource, strftime(timezone('UTC', w.ws), '%Y%m%dT%H%M%SZ') AS batch_id
FROM quake_raw r JOIN w ON r.time BETWEEN w.ws AND w.we
"""

KYIV_SCHEDULE_REPLAY_SQL = f"""
WITH w AS (SELECT we - INTERVAL 24 HOUR AS ws, we FROM ({_RUNS_SQL}))
SELECT CAST(timezone('UTC', o.time) AS DATE) AS date, count(*) AS event_count,
       avg(CAST(o.mag AS DOUBLE)) AS avg_mag
FROM quake_ods o JOIN w ON o.time BETWEEN w.ws AND w.we
GROUP BY 1
"""

SEQUENTIAL_CATCHUP_REPLAY_SQL = f"""
WITH runs AS (SELECT run_date, we, we - INTERVAL 24 HOUR AS ws,
                     CAST(timezone('UTC', we) AS DATE) AS mart_day FROM ({_RUNS_SQL})),
last_run AS (SELECT mart_day, max(run_date) AS last_run FROM runs GROUP BY 1),
copies AS (SELECT CAST(timezone('UTC', o.time) AS DATE) AS date, o.mag, r.run_date
           FROM quake_ods o JOIN runs r ON o.time BETWEEN r.ws AND r.we)
SELECT c.date, count(*) AS event_count, avg(CAST(c.mag AS DOUBLE)) AS avg_mag
FROM copies c JOIN last_run l ON c.date = l.mart_day AND c.run_date <= l.last_run
GROUP BY 1
"""


def schedule_windows(
    spark: SparkSession,
    first: dt.date = SCHEDULE_FIRST,
    last: dt.date = SCHEDULE_LAST,
    hour: int = SCHEDULE_HOUR,
    tz: str = SCHEDULE_TZ,
) -> DataFrame:
    """One row per local run date: ``run_date, batch_id, window_start, window_end, mart_day``.

    ``window_end`` is ``hour``:00 in ``tz`` on the run date, ``window_start``
    24 hours earlier, ``batch_id`` the start in UTC and ``mart_day`` the UTC
    date of the end, the day the original marts aggregate.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("run_date")
    )
    end = F.make_timestamp(
        F.year("run_date"), F.month("run_date"), F.dayofmonth("run_date"), F.lit(hour), F.lit(0), F.lit(0), F.lit(tz)
    )
    return days.select(
        "run_date",
        batch_id_of(window_start(end)).alias(BATCH_ID),
        window_start(end).alias("window_start"),
        end.alias("window_end"),
        utc_date(end).alias("mart_day"),
    )


# Most rows a window table may have to be broadcast: a century of daily windows,
# each touching up to three UTC dates.
BROADCAST_MAX_ROWS = 120_000


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    ``max_rows`` defaults to ``BROADCAST_MAX_ROWS``. The check reads at most ``max_rows + 1`` rows. A larger table is left to
    the planner, which shuffles both sides; adaptive execution splits any
    date that holds too many events.
    """
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _window_days(windows: DataFrame) -> DataFrame:
    """Windows exploded to the UTC dates they touch, the equi-join key of the range join."""
    return windows.withColumn(
        "_day", F.explode(F.sequence(utc_date("window_start"), utc_date("window_end")))
    )


def _contains(time: Column, closed: bool) -> Column:
    upper = time <= F.col("window_end") if closed else time < F.col("window_end")
    return (time >= F.col("window_start")) & upper


def assign_windows(
    events: DataFrame, windows: DataFrame, closed: bool = True, time_col: str = "time"
) -> DataFrame:
    """One row per event and window containing its time, tagged with that window's columns.

    Events on a bound or in an overlap hour give two rows; events in no
    window give none. The events' own ``batch_id`` is replaced.
    """
    keep = [c for c in events.columns if c != BATCH_ID]
    win_cols = [c for c in windows.columns]
    tagged = events.select(*[F.col(f"`{c}`") for c in keep], utc_date(time_col).alias("_day")).join(
        bounded_broadcast(_window_days(windows)), on="_day", how="inner"
    )
    return tagged.where(_contains(F.col(time_col), closed)).select(
        *[F.col(f"`{c}`") for c in keep], *win_cols
    )


def assign_feed_windows(raw: DataFrame, windows: DataFrame, closed: bool = True) -> DataFrame:
    """Raw rows re-tagged with the batch ids of the windows that contain them, raw columns only."""
    keep = [c for c in raw.columns if c != BATCH_ID]
    return assign_windows(raw, windows.select(BATCH_ID, "window_start", "window_end"), closed).select(
        *[F.col(f"`{c}`") for c in keep], BATCH_ID
    )


def schedule_replay(events: DataFrame, windows: DataFrame, closed: bool = True) -> DataFrame:
    """Daily marts once every window is loaded: each loaded copy counts, lost events do not."""
    copies = assign_windows(events.select("time", "mag"), windows, closed)
    return daily_summary(copies)


def sequential_catchup(events: DataFrame, windows: DataFrame, closed: bool = True) -> DataFrame:
    """Final marts of a one-run-at-a-time catch-up in run-date order.

    Run R appends its window's events to the loaded set, then rewrites the
    mart row of its mart day from the copies loaded so far. The loaded set
    only grows, so the surviving value of a mart day is the one its last run
    wrote: the copies of that day loaded by runs up to that last run. This
    turns the sequential replay into one join and one aggregation.
    """
    last_run = windows.groupBy("mart_day").agg(F.max("run_date").alias("last_run"))
    copies = assign_windows(events.select("time", "mag"), windows.select(
        "run_date", "window_start", "window_end"), closed)
    dated = copies.withColumn("date", utc_date("time"))
    kept = dated.join(
        bounded_broadcast(last_run),
        (dated["date"] == last_run["mart_day"]) & (dated["run_date"] <= last_run["last_run"]),
        "inner",
    )
    return daily_summary(kept.select("time", "mag"))
