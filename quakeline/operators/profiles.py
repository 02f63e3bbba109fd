"""Breakdowns and data-quality profiles of raw and operational event rows.

Design notes for large feeds, where one network, one swarm day or one
group of repeated copies may hold a third of all rows:

* Every aggregate here is algebraic or reduces copies map-side. Picking the
  current revision of an event is ``max(struct(updated, batch_id, ...))``
  per id, so a task keeps one row per id before the shuffle; a window with
  ``row_number`` would instead ship every copy of a hot id to one task.
* Counts of distinct rows are computed by grouping whole rows first (partial
  aggregation collapses copies in each task), then rolling the much smaller
  result up, instead of several ``count(DISTINCT ...)`` that expand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakeline.functions.columns import batch_start, cast_double, utc_date
from quakeline.operators.marts import daily_summary
from quakeline.schema import BATCH_ID

HOUR_MICROS = 3_600_000_000

# DuckDB reference queries, used as tests.
_UTC_DATE = "CAST(timezone('UTC', time) AS DATE)"

DAILY_COUNT_BY_TYPE_SQL = f"""
SELECT {_UTC_DATE} AS date, type, count(*) AS event_count
FROM quake_ods WHERE time IS NOT NULL GROUP BY 1, 2
"""

DAILY_MAGNITUDE_BANDS_SQL = f"""
SELECT {_UTC_DATE} AS date, count(*) AS rows, max(mag) AS max_mag,
       count(*) FILTER (WHERE mag >= 2.5) AS felt_rows,
       count(*) FILTER (WHERE mag >= 4.5) AS significant_rows
FROM quake_ods WHERE time IS NOT NULL GROUP BY 1
"""

DAILY_COUNT_BY_NETWORK_SQL = f"""
SELECT date, net, event_count, event_count / sum(event_count) OVER (PARTITION BY date) AS share
FROM (SELECT {_UTC_DATE} AS date, net, count(*) AS event_count
      FROM quake_ods WHERE time IS NOT NULL GROUP BY 1, 2)
"""

DAILY_AVG_MAG_BY_MAG_TYPE_SQL = f"""
SELECT {_UTC_DATE} AS date, lower(mag_type) AS mag_type, count(*) AS rows,
       avg(CAST(mag AS DOUBLE)) AS avg_mag
FROM quake_ods WHERE time IS NOT NULL GROUP BY 1, 2
"""

DAILY_DISTINCT_EVENTS_SQL = f"""
SELECT {_UTC_DATE} AS date, count(DISTINCT id) AS events
FROM quake_ods WHERE time IS NOT NULL GROUP BY 1
"""

_ODS_TIE_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (
        "updated batch_id time latitude longitude depth mag mag_type nst gap dmin rms net place "
        "type horizontal_error depth_error mag_error mag_nst status location_source mag_source "
        "event_date"
    ).split()
)

# Ties in (updated, batch_id) are broken by the rest of the row, greatest first.
LATEST_EVENT_REVISIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_ODS_TIE_ORDER}) AS rn
  FROM quake_ods) WHERE rn = 1
"""

DAILY_SUMMARY_LATEST_REVISION_SQL = f"""
SELECT {_UTC_DATE} AS date, count(*) AS event_count, avg(CAST(mag AS DOUBLE)) AS avg_mag
FROM ({LATEST_EVENT_REVISIONS_SQL}) WHERE time IS NOT NULL GROUP BY 1
"""

_ODS_ALL = (
    "time, latitude, longitude, depth, mag, mag_type, nst, gap, dmin, rms, net, id, updated, "
    "place, type, horizontal_error, depth_error, mag_error, mag_nst, status, location_source, "
    "mag_source, event_date, batch_id"
)
_RAW_ALL = (
    "time, latitude, longitude, depth, mag, magType, nst, gap, dmin, rms, net, id, updated, "
    "place, type, horizontalError, depthError, magError, magNst, status, locationSource, "
    "magSource, batch_id"
)

DUPLICATE_LOADS_SQL = f"""
SELECT id, batch_id, time, updated, count(*) AS copies
FROM quake_ods GROUP BY {_ODS_ALL} HAVING count(*) >= 2
"""

EVENTS_IN_SEVERAL_BATCHES_SQL = """
SELECT id, count(DISTINCT batch_id) AS batches,
       count(DISTINCT struct_pack(u := updated, m := mag, s := status)) AS versions
FROM quake_raw GROUP BY id HAVING count(DISTINCT batch_id) >= 2
"""

_WINDOW_START_SQL = "strptime(batch_id, '%Y%m%dT%H%M%SZ')::TIMESTAMP AT TIME ZONE 'UTC'"

BATCH_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT *, {_WINDOW_START_SQL} AS ws FROM quake_raw),
d AS (SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT {_RAW_ALL} FROM quake_raw) GROUP BY 1)
SELECT r.batch_id, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(*) - any_value(d.n) AS repeated_rows,
       count(*) FILTER (WHERE mag IS NULL) AS null_mag,
       count(*) FILTER (WHERE mag < 0) AS negative_mag,
       count(*) FILTER (WHERE time < ws OR time > ws + INTERVAL 24 HOUR) AS outside_window
FROM r JOIN d USING (batch_id) GROUP BY r.batch_id
"""

LATE_ROWS_BY_BATCH_SQL = f"""
SELECT id, time, batch_id, ws AS window_start, ws + INTERVAL 24 HOUR AS window_end,
       CASE WHEN time < ws THEN epoch_us(ws) - epoch_us(time)
            ELSE epoch_us(time) - epoch_us(ws + INTERVAL 24 HOUR) END / 3.6e9 AS hours_outside
FROM (SELECT *, {_WINDOW_START_SQL} AS ws FROM quake_raw)
WHERE time < ws OR time > ws + INTERVAL 24 HOUR
"""

DATES_TOUCHED_BY_BATCHES_SQL = f"""
SELECT batch_id, {_UTC_DATE} AS date, count(*) AS rows
FROM quake_raw WHERE time IS NOT NULL GROUP BY 1, 2
"""


def _dated(df: DataFrame, time_col: str = "time") -> DataFrame:
    return df.where(F.col(time_col).isNotNull()).withColumn("date", utc_date(time_col))


def daily_count_by_type(ods: DataFrame) -> DataFrame:
    """Rows per UTC date and event type, the type exactly as stored; NULL type is its own group."""
    return _dated(ods).groupBy("date", "type").agg(F.count(F.lit(1)).alias("event_count"))


# Magnitude thresholds of the feed's own summaries: felt (2.5+) and significant (4.5+).
FELT_MAG = 2.5
SIGNIFICANT_MAG = 4.5


def daily_magnitude_bands(ods: DataFrame) -> DataFrame:
    """Per UTC date: rows, largest magnitude, and rows in the felt and significant bands.

    Counted over every stored row, as the marts count; rows with NULL
    magnitude count in ``rows`` only.
    """
    return _dated(ods).groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("mag").alias("max_mag"),
        F.count(F.when(F.col("mag") >= FELT_MAG, F.lit(1))).alias("felt_rows"),
        F.count(F.when(F.col("mag") >= SIGNIFICANT_MAG, F.lit(1))).alias("significant_rows"),
    )

def daily_count_by_network(ods: DataFrame) -> DataFrame:
    """Rows per UTC date and network, with the network's share of the date's rows.

    The share's window runs over the aggregated (date, net) rows, not over
    events, so the busiest network adds no skew.
    """
    counts = _dated(ods).groupBy("date", "net").agg(F.count(F.lit(1)).alias("event_count"))
    per_day = Window.partitionBy("date")
    return counts.withColumn("share", F.col("event_count") / F.sum("event_count").over(per_day))


def daily_avg_mag_by_mag_type(ods: DataFrame) -> DataFrame:
    """Rows and mean magnitude per UTC date and magnitude scale, scale names lower-cased."""
    return (
        _dated(ods)
        .groupBy("date", F.lower("mag_type").alias("mag_type"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(cast_double("mag")).alias("avg_mag"))
    )


def daily_distinct_events(ods: DataFrame) -> DataFrame:
    """Exact distinct ids per UTC date.

    Spark plans this as an aggregate on (date, id) first, which spreads a
    busy day over all tasks, then a count per date.
    """
    return _dated(ods).groupBy("date").agg(F.countDistinct("id").alias("events"))


def approx_distinct_events_per_day(ods: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Approximate number of distinct ids per UTC date, from a mergeable HyperLogLog sketch.

    The relative standard deviation is about ``1 / sqrt(2 ** lg_registers)``, under 1 % by
    default, and small counts are nearly exact. Repeated copies of an id change nothing.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_registers))
    return _dated(ods).groupBy("date").agg(sketch.cast("bigint").alias("events_estimate"))


def approx_mag_quantiles_per_day(ods: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile magnitude per UTC date from a mergeable sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group, merged
    across tasks; its rank error is ``1 / accuracy`` and every returned value
    is one of the inputs. An all-NULL day gives NULL.
    """
    q = F.percentile_approx(cast_double("mag"), [0.5, 0.9, 0.99], accuracy)
    return (
        _dated(ods)
        .groupBy("date")
        .agg(q.alias("q"))
        .select(
            "date",
            F.col("q")[0].alias("mag_p50"),
            F.col("q")[1].alias("mag_p90"),
            F.col("q")[2].alias("mag_p99"),
        )
    )


def latest_event_revisions(ods: DataFrame, id_col: str = "id") -> DataFrame:
    """The current row of every id: greatest ``updated``, then greatest ``batch_id``.

    Remaining ties are broken by the rest of the row, so the choice is
    deterministic and identical copies collapse to one.
    """
    others = [c for c in ods.columns if c not in (id_col, "updated", BATCH_ID)]
    order = F.struct(
        F.col("updated").alias("_updated"),
        F.col(BATCH_ID).alias("_batch"),
        *[F.col(f"`{c}`") for c in others],
        F.col("updated"),
        F.col(BATCH_ID),
    )
    latest = ods.groupBy(id_col).agg(F.max(order).alias("_row"))
    return latest.select([F.col(id_col) if c == id_col else F.col(f"_row.`{c}`") for c in ods.columns])


# Leading fields of the current-revision order, through ``mag``: rows that tie on
# all of them share ``time`` and ``mag``, so the daily summary needs no others.
_SUMMARY_ORDER_COLUMNS = ["updated", BATCH_ID, "time", "latitude", "longitude", "depth", "mag"]


def daily_summary_latest_revision(ods: DataFrame) -> DataFrame:
    """Daily count and mean magnitude over the current revision of each event.

    Only the id and the leading order fields go through the shuffle by id,
    about a third of the row, and the choice of ``time`` and ``mag`` is the
    same as over whole rows.
    """
    return daily_summary(latest_event_revisions(ods.select("id", *_SUMMARY_ORDER_COLUMNS)))


def duplicate_loads(ods: DataFrame) -> DataFrame:
    """Groups of identical rows (NULL equal to NULL) with two or more members."""
    return (
        ods.groupBy(*[F.col(f"`{c}`") for c in ods.columns])
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("id", BATCH_ID, "time", "updated", "copies")
    )


def events_in_several_batches(raw: DataFrame) -> DataFrame:
    """Ids delivered by two or more batches, with their number of distinct versions.

    A version is a distinct (updated, mag, status); a NULL magnitude counts
    as a value because the struct itself is never NULL.
    """
    version = F.struct("updated", "mag", "status")
    return (
        raw.groupBy("id")
        .agg(
            F.countDistinct(BATCH_ID).alias("batches"),
            F.countDistinct(version).alias("versions"),
        )
        .where(F.col("batches") >= 2)
    )


def outside_window(time_col: str = "time", batch_col: str = BATCH_ID):
    """Whether a row's time lies outside the closed 24-hour window its batch id names."""
    start = batch_start(batch_col)
    end = start + F.expr("INTERVAL 24 HOURS")
    return (F.col(time_col) < start) | (F.col(time_col) > end)


def batch_quality_report(raw: DataFrame) -> DataFrame:
    """Per batch: rows, distinct ids, exact repeats, NULL and negative magnitudes, rows outside the window.

    Three aggregations, each over less data than the one before: whole rows
    with their multiplicity, then (batch, id), then batch.
    """
    whole = raw.groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("n"))
    flagged = whole.select(
        BATCH_ID,
        "id",
        "n",
        F.when(F.col("mag").isNull(), F.col("n")).otherwise(0).alias("null_n"),
        F.when(F.col("mag") < 0, F.col("n")).otherwise(0).alias("neg_n"),
        F.when(outside_window(), F.col("n")).otherwise(0).alias("out_n"),
    )
    per_id = flagged.groupBy(BATCH_ID, "id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("null_n").alias("null_mag"),
        F.sum("neg_n").alias("negative_mag"),
        F.sum("out_n").alias("outside_window"),
    )
    return per_id.groupBy(BATCH_ID).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count("id").alias("distinct_ids"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.sum("null_mag").cast("bigint").alias("null_mag"),
        F.sum("negative_mag").cast("bigint").alias("negative_mag"),
        F.sum("outside_window").cast("bigint").alias("outside_window"),
    )


def late_rows_by_batch(raw: DataFrame) -> DataFrame:
    """Raw rows whose time is outside their batch's window, with the distance in hours."""
    start = batch_start(BATCH_ID)
    end = start + F.expr("INTERVAL 24 HOURS")
    t = F.col("time")
    micros = F.when(t < start, F.unix_micros(start) - F.unix_micros(t)).otherwise(
        F.unix_micros(t) - F.unix_micros(end)
    )
    return raw.where((t < start) | (t > end)).select(
        "id",
        "time",
        BATCH_ID,
        start.alias("window_start"),
        end.alias("window_end"),
        (micros / F.lit(HOUR_MICROS)).alias("hours_outside"),
    )


def dates_touched_by_batches(raw: DataFrame) -> DataFrame:
    """Distinct (batch, UTC date) pairs with their raw row counts: the mart dates a batch affects."""
    return _dated(raw).groupBy(BATCH_ID, "date").agg(F.count(F.lit(1)).alias("rows"))
