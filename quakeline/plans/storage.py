"""Jobs over stored layers: raw batches, the operational table and the marts.

Each job works in a fresh run folder under the lake root (see
``session.new_run_dir``). Where a job needs an existing operational table
or existing marts, the tables as found under ``root`` are stored there
first, then the job's own step runs against the stored layers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeline.operators import marts, rolling, runlog
from quakeline.operators.transforms import to_ods_rows
from quakeline.plans import pipeline as P
from quakeline.schema import BATCH_ID, EVENT_DATE
from quakeline.session import ensure_utc, new_run_dir
from quakeline.sources import lake as L
from quakeline.sources.tables import read_table
from quakeline.sources import warehouse as W
from quakeline.sources.warehouse import stage_table as hold_stage

# Default parameters of the jobs below.
SCAN_BATCHES = ("20260115T000000Z", "20260330T230000Z", "20261024T230000Z", "20991231T000000Z")
REFRESH_DAY = dt.date(2026, 7, 1)
BACKFILL_FIRST = dt.date(2026, 1, 1)
BACKFILL_LAST = dt.date(2026, 12, 31)
RELOAD_BATCH = "20260303T000000Z"


# DuckDB reference queries for the jobs below, used as tests.
_RAW_AS_ODS_SQL = """
SELECT time, latitude, longitude, depth, mag, magType AS mag_type, nst, gap, dmin, rms, net, id,
       updated, place, type, horizontalError AS horizontal_error, depthError AS depth_error,
       magError AS mag_error, magNst AS mag_nst, status, locationSource AS location_source,
       magSource AS mag_source, CAST(timezone('UTC', time) AS DATE) AS event_date, batch_id
FROM quake_raw
"""

RAW_SINK_SQL = "SELECT * FROM quake_raw"

RAW_SCAN_SQL = "SELECT * FROM quake_raw WHERE batch_id IN ({})".format(
    ", ".join(f"'{b}'" for b in SCAN_BATCHES)
)

OBJECT_STORE_ROUNDTRIP_SQL = "SELECT * FROM quake_raw"

ODS_APPEND_SQL = f"SELECT * FROM quake_ods UNION ALL {_RAW_AS_ODS_SQL}"

LOAD_ODS_BATCHES_SQL = f"""
SELECT * FROM quake_ods WHERE batch_id NOT IN (SELECT batch_id FROM quake_raw)
UNION ALL {_RAW_AS_ODS_SQL}
"""

_READY_SQL = """
SELECT batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY stage, batch_id ORDER BY try_number DESC, run_id DESC) AS rn
  FROM batch_runs) WHERE rn = 1 AND stage = 'land' AND state = 'success'
"""

GATED_ODS_LOAD_SQL = f"""
SELECT * FROM quake_ods
WHERE batch_id NOT IN (SELECT batch_id FROM quake_raw WHERE batch_id IN ({_READY_SQL}))
UNION ALL
SELECT * FROM ({_RAW_AS_ODS_SQL}) WHERE batch_id IN ({_READY_SQL})
"""

_DAY = f"DATE '{REFRESH_DAY.isoformat()}'"
_ODS_DAY_SQL = f"FROM quake_ods WHERE CAST(timezone('UTC', time) AS DATE) = {_DAY}"

STAGE_TABLE_SQL = f"SELECT {_DAY} AS date, count(*) AS event_count {_ODS_DAY_SQL} HAVING count(*) > 0"

REFRESH_COUNT_MART_SQL = f"""
SELECT date, event_count FROM count_mart
WHERE date IS NULL OR date <> {_DAY} OR NOT EXISTS (SELECT 1 {_ODS_DAY_SQL})
UNION ALL {STAGE_TABLE_SQL}
"""

REFRESH_AVG_MART_SQL = f"""
SELECT date, avg_mag FROM avg_mart
WHERE date IS NULL OR date <> {_DAY} OR NOT EXISTS (SELECT 1 {_ODS_DAY_SQL})
UNION ALL
SELECT {_DAY} AS date, avg(CAST(mag AS DOUBLE)) AS avg_mag {_ODS_DAY_SQL} HAVING count(*) > 0
"""

BACKFILL_MARTS_SQL = f"""
SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(*) AS event_count,
       avg(CAST(mag AS DOUBLE)) AS avg_mag
FROM quake_ods
WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '{BACKFILL_FIRST}' AND DATE '{BACKFILL_LAST}'
GROUP BY 1
"""

RELOAD_SHRUNK_BATCH_SQL = f"""
WITH after AS (
  SELECT * FROM quake_ods WHERE batch_id <> '{RELOAD_BATCH}'
  UNION ALL SELECT * FROM ({_RAW_AS_ODS_SQL}) WHERE batch_id = '{RELOAD_BATCH}'),
affected AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS d FROM quake_ods WHERE batch_id = '{RELOAD_BATCH}'
  UNION SELECT CAST(timezone('UTC', time) AS DATE) FROM quake_raw WHERE batch_id = '{RELOAD_BATCH}')
SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(*) AS event_count,
       avg(CAST(mag AS DOUBLE)) AS avg_mag
FROM after WHERE CAST(timezone('UTC', time) AS DATE) IN (SELECT d FROM affected WHERE d IS NOT NULL)
GROUP BY 1
"""

WAREHOUSE_SCAN_SQL = "SELECT * FROM quake_ods"

PUBLISH_MARTS_SQL = """
SELECT 'count' AS mart, date, event_count, CAST(NULL AS DOUBLE) AS avg_mag FROM count_mart
UNION ALL
SELECT 'avg' AS mart, date, CAST(NULL AS BIGINT) AS event_count, avg_mag FROM avg_mart
"""

EXPORT_ODS_SQL = "SELECT * FROM quake_ods"

RETRY_FAILED_BATCHES_SQL = """
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stage, batch_id ORDER BY try_number DESC, run_id DESC) AS rn
    FROM batch_runs) WHERE rn = 1),
retried AS (
  SELECT batch_id FROM l WHERE stage = 'land' AND state = 'success'
  EXCEPT SELECT batch_id FROM l WHERE stage = 'load' AND state = 'success')
SELECT r.batch_id, count(q.batch_id) AS raw_rows,
       count(DISTINCT CAST(timezone('UTC', q.time) AS DATE)) AS dates
FROM retried r LEFT JOIN quake_raw q ON q.batch_id = r.batch_id GROUP BY 1
"""

def _start(spark: SparkSession, label: str) -> P.Lake:
    ensure_utc(spark)
    return P.Lake.open(spark, new_run_dir(spark, label))


def raw_sink(spark: SparkSession, root: str) -> DataFrame:
    """Land raw rows as one Parquet partition per batch, then read the folder back."""
    lake = _start(spark, "raw_sink")
    L.raw_sink(read_table(spark, root, "quake_raw"), lake.raw)
    return L.raw_rows(lake.raw.read())


def raw_scan(spark: SparkSession, root: str, batch_ids=SCAN_BATCHES) -> DataFrame:
    """Land raw rows by batch, then read back only the chosen batches' partitions."""
    lake = _start(spark, "raw_scan")
    L.raw_sink(read_table(spark, root, "quake_raw"), lake.raw)
    return L.raw_rows(L.raw_scan(lake.raw, batch_ids))


def object_store_roundtrip(spark: SparkSession, root: str, uri: str | None = None,
                           store: L.ObjectStore | None = None) -> DataFrame:
    """Write raw batches to an object-store path and read them back.

    Store settings come from the ``spark.quakeline.store.*`` session options
    unless given; the default path is a folder of this run.
    """
    ensure_utc(spark)
    store = store or L.ObjectStore.from_conf(spark)
    target = uri or spark.conf.get("spark.quakeline.store.uri", None) or new_run_dir(spark, "object_store")
    L.write_object_store(read_table(spark, root, "quake_raw"), target, store)
    return L.read_object_store(spark, target, store)


def ods_append(spark: SparkSession, root: str, batch_ids: Iterable[str] | None = None) -> DataFrame:
    """The operational table plus raw batches, by default all, appended through the operational column list."""
    ensure_utc(spark)
    raw = read_table(spark, root, "quake_raw")
    if batch_ids is not None:
        raw = raw.where(F.col(BATCH_ID).isin(list(batch_ids)))
    return read_table(spark, root, "quake_ods").unionByName(to_ods_rows(raw))


def load_ods_batches(spark: SparkSession, root: str, batch_ids: Iterable[str] | None = None) -> DataFrame:
    """Store the operational table, load raw batches, by default all, into it (replacing each), read it back."""
    lake = _start(spark, "load_ods").seed(ods=read_table(spark, root, "quake_ods"))
    P.load_batches(lake, read_table(spark, root, "quake_raw"), batch_ids)
    return lake.ods.read()


def compact_ods(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rewrite a lake's operational table, left in many small files by daily loads, into few; read it back.

    ``folder`` is a lake that lasts. By default a new one takes over the tables under ``root``.
    """
    ensure_utc(spark)
    return P.compact_ods(P.lasting_lake(spark, root, folder or new_run_dir(spark, "compact"))).ods.read()


def rolling_distinct_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events of the last 7 and 30 days for every date, from one stored sketch per date."""
    lake = _start(spark, "rolling")
    sketches = rolling.sketch_layer(spark, lake.root)
    rolling.renew_sketches(sketches, read_table(spark, root, "quake_ods"))
    return rolling.rolling_distinct_events(sketches.read())


def gated_ods_load(spark: SparkSession, root: str) -> DataFrame:
    """Load only raw batches whose landing succeeded in the run log, then read the table back."""
    lake = _start(spark, "gated_load").seed(ods=read_table(spark, root, "quake_ods"))
    raw = runlog.ready_batches(read_table(spark, root, "quake_raw"), read_table(spark, root, "batch_runs"))
    P.load_batches(lake, raw)
    return lake.ods.read()


def stage_table(spark: SparkSession, root: str, day: dt.date = REFRESH_DAY) -> DataFrame:
    """One day's count stage as the table ``stg.tmp_count_mart_<yyyyMMdd>``, read back before the drop."""
    ensure_utc(spark)
    P.checkpoint_root(spark)
    from quakeline.operators.transforms import filter_day

    ods = read_table(spark, root, "quake_ods")
    summary = marts.daily_count(filter_day(ods, day))
    with hold_stage(spark, summary, "count_mart", day) as stage:
        return stage.checkpoint(eager=True)


def refresh_count_mart(spark: SparkSession, root: str, day: dt.date = REFRESH_DAY) -> DataFrame:
    """Store the count mart, recompute one day from the operational table, replace it, read the mart."""
    lake = _start(spark, "refresh_count").seed(count_mart=read_table(spark, root, "count_mart"))
    return P.refresh_day(spark, read_table(spark, root, "quake_ods"), lake.count_mart, "count_mart", day, "event_count")


def refresh_avg_mart(spark: SparkSession, root: str, day: dt.date = REFRESH_DAY) -> DataFrame:
    """Store the average mart, recompute one day from the operational table, replace it, read the mart."""
    lake = _start(spark, "refresh_avg").seed(avg_mart=read_table(spark, root, "avg_mart"))
    return P.refresh_day(spark, read_table(spark, root, "quake_ods"), lake.avg_mart, "avg_mart", day, "avg_mag")


def backfill_marts(spark: SparkSession, root: str, first: dt.date = BACKFILL_FIRST,
                   last: dt.date = BACKFILL_LAST) -> DataFrame:
    """Refresh both marts for a whole date range in one pass; returns the range's new rows."""
    lake = _start(spark, "backfill").seed(
        count_mart=read_table(spark, root, "count_mart"), avg_mart=read_table(spark, root, "avg_mart")
    )
    return P.backfill(lake, read_table(spark, root, "quake_ods"), first, last)


def reload_shrunk_batch(spark: SparkSession, root: str, batch_id: str = RELOAD_BATCH) -> DataFrame:
    """Reload one batch from raw, dropping its leftover rows, and refresh the marts it affects."""
    lake = _start(spark, "reload").seed(
        ods=read_table(spark, root, "quake_ods"),
        count_mart=read_table(spark, root, "count_mart"),
        avg_mart=read_table(spark, root, "avg_mart"),
    )
    raw = read_table(spark, root, "quake_raw").where(F.col(BATCH_ID) == batch_id)
    return P.reload_batch(lake, raw, batch_id)


def retry_failed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Reload batches whose landing succeeded but whose load did not, refresh their mart dates.

    Records a new successful try of the load and both mart stages per
    retried batch in the stored run log, so a second run retries nothing.
    """
    lake = _start(spark, "retry").seed(
        ods=read_table(spark, root, "quake_ods"),
        count_mart=read_table(spark, root, "count_mart"),
        avg_mart=read_table(spark, root, "avg_mart"),
    )
    runs_layer = L.PartitionedTable(spark, f"{lake.root}/meta/batch_runs",
                                    read_table(spark, root, "batch_runs").schema, ["stage"]).create()
    runs_layer.append(read_table(spark, root, "batch_runs"))
    return P.retry_pending(lake, read_table(spark, root, "quake_raw"), runs_layer)


def warehouse_scan(spark: SparkSession, root: str, splits: int = 8) -> DataFrame:
    """Store the operational table, then scan it as range reads over ``event_date``.

    Rows with a NULL ``event_date`` come with the first range; each range
    prunes to its own date folders.
    """
    lake = _start(spark, "warehouse_scan").seed(ods=read_table(spark, root, "quake_ods"))
    return W.split_scan(spark, lake.ods.name, EVENT_DATE, splits)


def jdbc_options(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """Connection URL and options from ``spark.quakeline.jdbc.*`` session settings."""
    prefix = "spark.quakeline.jdbc."
    url = spark.conf.get(prefix + "url", None)
    if not url:
        raise ValueError("set spark.quakeline.jdbc.url (and .user, .password, .driver) to publish")
    options = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(prefix + key, None)
        if value is not None:
            options[key] = value
    return url, options


def publish_marts_jdbc(spark: SparkSession, root: str, count_table: str = "dm.fct_count_day_earthquake",
                       avg_table: str = "dm.fct_avg_day_earthquake") -> DataFrame:
    """Overwrite both database marts whole with the stored marts; read the two targets back."""
    ensure_utc(spark)
    url, options = jdbc_options(spark)
    W.jdbc_replace(read_table(spark, root, "count_mart").select("date", "event_count"), url, count_table, **options)
    W.jdbc_replace(read_table(spark, root, "avg_mart").select("date", "avg_mag"), url, avg_table, **options)
    counts = W.jdbc_read(spark, url, count_table, **options)
    avgs = W.jdbc_read(spark, url, avg_table, **options)
    return counts.select(
        F.lit("count").alias("mart"), "date", F.col("event_count").cast("bigint"), F.lit(None).cast("double").alias("avg_mag")
    ).unionByName(
        avgs.select(F.lit("avg").alias("mart"), "date", F.lit(None).cast("bigint").alias("event_count"), "avg_mag")
    )


def export_ods_jdbc(spark: SparkSession, root: str, table: str = "ods.fct_earthquake") -> DataFrame:
    """Append every operational row to a database table by name; read the target back."""
    ensure_utc(spark)
    url, options = jdbc_options(spark)
    W.jdbc_append(read_table(spark, root, "quake_ods"), url, table, **options)
    return W.jdbc_read(spark, url, table, **options)
