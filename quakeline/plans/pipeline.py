"""The daily pipeline over stored layers: load batches, refresh marts, backfill, reload.

A ``Lake`` bundles the raw layer, the operational table and the two marts
under one root. Every step is one Spark job over whole layers (or the
partitions a step touches), never a loop over days:

* loading a set of batches is one partitioned write, replacing exactly those
  batches' partitions (and emptying partitions a batch no longer covers);
* refreshing marts for a set of dates is one pruned scan of the
  operational table, one aggregation computing both measures, and one
  dynamic overwrite of those dates in each mart. A date without events
  gets no stage row and keeps its old mart rows.

Date and batch lists that reach the driver are bounded by the calendar
(one entry per day or window), never by the number of events.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakeline.functions.columns import to_date, utc_date, utc_day_bounds
from quakeline.operators import marts, runlog
from quakeline.operators.transforms import filter_day, to_ods_rows
from quakeline.schema import BATCH_ID, EVENT_DATE
from quakeline.session import checkpoint_root
from quakeline.sources import lake as L
from quakeline.sources.tables import read_table
from quakeline.sources.warehouse import stage_table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
STRAY_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField(EVENT_DATE, T.DateType())])
SEEDED_SCHEMA = T.StructType([T.StructField("seeded_at", T.TimestampType()), T.StructField("source", T.StringType())])
REWRITE_SCHEMA = T.StructType(
    [T.StructField("written_at", T.TimestampType()), T.StructField("files_before", T.LongType()), T.StructField("files_after", T.LongType()), T.StructField("folder", T.StringType())]
)
REJECTED_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("verdict", T.StringType()), T.StructField("reason", T.StringType()), T.StructField(BATCH_ID, T.StringType())]
)


@dataclass
class Lake:
    spark: SparkSession
    root: str
    raw: L.PartitionedTable
    ods: L.PartitionedTable
    count_mart: L.PartitionedTable
    avg_mart: L.PartitionedTable
    strays: L.PartitionedTable
    rejected: L.PartitionedTable
    rewrites: L.PartitionedTable

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Lake:
        checkpoint_root(spark)
        rewrites = L.PartitionedTable(spark, f"{root}/meta/rewrites", REWRITE_SCHEMA, ["folder"]).create()
        last = rewrites.read().agg(F.max(F.struct("written_at", "folder"))).first()[0]
        return cls(
            spark,
            root,
            L.raw_layer(spark, root),
            L.ods_layer(spark, root, last["folder"], [BATCH_ID]) if last else L.ods_layer(spark, root),
            L.count_mart_layer(spark, root),
            L.avg_mart_layer(spark, root),
            L.PartitionedTable(spark, f"{root}/meta/stray_dates", STRAY_SCHEMA, [EVENT_DATE]).create(),
            L.PartitionedTable(spark, f"{root}/meta/rejected", REJECTED_SCHEMA, [BATCH_ID]).create(),
            rewrites,
        )

    def seed(
        self,
        ods: DataFrame | None = None,
        count_mart: DataFrame | None = None,
        avg_mart: DataFrame | None = None,
    ) -> Lake:
        """Store tables as found (an operational table with earlier loads, stale marts).

        A table stored before is replaced partition by partition, so a seed that was cut short
        can be repeated. Dates of ``time`` that lie in another ``event_date`` are noted, so that
        a refresh knows which partitions hold them.
        """
        if ods is not None:
            self.ods.overwrite_partitions(ods)
            strays = ods.select(EVENT_DATE, utc_date("time").alias("date")).where("date IS NOT NULL AND NOT date <=> event_date")
            self.strays.overwrite_partitions(strays.distinct())
        if count_mart is not None:
            self.count_mart.overwrite_partitions(count_mart)
        if avg_mart is not None:
            self.avg_mart.overwrite_partitions(avg_mart)
        return self

    def rows_of_dates(self, dates: list[dt.date]) -> DataFrame:
        """Operational rows whose ``time`` has one of these UTC dates, read from the partitions that hold them."""
        noted = self.strays.read().where(F.col("date").isin(dates)).select(EVENT_DATE).distinct().collect()
        held = {r[0] for r in noted} | set(dates)
        partition = F.col(EVENT_DATE).isin(sorted(held - {None}))
        if None in held:
            partition = partition | F.col(EVENT_DATE).isNull()
        return self.ods.read().where(partition & on_utc_dates(dates))

    def marts(self) -> DataFrame:
        """Both marts side by side: ``date, event_count, avg_mag`` (full outer join on date)."""
        return self.count_mart.read().join(self.avg_mart.read(), "date", "full_outer")


def lasting_lake(spark: SparkSession, root: str, folder: str) -> Lake:
    """Open the lake in ``folder``. A new one first takes over the operational table and marts under ``root``."""
    lake = Lake.open(spark, folder)
    seeded = L.PartitionedTable(spark, f"{folder}/meta/seeded", SEEDED_SCHEMA, ["source"]).create()
    if seeded.read().isEmpty():
        lake.seed(*[read_table(spark, root, name) for name in ("quake_ods", "count_mart", "avg_mart")])
        seeded.append(spark.range(1).select(F.lit(root).alias("source"), F.current_timestamp().alias("seeded_at")))
    return lake


def distinct_values(df: DataFrame, column: str) -> list:
    """Distinct non-NULL values of a low-cardinality column (batch ids, dates)."""
    return [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect()]


def preview_rows(rows: DataFrame, n: int = PREVIEW_ROWS, key: str = BATCH_ID) -> DataFrame:
    """Up to ``n`` rows per ``key``, picked by ``n`` differently seeded hashes of the row.

    Each pick is a ``max_by`` aggregate, so a task keeps ``n`` rows per key
    before the shuffle, however many rows a key holds; nothing is collected
    per group. Picks that land on the same row are merged.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    picks = [F.max_by(row, F.hash(row, F.lit(seed))) for seed in range(n)]
    chosen = rows.groupBy(key).agg(F.array_distinct(F.array(*picks)).alias("_rows"))
    return chosen.select(F.explode("_rows").alias("_row")).select("_row.*")


def preview_batches(ods: L.PartitionedTable, batch_ids: list[str], n: int = PREVIEW_ROWS) -> None:
    """Log at most ``n`` stored rows of each loaded batch, read from one file of each."""
    loaded = ods.read().where(F.col(BATCH_ID).isin(batch_ids))
    files = [r[1] for r in loaded.groupBy(BATCH_ID).agg(F.min("_metadata.file_path")).collect()]
    for row in preview_rows(loaded.where(F.col("_metadata.file_path").isin(files)), n).collect():
        log.info("preview %s: %s", row[BATCH_ID], row.asDict())


def load_batches(
    lake: Lake,
    raw: DataFrame,
    batch_ids: Iterable[str] | None = None,
    mode: str = "replace",
    preview: bool = True,
) -> list[str]:
    """Load raw batches into the operational table; returns the loaded batch ids.

    ``replace`` (the default) makes a rerun idempotent: each loaded batch's
    partitions end up holding exactly its new rows, including dates it no
    longer covers. ``append`` adds the rows again, as a plain retried insert
    would. A raw batch lacking a feed column fails the load.
    """
    ids = sorted(batch_ids) if batch_ids is not None else sorted(distinct_values(raw, BATCH_ID))
    rows = to_ods_rows(raw.where(F.col(BATCH_ID).isin(ids)))
    if mode == "append":
        lake.ods.append(rows)
    else:
        lake.ods.overwrite_partitions(rows, {BATCH_ID: ids})
    if preview and ids:
        preview_batches(lake.ods, ids)
    return ids


def dates_of_batches(lake: Lake, batch_ids: list[str]) -> list[dt.date]:
    """UTC dates of ``time`` of the stored operational rows of these batches.

    The scan is pruned to the batches' partitions; only the distinct dates
    (bounded by the calendar) reach the driver. Dates come from ``time``, not
    from the stored ``event_date``, so rows stored with a missing or stale
    ``event_date`` still mark their day as affected.
    """
    if not batch_ids:
        return []
    rows = lake.ods.read().where(F.col(BATCH_ID).isin(batch_ids))
    return sorted(distinct_values(rows.select(utc_date("time").alias("d")), "d"))


def date_runs(dates: Iterable[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Merge dates into runs of consecutive days, as ``(first, last)`` pairs."""
    runs: list[list[dt.date]] = []
    for d in sorted(set(dates)):
        if runs and d - runs[-1][1] == dt.timedelta(days=1):
            runs[-1][1] = d
        else:
            runs.append([d, d])
    return [(a, b) for a, b in runs]


def on_utc_dates(dates: Iterable[dt.date], column: str = "time"):
    """Predicate: the UTC date of ``column`` is one of ``dates``.

    Written as literal half-open instant ranges, one per run of consecutive
    days, so the Parquet reader can skip row groups by their ``time`` bounds.
    """
    cond = F.lit(False)
    for first, last in date_runs(dates):
        start, _ = utc_day_bounds(first)
        _, end = utc_day_bounds(last)
        cond = cond | ((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end)))
    return cond


def publish_stage(lake: Lake, stage: DataFrame) -> DataFrame:
    """Replace the staged dates in both marts (dynamic overwrite of their date partitions).

    The stage (one row per date) is checkpointed once, so both writes and
    the caller read it without recomputing it from the operational table.
    """
    stage = stage.checkpoint(eager=True)
    lake.count_mart.overwrite_partitions(stage.select("date", "event_count"))
    lake.avg_mart.overwrite_partitions(stage.select("date", "avg_mag"))
    return stage


def refresh_dates(lake: Lake, dates: Iterable[dt.date]) -> DataFrame:
    """Recompute both marts for ``dates`` from the stored operational table and write them.

    Returns the staged rows: one per date that has at least one row.
    """
    wanted = sorted(set(dates))
    if not wanted:
        return lake.spark.createDataFrame([], "date date, event_count bigint, avg_mag double")
    return publish_stage(lake, marts.daily_summary(lake.rows_of_dates(wanted)))


def refresh_day(
    spark: SparkSession, ods: DataFrame, mart: L.PartitionedTable, mart_name: str, day: dt.date | str,
    measure: str,
) -> DataFrame:
    """Recompute one day of one mart through a named stage table, then replace that day.

    The stage holds one row for the day if it has any events, else none; an
    empty stage leaves the mart as it was. The stage table is dropped before
    it is created and after the mart is written.
    """
    day = to_date(day)
    summary = marts.daily_summary(filter_day(ods, day)).select("date", measure)
    with stage_table(spark, summary, mart_name, day) as stage:
        mart.overwrite_partitions(stage)
    return mart.read()


def compact_ods(lake: Lake) -> Lake:
    """Rewrite the operational table with one folder per batch, not per batch and date; return the lake as it is then.

    Daily loads leave a small file for each date that a batch touches. The new files are written
    to a folder of their own. Only when they are complete does the lake turn to them, by one
    row in its table of rewrites, which also tells the number of files before and after. So a
    rewrite that stops halfway changes nothing. The old folder stays, for readers that began
    earlier; delete it when they are done. A batch loaded later still replaces exactly its rows.
    """
    return rewrite_ods(lake, lake.ods.read())


def rewrite_ods(lake: Lake, rows: DataFrame) -> Lake:
    """Put ``rows`` in place of the operational table, in a new folder, as :func:`compact_ods` tells."""
    folder = f"quake-{uuid.uuid4().hex[:12]}"
    target = L.ods_layer(lake.spark, lake.root, folder, [BATCH_ID])
    target.append(rows)
    files = [t.read().select("_metadata.file_path").distinct().count() for t in (lake.ods, target)]
    row = lake.spark.range(1).select(F.current_timestamp().alias("written_at"), F.lit(files[0]).alias("files_before"), F.lit(files[1]).alias("files_after"), F.lit(folder).alias("folder"))
    lake.rewrites.append(row)
    log.info("operational table rewritten: %d files, then %d", *files)
    return Lake.open(lake.spark, lake.root)


def backfill(lake: Lake, ods: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Refresh both marts for every date in ``[first, last]`` in one pass.

    One range filter (pushed to the scan), one aggregation, one overwrite
    per mart; equal to refreshing each day on its own.
    """
    start = dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc)
    end = dt.datetime(last.year, last.month, last.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    in_range = ods.where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))
    return publish_stage(lake, marts.daily_summary(in_range))


def reload_batch(lake: Lake, raw: DataFrame, batch_id: str) -> DataFrame:
    """Reload one batch, drop its leftover partitions and refresh marts for old and new dates."""
    old_dates = dates_of_batches(lake, [batch_id])
    load_batches(lake, raw, [batch_id])
    new_dates = dates_of_batches(lake, [batch_id])
    return refresh_dates(lake, set(old_dates) | set(new_dates))


def batches_apart(lake: Lake, raw: DataFrame, batch_ids: Iterable[str]) -> list[list[str]]:
    """Batches in groups that can be reloaded from ``raw`` at the same time.

    A reload writes the dates that its batch had or has, and reads all rows of these dates. So no
    batch of a group writes a partition that another one reads. Where the operational table has
    no folders by date, each batch is a group of its own.
    """
    ids = sorted(batch_ids)
    if EVENT_DATE not in lake.ods.partition_cols:
        return [[b] for b in ids]
    day = utc_date("time").alias("date")
    stored = lake.ods.read().where(F.col(BATCH_ID).isin(ids)).select(BATCH_ID, EVENT_DATE, day)
    touched = stored.unionByName(raw.select(BATCH_ID, utc_date("time").alias(EVENT_DATE), day)).distinct().collect()
    held: dict[dt.date, set] = {}
    for row in lake.strays.read().collect():
        held.setdefault(row["date"], set()).add(row[EVENT_DATE])
    written: dict[str, set] = {b: set() for b in ids}
    read: dict[str, set] = {b: set() for b in ids}
    for row in touched:
        written[row[BATCH_ID]].add(row[EVENT_DATE])
        if row["date"] is not None:
            read[row[BATCH_ID]] |= {row["date"]} | held.get(row["date"], set())
    groups: list[tuple[list[str], set, set]] = []
    for b in ids:
        group = next((g for g in groups if g[1].isdisjoint(read[b]) and g[2].isdisjoint(written[b])), None)
        if group is None:
            groups.append(group := ([], set(), set()))
        group[0].append(b)
        group[1].update(written[b])
        group[2].update(read[b])
    return [g[0] for g in groups]


RETRIED_STAGES = ("load", "count_mart", "avg_mart")


def record_success(runs: L.PartitionedTable, batch_ids: list[str], stages=RETRIED_STAGES) -> None:
    """Append one successful try per stage and batch to a stored run log.

    The new try number follows the batch's last try of that stage; new run
    ids follow the log's greatest.
    """
    if not batch_ids:
        return
    spark = runs.spark
    log_rows = runs.read()
    todo = spark.createDataFrame([(s, b) for s in stages for b in batch_ids], "stage string, batch_id string")
    last = log_rows.groupBy("stage", BATCH_ID).agg(F.max("try_number").alias("last_try"))
    windows = log_rows.groupBy(BATCH_ID).agg(
        F.min("window_start").alias("window_start"), F.max("window_end").alias("window_end")
    )
    top = log_rows.agg(F.max("run_id")).first()[0] or 0

    order = Window.orderBy(BATCH_ID, "stage")
    new = (
        todo.join(last, ["stage", BATCH_ID], "left")
        .join(windows, BATCH_ID, "left")
        .select(
            (F.lit(top) + F.row_number().over(order)).alias("run_id"),
            "stage",
            BATCH_ID,
            "window_start",
            "window_end",
            (F.coalesce(F.col("last_try"), F.lit(0)) + 1).cast("int").alias("try_number"),
            F.lit("success").alias("state"),
            F.current_timestamp().alias("started_at"),
            F.current_timestamp().alias("ended_at"),
        )
        .checkpoint(eager=True)
    )
    runs.append(new)


def retry_pending(lake: Lake, raw: DataFrame, runs: L.PartitionedTable) -> DataFrame:
    """Reload batches whose landing succeeded but whose load never did, and refresh their dates.

    Returns one row per retried batch: its raw row count (0 if it has no raw
    rows) and number of distinct UTC dates.
    """
    spark = lake.spark
    pending = sorted(distinct_values(runlog.pending_batches(runs.read()), BATCH_ID))
    ids = spark.createDataFrame([(b,) for b in pending], "batch_id string")
    batch_raw = raw.where(F.col(BATCH_ID).isin(pending))
    stats = (
        ids.join(
            batch_raw.groupBy(BATCH_ID).agg(
                F.count(F.lit(1)).alias("raw_rows"),
                F.countDistinct(utc_date("time")).alias("dates"),
            ),
            BATCH_ID,
            "left",
        )
        .select(
            BATCH_ID,
            F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
            F.coalesce("dates", F.lit(0)).cast("bigint").alias("dates"),
        )
        .checkpoint(eager=True)
    )
    if pending:
        old_dates = dates_of_batches(lake, pending)
        load_batches(lake, batch_raw, pending)
        refresh_dates(lake, set(old_dates) | set(dates_of_batches(lake, pending)))
        record_success(runs, pending)
    return stats
