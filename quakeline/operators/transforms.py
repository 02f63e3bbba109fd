"""Row-level transforms of feed, raw and operational rows.

None of these shuffle. Filters are written on the stored columns with
literal bounds, so Catalyst pushes them into the Parquet scan
(``PushedFilters``) and, on partition columns, prunes whole folders.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakeline.functions.columns import to_date, utc_date, utc_day_bounds
from quakeline.schema import (
    BATCH_ID,
    EVENT_DATE,
    FEED_NAMES,
    ODS_RENAMES,
    ODS_ROW_SCHEMA,
)
from quakeline.session import checkpoint_root

log = logging.getLogger(__name__)


def project_all(feed: DataFrame) -> DataFrame:
    """Pass every column through, so the raw layer keeps columns the feed adds."""
    return feed.select("*")


def project_rename(raw: DataFrame) -> DataFrame:
    """Select the 22 feed columns by name, in operational order, with snake-case names.

    Extra columns are dropped. A missing source column fails analysis rather
    than turning into a NULL column.
    """
    missing = [name for name in FEED_NAMES if name not in raw.columns]
    if missing:
        raise ValueError(f"feed columns missing from input: {', '.join(missing)}")
    return raw.select([F.col(f"`{name}`").alias(ODS_RENAMES.get(name, name)) for name in FEED_NAMES])


def to_ods_rows(raw: DataFrame) -> DataFrame:
    """Raw rows as operational rows: renamed, typed, with ``event_date`` and ``batch_id``."""
    missing = [name for name in FEED_NAMES + [BATCH_ID] if name not in raw.columns]
    if missing:
        raise ValueError(f"raw columns missing from input: {', '.join(missing)}")
    renamed = raw.select(
        *[F.col(f"`{name}`").alias(ODS_RENAMES.get(name, name)) for name in FEED_NAMES],
        F.col(BATCH_ID).cast("string").alias(BATCH_ID),
    )
    typed = conform_types(renamed, ODS_ROW_SCHEMA)
    return typed.select(*ODS_ROW_SCHEMA.fieldNames(), utc_date("time").alias(EVENT_DATE), BATCH_ID)


def strict_cast(c: Column, dtype: T.DataType, name: str) -> Column:
    """Cast ``c`` to ``dtype``; a value that does not parse fails the job, never a silent NULL."""
    cast = c.try_cast(dtype)
    return F.when(
        c.isNotNull() & cast.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed {dtype.simpleString()} in column {name}: "), c.cast("string"))),
    ).otherwise(cast)


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Coerce each column named in ``schema`` to its declared type.

    Columns already of the right type pass unchanged; text and drifted types
    are cast, and malformed values raise. Strings are not trimmed or
    case-folded. Columns not in ``schema`` are kept as they are.
    """
    current = dict(df.dtypes)
    wanted = {f.name: f.dataType for f in schema.fields}
    cols = []
    for name in df.columns:
        dtype = wanted.get(name)
        if dtype is None or current[name] == dtype.simpleString():
            cols.append(F.col(f"`{name}`"))
        else:
            cols.append(strict_cast(F.col(f"`{name}`"), dtype, name).alias(name))
    return df.select(cols)


def filter_time_range(
    events: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    closed: bool = False,
    time_col: str = "time",
) -> DataFrame:
    """Keep events with ``start <= time < end`` (``<= end`` when ``closed``); NULL time drops out."""
    t = F.col(time_col)
    upper = t <= F.lit(end) if closed else t < F.lit(end)
    return events.where((t >= F.lit(start)) & upper)


def filter_day(ods: DataFrame, day: dt.date | str, prune_partitions: bool = False) -> DataFrame:
    """Keep rows whose ``time`` has UTC date ``day``.

    The predicate is a literal timestamp range, which the Parquet reader can
    push down. On an operational table this package wrote, where
    ``event_date`` is derived from ``time``, ``prune_partitions`` also filters
    the partition column, so only that date's folders are listed and read.
    """
    start, end = utc_day_bounds(to_date(day))
    kept = filter_time_range(ods, start, end)
    if prune_partitions:
        kept = kept.where(F.col(EVENT_DATE) == F.lit(to_date(day)))
    return kept


def preview_limit(rows: DataFrame, n: int = 5, label: str = "") -> DataFrame:
    """Take at most ``n`` rows, log them as a readability check, and return those same rows.

    The limit runs before anything reaches the driver, so the preview reads
    only as many files as it needs.
    """
    checkpoint_root(rows.sparkSession)
    # a limit may pick other rows each time it runs, so its rows are kept
    head = rows.limit(n).checkpoint(eager=True)
    sample = head.collect()
    log.info("preview %s: %d row(s)", label, len(sample))
    for row in sample:
        log.info("preview %s: %s", label, row.asDict())
    return head
