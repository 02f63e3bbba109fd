"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Jobs run with the session time zone pinned to UTC
(``session.ensure_utc``), which makes every date and label below a UTC one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from quakeline.schema import BATCH_ID_FORMAT

DAY = dt.timedelta(days=1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: Column | str) -> Column:
    """Event time truncated to its UTC date; NULL stays NULL."""
    return _col(c).cast("date")


def cast_double(c: Column | str) -> Column:
    """Magnitude as a 64-bit float; malformed text fails the job in ANSI mode."""
    return _col(c).cast("double")


def window_start(end: Column | str) -> Column:
    """Start of the 24-hour load window that ends at ``end``."""
    return _col(end) - F.expr("INTERVAL 24 HOURS")


def format_iso8601(c: Column | str) -> Column:
    """A window bound as ISO-8601 with its UTC offset, as the feed expects it."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ssXXX")


def format_day(c: Column | str) -> Column:
    """A day label, ``yyyy-MM-dd``."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def batch_id_of(start: Column | str) -> Column:
    """Batch id of a window: its start in UTC as ``yyyyMMdd'T'HHmmss'Z'``."""
    return F.date_format(_col(start), BATCH_ID_FORMAT)


def batch_start(batch_id: Column | str) -> Column:
    """The UTC instant a batch id names; NULL for a malformed id."""
    return F.try_to_timestamp(_col(batch_id), F.lit(BATCH_ID_FORMAT))


def format_locator(template: str, *values: Column | str) -> Column:
    """Fill a ``printf`` style template (request URL, object key) per row."""
    return F.format_string(template, *[_col(v) for v in values])


def feed_query(start: Column | str, end: Column | str) -> Column:
    """The feed's query for one window: CSV format, and both bounds as ISO-8601."""
    return format_locator("format=csv&starttime=%s&endtime=%s", format_iso8601(start), format_iso8601(end))


def stage_table_name(mart: str, day: dt.date) -> str:
    """Name of a mart's stage table for one day, such as ``tmp_count_mart_20260701``."""
    return f"tmp_{mart}_{day:%Y%m%d}"


def utc_day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """The half-open UTC instant range ``[day, day + 1)``."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return start, start + DAY


def to_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
