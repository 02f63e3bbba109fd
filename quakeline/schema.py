"""Schemas of the feed, raw, operational and mart layers.

The feed delivers 22 columns per event. The raw layer keeps them under their
feed names plus the ``batch_id`` partition column. The operational (ODS)
table renames seven of them to snake case and adds the ``event_date`` and
``batch_id`` partition columns. The two daily marts hold one measure each.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 feed columns, in feed order, with their declared types.
FEED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("time", T.TimestampType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("depth", T.DoubleType()),
    ("mag", T.DoubleType()),
    ("magType", T.StringType()),
    ("nst", T.IntegerType()),
    ("gap", T.DoubleType()),
    ("dmin", T.DoubleType()),
    ("rms", T.DoubleType()),
    ("net", T.StringType()),
    ("id", T.StringType()),
    ("updated", T.TimestampType()),
    ("place", T.StringType()),
    ("type", T.StringType()),
    ("horizontalError", T.DoubleType()),
    ("depthError", T.DoubleType()),
    ("magError", T.DoubleType()),
    ("magNst", T.IntegerType()),
    ("status", T.StringType()),
    ("locationSource", T.StringType()),
    ("magSource", T.StringType()),
]

FEED_NAMES: list[str] = [name for name, _ in FEED_COLUMNS]

# Feed names that the operational table renames to snake case.
ODS_RENAMES: dict[str, str] = {
    "magType": "mag_type",
    "horizontalError": "horizontal_error",
    "depthError": "depth_error",
    "magError": "mag_error",
    "magNst": "mag_nst",
    "locationSource": "location_source",
    "magSource": "mag_source",
}

ODS_NAMES: list[str] = [ODS_RENAMES.get(name, name) for name in FEED_NAMES]

BATCH_ID = "batch_id"
EVENT_DATE = "event_date"

# Feed columns whose values must parse as numbers, and those that are times.
NUMERIC_FEED_NAMES: list[str] = [
    name for name, dtype in FEED_COLUMNS if isinstance(dtype, (T.DoubleType, T.IntegerType))
]
TIME_FEED_NAMES: list[str] = [
    name for name, dtype in FEED_COLUMNS if isinstance(dtype, T.TimestampType)
]

FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_COLUMNS])

RAW_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField(BATCH_ID, T.StringType(), True)])

# The stored raw layer also keeps, as text by name, whatever columns a feed header adds.
ADDED = "added"
RAW_LAYER_SCHEMA = T.StructType(
    FEED_SCHEMA.fields + [T.StructField(ADDED, T.MapType(T.StringType(), T.StringType()), True), RAW_SCHEMA[BATCH_ID]]
)

ODS_ROW_SCHEMA = T.StructType(
    [T.StructField(ODS_RENAMES.get(n, n), t, True) for n, t in FEED_COLUMNS]
)

ODS_SCHEMA = T.StructType(
    ODS_ROW_SCHEMA.fields
    + [
        T.StructField(EVENT_DATE, T.DateType(), True),
        T.StructField(BATCH_ID, T.StringType(), True),
    ]
)

COUNT_MART_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType(), True), T.StructField("event_count", T.LongType(), True)]
)

AVG_MART_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType(), True), T.StructField("avg_mag", T.DoubleType(), True)]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("event_count", T.LongType(), True),
        T.StructField("avg_mag", T.DoubleType(), True),
    ]
)

# Batch id format: the window start in UTC, compact so it is safe in paths.
BATCH_ID_FORMAT = "yyyyMMdd'T'HHmmss'Z'"


def ddl(schema: T.StructType) -> str:
    """Render a schema as a Spark DDL column list."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
