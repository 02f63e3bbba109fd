"""Where, how deep and how strong the events of each UTC day were."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakeline.functions.columns import utc_date
from quakeline.operators.profiles import LATEST_EVENT_REVISIONS_SQL, latest_event_revisions
from quakeline.schema import BATCH_ID

#: Depths in kilometres at which the intermediate and the deep band begin.
INTERMEDIATE_KM, DEEP_KM = 70, 300

# DuckDB reference queries, used as tests.
_UTC_DATE = "CAST(timezone('UTC', time) AS DATE)"

DAILY_STRONGEST_EVENT_SQL = f"""
SELECT date, id, time, mag, mag_type, net, place FROM (
  SELECT *, {_UTC_DATE} AS date, row_number() OVER (PARTITION BY {_UTC_DATE} ORDER BY mag DESC, time, id) AS rn
  FROM ({LATEST_EVENT_REVISIONS_SQL}) WHERE time IS NOT NULL AND mag IS NOT NULL) WHERE rn = 1
"""

DAILY_DEPTH_PROFILE_SQL = f"""
SELECT {_UTC_DATE} AS date, count(*) FILTER (WHERE depth < 70) AS shallow_count,
       count(*) FILTER (WHERE depth >= 70 AND depth < 300) AS intermediate_count, count(*) FILTER (WHERE depth >= 300) AS deep_count,
       avg(depth) FILTER (WHERE depth < 70) AS shallow_mean_depth,
       avg(depth) FILTER (WHERE depth >= 70 AND depth < 300) AS intermediate_mean_depth,
       avg(depth) FILTER (WHERE depth >= 300) AS deep_mean_depth
FROM quake_ods WHERE time IS NOT NULL GROUP BY 1
"""

DAILY_COUNTS_BY_GRID_CELL_SQL = f"""
SELECT {_UTC_DATE} AS date, CAST(CASE WHEN latitude = 90 THEN 89 ELSE floor(latitude) END AS INT) AS lat_cell,
       CAST(CASE WHEN longitude = 180 THEN -180 ELSE floor(longitude) END AS INT) AS lon_cell, count(*) AS event_count
FROM quake_ods WHERE time IS NOT NULL GROUP BY 1, 2, 3
"""

MAGNITUDE_COMPLETENESS_BY_DAY_SQL = f"""
SELECT date, tenth / 10.0::DOUBLE AS completeness_mag FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY n DESC, tenth) AS rn FROM (
    SELECT {_UTC_DATE} AS date, CAST(floor(CAST(mag AS DECIMAL(18, 10)) * 10) AS BIGINT) AS tenth, count(*) AS n
    FROM quake_ods WHERE time IS NOT NULL AND mag IS NOT NULL GROUP BY 1, 2)) WHERE rn = 1
"""


def daily_strongest_event(ods: DataFrame) -> DataFrame:
    """The current version of each UTC date's strongest event; ties go to the earliest, then the smallest id."""
    # the columns up to ``place`` decide between versions before any later one does
    leading = ods.columns[: ods.columns.index("place") + 1]
    current = latest_event_revisions(ods.select(*leading, BATCH_ID)).where("time IS NOT NULL AND mag IS NOT NULL")
    strongest = F.min(F.struct((-F.col("mag")).alias("order"), "time", "id", "mag", "mag_type", "net", "place")).alias("e")
    found = current.groupBy(utc_date("time").alias("date")).agg(strongest)
    return found.select("date", *[f"e.{c}" for c in ("id", "time", "mag", "mag_type", "net", "place")])


def daily_depth_profile(ods: DataFrame) -> DataFrame:
    """Rows and mean depth per UTC date in the shallow, intermediate and deep band; rows without a depth are in none."""
    depth = F.col("depth")
    bands = {
        "shallow": depth < INTERMEDIATE_KM,
        "intermediate": (depth >= INTERMEDIATE_KM) & (depth < DEEP_KM),
        "deep": depth >= DEEP_KM,
    }
    counts = [F.count_if(band).alias(f"{name}_count") for name, band in bands.items()]
    means = [F.avg(F.when(band, depth)).alias(f"{name}_mean_depth") for name, band in bands.items()]
    return ods.where("time IS NOT NULL").groupBy(utc_date("time").alias("date")).agg(*counts, *means)


def daily_counts_by_grid_cell(ods: DataFrame) -> DataFrame:
    """Rows per UTC date and one-degree cell, named by its south-west corner.

    The north pole belongs to the cells below it, and longitude 180 is the same line as -180.
    """
    south = F.when(F.col("latitude") == 90, 89).otherwise(F.floor("latitude")).cast("int")
    west = F.when(F.col("longitude") == 180, -180).otherwise(F.floor("longitude")).cast("int")
    cell = [utc_date("time").alias("date"), south.alias("lat_cell"), west.alias("lon_cell")]
    return ods.where("time IS NOT NULL").groupBy(*cell).agg(F.count("*").alias("event_count"))


def magnitude_completeness_by_day(ods: DataFrame) -> DataFrame:
    """The tenth of magnitude with most rows on each UTC date, the smaller one on a tie.

    Below it, counts fall though weaker events are more frequent, so many are missing.
    """
    # as decimals, since 2.3 times ten is a little less than 23 in binary
    tenth = F.floor(F.col("mag").cast("decimal(18,10)") * 10).cast("bigint").alias("tenth")
    counts = ods.where("time IS NOT NULL AND mag IS NOT NULL").groupBy(utc_date("time").alias("date"), tenth).agg(F.count("*").alias("n"))
    most = F.min(F.struct((-F.col("n")).alias("order"), "tenth"))["tenth"]
    return counts.groupBy("date").agg((most / F.lit(10.0)).alias("completeness_mag"))
