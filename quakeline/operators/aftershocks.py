"""Mark the events that are aftershocks of a larger one, by reach in space and time.

The larger an event, the farther and longer it reaches (a space and time window that grows with
magnitude). Of all larger events that reach an event, the strongest is its mainshock.

On a swarm day, very many events lie within reach of each other. Comparing all of them is not
needed, since only the strongest match counts: events are searched for in classes, strongest first,
and leave the search once they have a mainshock. After the strongest ``k`` events of a swarm, only
those that came before all of them remain, about one in ``k``. A class holds a few times as many
events as all stronger ones together, so the pairs grow about as the events do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakeline.operators.profiles import LATEST_EVENT_REVISIONS_SQL, latest_event_revisions
from quakeline.schema import BATCH_ID

EARTH_KM = 6371.0
DAY_MICROS = 86_400_000_000
#: Events of the strongest class, about, and how many times larger than all before it a class may be.
FIRST_CLASS, GROWTH = 1_000, 3
#: Classes are made of whole steps of magnitude.
STEPS = 100

_WEAKER = "CASE WHEN m.mag < 6.5 THEN pow(10, 0.5409 * m.mag - 0.547) ELSE pow(10, 0.032 * m.mag + 2.7389) END"

# DuckDB reference query, used as a test: every pair is compared.
MARK_AFTERSHOCKS_SQL = f"""
WITH quakes AS (
  SELECT * FROM ({LATEST_EVENT_REVISIONS_SQL}) WHERE type = 'earthquake' AND time IS NOT NULL AND mag IS NOT NULL),
reached AS (
  SELECT a.id, m.id AS mainshock_id,
         row_number() OVER (PARTITION BY a.id ORDER BY m.mag DESC, m.time, m.id) AS rn
  FROM quakes a JOIN quakes m ON m.mag > a.mag AND a.time >= m.time
   AND (epoch_us(a.time) - epoch_us(m.time)) / 86400e6 <= {_WEAKER}
   AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - m.latitude) / 2), 2) + cos(radians(a.latitude))
       * cos(radians(m.latitude)) * pow(sin(radians(a.longitude - m.longitude) / 2), 2)))) <= pow(10, 0.1238 * m.mag + 0.983))
SELECT q.id, r.mainshock_id FROM quakes q LEFT JOIN reached r ON r.id = q.id AND r.rn = 1
"""


def reach_km(mag: Column) -> Column:
    return F.pow(F.lit(10.0), 0.1238 * mag + 0.983)


def reach_days(mag: Column) -> Column:
    return F.when(mag < 6.5, F.pow(F.lit(10.0), 0.5409 * mag - 0.547)).otherwise(F.pow(F.lit(10.0), 0.032 * mag + 2.7389))


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the places of two joined rows, by the haversine formula."""
    half = lambda c: F.sin(F.radians(F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) / 2)
    cosines = F.cos(F.radians(F.col(f"{a}.latitude"))) * F.cos(F.radians(F.col(f"{b}.latitude")))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), half("latitude") ** 2 + cosines * half("longitude") ** 2)))


def current_earthquakes(ods: DataFrame) -> DataFrame:
    """Current version of every event with type ``earthquake`` and a time: id, time, place and magnitude."""
    # the columns up to ``type`` decide between versions before any later one does
    leading = ods.columns[: ods.columns.index("type") + 1]
    current = latest_event_revisions(ods.select(*leading, BATCH_ID))
    return current.where("type = 'earthquake' AND time IS NOT NULL").select("id", "time", "latitude", "longitude", "mag")


def mark_aftershocks(events: DataFrame) -> DataFrame:
    """The ``mainshock_id`` of each event, or NULL for one that is no aftershock.

    ``events`` has one row per ``id``, with ``time``, ``latitude``, ``longitude`` and ``mag``. An
    event is an aftershock of a larger one that reaches its place and time; of several, the
    strongest counts, then the earliest, then the smallest id. Rows without a magnitude take no
    part. A mainshock may itself be an aftershock.
    """
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    events = events.where("mag IS NOT NULL").select(
        "id", "latitude", "longitude", "mag",
        F.unix_micros("time").alias("t"),
        F.floor(F.col("mag") * STEPS).alias("step"),
        # a straight line is never longer than the way over the ground, and has no date line or poles
        (EARTH_KM * F.cos(latitude) * F.cos(longitude)).alias("x"),
        (EARTH_KM * F.cos(latitude) * F.sin(longitude)).alias("y"),
        (EARTH_KM * F.sin(latitude)).alias("z"),
    ).checkpoint(eager=True)
    # one row per step of magnitude, however many events there are
    counts = {r["step"]: r["count"] for r in events.groupBy("step").count().collect()}

    search, found = events, []
    for low, high in classes(counts):
        mainshocks = _in_reach(events.where(F.col("step").between(low, high)), (high + 1) / STEPS)
        others = _in_cells(search.where(F.col("step") <= high), (high + 1) / STEPS)
        later = F.col("a.t") - F.col("m.t")
        pairs = others.alias("a").join(mainshocks.alias("m"), ["cx", "cy", "cz", "ct"]).where(
            (F.col("m.mag") > F.col("a.mag")) & (later >= 0) & (later / DAY_MICROS <= reach_days(F.col("m.mag"))) & (distance_km("a", "m") <= reach_km(F.col("m.mag")))
        )
        strongest = F.min(F.struct((-F.col("m.mag")).alias("order"), F.col("m.t"), F.col("m.id").alias("mainshock_id")))
        found.append(pairs.groupBy("a.id").agg(strongest.alias("best")).select("id", "best.mainshock_id").checkpoint(eager=True))
        search = search.join(found[-1], "id", "left_anti").checkpoint(eager=True)
    return reduce(DataFrame.unionByName, found, search.select("id", F.lit(None).cast("string").alias("mainshock_id")))


def classes(counts: dict[int, int]) -> list[tuple[int, int]]:
    """Ranges of magnitude steps, strongest first, for the events counted per step."""
    out: list[tuple[int, int]] = []
    before = size = 0
    for step in sorted(counts, reverse=True):
        if not out or size + counts[step] > max(FIRST_CLASS, GROWTH * before):
            before, size = before + size, 0
            out.append((step, step))
        out[-1] = (step, out[-1][1])
        size += counts[step]
    return out


def _cell(mag: float) -> tuple[float, float]:
    """Width in kilometres and duration in microseconds of the cells for events below a magnitude."""
    days = 10 ** (0.5409 * mag - 0.547) if mag < 6.5 else max(10 ** (0.5409 * 6.5 - 0.547), 10 ** (0.032 * mag + 2.7389))
    return 2 * 10 ** (0.1238 * mag + 0.983), days * DAY_MICROS


def _in_cells(events: DataFrame, mag: float) -> DataFrame:
    """Events with the cell that each lies in."""
    width, duration = _cell(mag)
    return events.select("*", *[F.floor(F.col(c) / width).alias(f"c{c}") for c in "xyz"], F.floor(F.col("t") / duration).alias("ct"))


def _in_reach(events: DataFrame, mag: float) -> DataFrame:
    """Events with every cell that each may reach: two at most in each direction."""
    width, duration = _cell(mag)
    far, long = reach_km(F.col("mag")) + 1e-3, reach_days(F.col("mag")) * DAY_MICROS + 1
    for c in "xyz":
        events = events.withColumn(f"c{c}", F.explode(F.sequence(F.floor((F.col(c) - far) / width), F.floor((F.col(c) + far) / width))))
    return events.withColumn("ct", F.explode(F.sequence(F.floor(F.col("t") / duration), F.floor((F.col("t") + long) / duration))))
