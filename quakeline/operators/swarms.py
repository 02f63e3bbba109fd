"""Find swarms: groups of events crowded together in space and time.

An event is dense if enough others are near it, and dense events that are near each other form one
swarm. The world is cut into tiles, each with the events around it, so that a tile tells on its own
which of its events are dense and how they hang together. Only the names of these parts, and the
cells that several tiles see, are needed to join parts to swarms. Crowded tiles are cut smaller.

Within a tile, events lie in cells so small that all events of a cell are near each other. A cell
with enough events is dense as a whole, and its events are never compared among themselves: the
more crowded a swarm is, the less there is to compare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakeline.operators.aftershocks import DAY_MICROS, EARTH_KM
from quakeline.operators.profiles import LATEST_EVENT_REVISIONS_SQL

#: Two events are near within this distance and time; a dense one has this many others near it.
NEAR_KM, NEAR_MICROS, NEAR_EVENTS = 20.0, DAY_MICROS, 4
#: Width of a cell: its diagonal stays just below ``NEAR_KM``.
CELL_KM = 0.99999 * NEAR_KM / 3**0.5
#: Width of the largest tiles, as a multiple of ``NEAR_KM`` and ``NEAR_MICROS``, and how often they are halved at most.
TILE, HALVINGS = 128, 6
#: Tiles with more events than this are halved along each axis.
TILE_EVENTS = 100_000
#: Pairs of events that a task compares at a time.
PAIRS = 500_000
AXES = ["x", "y", "z", "t"]
#: Where an event lies: in a tile and around no other one, in a tile and around others, or around a tile.
ALONE, SHARED, AROUND = 0, 1, 2
#: What a tile tells: members of parts of swarms, and in further rows which part a cell has.
PARTS = pa.schema({"part": pa.string(), "id": pa.string(), "t": pa.int64(), "mag": pa.float64(), "dense": pa.bool_(), "cell": pa.int64()})

# DuckDB reference query, used as a test: every pair is compared.
FIND_SWARMS_SQL = f"""
WITH RECURSIVE quakes AS (
  SELECT id, time, mag, latitude, longitude FROM ({LATEST_EVENT_REVISIONS_SQL}) WHERE type = 'earthquake' AND time IS NOT NULL),
near AS (
  SELECT a.id AS a, b.id AS b FROM quakes a JOIN quakes b ON a.id <> b.id
   AND b.time BETWEEN a.time - INTERVAL 24 HOUR AND a.time + INTERVAL 24 HOUR
   AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2) + cos(radians(a.latitude))
       * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 20),
dense AS (SELECT a AS id FROM near GROUP BY a HAVING count(*) >= 4),
links AS (SELECT a, b FROM near WHERE a IN (FROM dense) AND b IN (FROM dense)),
reached AS (SELECT id, id AS other FROM dense UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other),
swarms AS (SELECT id, min(other) AS swarm_id FROM reached GROUP BY id),
members AS (SELECT swarm_id, id FROM swarms UNION SELECT swarm_id, b FROM swarms JOIN near ON a = id)
SELECT swarm_id, count(*) AS events, min(time) AS first_time, max(time) AS last_time,
       first(id ORDER BY mag DESC, time, id) FILTER (WHERE mag IS NOT NULL) AS strongest_id
FROM members JOIN quakes USING (id) GROUP BY swarm_id
"""


def find_swarms(events: DataFrame, pairs: int = PAIRS, tile_events: int = TILE_EVENTS) -> DataFrame:
    """Which events belong to which swarm: ``swarm_id``, ``id``, ``time`` and ``mag``.

    ``events`` has one row per ``id``, with ``time``, ``latitude``, ``longitude`` and ``mag``. Rows
    without an id, a time or a place take no part. A swarm is named by the smallest id of its dense
    events. An event near a dense one belongs to its swarm, so one that is not dense itself may
    belong to several. ``pairs`` bounds the pairs of events that a task compares at a time, and
    tiles with more than ``tile_events`` events are cut smaller.
    """
    columns = ["id", "time", "mag", "latitude", "longitude"]
    placed = events.select(*columns).dropna(subset=["id", "time", "latitude", "longitude"]).checkpoint(eager=True)
    schema = "part string, id string, t long, mag double, dense boolean, cell long"
    found = _tiles(placed, tile_events).groupBy("tile").applyInArrow(lambda rows: _parts_of_tile(rows, pairs), schema).checkpoint(eager=True)

    # all dense events of a cell are near each other, so parts that meet in a cell belong together
    seen = found.where("cell IS NOT NULL").select("cell", "part").distinct()
    links = seen.join(seen.groupBy("cell").agg(F.min("part").alias("least")), "cell").where("part <> least").select(F.col("part").alias("a"), F.col("least").alias("b"))
    members = found.where("cell IS NULL").join(connected(links), F.col("part") == F.col("node"), "left")
    members = members.select(F.coalesce("root", "part").alias("swarm_id"), "id", F.timestamp_micros("t").alias("time"), "mag", "dense").checkpoint(eager=True)
    return members.where("dense").unionByName(members.where("NOT dense").dropDuplicates(["swarm_id", "id"])).drop("dense")


def summarize_swarms(members: DataFrame) -> DataFrame:
    """One row per swarm: its number of events, first and last time, and strongest event.

    Of equally strong events the earliest counts, then the smallest id; NULL without any magnitude.
    """
    order = F.when(F.col("mag").isNotNull(), F.struct((-F.col("mag")).alias("order"), "time", "id"))
    return members.groupBy("swarm_id").agg(
        F.count("*").alias("events"), F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.min(order)["id"].alias("strongest_id")
    )


def connected(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each linked ``node`` can reach over the links ``a``, ``b``.

    Each pass ties the greater neighbours of a node, then the smaller ones, to the smallest of them,
    until every node hangs on its root. Long chains shrink by a factor in each pass.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint(eager=True)
    while True:
        both = edges.unionByName(edges.toDF("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        greater = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().checkpoint(eager=True)
        least = greater.groupBy("a").agg(F.min("b").alias("m"))
        smaller = greater.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        tied = smaller.unionByName(least.toDF("a", "b")).distinct().checkpoint(eager=True)
        if tied.count() == edges.count() and tied.subtract(edges).isEmpty():
            return tied.toDF("node", "root").unionByName(tied.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        edges = tied


def _tiles(placed: DataFrame, most: int) -> DataFrame:
    """Every event with each ``tile`` that it lies in or around, and where: ``ALONE``, ``SHARED`` or ``AROUND``.

    What lies around a tile reaches twice as far as two events are near, so all events near those
    of the tile have their own neighbours there too.
    """
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    # a straight line is never longer than the way over the ground, and has no date line or poles
    at = {"x": EARTH_KM * F.cos(latitude) * F.cos(longitude), "y": EARTH_KM * F.cos(latitude) * F.sin(longitude), "z": EARTH_KM * F.sin(latitude)}
    placed = placed.withColumns({c: v / NEAR_KM for c, v in at.items()} | {"t": F.unix_micros("time") / NEAR_MICROS}).where("NOT isnan(x + y + z)")
    tiles, cut = None, None
    for level in range(HALVINGS + 1):
        width = TILE / 2**level
        own = [F.floor(F.col(c) / width) for c in AXES]
        inside = placed if cut is None else placed.join(F.broadcast(cut), _key([F.floor(F.col(c) / width / 2) for c in AXES], level - 1) == F.col("cut"), "left_semi")
        # a tile is cut only if it holds many events, so there are few of them
        crowded = inside.groupBy(_key(own, level).alias("cut")).count().where(F.col("count") > most).select("cut")
        crowded = crowded.checkpoint(eager=True) if level < HALVINGS else crowded.limit(0)
        around = placed
        for c in AXES:
            ends = [F.floor((F.col(c) + side * 2.000001) / width) for side in (-1, 1)]
            around = around.withColumn(f"b{c}", F.explode(F.sequence(*ends)))
        boxes = [F.col(f"b{c}") for c in AXES]
        if cut is not None:
            around = around.join(F.broadcast(cut), _key([F.floor(b / 2) for b in boxes], level - 1) == F.col("cut"), "left_semi")
        home, alone = F.lit(True), F.lit(True)
        for c, box, o in zip(AXES, boxes, own):
            home &= box == o
            alone &= (F.floor((F.col(c) - 2.000001) / width) == o) & (F.floor((F.col(c) + 2.000001) / width) == o)
        side = F.when(home & alone, ALONE).when(home, SHARED).otherwise(AROUND).cast("byte").alias("side")
        around = around.select(_key(boxes, level).alias("tile"), side, "id", F.unix_micros("time").alias("micros"), "mag", "latitude", "longitude")
        last = level == HALVINGS or crowded.isEmpty()
        whole = around if last else around.join(F.broadcast(crowded), F.col("tile") == F.col("cut"), "left_anti")
        tiles = tiles.unionByName(whole) if tiles else whole
        if last:
            return tiles
        cut = crowded


def _key(boxes: list[Column], level: int) -> Column:
    """One number for a tile: its place on each axis and how often it was halved."""
    x, y, z, t = boxes
    key = t
    for place in (x, y, z):
        key = key * 1024 + place + 512
    return key * 8 + level


def _parts_of_tile(rows: pa.Table, pairs: int) -> pa.Table:
    """The events of a tile that belong to swarms, each with the ``part`` of a swarm that is seen here.

    A part is named by its smallest dense id. Further rows name the part of each ``cell`` that
    other tiles see too.
    """
    if pc.min(rows["side"]).as_py() == AROUND:
        return PARTS.empty_table()
    latitude, longitude = (np.radians(rows[c].to_numpy()) for c in ("latitude", "longitude"))
    km = EARTH_KM * np.array([np.cos(latitude) * np.cos(longitude), np.cos(latitude) * np.sin(longitude), np.sin(latitude)])
    micros = rows["micros"].to_numpy()
    named = micros // NEAR_MICROS
    for c in km:
        named = named * 4096 + np.floor(c / CELL_KM).astype(np.int64) + 2048
    order = np.argsort(named, kind="stable")
    side, micros, latitude, longitude, named = (c[order] for c in (rows["side"].to_numpy(), micros, latitude, longitude, named))
    cosine, at = np.cos(latitude), np.array([*km[:, order] / NEAR_KM, (micros - micros[0]) / NEAR_MICROS])
    names, first, cell, size = np.unique(named, return_index=True, return_inverse=True, return_counts=True)
    crowded = size > NEAR_EVENTS

    def near(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        haversine = np.sin((latitude[i] - latitude[j]) / 2) ** 2 + cosine[i] * cosine[j] * np.sin((longitude[i] - longitude[j]) / 2) ** 2
        return (haversine <= np.sin(NEAR_KM / EARTH_KM / 2) ** 2) & (np.abs(micros[i] - micros[j]) <= NEAR_MICROS)

    # events of cells with few events, with those near them; one event stands for all of a crowded cell
    others, close = np.where(crowded[cell], NEAR_EVENTS, 0), [np.zeros((2, 0), np.int64)]
    a, b = _cells_around(names)
    few = ~(crowded[a] & crowded[b])
    for i, j in _compared(first, size, np.where(crowded[a], b, a)[few], np.where(crowded[a], a, b)[few], pairs):
        met = (cell[i] != cell[j]) | (i < j)
        i, j = i[met], j[met]
        met = near(i, j)
        i, j = i[met], j[met]
        others += np.bincount(i, minlength=len(cell)) + np.bincount(j, minlength=len(cell))
        many = crowded[cell[j]]
        close += [np.array([i[~many], j[~many]]), np.unique(np.array([i[many], first[cell[j[many]]]]), axis=1)]
    dense = others >= NEAR_EVENTS
    i, j = np.concatenate(close, axis=1)
    both = dense[i] & dense[j]
    part = _joined(np.arange(len(names)), cell[i[both]], cell[j[both]])
    part = _join_crowded(part, a[~few], b[~few], first, size, at, near, pairs)[cell]

    # events that are not dense belong to the parts of the dense ones near them
    edge = np.concatenate([np.array([i, part[j]])[:, ~dense[i] & dense[j]], np.array([j, part[i]])[:, ~dense[j] & dense[i]]], axis=1)
    edge = np.unique(edge[:, side[edge[0]] != AROUND], axis=1)
    own = np.flatnonzero(dense & (side != AROUND))
    shown = np.flatnonzero(dense & (side != ALONE))
    shown = shown[np.unique(cell[shown], return_index=True)[1]]

    ids = rows["id"].combine_chunks().take(pa.array(order))
    by_id = pc.sort_indices(ids.filter(pa.array(dense))).to_numpy()
    by_id = np.flatnonzero(dense)[by_id]
    parts, least = np.unique(part[by_id], return_index=True)
    name = lambda p: ids.take(pa.array(by_id[least[np.searchsorted(parts, p)]] if len(p) else p))
    chosen = np.concatenate([own, edge[0]])
    members = rows.select(["id", "micros", "mag"]).take(pa.array(order[chosen]))
    flags, none = pa.array(np.arange(len(chosen)) < len(own)), lambda n, *names: [pa.nulls(n, PARTS.field(c).type) for c in names]
    members = pa.table([name(np.concatenate([part[own], edge[1]])), *members.columns, flags, *none(len(chosen), "cell")], schema=PARTS)
    return pa.concat_tables([members, pa.table([name(part[shown]), *none(len(shown), "id", "t", "mag", "dense"), pa.array(named[shown])], schema=PARTS)])


def _cells_around(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of cells that may hold events near each other, each pair once, and each cell with itself."""
    found = []
    for t, x, y in ((t, x, y) for t in (0, 1) for x in range(-2, 3) for y in range(-2, 3) if (t, x, y) >= (0, 0, 0)):
        ahead = names + (t * 4096 + x) * 4096**2 + y * 4096
        low = np.searchsorted(names, ahead - (2 if (t, x, y) > (0, 0, 0) else 0))
        n = np.searchsorted(names, ahead + 2, "right") - low
        a = np.repeat(np.arange(len(names)), n)
        found.append((a, np.arange(len(a)) - np.repeat(np.cumsum(n) - n - low, n)))
    return tuple(np.concatenate(c) for c in zip(*found))


def _compared(first: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray, pairs: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of an event of a cell ``a`` and one of the cell ``b`` beside it, about ``pairs`` at a time."""
    ends = np.cumsum(size[a] * size[b])
    start = 0
    while start < len(a):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + pairs, "right")))
        n = size[a[start:end]] * size[b[start:end]]
        of = np.repeat(np.arange(start, end), n)
        k = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        yield first[a[of]] + k // size[b[of]], first[b[of]] + k % size[b[of]]
        start = end


def _joined(part: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``part`` after the parts of ``a`` and ``b`` are joined, for each pair of cells."""
    while len(a):
        low, high = np.minimum(part[a], part[b]), np.maximum(part[a], part[b])
        np.minimum.at(part, high, low)
        while (part[part] != part).any():
            part = part[part]
        apart = part[a] != part[b]
        a, b = a[apart], b[apart]
    return part


def _join_crowded(part: np.ndarray, a: np.ndarray, b: np.ndarray, first: np.ndarray, size: np.ndarray, at: np.ndarray, near: Callable, pairs: int) -> np.ndarray:
    """``part`` after crowded cells with events near each other are joined; ``at`` has the position of each event.

    A few events of each cell show most links. Only cells that are still apart then are compared whole.
    """
    few = np.minimum(size, NEAR_EVENTS)
    of = np.zeros(at.shape[1], np.int64)
    for n in range(NEAR_EVENTS):
        of[first[few > n] + n] = np.flatnonzero(few > n)
    for i, j in _compared(first, few, a, b, pairs):
        met = near(i, j)
        part = _joined(part, of[i[met]], of[j[met]])
    apart = part[a] != part[b]
    for x, y in zip(a[apart], b[apart]):
        if part[x] == part[y]:
            continue
        i, j = (np.arange(first[c], first[c] + size[c]) for c in (x, y))
        for _ in range(2):  # only events within reach of the box around the others
            low, high = at[:, j].min(axis=1, initial=np.inf) - 1.000001, at[:, j].max(axis=1, initial=-np.inf) + 1.000001
            i, j = j, i[((at[:, i].T >= low) & (at[:, i].T <= high)).all(axis=1)]
        step = max(1, pairs // max(1, len(j)))
        if any(near(np.repeat(i[k : k + step], len(j)), np.tile(j, len(i[k : k + step]))).any() for k in range(0, len(i), step)):
            part = _joined(part, np.array([x]), np.array([y]))
    return part
