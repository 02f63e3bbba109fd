"""Swarms against a comparison of every pair, on the tables and on crowded events made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pandas
import pytest

from oracle import assert_matches_sql, assert_same_rows, rows_of_spark
from quakeline.operators import swarms
from quakeline.plans import history

SCHEMA = "id string, time timestamp, latitude double, longitude double, mag double"
T0 = dt.datetime(2026, 1, 1)


def found(spark, rows, **options):
    events = spark.createDataFrame([(i, T0 + dt.timedelta(hours=h) if h is not None else None, lat, lon, mag) for i, h, lat, lon, mag in rows], SCHEMA)
    return swarms.find_swarms(events, **options)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_swarms_of_the_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_matches_sql(history.find_swarms(spark, root), root, swarms.FIND_SWARMS_SQL)


@pytest.mark.parametrize("pairs", [4, 2500])
def test_crowded_places_close_to_each_other(spark, pairs):
    """Groups whose edges lie just within and just beyond reach, some across the date line, with events between them."""
    pick = random.Random(5)
    rows = []
    for group, (hours, lat, lon, size) in enumerate([(0, 10, 179.9, 80), (30, 10, -179.95, 60), (80, 10.1, 179.9, 50), (0, 10.25, 179.9, 70), (0, 50, 20, 40), (0, 50.19, 20, 40), (40, 50.1, 20.2, 7), (0, 30, 20, 45), (0, 30.2399, 20, 45)]):
        for n in range(size):
            rows.append((f"{pick.randrange(10**6):06}-{group}-{n}", hours + pick.uniform(0, 20), lat + pick.uniform(0, 0.06), lon + pick.uniform(0, 0.05), pick.choice([None, 1.0, 2.0])))
    rows += [(f"s{n}", pick.uniform(-40, 120), pick.uniform(9.5, 10.6), pick.uniform(179.5, 180), 3.0) for n in range(150)]
    members = found(spark, rows, pairs=pairs)
    con = duckdb.connect()
    con.register("made_up", pandas.DataFrame([(i, T0 + dt.timedelta(hours=h), lat, lon, mag) for i, h, lat, lon, mag in rows], columns=["id", "time", "latitude", "longitude", "mag"]))
    # the same query over these rows in place of the current earthquakes
    start, end = (swarms.FIND_SWARMS_SQL.index(name) for name in ("quakes AS (", "near AS ("))
    given = "quakes AS (SELECT * REPLACE (CAST(time AS TIMESTAMP) AS time) FROM made_up),\n"
    expected = con.execute(swarms.FIND_SWARMS_SQL[:start] + given + swarms.FIND_SWARMS_SQL[end:]).fetchall()
    assert len(expected) == 4
    assert_same_rows(rows_of_spark(swarms.summarize_swarms(members)), expected)


def test_an_event_between_two_swarms_belongs_to_both(spark):
    line = [("a1", 0.0), ("a2", 0.0), ("a3", 0.0), ("a4", 0.15), ("between", 0.32), ("b4", 0.49), ("b1", 0.64), ("b2", 0.64), ("b3", 0.64)]
    rows = [(i, 0, 0.0, lon, 1.0) for i, lon in line] + [("a0", 0, 0.0, 0.0, None), ("b0", 0, 0.0, 0.64, None)]
    members = {(r.swarm_id, r.id) for r in found(spark, rows).collect()}
    assert {s for s, i in members if i == "between"} == {"a0", "b0"}
    assert len(members) == 12


def field(events, days, degrees):
    """Events spread evenly over a square at the date line, made up for the test."""
    pick = random.Random(3)
    return [(f"f{n:05}", pick.uniform(0, 24 * days), pick.uniform(0, degrees), (180 + pick.uniform(0, degrees)) % 360 - degrees / 2, 1.0) for n in range(events)]


def test_small_tiles_show_the_same_swarms(spark):
    rows = field(1000, 12, 2.5)
    whole, cut = ({tuple(r) for r in found(spark, rows, **options).collect()} for options in ({}, {"tile_events": 20}))
    assert len({r[0] for r in whole}) > 10 and cut == whole


def test_stored_rows_do_not_follow_the_number_of_neighbours(spark):
    """Every event has dozens of others near it, of which no list may be stored."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    stored = lambda: sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder.removeprefix("file:")) for name in names)
    before = stored()
    assert found(spark, field(6000, 5, 2.5)).count() > 5900
    assert stored() - before < 6000 * 400


def test_rows_without_time_or_place_and_no_rows(spark):
    rows = [(f"e{n}", 0, 1.0, 1.0, None) for n in range(4)] + [("x", None, 1.0, 1.0, 1.0), ("y", 0, None, 1.0, 1.0)]
    assert found(spark, rows).collect() == []
    assert found(spark, []).collect() == []
    whole = swarms.summarize_swarms(found(spark, rows + [("e4", 24, 1.0, 1.0, None)])).collect()
    assert [(r.swarm_id, r.events, r.strongest_id) for r in whole] == [("e0", 5, None)]


def test_long_chain_is_one_component(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([(f"{a:02}", f"{b:02}") for a, b in zip(order, order[1:])] + [("x", "y"), ("z", "z")], "a string, b string")
    roots = {r.node: r.root for r in swarms.connected(links).collect()}
    assert roots == {f"{n:02}": "00" for n in order} | {"x": "x", "y": "x"}
