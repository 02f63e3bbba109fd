"""Aftershocks across the date line and at a pole, and classes of magnitude."""

from __future__ import annotations

import datetime as dt

from quakeline.operators import aftershocks

SCHEMA = "id string, time timestamp, latitude double, longitude double, mag double"
T0 = dt.datetime(2026, 1, 1)


def marked(spark, rows):
    events = spark.createDataFrame([(i, T0 + dt.timedelta(days=d), lat, lon, mag) for i, d, lat, lon, mag in rows], SCHEMA)
    return {r.id: r.mainshock_id for r in aftershocks.mark_aftershocks(events).collect()}


def test_reach_in_space_and_time(spark):
    found = marked(spark, [
        ("main", 0, 10.0, 179.95, 6.0), ("over the date line", 1, 10.0, -179.95, 2.0), ("before", -1, 10.0, 179.95, 2.0),
        ("same time", 0, 10.0, 179.95, 5.9), ("too late", 999, 10.0, 179.95, 2.0), ("too far", 1, 12.0, 179.95, 2.0),
        ("as strong", 1, 10.0, 179.95, 6.0), ("pole", 0, 89.99, 0.0, 5.0), ("other side", 1, 89.99, 180.0, 1.0), ("unknown", 1, 10.0, 179.95, None),
    ])
    linked = {"over the date line": "main", "same time": "main", "other side": "pole"}
    alone = ["main", "before", "too late", "too far", "as strong", "pole"]
    assert found == linked | dict.fromkeys(alone)


def test_ties_between_mainshocks(spark):
    assert marked(spark, [("b", 0, 0.0, 0.0, 5.0), ("a", 0, 0.0, 0.0, 5.0), ("c", -1, 0.0, 0.0, 4.0), ("x", 1, 0.0, 0.0, 1.0)])["x"] == "a"
    assert marked(spark, []) == {}


def test_each_class_grows_with_those_before_it():
    counts = {step: 2000 if step < 300 else 10 for step in range(0, 600)}
    found = aftershocks.classes(counts)
    assert found[0] == (500, 599)
    assert [high for _, high in found[1:]] == [low - 1 for low, _ in found[:-1]] and found[-1][0] == 0
    assert len(found) < 12
