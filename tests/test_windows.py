"""Schedule windows of the 02:00 Kyiv daily run, around both clock changes."""

from __future__ import annotations

import datetime as dt

from quakeline.operators import windows


def _by_run(spark, first, last):
    rows = windows.schedule_windows(spark, first, last).collect()
    return {r.run_date: r for r in rows}


def test_winter_window_ends_at_utc_midnight(spark):
    r = _by_run(spark, dt.date(2026, 1, 15), dt.date(2026, 1, 15))[dt.date(2026, 1, 15)]
    assert r.window_end == dt.datetime(2026, 1, 15, 0, 0)
    assert r.window_start == dt.datetime(2026, 1, 14, 0, 0)
    assert r.batch_id == "20260114T000000Z"
    assert r.mart_day == dt.date(2026, 1, 15)


def test_spring_change_overlaps_one_hour(spark):
    runs = _by_run(spark, dt.date(2026, 3, 29), dt.date(2026, 3, 30))
    assert runs[dt.date(2026, 3, 29)].window_end == dt.datetime(2026, 3, 29, 0, 0)
    late = runs[dt.date(2026, 3, 30)]
    assert late.window_start == dt.datetime(2026, 3, 28, 23, 0)
    assert late.window_end == dt.datetime(2026, 3, 29, 23, 0)
    assert late.batch_id == "20260328T230000Z"
    assert late.mart_day == dt.date(2026, 3, 29)


def test_autumn_change_skips_one_hour(spark):
    runs = _by_run(spark, dt.date(2026, 10, 25), dt.date(2026, 10, 26))
    assert runs[dt.date(2026, 10, 25)].window_end == dt.datetime(2026, 10, 24, 23, 0)
    assert runs[dt.date(2026, 10, 26)].window_start == dt.datetime(2026, 10, 25, 0, 0)


def test_events_on_a_bound_get_both_windows(spark):
    win = windows.schedule_windows(spark, dt.date(2026, 1, 2), dt.date(2026, 1, 3))
    events = spark.createDataFrame(
        [(dt.datetime(2026, 1, 2, 0, 0), "a", "x"), (dt.datetime(2026, 1, 2, 12, 0), "b", "x"),
         (dt.datetime(2025, 12, 1), "c", "x")],
        "time timestamp, id string, batch_id string",
    )
    closed = sorted((r.id, r.batch_id) for r in windows.assign_feed_windows(events, win, closed=True).collect())
    assert closed == [("a", "20260101T000000Z"), ("a", "20260102T000000Z"), ("b", "20260102T000000Z")]
    half = sorted((r.id, r.batch_id) for r in windows.assign_feed_windows(events, win, closed=False).collect())
    assert half == [("a", "20260102T000000Z"), ("b", "20260102T000000Z")]


def test_window_join_is_an_equi_join(spark):
    win = windows.schedule_windows(spark)
    events = spark.createDataFrame([(dt.datetime(2026, 5, 5, 3), "a", "x")], "time timestamp, id string, batch_id string")
    plan = windows.assign_feed_windows(events, win)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_window_join_beyond_the_broadcast_bound_gives_the_same_rows(spark, monkeypatch):
    events = spark.createDataFrame(
        [("a", dt.datetime(2026, 3, 28, 23, 30)), ("b", dt.datetime(2026, 3, 29, 22, 0)), ("c", None)],
        "id string, time timestamp",
    )
    wins = windows.schedule_windows(spark, dt.date(2026, 3, 28), dt.date(2026, 3, 31))
    small = sorted(tuple(r) for r in windows.assign_windows(events, wins).collect())
    monkeypatch.setattr(windows, "BROADCAST_MAX_ROWS", 1)
    assert windows.bounded_broadcast(wins, 1) is wins
    assert sorted(tuple(r) for r in windows.assign_windows(events, wins).collect()) == small
