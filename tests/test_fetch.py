"""Fetching windows from file addresses; the feed's text is made up for the test."""

from __future__ import annotations

import datetime as dt

from quakeline.sources.fetch import fetch_windows


def test_failed_windows_are_reported_and_others_fetched(spark, tmp_path):
    day = lambda n: dt.datetime(2026, 3, n)
    windows = [(f"b{n}", day(n), day(n + 1)) for n in (1, 2, 3, 4)]
    texts = {1: "a,b\r\n\"Ł\"\"\",1\n".encode(), 2: b"", 4: b"\xff"}
    for n, text in texts.items():
        (tmp_path / f"feed?format=csv&starttime=2026-03-0{n}T00:00:00Z&endtime=2026-03-0{n + 1}T00:00:00Z").write_bytes(text)
    table = spark.createDataFrame(windows * 2, "batch_id string, window_start timestamp, window_end timestamp")
    rows = fetch_windows(spark, table, f"file://{tmp_path}/feed").collect()
    assert len(rows) == 4
    found = {r.batch_id: r for r in rows}
    assert {b: (r.outcome, r.body) for b, r in found.items()} == {
        "b1": ("fetched", 'a,b\r\n"Ł""",1\n'), "b2": ("fetched", ""), "b3": ("failed", None), "b4": ("failed", None),
    }
    assert [(r.batch_id, r.window_start, r.window_end) for r in sorted(rows, key=lambda r: r.batch_id)] == windows
    assert "No such file" in found["b3"].reason and found["b1"].reason is None


def test_no_windows(spark):
    table = spark.createDataFrame([], "batch_id string, window_start timestamp, window_end timestamp")
    assert fetch_windows(spark, table, "file:///nowhere").collect() == []
