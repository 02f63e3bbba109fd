"""Mart semantics on small rows built here: keys, NULLs, empty stages and positional inserts."""

from __future__ import annotations

import datetime as dt

import pytest

from quakeline.operators import marts, transforms
from quakeline.operators.transforms import conform_types
from quakeline.schema import RAW_SCHEMA

D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)


def _mart(spark, rows):
    return spark.createDataFrame(rows, "date date, event_count bigint")


def test_delete_keeps_null_and_unstaged_dates(spark):
    target = _mart(spark, [(D1, 1), (D1, 2), (D2, 3), (None, 4)])
    stage = _mart(spark, [(D1, 9), (None, 8)])
    kept = sorted(marts.delete_staged_keys(target, stage).collect(), key=lambda r: r.event_count)
    assert [(r.date, r.event_count) for r in kept] == [(D2, 3), (None, 4)]


def test_match_returns_every_copy(spark):
    target = _mart(spark, [(D1, 1), (D1, 2), (D2, 3), (None, 4)])
    stage = _mart(spark, [(D1, 9), (D1, 9), (None, 8)])
    assert sorted(r.event_count for r in marts.match_staged_keys(target, stage).collect()) == [1, 2]


def test_empty_stage_changes_nothing(spark):
    target = _mart(spark, [(D1, 1), (None, 4)])
    stage = _mart(spark, [])
    assert sorted(marts.replace_by_key(target, stage).collect(), key=str) == sorted(target.collect(), key=str)


def test_replace_is_idempotent(spark):
    target = _mart(spark, [(D1, 1), (D1, 2), (D3, 7)])
    stage = _mart(spark, [(D1, 5), (D2, 6)])
    once = marts.replace_by_key(target, stage)
    twice = marts.replace_by_key(once, stage)
    expected = [(D1, 5), (D2, 6), (D3, 7)]
    assert sorted((r.date, r.event_count) for r in once.collect()) == expected
    assert sorted((r.date, r.event_count) for r in twice.collect()) == expected


def test_insert_binds_by_position(spark):
    target = _mart(spark, [(D1, 1)])
    stage = spark.createDataFrame([(D2, 5)], "day date, n int")
    out = marts.insert_by_position(target, stage)
    assert out.columns == ["date", "event_count"]
    assert sorted((r.date, r.event_count) for r in out.collect()) == [(D1, 1), (D2, 5)]
    with pytest.raises(ValueError):
        marts.insert_by_position(target, spark.createDataFrame([(D2,)], "day date"))


def test_daily_measures_follow_the_sql_rules(spark):
    def t(d, h):
        return dt.datetime(d.year, d.month, d.day, h, tzinfo=dt.timezone.utc)

    ods = spark.createDataFrame(
        [(t(D1, 0), 1.0), (t(D1, 23), None), (t(D1, 23), None), (t(D2, 5), None), (None, 3.0)],
        "time timestamp, mag double",
    )
    rows = {r.date: (r.event_count, r.avg_mag) for r in marts.daily_summary(ods).collect()}
    # No row for a day without events, NULL mean for an all-NULL day, repeats counted.
    assert rows == {D1: (3, 1.0), D2: (1, None)}


def test_filter_time_range_bounds(spark):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(start,), (end,), (None,), (start + dt.timedelta(hours=5),)], "time timestamp")
    assert transforms.filter_time_range(rows, start, end).count() == 2
    assert transforms.filter_time_range(rows, start, end, closed=True).count() == 3


def test_conform_fails_on_malformed_values(spark):
    text = spark.createDataFrame([("1.5",), ("n/a",)], "mag string")
    with pytest.raises(Exception, match="malformed"):
        conform_types(text, RAW_SCHEMA).collect()
    ok = conform_types(spark.createDataFrame([(" 1.5",), (None,)], "mag string"), RAW_SCHEMA)
    assert [r.mag for r in ok.collect()] == [1.5, None]


def test_conform_keeps_text_as_is(spark):
    text = spark.createDataFrame([(" Ml ", "2026-03-01T12:34:56.789Z")], "magType string, time string")
    row = conform_types(text, RAW_SCHEMA).first()
    assert row.magType == " Ml "
    assert row.time == dt.datetime(2026, 3, 1, 12, 34, 56, 789000)
