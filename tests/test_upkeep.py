"""Withdrawing deleted events and batching by day, against reference queries, twice over one lake."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql
from quakeline.plans import pipeline as P
from quakeline.plans import upkeep
from quakeline.session import new_run_dir


def marts_of(lake):
    return rows_of_spark(lake.count_mart.read()), rows_of_spark(lake.avg_mart.read())


def expected_mart(con, name, measure, renewed):
    """Mart rows of other dates as found, then the renewed ones."""
    return rows_of_sql(con, f"SELECT date, {measure} FROM {name} WHERE date IS NULL OR date NOT IN (SELECT date FROM ({renewed})) "
                            f"UNION ALL SELECT date, {measure} FROM ({renewed}) WHERE event_count > 0")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_deleted_events_leave_the_table_and_the_marts(spark, data_dir, folder):
    root, place = os.path.join(data_dir, folder), new_run_dir(spark, "withdrawn")
    con, sql = duck(root), upkeep.WITHDRAW_DELETED_EVENTS_SQL
    expected = rows_of_sql(con, sql)
    assert expected
    assert_same_rows(rows_of_spark(upkeep.withdraw_deleted_events(spark, root, place)), expected)
    gone = f"SELECT id FROM ({upkeep.LATEST_EVENT_REVISIONS_SQL}) WHERE status = 'deleted'"
    for _ in range(2):
        lake = P.Lake.open(spark, place)
        assert_same_rows(rows_of_spark(lake.ods.read()), rows_of_sql(con, f"SELECT * FROM quake_ods WHERE id NOT IN ({gone})"))
        assert_same_rows(rows_of_spark(upkeep.withdrawn_layer(lake).read()), rows_of_sql(con, f"SELECT * FROM quake_ods WHERE id IN ({gone})"))
        for found, (name, measure) in zip(marts_of(lake), [("count_mart", "event_count"), ("avg_mart", "avg_mag")]):
            assert_same_rows(found, expected_mart(con, name, measure, sql))
        assert upkeep.withdraw_deleted_events(spark, root, place).collect() == []


def test_withdrawal_that_stops_halfway_can_be_repeated(spark, data_dir, monkeypatch):
    root, place = os.path.join(data_dir, "odd"), new_run_dir(spark, "stopped")
    monkeypatch.setattr(upkeep.L.PartitionedTable, "remove", lambda *_: (_ for _ in ()).throw(RuntimeError("made up for the test")))
    with pytest.raises(RuntimeError):
        upkeep.withdraw_deleted_events(spark, root, place)
    monkeypatch.undo()
    expected = rows_of_sql(duck(root), upkeep.WITHDRAW_DELETED_EVENTS_SQL)
    assert_same_rows(rows_of_spark(upkeep.withdraw_deleted_events(spark, root, place)), expected)
    removed = upkeep.withdrawn_layer(P.Lake.open(spark, place)).read()
    assert removed.where("time IS NOT NULL").count() == sum(row[1] for row in expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_moves_to_whole_days(spark, data_dir, folder):
    root, place = os.path.join(data_dir, folder), new_run_dir(spark, "by_day")
    con = duck(root)
    expected = rows_of_sql(con, upkeep.REBATCH_ODS_BY_DAY_SQL)
    renewed = f"SELECT event_date AS date, count(*) AS event_count, avg(mag) AS avg_mag FROM ({upkeep.REBATCH_ODS_BY_DAY_SQL}) WHERE event_date IS NOT NULL GROUP BY 1"
    for _ in range(2):
        assert_same_rows(rows_of_spark(upkeep.rebatch_ods_by_day(spark, root, place)), expected)
        for found, (name, measure) in zip(marts_of(P.Lake.open(spark, place)), [("count_mart", "event_count"), ("avg_mart", "avg_mag")]):
            assert_same_rows(found, expected_mart(con, name, measure, renewed))
