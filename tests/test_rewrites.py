"""Rewriting the operational table, and rolling counts from stored sketches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, rows_of_spark
from quakeline.operators import rolling
from quakeline.plans import pipeline as P
from quakeline.plans import storage
from quakeline.schema import BATCH_ID
from quakeline.session import new_run_dir
from quakeline.sources.tables import read_table


def test_compacted_table_holds_the_same_rows_in_fewer_files(spark, data_dir):
    root, folder = os.path.join(data_dir, "odd"), new_run_dir(spark, "compacted")
    ods = rows_of_spark(read_table(spark, root, "quake_ods"))
    for _ in range(2):
        assert_same_rows(rows_of_spark(storage.compact_ods(spark, root, folder)), ods)
    lake = P.Lake.open(spark, folder)
    first, second = sorted(lake.rewrites.read().collect())
    assert first.files_after < first.files_before and second.files_after <= second.files_before == first.files_after
    # a batch loaded again replaces exactly its own rows
    raw = read_table(spark, root, "quake_raw")
    shared = raw.select(BATCH_ID).intersect(lake.ods.read().select(BATCH_ID)).first()[0]
    others = lake.ods.read().where(F.col(BATCH_ID) != shared).count()
    P.load_batches(lake, raw.where(F.col(BATCH_ID) == shared))
    after = P.Lake.open(spark, folder).ods.read()
    assert after.where(F.col(BATCH_ID) == shared).count() == raw.where(F.col(BATCH_ID) == shared).count()
    assert after.where(F.col(BATCH_ID) != shared).count() == others


def test_rewrite_that_stops_halfway_changes_nothing(spark, data_dir, monkeypatch):
    root, folder = os.path.join(data_dir, "sf0.001"), new_run_dir(spark, "halfway")
    lake = P.lasting_lake(spark, root, folder)
    monkeypatch.setattr(type(lake.rewrites), "append", lambda *_: (_ for _ in ()).throw(RuntimeError("made up for the test")))
    with pytest.raises(RuntimeError):
        P.compact_ods(lake)
    monkeypatch.undo()
    assert_same_rows(rows_of_spark(P.Lake.open(spark, folder).ods.read()), rows_of_spark(read_table(spark, root, "quake_ods")))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_rolling_counts_stay_near_the_exact_ones(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    ids: dict = {}
    for r in read_table(spark, root, "quake_ods").where("time IS NOT NULL").select(F.col("time").cast("date").alias("d"), "id").collect():
        ids.setdefault(r.d, set()).add(r.id)
    found = {r.date: r for r in storage.rolling_distinct_events(spark, root).collect()}
    assert found.keys() == ids.keys()
    for date, r in found.items():
        for days, estimate in ((7, r.events_7d), (30, r.events_30d)):
            exact = len(set().union(*[ids.get(date - dt.timedelta(days=n), ()) for n in range(days)]))
            assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_only_touched_dates_get_new_sketches(spark):
    layer = rolling.sketch_layer(spark, new_run_dir(spark, "sketches"))
    made = lambda *rows: spark.createDataFrame(rows, "id string, time string").withColumn("time", F.col("time").cast("timestamp"))
    rolling.renew_sketches(layer, made(("a", "2026-01-01"), ("b", "2026-01-02"), ("a", "2026-01-02"), ("z", None)))
    rolling.renew_sketches(layer, made(("c", "2026-01-08")))
    assert {(str(r.date), r.events_7d, r.events_30d) for r in rolling.rolling_distinct_events(layer.read()).collect()} == {
        ("2026-01-01", 1, 1), ("2026-01-02", 2, 2), ("2026-01-08", 3, 3),
    }
