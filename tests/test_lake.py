"""Lakes opened a second time: reloads replace, replays change nothing, unwritten layers are empty."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quakeline.plans import pipeline as P
from quakeline.schema import BATCH_ID, RAW_SCHEMA
from quakeline.session import new_run_dir
from quakeline.sources import lake as L

BATCH = "20260102T000000Z"


def raw_rows(spark, times):
    """Raw rows made up for the test, one for each time given."""
    rows = spark.createDataFrame([(f"id{i}", t) for i, t in enumerate(times)], "id string, time string")
    made = {"id": F.col("id"), "time": F.col("time"), BATCH_ID: F.lit(BATCH)}
    return rows.select([made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA])


@pytest.fixture(params=["same session", "new catalog"])
def reopen(request, spark):
    def opened_again(lake):
        if request.param == "new catalog":
            for layer in (lake.raw, lake.ods, lake.count_mart, lake.avg_mart):
                layer.drop()
        return P.Lake.open(spark, lake.root)

    return opened_again


def test_shrunk_batch_and_rows_without_time(spark, reopen):
    lake = P.Lake.open(spark, new_run_dir(spark, "reopened"))
    assert lake.ods.read().count() == lake.marts().count() == 0
    rows = raw_rows(spark, ["2026-01-01 10:00:00", "2026-01-02 10:00:00", None])
    for _ in range(2):
        P.load_batches(lake, rows)
        assert sorted(r.id for r in lake.ods.read().collect()) == ["id0", "id1", "id2"]
        lake = reopen(lake)
    P.load_batches(lake, rows.where("id = 'id0'"))
    assert [r.id for r in lake.ods.read().collect()] == ["id0"]
    assert [r.id for r in reopen(lake).ods.read().collect()] == ["id0"]
