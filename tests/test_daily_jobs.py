"""Daily jobs against plain Python over the same tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quakeline.functions.columns import feed_query, format_day
from quakeline.plans import batches, daily, storage
from quakeline.sources.tables import read_table

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
def test_coverage_gaps_match_a_sweep(spark, data_dir, folder):
    runs = read_table(spark, f"{data_dir}/{folder}", "batch_runs").collect()
    last = {}
    for r in sorted((r for r in runs if r.stage == "land"), key=lambda r: (r.try_number, r.run_id)):
        last[r.batch_id] = r
    landed = [(r.window_start, r.window_end) for r in last.values() if r.state == "success"]
    bounds = sorted({t for r in runs for t in (r.window_start, r.window_end)})
    want = []
    for start, end in zip(bounds, bounds[1:]):
        n = sum(a <= start and end <= b for a, b in landed)
        kind = "gap" if n == 0 else "overlap" if n > 1 else None
        if want and want[-1][0] == kind:
            want[-1][2] = end
        else:
            want.append([kind, start, end])
    found = batches.window_coverage_gaps(spark, f"{data_dir}/{folder}").collect()
    assert sorted((r.kind, r.period_start, r.period_end) for r in found) == sorted(tuple(w) for w in want if w[0])


@FOLDERS
def test_quantiles_lie_within_their_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    days = {}
    for r in read_table(spark, root, "quake_ods").select(F.to_date("time").alias("date"), "mag").where("date IS NOT NULL").collect():
        days.setdefault(r.date, []).append(r.mag)
    found = daily.approx_mag_quantiles_per_day(spark, root).collect()
    assert sorted(r.date for r in found) == sorted(days)
    for r in found:
        mags = sorted(m for m in days[r.date] if m is not None)
        for q, value in ((0.5, r.mag_p50), (0.9, r.mag_p90), (0.99, r.mag_p99)):
            ranks = [i + 1 for i, m in enumerate(mags) if m == value]
            assert value is None if not mags else min(abs(i / len(mags) - q) for i in ranks) <= 0.01 + 1 / len(mags)


def test_preview_returns_rows_of_its_batch(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    raw = read_table(spark, root, "quake_raw")
    batch_id, size = raw.groupBy("batch_id").count().orderBy(F.desc("count"), "batch_id").first()
    held = [tuple(r) for r in raw.where(F.col("batch_id") == batch_id).collect()]
    for n in (1, size + 5):
        found = batches.preview_limit(spark, root, batch_id, n)
        assert found.columns == raw.columns
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == min(n, size)
        assert all(rows.count(r) <= held.count(r) for r in rows)
    assert batches.preview_limit(spark, root, "no such batch").collect() == []


def test_only_named_batches_are_appended(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    sizes = {r.batch_id: r["count"] for r in read_table(spark, root, "quake_raw").groupBy("batch_id").count().collect()}
    some = sorted(sizes)[:2]
    before = read_table(spark, root, "quake_ods").count()
    assert storage.ods_append(spark, root, some).count() == before + sum(sizes[b] for b in some)
    assert storage.ods_append(spark, root, []).count() == before


def test_feed_query_names_both_bounds_with_their_offset(spark):
    times = spark.createDataFrame([(dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2, 1, 30))], "a timestamp, b timestamp")
    query, day = times.select(feed_query("a", "b"), format_day("b")).first()
    assert query == "format=csv&starttime=2026-03-01T00:00:00Z&endtime=2026-03-02T01:30:00Z"
    assert day == "2026-03-02"
