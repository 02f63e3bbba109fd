"""Current-revision summaries: the narrowed shuffle chooses the same time and mag as whole rows."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from quakeline.operators import marts, profiles
from quakeline.sources.tables import read_table


def _tied_copies(ods):
    """Copies of every row that tie on updated and batch_id and differ further down the order."""
    deeper = ods.withColumn("depth", F.coalesce(F.col("depth"), F.lit(0.0)) + 1.0).withColumn("mag", F.lit(None).cast("double"))
    renamed = ods.withColumn("place", F.concat(F.coalesce(F.col("place"), F.lit("")), F.lit(" (copy)")))
    later = ods.withColumn("time", F.col("time") + F.expr("INTERVAL 1 DAY"))
    return ods.unionByName(deeper).unionByName(renamed).unionByName(later)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_narrowed_summary_equals_whole_row_choice(spark, data_dir):
    for folder in ("odd", "sf0.001"):
        ods = _tied_copies(read_table(spark, os.path.join(data_dir, folder), "quake_ods"))
        whole = marts.daily_summary(profiles.latest_event_revisions(ods))
        got, want = _rows(profiles.daily_summary_latest_revision(ods)), _rows(whole)
        assert [r[:2] for r in got] == [r[:2] for r in want]
        for (_, _, a), (_, _, b) in zip(got, want):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12)
