"""Each job against its DuckDB reference query over the same tables.

Read-only reports run on two scales and on the small table copy with
nulls, repeated rows and repeated keys; jobs that write layers run on the
smallest scale and on that copy.
"""

from __future__ import annotations

import os

import pytest
from quakeline.operators import  marts, windows
from quakeline.plans import daily


def _ids(cases):
    return [job.__name__ for job, _ in cases]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_events_stay_within_a_tenth(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = {r[0]: r[1] for r in daily.daily_distinct_events(spark, root).collect()}
    found = {r[0]: r[1] for r in daily.approx_distinct_events_per_day(spark, root).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[d] - n) <= 0.1 * n for d, n in exact.items())
