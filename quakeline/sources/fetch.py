"""Fetch load windows from the feed: a data source with one partition per window.

Executors request the windows in parallel. A request that fails gives a row that says so, and
neither stops the job nor passes for an empty window.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from quakeline.functions.columns import feed_query
from quakeline.schema import BATCH_ID

log = logging.getLogger(__name__)

WINDOW = [BATCH_ID, "window_start", "window_end"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class FeedWindows(DataSource):
    """Responses of the feed at ``address`` to each of ``windows``, a list of batch id, bounds in microseconds and query."""

    @classmethod
    def name(cls) -> str:
        return "feed_windows"

    def schema(self) -> str:
        return f"{BATCH_ID} string, window_start timestamp, window_end timestamp, query string, outcome string, body string, reason string"

    def reader(self, schema) -> DataSourceReader:
        return WindowReader(self.options["address"], json.loads(self.options["windows"]), float(self.options["timeout"]))


class WindowReader(DataSourceReader):
    def __init__(self, address: str, windows: list[list], timeout: float) -> None:
        self.address, self.windows, self.timeout = address, windows, timeout

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(window) for window in self.windows]

    def read(self, partition: InputPartition | None) -> Iterator[tuple]:
        if partition is None:  # Spark's one partition for an empty list of windows
            return
        batch_id, start, end, query = partition.value
        bounds = [EPOCH + dt.timedelta(microseconds=t) for t in (start, end)]
        body, reason = request(f"{self.address}?{query}", self.timeout)
        yield batch_id, *bounds, query, "failed" if body is None else "fetched", body, reason


def request(url: str, timeout: float) -> tuple[str | None, str | None]:
    """The text that an address serves, exactly; or none, and the reason."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.read().decode(response.headers.get_content_charset() or "utf-8"), None
    except (OSError, ValueError, LookupError) as error:  # refused, missing, too slow, or not text
        return None, f"{type(error).__name__}: {error}"


def fetch_windows(spark: SparkSession, windows: DataFrame, address: str, timeout: float = 60) -> DataFrame:
    """Request each distinct window of ``windows`` from the feed at ``address``.

    Returns one row per window: the window, its ``query``, the ``outcome`` (``fetched`` or
    ``failed``), the ``body`` as served (NULL if failed) and the ``reason`` of a failure. The
    rows are stored, so that each window is requested once, however often they are read.

    The list of windows passes through the driver; it is bounded by the calendar.
    """
    micros = [F.unix_micros(c) for c in WINDOW[1:]]
    wanted = windows.select(*WINDOW).distinct().select(BATCH_ID, *micros, feed_query(*WINDOW[1:])).collect()
    spark.dataSource.register(FeedWindows)
    options = {"address": address, "windows": json.dumps([list(w) for w in wanted]), "timeout": str(timeout)}
    fetched = spark.read.format("feed_windows").options(**options).load().checkpoint(eager=True)
    for row in fetched.where("outcome = 'failed'").select(BATCH_ID, "reason").collect():
        log.warning("window %s could not be fetched: %s", row[BATCH_ID], row["reason"])
    return fetched
