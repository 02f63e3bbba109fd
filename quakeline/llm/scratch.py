"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quakeline.session import new_run_dir
from quakeline.sources.lake import session_conf

#: Rows that go to Python at once where each holds a whole text; Spark's default suits short rows.
TEXTS = 1000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def settle(df: DataFrame, label: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The lineage ends there: an executor lost later costs a reread, not the work
    before it. The stored table also gives the optimizer its true size.
    ``batch_rows`` bounds the rows that Python functions in ``df`` take at once.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/{label}"
    settings = {BATCH_ROWS.replace(".", "__"): str(batch_rows)} if batch_rows else {}
    with session_conf(df.sparkSession, **settings):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hand_over_few(spark: SparkSession, rows: int = TEXTS) -> None:
    """Let Python functions of this session take at most ``rows`` rows at once, as suits whole texts.

    For results that the caller writes; within a job, :func:`settle` sets it for one table.
    """
    if int(spark.conf.get(BATCH_ROWS)) > rows:
        spark.conf.set(BATCH_ROWS, str(rows))
