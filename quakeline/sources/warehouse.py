"""Warehouse tables: stage tables named after a mart and a day, and split scans.

A stage is materialised as a managed table in the session's warehouse, so
dropping it removes its files too. The name is dropped before it is
created (a failed earlier run may have left it) and again after use.

A split scan reads a table as several range reads over one column, the way
a JDBC source is read in parallel: each range is one read, the first range
also takes the rows whose column is NULL, and the ranges do not overlap, so
every row is read exactly once.
"""

from __future__ import annotations

import datetime as dt
import functools
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakeline.functions.columns import stage_table_name

STAGE_SCHEMA = "stg"


def drop_stage(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {STAGE_SCHEMA}.{name}")


def create_stage(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Materialise ``rows`` as ``stg.<name>`` (CTAS) and return the table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {STAGE_SCHEMA}")
    drop_stage(spark, name)
    rows.write.mode("overwrite").format("parquet").saveAsTable(f"{STAGE_SCHEMA}.{name}")
    return spark.table(f"{STAGE_SCHEMA}.{name}")


@contextmanager
def stage_table(spark: SparkSession, rows: DataFrame, mart: str, day: dt.date):
    """Context that holds ``stg.tmp_<mart>_<yyyyMMdd>`` for one day's staged rows."""
    name = stage_table_name(mart, day)
    stage = create_stage(spark, rows, name)
    try:
        yield stage
    finally:
        drop_stage(spark, name)


def _literal(value, dtype: T.DataType) -> str:
    if isinstance(dtype, T.DateType):
        return f"DATE '{value.isoformat()}'"
    if isinstance(dtype, T.TimestampType):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    return repr(value)


def _stride_points(lower, upper, splits: int) -> list:
    """``splits - 1`` inner bounds between ``lower`` and ``upper``, strictly increasing."""
    if isinstance(lower, dt.datetime):
        span = (upper - lower) / splits
        return sorted({lower + span * i for i in range(1, splits)})
    if isinstance(lower, dt.date):
        days = (upper - lower).days
        return sorted({lower + dt.timedelta(days=days * i // splits) for i in range(1, splits)} - {lower})
    if isinstance(lower, int):
        return sorted({lower + (upper - lower) * i // splits for i in range(1, splits)} - {lower})
    return sorted({lower + (upper - lower) * i / splits for i in range(1, splits)})


def range_predicates(column: str, dtype: T.DataType, lower, upper, splits: int) -> list[str]:
    """Disjoint predicates covering every value of ``column``, NULL included in the first."""
    points = _stride_points(lower, upper, splits) if lower is not None and lower != upper else []
    c = f"`{column}`"
    if not points:
        return ["true"]
    lits = [_literal(p, dtype) for p in points]
    preds = [f"{c} < {lits[0]} OR {c} IS NULL"]
    preds += [f"{c} >= {lo} AND {c} < {hi}" for lo, hi in zip(lits, lits[1:])]
    preds.append(f"{c} >= {lits[-1]}")
    return preds


def split_scan(spark: SparkSession, table: str, column: str, splits: int = 8) -> DataFrame:
    """Read a catalog table as ``splits`` range reads over ``column``.

    The bounds come from one min/max aggregate (answered from partition
    metadata when ``column`` partitions the table). On a partition column each
    range read prunes to its own folders, so the union reads the data once.
    """
    df = spark.table(table)
    dtype = df.schema[column].dataType
    lower, upper = df.agg(F.min(column), F.max(column)).first()
    preds = range_predicates(column, dtype, lower, upper, splits)
    return functools.reduce(DataFrame.unionAll, [df.where(p) for p in preds])


def jdbc_split_read(
    spark: SparkSession, url: str, table: str, column: str, lower, upper, splits: int, **options: str
) -> DataFrame:
    """Read a warehouse table over JDBC as ``splits`` parallel range reads over ``column``.

    Connection, user and password are reader options, never SQL text. The
    source puts NULL values of ``column`` in the first range.
    """
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(splits))
        .options(**options)
        .load()
    )


def jdbc_append(rows: DataFrame, url: str, table: str, batch_size: int = 10_000, **options: str) -> None:
    """Append rows to a database table by name, in batched inserts, no conflict handling.

    Connection secrets (``user``, ``password``, ``driver``) are writer options.
    Each Spark task opens one connection, so the task count bounds the
    number of concurrent writers; repartition first to change it.
    """
    (
        rows.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**options)
        .mode("append")
        .save()
    )


def jdbc_replace(rows: DataFrame, url: str, table: str, **options: str) -> None:
    """Replace a database table's whole content with ``rows``.

    ``truncate`` keeps the target's definition (and grants) and empties it
    instead of dropping it. A daily mart has one row per date, so a full
    overwrite stays small.
    """
    (
        rows.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .options(**options)
        .mode("overwrite")
        .save()
    )


def jdbc_read(spark: SparkSession, url: str, table: str, **options: str) -> DataFrame:
    """Read a database table whole through one connection."""
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options).load()
