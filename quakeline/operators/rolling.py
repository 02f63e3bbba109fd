"""Approximate distinct events over several days, from one stored sketch per date.

An event whose rows fall on several dates must count once in a period, so daily counts cannot be
added. Sketches can: merging those of a period gives the sketch of all its events. They have a
fixed size, so no period needs the events again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakeline.functions.columns import utc_date
from quakeline.sources.lake import PartitionedTable

#: Power of two of a sketch's registers. The standard error is 0.8 %, and 16 KB hold a sketch.
LG_REGISTERS = 14
SKETCH_SCHEMA = T.StructType([T.StructField("events", T.BinaryType()), T.StructField("date", T.DateType())])


def sketch_layer(spark: SparkSession, root: str) -> PartitionedTable:
    """The stored sketches of a lake, one partition per date."""
    return PartitionedTable(spark, f"{root}/dm/event_sketches", SKETCH_SCHEMA, ["date"]).create()


def renew_sketches(sketches: PartitionedTable, events: DataFrame) -> None:
    """Replace the sketches of the UTC dates of ``events``, which must hold all rows of these dates.

    Other dates keep theirs. After a load, pass the rows of the dates that it touched.
    """
    dated = events.where("time IS NOT NULL").groupBy(utc_date("time").alias("date"))
    sketches.overwrite_partitions(dated.agg(F.hll_sketch_agg("id", LG_REGISTERS).alias("events")))


def rolling_distinct_events(sketches: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Distinct ids of the ``short`` and ``long`` periods that end with each date that has events.

    Every sketch goes to the dates whose longer period it lies in, so the work depends on the
    number of dates alone.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(long - 1)))
    parts = sketches.select(F.col("date").alias("of"), "events", ahead.alias("ahead")).withColumn("date", F.expr("date_add(of, ahead)"))
    count = lambda sketch: F.hll_sketch_estimate(F.hll_union_agg(sketch)).cast("bigint")
    merged = parts.groupBy("date").agg(
        count(F.when(F.col("ahead") < short, F.col("events"))).alias(f"events_{short}d"),
        count("events").alias(f"events_{long}d"),
        F.min("ahead").alias("nearest"),
    )
    return merged.where("nearest = 0").drop("nearest")
