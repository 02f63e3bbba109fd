"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakeline.llm.scratch import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns, ``a`` and ``b``. The result has one row
    ``(node, component)`` for each node of a link between two different nodes;
    null ends and self-links are ignored.

    Each pass points every node at the first of its neighbours and itself, in an order that
    is drawn anew, and contracts the links to those targets. That leaves a fraction of the
    links whatever their shape, long chains included. A node with very many links is
    aggregated before the shuffle, and its joins can be split.
    """
    live = settle(_distinct(links.select(F.col("a").cast("long"), F.col("b").cast("long"))), "links")
    passes: list[DataFrame] = []
    while not live.isEmpty():
        order = lambda column, turn=len(passes): F.struct(F.xxhash64(F.col(column), F.lit(turn)).alias("h"), F.col(column).alias("t"))
        ends = live.unionByName(live.toDF("b", "a"))
        first = ends.groupBy("a").agg(F.min(order("b")).alias("b"))
        target = settle(first.select(F.col("a").alias("node"), F.least("b", order("a"))["t"].alias("target")), "targets")
        passes.append(target)
        moved = live.join(target.toDF("a", "ta"), "a").join(target.toDF("b", "tb"), "b")
        live = settle(_distinct(moved.select(F.col("ta").alias("a"), F.col("tb").alias("b"))), "links")
    if not passes:
        return live.select(F.col("a").alias("node"), F.col("b").alias("component"))
    label = passes.pop().toDF("node", "last")
    while passes:
        later = label.toDF("target", "last")
        label = passes.pop().join(later, "target", "left").select("node", F.coalesce("last", "target").alias("last"))
    return label.join(label.groupBy("last").agg(F.min("node").alias("component")), "last").select("node", "component")


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
