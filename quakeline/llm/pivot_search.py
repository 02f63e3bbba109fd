"""Exact search for the largest inner products, over a pivot-distance index.

The index keys every vector by its nearest pivot and its distance from it, and stores the
vectors in that order, in blocks of even size. Within a block, a run of neighbouring keys
is an annulus around a pivot. By the triangle inequality, the distance between a query and
an annulus has a lower bound, and with the largest norm in the annulus that bounds every
score in it. Neighbouring blocks form groups with bounds of their own, few enough to hold in
every task. A query looks into the group that promises most and searches its best block, then
only those groups and blocks that could still beat its best scores. In a block it expands annuli
in order of promise until none can.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakeline.llm.scratch import settle
from quakeline.sources.tables import read_table

#: Pivots: a sample of this many vectors at most. Any choice gives the same results.
PIVOTS = 64
#: Vectors in a block of the index, in an annulus, and queries that meet a block in one task.
BLOCK, ANNULUS, QUERIES = 20_000, 512, 10_000
#: Groups of neighbouring blocks at most. Their bounds go to every task: a few numbers a group and pivot.
GROUPS = 16_384


def search(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 5, scale: int = 256, block: int = BLOCK) -> DataFrame:
    """The ``k`` best matches of each query row among all other rows of ``vectors``.

    Components ``x`` become ``floor(scale * x)`` in double precision, and the score is the
    inner product of these integers. ``is_query`` is a condition on the id column. Returns
    ``query_id``, ``rank`` from 1, the id column and ``score``; equal scores rank by smaller
    id, and a query has fewer rows only if there are fewer candidates.

    Rows with a null id, a null vector, or null or non-finite components take no part, and
    neither do matches between vectors of different lengths. Rows that repeat an id are
    separate candidates, but no row matches its own id. Other columns are not read.
    """
    usable = F.col("id").isNotNull() & F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.withColumn("asks", is_query)
        .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("x"), "asks")
        .where(usable)
        .select("id", "asks", F.transform("x", lambda x: F.floor(x * scale).cast("double")).alias("v"), F.size("x").alias("dim"))
    )
    index = _index(rows, block)
    annuli = settle(index.groupBy("block", "dim", "pivot").agg(F.min("near").alias("inner"), F.max("near").alias("outer"), F.max("norm").alias("norm")), "annuli")
    query = index.where("asks").select(F.col("id").alias("query_id"), "dim", F.col("v").alias("q"), F.col("norm").alias("qnorm"), "far")
    start = query.select("query_id", "dim", "qnorm", "far").withColumn("least", F.lit(float("-inf")))
    first = promising_blocks(start, annuli, best_only=True).groupBy("query_id").agg(F.max_by("block", F.struct("bound", "block")).alias("block"))
    first = settle(first, "first_blocks")
    found = settle(_search_blocks(index, query.join(first, "query_id").withColumn("least", F.lit(float("-inf"))), k), "found")
    scores = found.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("low"))
    least = F.when(F.col("n") >= k, F.col("low")).otherwise(F.lit(float("-inf")))
    open_queries = start.drop("least").join(scores, "query_id", "left").withColumn("least", least).drop("n", "low")
    rest = promising_blocks(open_queries, annuli).select("query_id", "block", "least").distinct().join(first, ["query_id", "block"], "left_anti")
    matches = found.unionByName(_search_blocks(index, query.join(rest, "query_id"), k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def promising_blocks(queries: DataFrame, annuli: DataFrame, best_only: bool = False, groups: int = GROUPS) -> DataFrame:
    """Blocks, with the ``bound`` of each annulus, where a query may find a score of ``least`` or more.

    Queries meet the bounds of whole groups first, and the annuli of a group only if it can hold
    such a score; with ``best_only``, only those of the group that promises most.
    """
    last = annuli.agg(F.max("block")).first()[0] or 0
    group = F.floor(F.col("block") / (last // groups + 1)).cast("int")
    grouped = annuli.withColumn("group", group)
    held = grouped.groupBy("group", "dim", "pivot").agg(F.min("inner").alias("inner"), F.max("outer").alias("outer"), F.max("norm").alias("norm")).toPandas()
    by_dim = {int(dim): part.reset_index(drop=True) for dim, part in held.groupby("dim")}

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, asked in batch.groupby("dim"):
                g = by_dim[dim]
                step = max(1, (1 << 21) // len(g))
                for part in (asked.iloc[i : i + step] for i in range(0, len(asked), step)):
                    far = np.stack(part["far"])[:, g["pivot"]]
                    gap = np.maximum(0, np.maximum(g["inner"].to_numpy() - far, far - g["outer"].to_numpy()))
                    bound = (part["qnorm"].to_numpy()[:, None] ** 2 + g["norm"].to_numpy() ** 2 - gap**2) / 2 + 0.01
                    x, y = (np.arange(len(part)), bound.argmax(1)) if best_only else np.nonzero(bound >= part["least"].to_numpy()[:, None])
                    yield part.iloc[x].assign(group=g["group"].to_numpy()[y], pivot=g["pivot"].to_numpy()[y])

    columns = ", ".join(f"{name} {kind}" for name, kind in queries.dtypes)
    chosen = queries.mapInPandas(choose, f"{columns}, group int, pivot int")
    chosen = chosen.select("query_id", "dim", "qnorm", "least", "group", "pivot", F.element_at("far", F.col("pivot") + 1).alias("gone"))
    gap = F.greatest(F.lit(0.0), F.col("inner") - F.col("gone"), F.col("gone") - F.col("outer"))
    bound = (F.pow("qnorm", F.lit(2)) + F.pow("norm", F.lit(2)) - F.pow(gap, F.lit(2))) / 2 + 0.01
    return chosen.join(grouped, ["group", "dim", "pivot"]).withColumn("bound", bound).where("bound >= least").select("query_id", "block", "least", "bound")


def _index(rows: DataFrame, block: int) -> DataFrame:
    """Vectors with their pivot, distance and block, stored in key order."""
    rows = settle(rows, "integer_vectors")
    total = rows.count()
    chosen = rows.orderBy(F.xxhash64("id", F.lit("pivot"))).limit(PIVOTS).collect()
    pivots = {}
    for r in chosen:
        pivots.setdefault(r["dim"], []).append(r["v"])

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres = {dim: np.array(p) for dim, p in pivots.items()}
        for part in batches:
            far = [np.linalg.norm(centres[len(v)] - v, axis=1) if len(v) in centres else np.zeros(1) for v in part["v"]]
            part["norm"] = [float(np.linalg.norm(v)) for v in part["v"]]
            part["pivot"] = [int(f.argmin()) for f in far]
            part["near"] = [float(f.min()) for f in far]
            part["far"] = far
            yield part

    keyed = rows.mapInPandas(key, "id long, asks boolean, v array<double>, dim int, norm double, pivot int, near double, far array<double>")
    # ranges of the key, so equal or very frequent vectors still spread over blocks
    sorted_rows = keyed.repartitionByRange(max(1, -(-total // block)), "dim", "pivot", "near", "id").withColumn("block", F.spark_partition_id())
    return settle(sorted_rows, "pivot_index")


def _search_blocks(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Best ``k`` of each query in each block it is sent to."""
    queries = queries.select("query_id", "q", "dim", "block", "least")
    shares = queries.groupBy("block").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("shares"))
    asked = queries.join(shares, "block").withColumn("share", F.pmod(F.xxhash64("query_id"), "shares").cast("int")).drop("shares")
    asked = asked.toDF(*asked.columns)
    held = index.select("block", "dim", "pivot", "near", "norm", "id", "v").join(shares, "block")
    held = held.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")

    def best(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = [nearest(r, q, k) for dim, q in asked.groupby("dim") if len(r := rows[rows["dim"] == dim])]
        return pd.concat([pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64"), *parts])

    return held.groupBy("block", "share").cogroup(asked.groupBy("block", "share")).applyInPandas(best, "query_id long, id long, score long")


def nearest(rows: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """Search the vectors of one block, annulus by annulus, until the bounds stop each query."""
    rows = rows.sort_values(["pivot", "near", "id"], ignore_index=True)
    points, queries = np.stack(rows["v"]), np.stack(asked["q"])
    ids, query_ids = rows["id"].to_numpy(), asked["query_id"].to_numpy()
    parts = [slice(i, i + ANNULUS) for i in range(0, len(rows), ANNULUS)]
    # an annulus is bounded from its middle vector: no member lies farther from it than "spread"
    middles = np.array([points[p][len(points[p]) // 2] for p in parts])
    spread = np.array([np.linalg.norm(points[p] - m, axis=1).max() for p, m in zip(parts, middles, strict=True)])
    norm = np.array([rows["norm"].to_numpy()[p].max() for p in parts])
    far = np.linalg.norm(queries[:, None] - middles[None], axis=2)
    bound = ((queries**2).sum(1)[:, None] + norm**2 - np.maximum(0, far - spread) ** 2) / 2 + 0.01
    order = np.argsort(-bound, axis=1)
    least = asked["least"].to_numpy().copy()
    best = np.zeros((0, 3), np.int64)  # query position, score, id
    for step in range(len(parts)):
        at = order[:, step]
        active = np.flatnonzero(bound[np.arange(len(at)), at] >= least)
        if not len(active):
            break
        new = [best]
        for a in np.unique(at[active]):
            who = active[at[active] == a]
            scores = queries[who] @ points[parts[a]].T
            x, y = np.nonzero((scores >= least[who][:, None]) & (ids[parts[a]] != query_ids[who][:, None]))
            new.append(np.column_stack([who[x], scores[x, y].astype(np.int64), ids[parts[a]][y]]))
        best = np.concatenate(new)
        best = best[np.lexsort((best[:, 2], -best[:, 1], best[:, 0]))]
        place = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
        best = best[place < k]
        last = best[place[place < k] == k - 1]
        least[last[:, 0]] = np.maximum(least[last[:, 0]], last[:, 1])
    return pd.DataFrame({"query_id": query_ids[best[:, 0]], "id": best[:, 2], "score": best[:, 1]})


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all ``embeddings``."""
    return search(read_table(spark, root, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 50 == 0)
