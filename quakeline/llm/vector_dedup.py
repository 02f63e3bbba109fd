"""Near-duplicate vectors by cosine similarity, exactly, with cover trees.

Equal vectors are merged first. Vectors then meet in blocks: each belongs to its nearest
pivot, and visits another pivot's block only if the block's covering radius lets a partner
lie there. A task builds a cover tree of each block, with nested levels of halving radii,
and descends two trees together. Covering radii rule out pairs of nodes that lie too far
apart, and settle in one step pairs of nodes that link as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeline.llm.components import connected_components
from quakeline.llm.scratch import settle
from quakeline.sources.tables import read_table

#: Vectors in a block at most, about.
BLOCK = 4096
#: Pivots at most, and numbers in all of them together. They only route vectors: any choice gives the same links.
PIVOTS, PIVOT_NUMBERS = 4096, 1 << 20
SLACK = 1e-9


def similar_vectors(vectors: DataFrame, id_col: str, vector_col: str, group_col: str, cosine: float = 0.98, block: int = BLOCK) -> DataFrame:
    """Return ``(id, n_links, component_id, kept)`` for each row of ``vectors``.

    Vectors link when their groups are equal and their cosine is at least ``cosine``.
    ``n_links`` counts the other rows that a row links with, ``component_id`` is the
    smallest id reachable by links, itself included, and ``kept`` marks the row that
    has it. Zero vectors, and null vectors, groups or components, link with nothing; so
    do components that are not finite and rows with a null id, whose component is null.
    Vectors of different lengths do not link. Other columns are not read.
    """
    own = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.col(group_col).alias("g"))
    usable = F.col("id").isNotNull() & F.col("g").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    own = own.withColumn("fp", F.when(F.coalesce(usable, F.lit(False)), F.sha2(F.concat_ws(",", F.transform("v", lambda x: (x + 0.0).cast("string"))), 256)))
    classes = settle(own.where("fp is not null").groupBy("g", "fp").agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("v").alias("v")), "vectors")
    found = settle(_linked(classes, cosine, block), "vector_links")
    labels = connected_components(found.where("b is not null").select("a", "b")).toDF("rep", "component")
    counts = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("others"))
    classes = classes.select("g", "fp", "rep", "copies").join(labels, "rep", "left").join(counts, "rep", "left")
    return own.select("id", "g", "fp").join(classes, ["g", "fp"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "rep", "id").alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == F.coalesce("component", "rep", "id"))).alias("kept"),
    )


def meetings(classes: DataFrame, cosine: float, block: int) -> DataFrame:
    """Copies of the vectors ``(g, rep, copies, v)``, one for each pair of blocks that a vector has to take part in.

    Pivots grow in number with the largest group, so that cells keep their size. A vector visits
    another cell only if a partner can lie there: the cell's pivot is then at most twice the
    link distance farther than its own, and its distance at most the cell's radius and one link.
    """
    unit = classes.select("g", "rep", "copies", "v", F.size("v").alias("dim"))
    largest = unit.groupBy("g", "dim").count().agg(F.max_by(F.struct("count", "dim"), "count")).first()[0]
    size, dim = largest or (0, 1)
    wanted = int(np.clip(-(-size // block), 1, max(1, min(PIVOTS, PIVOT_NUMBERS // dim))))
    chosen = unit.where(F.col("dim") == dim).select("v").orderBy(F.xxhash64("rep")).limit(wanted).collect()
    pivots = np.array([_unit(r["v"]) for r in chosen]).reshape(-1, dim)
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + SLACK

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in (part.iloc[i : i + 512] for part in batches for i in range(0, len(part), 512)):
            # vectors of a length without pivots share one cell
            visits = [[{"cell": 0, "gap": 0.0}]] * len(rows)
            home, near = np.zeros(len(rows), np.int32), np.zeros(len(rows))
            at = np.flatnonzero(rows["dim"] == dim)
            if len(at):
                gaps = _distance(np.array([_unit(v) for v in rows["v"].iloc[at]]) @ pivots.T)
                home[at], near[at] = gaps.argmin(1), gaps.min(1)
                for i, gap in zip(at, gaps, strict=True):
                    # the margin is far above the error of a distance near zero
                    visits[i] = [{"cell": int(c), "gap": float(gap[c])} for c in np.flatnonzero(gap <= near[i] + 2 * reach + 1e-6)]
            yield rows.assign(home=home, near=near, visits=visits)

    columns = ", ".join(f"{name} {kind}" for name, kind in unit.dtypes)
    routed = settle(unit.mapInPandas(route, f"{columns}, home int, near double, visits array<struct<cell:int,gap:double>>"), "routed")
    cells = settle(routed.groupBy("g", "dim", "home").agg(F.ceil(F.count("*") / block).cast("int").alias("subs"), F.max("near").alias("radius")), "cells")
    visited = cells.toDF("g", "dim", "cell", "parts", "radius")

    # blocks (home, sub); a pair of blocks is named by the lower one first
    return (
        routed.join(cells.drop("radius"), ["g", "dim", "home"])
        .withColumn("me", F.struct("home", F.pmod(F.xxhash64("rep"), F.col("subs")).cast("int").alias("sub")))
        .select("g", "dim", "rep", "copies", "v", "me", F.inline("visits"))
        .join(visited, ["g", "dim", "cell"])
        .where(F.col("gap") <= F.col("radius") + reach)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("other", F.struct(F.col("cell").alias("home"), F.col("part").alias("sub")))
        .select("g", "dim", F.least("me", "other").alias("low"), F.greatest("me", "other").alias("high"), (F.col("me") > F.col("other")).alias("second"), "rep", "copies", "v")
    )


def _linked(classes: DataFrame, cosine: float, block: int) -> DataFrame:
    """Rows ``(a, b, n)``: ``a`` links with vectors of ``n`` rows, and with ``b`` or one it is linked to."""
    met = meetings(classes, cosine, block)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        same = bool(rows["low"].iloc[0] == rows["high"].iloc[0])
        first, second = rows[~rows["second"]], rows[rows["second"]]
        trees = [CoverTree(np.array([_unit(v) for v in part["v"]])) for part in ((first,) if same else (first, second)) if len(part)]
        if len(trees) < 2 - same:
            return pd.DataFrame({"a": [], "b": [], "n": []}).astype("int64")
        ids = [part["rep"].to_numpy() for part in (first, first if same else second)]
        weights = [part["copies"].to_numpy() for part in (first, first if same else second)]
        counts, joined = descend(trees[0], trees[-1], cosine, weights)
        out = [pd.DataFrame({"a": ids[s], "b": pd.array([None] * len(ids[s]), "Int64"), "n": counts[s]}) for s in range(2 - same)]
        out = [x[x["n"] > 0] for x in out]
        return pd.concat([*out, pd.DataFrame({"a": ids[0][joined[:, 0]], "b": pd.array(ids[1][joined[:, 1]], "Int64"), "n": 0})])

    return met.withColumns({"low": F.to_json("low"), "high": F.to_json("high")}).groupBy("g", "dim", "low", "high").applyInPandas(link, "a long, b long, n long")


def _unit(v: np.ndarray) -> np.ndarray:
    v = np.asarray(v, np.float64)
    v = v / np.abs(v).max()
    return v / np.linalg.norm(v)


class CoverTree:
    """Nested nets of unit vectors whose radii halve from level to level.

    A node covers a slice of ``points``, which are reordered for that. Its centre is one of
    its points and stays a centre on every level below. ``radius`` is the true largest
    distance from the centre to a point of the node.
    """

    def __init__(self, points: np.ndarray) -> None:
        self.order: list[int] = []
        self.centre: list[int] = []
        self.radius: list[float] = []
        self.span: list[tuple[int, int]] = []
        self.below: list[list[int]] = []
        self.raw = points
        self._add(np.arange(len(points)), 2.0)
        self.order = np.array(self.order)
        self.points = points[self.order]
        self.centres = points[self.centre]
        self.radii = np.array(self.radius)

    def _add(self, members: np.ndarray, reach: float) -> int:
        """Add a node whose centre is its first member and whose points lie within ``reach``."""
        node = len(self.centre)
        gaps = _distance(self.raw[members] @ self.raw[members[0]])
        gaps[0] = 0
        start = len(self.order)
        self.centre.append(int(members[0]))
        self.radius.append(float(gaps.max()))
        self.span.append((start, start))
        self.below.append([])
        if len(members) == 1 or reach < 1e-7:
            self.order += members.tolist()
        else:
            while gaps.max() <= reach / 2 and reach >= 1e-7:
                reach /= 2
            rest = members
            while len(rest):
                near = gaps <= reach / 2
                near[0] = True
                self.below[node].append(self._add(rest[near], reach / 2))
                rest = rest[~near]
                if len(rest):
                    gaps = _distance(self.raw[rest] @ self.raw[rest[0]])
        self.span[node] = (start, len(self.order))
        return node


def _distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))


def descend(one: CoverTree, two: CoverTree, cosine: float, weights: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Count partners of each vector across two trees, or within one if both are the same.

    Returns the weights of each side's partners, and pairs of positions that connect all
    that links connect.
    """
    same = one is two
    limit = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    weights = [weights[0][one.order], weights[1][two.order]]
    counts = [np.zeros(len(one.order), np.int64), np.zeros(len(two.order), np.int64)]
    forest = Forest(len(one.order) + (0 if same else len(two.order)))
    shift = 0 if same else len(one.order)
    stack = [(0, 0)]
    while stack:
        a, b = stack.pop()
        (a0, a1), (b0, b1) = one.span[a], two.span[b]
        if (a1 - a0) * (b1 - b0) <= 1 << 16 or not (one.below[a] or two.below[b]):
            for at in range(a0, a1, 256):
                hit = one.points[at : min(at + 256, a1)] @ two.points[b0:b1].T >= cosine
                if same and a == b:
                    hit[np.arange(len(hit)), np.arange(len(hit)) + at - a0] = False
                x, y = np.nonzero(hit)
                np.add.at(counts[0], x + at, weights[1][y + b0])
                if not same or a != b:
                    np.add.at(counts[1], y + b0, weights[0][x + at])
                forest.join(x + at, y + b0 + shift)
            continue
        left, right = np.array(one.below[a] or [a]), np.array(two.below[b] or [b])
        for at in range(0, len(left), 512):
            some = left[at : at + 512]
            gap = _distance(one.centres[some] @ two.centres[right].T)
            spread = one.radii[some][:, None] + two.radii[right]
            x, y = np.nonzero(gap - spread <= limit + SLACK)
            if same and a == b:
                x, y = x[x + at <= y], y[x + at <= y]
            for i, j in zip(x.tolist(), y.tolist(), strict=True):
                c, d = int(some[i]), int(right[j])
                if gap[i, j] + spread[i, j] < limit - SLACK and not (same and c == d):
                    (c0, c1), (d0, d1) = one.span[c], two.span[d]
                    counts[0][c0:c1] += weights[1][d0:d1].sum()
                    counts[1][d0:d1] += weights[0][c0:c1].sum()
                    forest.join(np.arange(c0, c1), np.full(c1 - c0, d0 + shift))
                    forest.join(np.full(d1 - d0, c0), np.arange(d0, d1) + shift)
                else:
                    stack.append((c, d))
    pairs = np.concatenate([np.zeros((0, 2), np.int64), *forest.links]) - [0, shift]
    back = [np.empty_like(c) for c in counts]
    back[0][one.order], back[1][two.order] = counts
    if same:
        back = [back[0] + back[1]] * 2
    return back, np.column_stack([one.order[pairs[:, 0]], two.order[pairs[:, 1]]])


class Forest:
    """Links that connect what all links given so far connect, without cycles."""

    def __init__(self, n: int) -> None:
        self.up = np.arange(n)
        self.links: list[np.ndarray] = []

    def join(self, x: np.ndarray, y: np.ndarray) -> None:
        """Add links from ``x`` to ``y``; each pass hooks every separate root at most once."""
        while len(x):
            while not np.array_equal(self.up, higher := self.up[self.up]):
                self.up = higher
            a, b = self.up[x], self.up[y]
            x, y, a, b = (v[a != b] for v in (x, y, a, b))
            roots, first = np.unique(np.maximum(a, b), return_index=True)
            self.up[roots] = np.minimum(a, b)[first]
            if len(first):
                self.links.append(np.column_stack([x[first], y[first]]))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all ``embeddings`` of a label, at a cosine of 0.98 or more."""
    return similar_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding", "label")
