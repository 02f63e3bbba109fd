"""Merkle manifest of a table: prove row by row that a copy still holds what was published.

Every row is a leaf. The leaves of one group, in order of their id, form a tree: each run of
``FANOUT`` neighbours has one parent, the hash of their hashes, and so on up to the group's
root. The group roots form one more tree, whose root stands for the whole table.

The levels are stored as node rows that name their parent. A row is checked by a recursive
query that climbs from its leaf to the root. Each step hashes the row's own digest together
with the stored siblings, so a changed row ends in another root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakeline.llm.scratch import settle
from quakeline.sources.lake import session_conf

FANOUT = 8
#: Number of the tree over the group roots; the groups' own trees count from 0.
TOP = -1

# each step yields one row per leaf, with the siblings met there
CLIMB_SQL = """
WITH RECURSIVE climb(row, height, parent, place, digest, siblings) AS (
  SELECT row, 0, parent, place, suspect, CAST('' AS BINARY) FROM {starts}
  UNION ALL
  SELECT row, height + 1, n.parent, n.place,
         unhex(sha2(lower(hex(concat(before, digest, after))), 256)), concat(before, after)
  FROM (SELECT c.row, c.height, c.digest, n.parent, n.place,
               substring(n.children, 1, 32 * c.place) AS before,
               substring(n.children, 32 * c.place + 33) AS after
        FROM climb c JOIN {nodes} n ON c.parent = n.node) n
)
SELECT * FROM climb
"""


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row: per column its length in bytes, a colon and its text, or ``-`` for a null."""
    text = [F.col(f"`{c}`").cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


@dataclass(frozen=True)
class Manifest:
    """Stored trees of a table, and how its rows were hashed.

    ``leaves`` has a row for each row of the table, ``nodes`` one for each inner node, and
    ``groups`` one for each group. ``root`` is the hash of the whole table, as hex text.
    """

    key: str
    columns: tuple[str, ...]
    leaves: DataFrame
    nodes: DataFrame
    groups: DataFrame
    root: str

    def verify(self, rows: DataFrame) -> DataFrame:
        """Check a copy of the table against the manifest, one result row per leaf.

        Returns the key, ``leaf``, ``subroot`` (of its group), ``root``, ``proof_sha256``
        (hash of all stored siblings on the way up), ``folded_root`` (what the copy's row
        leads to) and ``verified``.

        A row that the copy lacks has a null ``folded_root`` and is not verified. Where a key
        repeats, null keys included, a leaf is checked with the row equal to it if the copy
        has one, else with the key's row of the smallest hash. Rows of the copy with new keys
        are not reported. Other columns of ``rows`` are not read.
        """
        found = rows.select(F.col(f"`{self.key}`").alias("key"), row_digest(self.columns).alias("suspect"))
        found = settle(found.groupBy("key", "suspect").agg(F.lit(True).alias("same")), "suspects")
        first = found.groupBy("key").agg(F.min("suspect").alias("other"))
        leaves = self.leaves
        exact = leaves.join(found, leaves["key"].eqNullSafe(found["key"]) & (leaves["digest"] == found["suspect"]), "left").drop(found["key"])
        both = exact.join(first, exact["key"].eqNullSafe(first["key"]), "left").drop(first["key"])
        starts = both.select("row", "parent", "place", F.coalesce("suspect", "other").alias("suspect"))

        spark = rows.sparkSession
        met = F.array_sort(F.collect_list(F.struct("height", "siblings")))
        proofs = spark.sql(CLIMB_SQL, starts=starts, nodes=self.nodes).groupBy("row").agg(
            F.sha2(F.array_join(F.transform(met, lambda s: hex_text(s["siblings"])), ""), 256).alias("proof_sha256"),
            hex_text(F.max_by("digest", "height")).alias("folded_root"),
        )
        # the steps hold every sibling of every leaf, so only what they lead to is stored
        with session_conf(spark, spark__sql__cteRecursionRowLimit="-1"):
            proofs = settle(proofs, "proofs")
        return (
            leaves.join(proofs, "row")
            .join(self.groups.select("tree", hex_text(F.col("subroot")).alias("subroot")), "tree")
            .select(
                F.col("key").alias(self.key),
                hex_text(F.col("digest")).alias("leaf"),
                "subroot",
                F.lit(self.root).alias("root"),
                "proof_sha256",
                "folded_root",
                F.coalesce(F.col("folded_root") == self.root, F.lit(False)).alias("verified"),
            )
        )


def build_manifest(rows: DataFrame, key: str, columns: Sequence[str], group: str) -> Manifest:
    """Hash every row of a table over ``columns`` and store the trees above the hashes.

    Groups are the values of the column ``group``, null among them and first. Rows with equal
    keys are ordered by their hash. An empty table has the hash of nothing as its root.
    Other columns of ``rows`` are not read.
    """
    named = rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{group}`").alias("group"), row_digest(columns).alias("digest"))
    hashed = settle(named.withColumn("row", F.monotonically_increasing_id()), "hashed")
    leaves = _numbered(hashed, "group", ["key", "digest", "row"])
    sizes = settle(hashed.groupBy("group").agg(F.count("*").alias("size")), "sizes")
    trees = settle(_numbered(sizes.withColumn("all", F.lit(0)), "all", ["group"]).withColumnRenamed("at", "tree").drop("all"), "trees")
    groups, largest = trees.agg(F.count("*"), F.max("size")).first()

    placed = leaves.join(trees.withColumnRenamed("group", "g"), F.col("group").eqNullSafe(F.col("g"))).drop("g", "group")
    bottom = settle(placed.select("row", "key", "tree", "at", "size", "digest", *_link(0, groups)), "leaves")
    levels = _levels(bottom, largest or 0, groups)
    subroots = _tops([bottom, *levels]).select("tree", F.col("digest").alias("subroot"))
    subroots = settle(subroots, "groups")
    top = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(groups).cast("long").alias("size"), F.col("subroot").alias("digest"))
    above = _levels(top, groups, groups)
    last = _tops([top, *above]).select(hex_text(F.col("digest"))).first()

    stored = [level.select("node", "parent", "place", "children") for level in levels + above]
    nodes = _union(stored) if stored else rows.sparkSession.createDataFrame([], "node string, parent string, place int, children binary")
    root = last[0] if last else rows.sparkSession.range(1).select(F.sha2(F.lit(""), 256)).first()[0]
    return Manifest(key, tuple(columns), bottom, nodes, subroots, root)


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``at``, the place of a row in its group from 0, without bringing a group into one task.

    Rows are sorted over the cluster. Counts per task and group then give each task's first place.
    """
    by = [F.col(c).asc_nulls_first() for c in (group, *order)]
    spread = settle(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("id", F.monotonically_increasing_id()), "sorted")
    task = F.shiftright("id", 33)
    runs = spread.groupBy(task.alias("task"), F.col(group).alias("g")).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("g").orderBy("task")) - F.col("n")
    runs = runs.select("task", "g", (before - F.col("first")).alias("shift"))
    joined = spread.join(runs, (task == F.col("task")) & F.col(group).eqNullSafe(F.col("g")))
    return joined.withColumn("at", F.col("id") + F.col("shift")).drop("id", "task", "g", "shift")


def _key(tree: Column, height: int, at: Column) -> Column:
    return F.concat_ws("/", tree.cast("string"), F.lit(str(height)), at.cast("string"))


def _link(height: int, groups: int) -> list[Column]:
    """Parent and place of the nodes at a height; the root of a group hangs in the top tree."""
    at, tree, inner = F.col("at"), F.col("tree"), F.col("size") > 1
    above = (tree != TOP) & F.lit(groups > 1)
    up = lambda c: F.floor(c / FANOUT).cast("long")
    parent = F.when(inner, _key(tree, height + 1, up(at))).when(above, _key(F.lit(TOP), 1, up(tree)))
    return [parent.alias("parent"), F.when(inner, at % FANOUT).otherwise(tree % FANOUT).cast("int").alias("place")]


def _levels(bottom: DataFrame, largest: int, groups: int) -> list[DataFrame]:
    """The stored levels above ``bottom``, until every tree has come down to one node."""
    levels, below, height = [], bottom, 0
    while largest > 1:
        height += 1
        largest = -(-largest // FANOUT)
        kids = F.array_sort(F.collect_list(F.struct(F.col("at"), F.col("digest"))))
        run = (
            below.where("size > 1")
            .groupBy("tree", F.floor(F.col("at") / FANOUT).cast("long").alias("up"), F.ceil(F.col("size") / FANOUT).cast("long").alias("size"))
            .agg(F.unhex(F.array_join(F.transform(kids, lambda k: F.hex(k["digest"])), "")).alias("children"))
            .withColumnRenamed("up", "at")
        )
        node = run.select("*", _key(F.col("tree"), height, F.col("at")).alias("node"), F.unhex(F.sha2(hex_text(F.col("children")), 256)).alias("digest"))
        below = settle(node.select("*", *_link(height, groups)), "level")
        levels.append(below)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of every tree."""
    return _union([level.where("size = 1").select("tree", "digest") for level in levels])


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
