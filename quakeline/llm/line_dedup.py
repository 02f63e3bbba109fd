"""Drop boilerplate lines: those that an unusual share of a site's pages contain.

Only a hash per line is shuffled. Each site's boilerplate is a short list, because at most
``lines per page / ratio`` lines can pass the ratio; it is joined back to the pages once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeline.llm.scratch import settle
from quakeline.sources.tables import read_table

#: Boilerplate is broadcast up to this many lines over all sites, and joined by a shuffle beyond.
BROADCAST_LINES = 500_000


def drop_boilerplate(docs: DataFrame, site_col: str, text_col: str, ratio: float = 0.002, least_pages: int = 5) -> DataFrame:
    """Return ``docs`` with boilerplate lines taken out of the text column.

    A line is boilerplate on a site when at least ``least_pages`` of its pages, and more
    than ``ratio`` of them, contain it. Pages with equal texts count as one page. One page
    text per site keeps each such line, so that nothing is lost from the corpus.

    Lines end at a line feed. Blank lines are never boilerplate. A text whose lines all go
    becomes empty, and its row stays. Null texts, and texts of a null site, stay as they
    are. All other columns are kept, whatever their names.
    """
    lines = F.split(F.col(text_col), "\n", -1)
    digest: Column = F.transform(lines, lambda line: F.when(F.trim(line) != "", F.xxhash64(line)))
    pages = docs.where(F.col(site_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(site_col).alias("site"), F.xxhash64(text_col).alias("page"), F.array_compact(F.array_distinct(digest)).alias("lines")
    )
    pages = settle(pages.groupBy("site", "page").agg(F.first("lines").alias("lines")), "site_pages")
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    counts = pages.select("site", "page", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("n"), F.min("page").alias("keeper"))
    frequent = counts.where(F.col("n") >= least_pages).join(totals, "site").where(F.col("n") > ratio * F.col("pages"))
    listed = frequent.groupBy("site").agg(F.collect_list("line").alias("drop"), F.collect_list(F.struct("keeper", "line")).alias("keep"))
    listed = settle(listed, "boilerplate")
    if (listed.agg(F.sum(F.size("drop"))).first()[0] or 0) <= BROADCAST_LINES:
        listed = F.broadcast(listed)

    row = docs.select(F.struct("*").alias("row"), F.col(site_col).alias("site")).join(listed, "site", "left")
    text = F.col("row").getField(text_col)
    kept = F.transform(F.filter("keep", lambda k: k["keeper"] == F.xxhash64(text)), lambda k: k["line"])
    hashes = F.transform(F.split(text, "\n", -1), lambda line: F.xxhash64(line))
    row = row.select("row", F.array_except(F.array_intersect(hashes, "drop"), kept).alias("gone"))
    text = F.col("row").getField(text_col)
    left = F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains("gone", F.xxhash64(line)))
    cleaned = F.when(F.size("gone") > 0, F.array_join(left, "\n")).otherwise(text)
    return row.select(F.col("row").withField(f"`{text_col}`", cleaned).alias("row")).select("row.*")


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` without the lines that recur across their source."""
    return drop_boilerplate(read_table(spark, root, "documents"), "source", "text")
