"""Prepare a text corpus for training, from raw documents to packed sequences.

Each stage takes all documents that the stage before it kept, and its result is stored as
Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeline.llm import line_dedup, ngram_join, packing, quality, toxicity
from quakeline.llm.scratch import hand_over_few, settle
from quakeline.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the weakly supervised scorer takes for bad text."""
    hand_over_few(spark)
    scored = quality.score_quality(docs, "text", quality.learn_quality(docs, "text"), "_quality")
    return scored.where("_quality >= 0.5").select(*docs.columns)


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents with a toxicity of 0.7 or more. A third of the labels stays out of training."""
    hand_over_few(spark)
    learnable = F.crc32(F.col("doc_id").cast("string")) % 3 != 1
    model = toxicity.learn_toxicity(docs, read_table(spark, root, "labels"), "doc_id", "text", "toxic", learnable)
    return toxicity.score_toxicity(docs, "text", model, "_toxicity").where("_toxicity < 0.7").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines out of documents that recur across their source."""
    cleaned = line_dedup.drop_boilerplate(docs, "source", "text")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Groups are formed of texts, so documents that share an id but not their text are apart, and a
    row that occurs several times stays once. Null and wordless texts are like no other text.
    """
    row = "row_of_" + "_".join(docs.columns)
    named = docs.withColumn(row, F.xxhash64(*docs.columns))
    groups = ngram_join.similar_components(named, row, "text", words=5, percent=80)
    rows = groups.groupBy(row).agg(F.first("component_id").alias("component"), F.count("*").alias("copies"))
    rows = settle(rows.join(named.groupBy(row).agg(F.first("doc_id").alias("id")), row), "grouped_rows")
    first = F.min(F.struct(F.col("id").isNull(), "id", row)).alias("first")
    grouped = rows.join(rows.groupBy("component").agg(first), "component")
    kept = named.join(grouped.where(F.col(f"first.{row}") != F.col(row)).select(row), row, "left_anti")
    repeated = rows.where("copies > 1").select(row)
    once = kept.join(repeated, row, "left_anti").unionByName(kept.join(repeated, row, "left_semi").dropDuplicates([row]))
    return once.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents in training sequences of 2,048 tokens."""
    hand_over_few(spark)
    return packing.pack_documents(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("line dedup", drop_boilerplate_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``root``; return the packed sequences."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
