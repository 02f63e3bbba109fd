"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

A linear classifier over words and word beginnings is trained with the non-negative
positive-unlabelled risk: unlabelled texts count as clean, corrected by the share of toxic
texts among them, and the corrected part is kept from falling below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeline.llm.scratch import settle
from quakeline.llm.shingles import hash_spans
from quakeline.sources.tables import read_table

#: Texts that the classifier is fitted on at most: confirmed toxic ones, and unlabelled ones.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 3_000, 12_000
FEATURES = 1024
#: Lengths in bytes of the word beginnings that count as features.
BEGINNINGS = (5, 6, 7)
BREAKS = bytes(32 if c < 48 or 57 < c < 65 or 90 < c < 97 or 122 < c < 128 else c for c in range(256))


def word_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct words and word beginnings of a whole text, and their values.

    A value grows with the share of words that have the feature, up to 1 for one in a hundred.
    """
    joined = b" ".join((text or "").lower().encode("utf-8", "surrogatepass").translate(BREAKS).split())
    if not joined:
        return np.zeros(0, np.uint64), np.zeros(0, np.float32)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    start, end = np.append(0, gaps + 1), np.append(gaps, len(joined))
    spans = [(start, end, 0)] + [(s := start[end - start > n], s + n, n) for n in BEGINNINGS]
    names, counts = np.unique(np.concatenate([hash_spans(joined, a, b, salt) for a, b, salt in spans]), return_counts=True)
    return names, np.sqrt(np.minimum(1, 100 * counts / len(start))).astype(np.float32)


def values_of(names: np.ndarray, own: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Values of the features ``names`` in a text that has the sorted features ``own``."""
    at = np.minimum(np.searchsorted(own, names), len(own) - 1)
    return np.where(own[at] == names, values[at], 0) if len(own) else np.zeros(len(names), np.float32)


class ToxicityModel:
    """Weights of the chosen features, by hash, and a bias."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float) -> None:
        self.features, self.weights, self.bias = features, weights, bias

    def score(self, text: str | None) -> float:
        z = values_of(self.features, *word_features(text)) @ self.weights + self.bias
        return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))


def fit_pu(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimize the non-negative positive-unlabelled logistic risk.

    The risk of taking unlabelled texts for clean, less ``prior`` times that of taking toxic
    ones for clean, estimates the risk over clean texts. Where it turns negative, the model
    has begun to fit single texts, and the step goes back instead.
    """
    w, b = np.zeros(toxic.shape[1]), float(np.log(prior / (1 - prior)))
    moments = np.zeros((2, len(w) + 1))
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50)))
    for step in range(1, steps + 1):
        # products in the precision of the samples, which spares a copy of them
        narrow = w.astype(toxic.dtype)
        zp, zu = toxic @ narrow + b, unlabelled @ narrow + b
        clean = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        gp, gu = sigmoid(zp) / len(zp), sigmoid(zu) / len(zu)
        up, down = prior * (gp - 1 / len(zp)), -prior * gp
        sign, gp, gu = (1, up + down, gu) if clean >= 0 else (-1, down, gu)
        sums = gp.astype(toxic.dtype) @ toxic + gu.astype(toxic.dtype) @ unlabelled
        slope = sign * np.append(sums, gp.sum() + gu.sum()).astype(np.float64)
        slope[:-1] += decay * w
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w, b


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, learnable: Column) -> ToxicityModel:
    """Fit the classifier on bounded samples of the rows where ``learnable`` holds.

    Of ``labels``, rows marked 1 give the toxic sample, and all known marks give the share
    of toxic texts. The unlabelled sample comes from ``docs`` without regard to labels.
    A text counts once, however many copies it has, and is toxic if any copy is marked so.
    With no toxic text to learn from, every score is 0.
    """
    known = labels.where(learnable & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic"))
    held = docs.where(learnable).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"))
    texts = held.join(known, "id", "left").groupBy("print").agg(F.min("id").alias("id"), F.min(F.when(F.col("toxic"), F.col("id"))).alias("marked"), F.max("toxic").alias("toxic"))
    texts = settle(texts, "distinct_texts")
    prior = texts.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    by_hash = lambda ids, n: ids.where("id IS NOT NULL").orderBy(F.xxhash64("print"), "print").limit(n).select("id").distinct()
    toxic = by_hash(texts.select("print", F.col("marked").alias("id")), TOXIC_SAMPLE).withColumn("toxic", F.lit(True))
    other = by_hash(texts.select("print", "id"), UNLABELLED_SAMPLE).withColumn("toxic", F.lit(False))
    # at most TOXIC_SAMPLE + UNLABELLED_SAMPLE ids
    chosen = F.broadcast(toxic.unionByName(other))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_features(text.as_py()) for text in batch.column(1)]
            names = pa.array([f[0].view(np.int64) for f in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"toxic": batch.column(0), "features": names, "shares": pa.array([f[1].tobytes() for f in found], pa.binary())})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id").select("toxic", "text")
    sample = settle(texts.mapInArrow(features, "toxic boolean, features array<long>, shares binary"), "toxicity_sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -50.0)
    if not sizes.get(True) or not sizes.get(False) or prior >= 1:
        return nothing
    held = sample.select("toxic", F.explode("features").alias("f")).groupBy("f").agg(F.count_if("toxic").alias("p"), F.count_if(~F.col("toxic")).alias("u"))
    p, u = F.col("p") / sizes[True], F.col("u") / sizes[False]
    telling = held.where((F.col("p") >= 3) & (p > 2 * u)).orderBy(F.desc((p - u) / F.sqrt(p + u)), "f").limit(FEATURES)
    names = np.sort(np.array([r["f"] for r in telling.select("f").collect()], np.int64).view(np.uint64))
    if not len(names):
        return nothing

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = (f.values.to_numpy().view(np.uint64) for f in batch.column(1))
            chosen = [values_of(names, f, np.frombuffer(v.as_py(), np.float32)).astype(np.float32).tobytes() for f, v in zip(own, batch.column(2), strict=True)]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column(0), "x": pa.array(chosen, pa.binary())})

    rows = sample.mapInArrow(select, "toxic boolean, x binary").toPandas().sort_values("toxic", ascending=False, kind="stable")
    x = np.empty((len(rows), len(names)), np.float32)
    for row, values in zip(x, rows.pop("x"), strict=True):
        row[:] = np.frombuffer(values, np.float32)
    marked = int(rows["toxic"].sum())
    return ToxicityModel(names, *fit_pu(x[:marked], x[marked:], min(max(prior, 1e-4), 0.95)))


def score_toxicity(docs: DataFrame, text_col: str, model: ToxicityModel, score_col: str = "score") -> DataFrame:
    """Add a score from 0 to 1 for each whole text; a null text is scored as an empty one.

    All columns are kept. One named like the score is replaced.
    """
    kept = [c for c in docs.columns if c != score_col]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(text.as_py()) for text in batch.column(text_col)], pa.float64())
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), scores], [*kept, score_col])

    return docs.mapInArrow(score, docs.select(*kept).withColumn(score_col, F.lit(0.0)).schema)


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all ``documents``, by a model that saw the labels of two thirds of them."""
    third = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, read_table(spark, root, "labels"), "doc_id", "text", "toxic", ~third)
    scored = score_toxicity(docs, "text", model)
    return scored.select("doc_id", third.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
