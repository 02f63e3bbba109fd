"""Text quality from weak labels: simple rules vote, and a scorer learns what they agree on.

Each rule calls a text good or bad, or abstains. Expectation-maximization over the counts of
all vote patterns in the corpus estimates how reliable each rule is, without any true label.
The resulting posteriors train a linear scorer over hashed features of the text, which also
judges texts on which the rules abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeline.llm.shingles import LOWER
from quakeline.sources.tables import read_table

#: Texts that the scorer is fitted on at most; the reliability of the rules comes from all texts.
SAMPLE = 6_000
DIMENSIONS = 1 << 15
#: Frequent short words of English, French, German and Spanish.
FUNCTION_WORDS = frozenset(
    b"the of and to in a is that it for on was with as by at be this from are or an "
    b"le la les de des et en un une que qui dans est pour par au du "
    b"der die das und den von zu mit sich ist nicht ein eine auf im "
    b"el los las del y por con no su para es al lo se".split()
)
LETTERS = np.array([chr(c).isalpha() or c >= 128 for c in range(256)])
UPPER = np.array([65 <= c <= 90 for c in range(256)])
SYMBOLS = np.array([c < 128 and not chr(c).isalnum() and c > 32 and chr(c) not in ".,;:'\"-()?" for c in range(256)])


def text_statistics(text: str | None) -> tuple[float, ...]:
    """Shares, from 0 to 1: symbols, capitals, words seen before, words said twice running, lone symbols, function words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.translate(LOWER).split()
    letters = max(1, int(counts[LETTERS].sum()))
    total = max(1, len(words))
    bare = sum(1 for w in words if len(w) == 1 and SYMBOLS[w[0]])
    return (
        float(counts[SYMBOLS].sum()) / max(1, len(data)),
        float(counts[UPPER].sum()) / letters,
        1 - len(set(words)) / total,
        sum(map(eq, words, words[1:])) / total,
        bare / total,
        sum(1 for w in words if w.strip(b".,") in FUNCTION_WORDS) / total,
    )


def votes(statistics: tuple[float, ...], n_words: int) -> tuple[int, ...]:
    """One vote per rule: 1 good, 0 bad, 2 abstain. Most rules know one kind of bad text only."""
    symbols, capitals, repeats, stutter, lone, function = statistics
    bad_if = lambda alarm: 0 if alarm else 2
    return (
        bad_if(symbols >= 0.05),
        bad_if(n_words >= 3 and capitals >= 0.4),
        bad_if(n_words >= 30 and repeats >= 0.9),
        bad_if(n_words >= 10 and stutter >= 0.1),
        bad_if(lone >= 0.2 or not n_words),
        2 if n_words < 20 else 1 if function >= 0.08 else 0 if function <= 0.01 else 2,
        1 if symbols <= 0.01 and capitals <= 0.15 else 2,
    )


def fit_rules(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a text is good, for each pattern of votes, by expectation-maximization.

    The first guess takes every text for bad that some rule calls bad. A rule that abstains
    says nothing about a text.
    """
    said = [patterns == v for v in (0, 1)]
    good = np.where(said[0].any(1), 0.1, 0.9)
    for _ in range(rounds):
        log = []
        for weight in (counts * good, counts * (1 - good)):
            # how often texts of a class trigger the rule, whether bad or good
            rates = [(weight @ s + 0.5) / (weight.sum() + 1) for s in said]
            log.append(sum(s @ np.log(r) for s, r in zip(said, rates, strict=True)) + np.log(weight.sum() + 1))
        good = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
    return good


def hashed_features(text: str | None, statistics: tuple[float, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a whole text, and their values: byte triples, and grades of the statistics."""
    a = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    triples = ((a[:-2] * 65599 + a[1:-1]) * 65599 + a[2:]) * np.uint32(2654435761) >> np.uint32(18)
    counts = np.bincount(triples, minlength=1 << 14).astype(np.float64)
    at = np.flatnonzero(counts)
    values = np.sqrt(counts[at])
    grades = [(1 << 14) + 64 * i + int(63 * min(1.0, s) ** 0.5) for i, s in enumerate(statistics)]
    return np.append(at, grades), np.append(values / max(1e-9, np.linalg.norm(values)), np.full(len(grades), 0.5))


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, steps: int = 150, rate: float = 0.2) -> np.ndarray:
    """Logistic weights for soft labels ``good``; the last weight is the bias."""
    at, value = np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows])
    row = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    w, b = np.zeros(DIMENSIONS), 0.0
    moments = np.zeros((2, DIMENSIONS + 1))
    for step in range(1, steps + 1):
        z = np.bincount(row, value * w[at], len(rows)) + b
        error = (1 / (1 + np.exp(-np.clip(z, -50, 50))) - good) / len(rows)
        slope = np.append(np.bincount(at, value * error[row], DIMENSIONS) + 1e-6 * w, error.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
        w, b = w - move[:-1], b - move[-1]
    return np.append(w, b)


def learn_quality(docs: DataFrame, text_col: str) -> np.ndarray | None:
    """Weights of the scorer, learned from the texts alone; ``None`` for an empty table."""
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [votes(text_statistics(t := text.as_py()), len(t.split())) for text in batch.column(0)]
            yield pa.RecordBatch.from_pydict({"votes": ["".join(map(str, v)) for v in found]})

    # never more rows than patterns: three votes to the power of seven rules
    rows = texts.mapInArrow(vote, "votes string").groupBy("votes").count().orderBy("votes").collect()
    if not rows:
        return None
    patterns = np.array([[int(v) for v in r["votes"]] for r in rows])
    posterior = dict(zip([r["votes"] for r in rows], fit_rules(patterns, np.array([r["count"] for r in rows], float)), strict=True))
    total = sum(r["count"] for r in rows)
    digest = F.xxhash64("text")
    share = min(1.0, 1.5 * SAMPLE / total)
    sample = texts.where(F.pmod(digest, F.lit(1_000_000)) < int(1_000_000 * share) + 1).distinct()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, at, value = [], [], []
            for text in batch.column(0):
                statistics = text_statistics(t := text.as_py())
                good.append(posterior["".join(map(str, votes(statistics, len(t.split()))))])
                found = hashed_features(t, statistics)
                at.append(found[0].astype("<i4").tobytes())
                value.append(found[1].astype("<f4").tobytes())
            yield pa.RecordBatch.from_pydict({"digest": batch.column(1), "good": good, "at": at, "value": value})

    made = sample.select("text", digest.alias("digest")).mapInArrow(features, "digest long, good double, at binary, value binary")
    rows = made.orderBy(F.xxhash64("digest")).limit(SAMPLE).collect()
    pairs = [(np.frombuffer(r["at"], "<i4"), np.frombuffer(r["value"], "<f4")) for r in rows]
    return fit_scorer(pairs, np.array([r["good"] for r in rows]))


def score_quality(docs: DataFrame, text_col: str, weights: np.ndarray | None, score_col: str = "quality_score") -> DataFrame:
    """Add the probability that each whole text is good; a null text is scored as an empty one.

    All columns are kept. One named like the score is replaced.
    """
    kept = [c for c in docs.columns if c != score_col]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column(text_col):
                at, value = hashed_features(t := text.as_py(), text_statistics(t))
                scores.append(float(1 / (1 + np.exp(-np.clip(value @ weights[at] + weights[-1], -50, 50)))))
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(scores, pa.float64())], [*kept, score_col])

    return docs.mapInArrow(score, docs.select(*kept).withColumn(score_col, F.lit(0.0)).schema)


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all ``documents``, and whether each is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_quality(docs, "text", learn_quality(docs, "text"))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))
