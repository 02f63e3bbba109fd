import random

import numpy as np
from pyspark.sql import functions as F

from quakeline.llm import quality, toxicity
from quakeline.sources.tables import read_table

ODD = [(1, None, "x"), (2, "", None), (3, "word", "x"), (4, "same same", None), (4, "same same", "x"), (None, "no id", "x"), (5, "very long " * 20_000, "x")]


def test_quality_agrees_with_labels_it_never_saw(spark, data_dir):
    labels = read_table(spark, f"{data_dir}/sf0.01", "labels")
    found = quality.quality_of_documents(spark, f"{data_dir}/sf0.01").join(labels, "doc_id").collect()
    good = [r for r in found if r.quality == 1]
    assert sum(r.kept for r in good) >= 0.97 * len(good)
    assert sum(r.kept == (r.quality == 1) for r in found) >= 0.95 * len(found)


def test_rule_reliability_is_recovered_without_labels():
    r = np.random.default_rng(0)
    truth = r.random(20_000) < 0.8
    alarms = [np.where(~truth & (r.random(20_000) < rate), 0, 2) for rate in (0.7, 0.5, 0.6)]
    praise = np.where(truth & (r.random(20_000) < 0.9), 1, 2)
    patterns, at, counts = np.unique(np.column_stack([*alarms, praise]), axis=0, return_inverse=True, return_counts=True)
    good = quality.fit_rules(patterns, counts.astype(float))[at.ravel()]
    assert ((good > 0.5) == truth).mean() > 0.95


def test_toxicity_on_held_out_documents(spark, data_dir):
    labels = read_table(spark, f"{data_dir}/sf0.1", "labels")
    found = toxicity.toxicity_of_documents(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id").collect()
    toxic = [r for r in found if r.toxic == 1]
    assert sum(r.predicted for r in toxic) >= 0.85 * len(toxic)
    assert sum(r.predicted for r in found if r.toxic == 0) <= 0.01 * len(found)


def test_risk_is_corrected_for_toxic_texts_among_unlabelled_ones():
    r = np.random.default_rng(0)
    toxic = (r.random((400, 5)) < [0.9, 0.8, 0.1, 0.1, 0.1]).astype(float)
    clean = (r.random((3000, 5)) < 0.1).astype(float)
    w, b = toxicity.fit_pu(toxic[:200], np.concatenate([toxic[200:], clean[:1500]]), 0.12)
    assert ((toxic @ w + b) > 0).mean() > 0.65  # both telling features are on in 72 % of toxic rows
    assert ((clean[1500:] @ w + b) < 0).mean() > 0.97


def test_copies_of_one_toxic_text_do_not_crowd_out_others(spark, monkeypatch):
    """Made-up words stand for toxic ones: one text has 300 copies, 40 others share another word."""
    monkeypatch.setattr(toxicity, "TOXIC_SAMPLE", 41)
    r = random.Random(4)
    plain = lambda: " ".join(r.choice("able baker charlie delta easy fox george how".split()) for _ in range(20))
    texts = [("copied grumblefist text", 1)] * 300 + [(plain() + " snarkwort", 1) for _ in range(40)] + [(plain(), 0) for _ in range(400)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, m) for i, (_, m) in enumerate(texts)], "id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels, "id", "text", "toxic", F.lit(True))
    assert min(model.score(plain() + " snarkwort") for _ in range(20)) > max(model.score(plain()) for _ in range(20))


def test_odd_rows_are_scored(spark):
    docs = spark.createDataFrame(ODD, "id long, text string, score string").repartition(2)
    labels = spark.createDataFrame([(1, 1), (3, 1), (4, None), (5, 0)], "id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels, "id", "text", "toxic", F.lit(True))
    found = toxicity.score_toxicity(docs, "text", model).collect()
    assert len(found) == len(ODD)
    assert all(0 <= r.score <= 1 for r in found)
    found = quality.score_quality(docs, "text", quality.learn_quality(docs, "text")).collect()
    assert len(found) == len(ODD)
    assert all(0 <= r.quality_score <= 1 for r in found)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "id long, text string")
    labels = spark.createDataFrame([], "id long, toxic int")
    assert toxicity.score_toxicity(docs, "text", toxicity.learn_toxicity(docs, labels, "id", "text", "toxic", F.lit(True))).collect() == []
    assert quality.score_quality(docs, "text", quality.learn_quality(docs, "text")).collect() == []


def test_equal_texts_get_equal_scores():
    words = [random.Random(i).choice(["one", "two", "three"]) for i in range(500)]
    names, values = toxicity.word_features(" ".join(words))
    assert len(names) == len(values) == 3  # no beginning is shorter than its word
    assert (np.diff(names.astype(object)) > 0).all()


def test_scores_beside_any_column_names(spark):
    docs = spark.createDataFrame([("a b c", "x", 5.0), (None, "y", None), ("", None, 1.0)], "text string, _scored_text string, score double")
    scored = toxicity.score_toxicity(docs, "text", toxicity.ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0))
    assert sorted(map(tuple, scored.collect()), key=str) == sorted([("a b c", "x", 0.5), (None, "y", 0.5), ("", None, 0.5)], key=str)
    found = quality.score_quality(docs, "text", np.zeros(quality.DIMENSIONS + 1), "score")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, scored.collect()), key=str)
