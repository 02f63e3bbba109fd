import random
import re

import numpy as np
import pytest

from quakeline.llm import ngram_join
from quakeline.llm.components import connected_components
from quakeline.llm.shingles import shingle_set


def brute_force(rows, words, percent):
    """Components from all pairs of texts, with sets of word tuples."""

    def grams(text):
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", w) if x]
        return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets = [grams(t) for _, t in rows]
    label = {i: i for i, _ in rows}
    for a, (i, _) in enumerate(rows):
        for b, (j, _) in enumerate(rows[:a]):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((label[i], label[j]))
                label = {k: x if v == y else v for k, v in label.items()}
    return {i: (len(s), label[i]) for (i, _), s in zip(rows, sets, strict=True)}


def made_up_texts(seed, n=260):
    """Random words made up for the test, with copies, edited copies, a shared passage and odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 5)))
    passage = [word() for _ in range(30)]
    texts = [None, "", " \t\n", "a", "A", "a b", "a  B\n", "x y z", "é É é"]
    while len(texts) < n:
        kind = r.random()
        if kind < 0.35 or len(texts) < 20:
            w = [word() for _ in range(r.choice([2, 5, 9, 20, 60, 150]))]
            texts.append(" ".join(w + passage * (r.random() < 0.4)))
        else:
            w = (texts[r.randrange(9, len(texts))] or "a").split(" ")
            for _ in range(r.choice([0, 1, 1, 2, 4])):
                w[r.randrange(len(w))] = word()
            texts.append(" ".join(w))
    ids = r.sample(range(10_000), n)
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize(("words", "percent", "cell"), [(3, 90, 4_000_000), (5, 80, 4_000_000), (2, 80, 400), (2, 40, 4_000_000)])
def test_components_match_all_pairs(spark, words, percent, cell):
    rows = made_up_texts(words)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = ngram_join.similar_components(docs, "doc_id", "text", words, percent, cell_shingles=cell).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, words, percent)


def test_empty_null_ids_repeats_and_clashing_columns(spark):
    schema = "id long, text string, n long, component string"
    assert ngram_join.similar_components(spark.createDataFrame([], schema), "id", "text").collect() == []
    docs = spark.createDataFrame([(None, "a b c", 1, "x"), (4, "a b c", 1, "x"), (4, "a b c", 1, "x"), (2, "a b c", 1, None), (9, "z", 1, None)], schema)
    found = ngram_join.similar_components(docs, "id", "text").collect()
    assert sorted((r.id or 0, r.component_id or 0) for r in found) == [(0, 0), (2, 2), (4, 2), (4, 2), (9, 9)]


def test_similar_sets_share_a_blocking_key():
    r = np.random.default_rng(1)
    for percent in (20, 50, 60, 80, 90):
        for n in [*range(1, 40), 100, 215, 333, 1000]:
            common = np.zeros(ngram_join.BUCKETS, bool)
            a = np.unique(r.integers(0, 2**63, n, np.uint64))
            common[(a[: n // 2] & np.uint64(ngram_join.BUCKETS - 1)).astype(int)] = True
            drop = int(n * (100 - percent) / 100)
            b = np.sort(r.permutation(a)[drop:])
            keys = [set(ngram_join.blocking_keys(x, percent, common).tolist()) for x in (a, b)]
            assert keys[0] & keys[1], (percent, n)


def test_shingles_of_short_and_odd_texts():
    assert len(shingle_set("a b c d", 3)) == 2
    assert len(shingle_set("a b", 3)) == len(shingle_set("A\tB ", 3)) == 1
    assert shingle_set("a b", 3) == shingle_set("A\tB ", 3)
    assert len(shingle_set("é\x1f \x85", 1)) == 2


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = spark.createDataFrame([*chain, *((5, 1000 + i) for i in range(50)), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {5: 5} | {1000 + i: 5 for i in range(50)}
