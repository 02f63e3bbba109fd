import numpy as np
import pytest
from pyspark.sql import functions as F

from quakeline.llm.pivot_search import promising_blocks, search
from quakeline.llm.vector_dedup import meetings, similar_vectors

SCHEMA = "vec_id long, v array<float>, label int, n string"


def made_up_vectors(seed=0, n=300, dim=8):
    """Random vectors, tight and loose clusters, copies, and odd rows, made up for the test."""
    r = np.random.default_rng(seed)
    centres = r.normal(size=(12, dim))
    rows = [centres[i % 12] + r.normal(size=dim) * (0.02, 0.08, 0.3, 3)[i % 4] for i in range(n)]
    rows = [v.astype(np.float32).tolist() for v in rows] + [rows[0].astype(np.float32).tolist()] * 30
    rows += [None, [0.0] * dim, [None, *[1.0] * (dim - 1)], [float("nan")] * dim, [float("inf")] * dim, [1.0, 2.0]]
    ids = r.permutation(5 * len(rows))[: len(rows)].tolist()
    return [(i, v, None if k % 50 == 9 else int(k % 3 == 0), "x") for k, (i, v) in enumerate(zip(ids, rows, strict=True))]


def usable(v):
    return v is not None and None not in v and np.isfinite(v).all()


@pytest.mark.parametrize("block", [4096, 40])
def test_links_match_all_pairs(spark, block):
    rows = made_up_vectors(block)
    good = [(i, np.array(v, float), g) for i, v, g, _ in rows if usable(v) and any(v) and g is not None]
    links = {i: 0 for i, *_ in rows}
    label = {i: i for i, *_ in rows}
    for a, (i, v, g) in enumerate(good):
        for j, w, h in good[:a]:
            if g == h and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links[i] += 1
                links[j] += 1
                x, y = sorted((label[i], label[j]))
                label = {k: x if c == y else c for k, c in label.items()}
    found = similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), "vec_id", "v", "label", 0.98, block).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (links[i], label[i], label[i] == i) for i in links}


def test_copies_stay_level_as_a_clustered_table_grows(spark):
    def copies(clusters):
        r = np.random.default_rng(3)
        centres = r.normal(size=(clusters, 8))
        rows = [(1, i, 1, (centres[i % clusters] + r.normal(size=8) * 0.01).tolist()) for i in range(20 * clusters)]
        return meetings(spark.createDataFrame(rows, "g int, rep long, copies long, v array<double>"), 0.999, 20).count() / len(rows)

    assert copies(160) < 1.5 * copies(20)


@pytest.mark.parametrize("block", [20_000, 37])
def test_search_matches_brute_force(spark, block):
    rows = made_up_vectors(block)
    good = [(i, np.floor(256 * np.array(v, float))) for i, v, *_ in rows if usable(v)]
    want = set()
    for i, v in good:
        if i % 5 == 0:
            scores = sorted((-int(v @ w), j) for j, w in good if i != j and len(v) == len(w))
            want |= {(i, k + 1, j, -s) for k, (s, j) in enumerate(scores[:5])}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = search(docs, "vec_id", "v", F.col("vec_id") % 5 == 0, block=block).collect()
    assert {tuple(r) for r in found} == want
    assert len(found) == len(want)


def test_groups_of_blocks_rule_out_no_block_that_can_win(spark):
    r = np.random.default_rng(5)
    rings = [(b, 4, b // 20, float(b % 20), float(b % 20 + 1), float(r.uniform(20, 30))) for b in range(60)]
    annuli = spark.createDataFrame(rings, "block int, dim int, pivot int, inner double, outer double, norm double")
    asked = [(i, 4, float(r.uniform(20, 30)), r.uniform(0, 25, 3).tolist(), float(r.uniform(500, 700))) for i in range(40)]
    queries = spark.createDataFrame(asked, "query_id long, dim int, qnorm double, far array<double>, least double")
    want = set()
    for i, _, qnorm, far, least in asked:
        for b, _, p, inner, outer, norm in rings:
            if (qnorm**2 + norm**2 - max(0, inner - far[p], far[p] - outer) ** 2) / 2 + 0.01 >= least:
                want.add((i, b))
    for groups in (7, 1000):
        found = promising_blocks(queries, annuli, groups=groups).collect()
        assert {(f.query_id, f.block) for f in found} == want
        assert len(found) == len(want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert similar_vectors(none, "vec_id", "v", "label").collect() == []
    assert search(none, "vec_id", "v", F.col("vec_id") % 5 == 0).collect() == []
