"""Repeated passages against a table of all passages of the same length."""

import random
from collections import Counter

import numpy as np
import pytest

from quakeline.llm.repeated_passages import documents_without_repeats, remove_repeats, repeated_passages


def expected(texts, shared):
    """Remaining bytes and removed runs of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + shared] for d in data for i in range(len(d) - shared + 1))
    out = []
    for d in data:
        gone = set()
        for i in range(len(d) - shared + 1):
            if seen[d[i : i + shared]] > 1:
                gone.update(range(i, i + shared))
        runs = []
        for i in sorted(gone):
            if runs and runs[-1][1] == i:
                runs[-1] = (runs[-1][0], i + 1)
            else:
                runs.append((i, i + 1))
        out.append((bytes(b for i, b in enumerate(d) if i not in gone), tuple(runs)))
    return out


def made_texts(seed, letters, shared):
    """Random texts that share passages about as long as ``shared``, some of them edited."""
    rng = random.Random(seed)
    draw = lambda n: "".join(rng.choices(letters, k=n))
    passages = [draw(rng.randint(shared // 2, 4 * shared)) for _ in range(6)]
    texts = [None, "", draw(shared), draw(shared - 1), "a" * (5 * shared), "ab" * (2 * shared), passages[0], passages[0]]
    for _ in range(40):
        parts = [rng.choice([draw(rng.randint(0, shared)), rng.choice(passages)]) for _ in range(rng.randint(1, 5))]
        text = "".join(parts)
        at = rng.randrange(len(text) + 1)
        texts.append(text[:at] + rng.choice(["", "é", letters[0]]) + text[at:])
    return texts


@pytest.mark.parametrize("letters", ["ab", "abcdefgh é\n\0"])
@pytest.mark.parametrize("shared", [8, 21, 64])
def test_passages_in_one_block(letters, shared):
    for seed in range(20):
        data = [t.encode() for t in made_texts(seed, letters, shared) if t and len(t.encode()) >= shared]
        n = np.array([len(d) - shared + 1 for d in data])
        begin = np.cumsum([0] + [len(d) for d in data[:-1]])
        text = b"".join(data)
        starts = [b + i for b, k in zip(begin.tolist(), n.tolist()) for i in range(k)]
        seen = Counter(text[i : i + shared] for i in starts)
        assert sorted(repeated_passages(text, begin, n, shared).tolist()) == [i for i in starts if seen[text[i : i + shared]] > 1]


@pytest.mark.parametrize("letters, shared, block", [("abcdefgh é", 24, 1000), ("ab", 16, 5), ("abcdefgh é", 40, 2)])
def test_texts_that_share_passages(spark, letters, shared, block):
    texts = made_texts(7, letters, shared)
    rows = spark.createDataFrame([(i % 40, t, "x") for i, t in enumerate(texts)], "id int, text string, key string")
    got = remove_repeats(rows, "id", "text", shared, block).collect()
    key = lambda row: (row[0], row[1], row[2])
    want = [(i % 40, kept, runs) for i, (kept, runs) in enumerate(expected(texts, shared))]
    assert sorted([(r.id, bytes(r.kept), tuple(map(tuple, r.spans))) for r in got], key=key) == sorted(want, key=key)


def test_no_texts(spark):
    rows = spark.createDataFrame([], "id int, text string")
    assert remove_repeats(rows, "id", "text").collect() == []


def test_documents_table(spark, data_dir):
    import hashlib

    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    want = {}
    for doc, (kept, runs) in zip(docs, expected([d.text for d in docs], 400)):
        removed = sum(b - a for a, b in runs)
        want[doc.doc_id] = (len(kept) + removed, removed, len(runs), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: tuple(r)[1:] for r in documents_without_repeats(spark, f"{data_dir}/sf0.001").collect()}
    assert got == want
    assert any(removed for _, removed, _, _ in want.values())
