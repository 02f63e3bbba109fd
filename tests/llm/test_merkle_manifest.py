"""The manifest against trees that hashlib builds from the same rows."""

import hashlib

import pytest

from quakeline.llm.merkle_manifest import FANOUT, build_manifest

COLUMNS = ["id", "lang", "text"]
SCHEMA = "id long, lang string, text string, row int, parent string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def climb(hashes):
    """Root, and for each leaf the siblings on its way up."""
    paths, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        runs = [hashes[i : i + FANOUT] for i in range(0, len(hashes), FANOUT)]
        for path, i in zip(paths, at):
            path += [x for j, x in enumerate(runs[i // FANOUT]) if j != i % FANOUT]
        hashes, at = [h(*run) for run in runs], [i // FANOUT for i in at]
    return hashes[0], paths


def expected(rows):
    first = lambda v: (v is not None, v)
    groups = {}
    for row in sorted(rows, key=lambda r: (first(r[0]), leaf(r))):
        groups.setdefault(row[1], []).append(row)
    trees = {g: climb([leaf(r) for r in groups[g]]) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))}
    root, above = climb([subroot for subroot, _ in trees.values()])
    out = []
    for (group, (subroot, paths)), upper in zip(trees.items(), above):
        out += [(row[0], leaf(row), subroot, root, h(*path, *upper)) for row, path in zip(groups[group], paths)]
    return sorted(out, key=str)


def made(n_by_lang):
    rows, i = [], 0
    for lang, n in n_by_lang.items():
        for _ in range(n):
            rows.append((i * 7 % 1009, lang, f"Text {i} é\n", 1, "x"))
            i += 1
    return rows


@pytest.mark.parametrize(
    "rows",
    [
        made({"en": 75, "de": 9, None: 8, "": 1, "fr": 65}),
        made({"en": 1}),
        made({"en": 17}),
        made({f"l{i}": 1 for i in range(10)}),
        [(1, "en", "a", 1, ""), (1, "en", "a", 1, ""), (1, "en", None, 1, ""), (None, None, None, 1, ""), (None, None, None, 1, ""), (2, "en", "x" * 100_000, 1, "")],
    ],
    ids=["several languages", "one row", "a last run of one", "single leaves", "nulls, repeats, a long text"],
)
def test_hashes_and_changed_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = build_manifest(docs, "id", COLUMNS, "lang")
    got = manifest.verify(docs).collect()
    assert sorted([tuple(r)[:5] for r in got], key=str) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)

    changed = {r[0] for r in rows[::3] if r[0] is not None}
    copy = [(r[0], r[1], "changed" if r[0] in changed else r[2], *r[3:]) for r in rows]
    for r in manifest.verify(spark.createDataFrame(copy, SCHEMA)).collect():
        assert r.verified == (r.id not in changed) == (r.folded_root == r.root)


def test_missing_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame(made({"en": 20}), SCHEMA)
    manifest = build_manifest(docs, "id", COLUMNS, "lang")
    got = manifest.verify(docs.where("id <> 7")).collect()
    assert [(r.id, r.folded_root) for r in got if not r.verified] == [(7, None)]
    assert len(got) == 20
    empty = build_manifest(docs.limit(0), "id", COLUMNS, "lang")
    assert empty.root == h() and empty.verify(docs).collect() == []
