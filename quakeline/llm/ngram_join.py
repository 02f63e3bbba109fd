"""Jaccard similarity join of texts by word shingles, with signature trees.

Texts whose shingle sets overlap enough are linked, exactly, and every text gets
the component it belongs to. The work has three parts:

1. *Neighbourhoods.* Each distinct shingle set is split into parts by hash, a few
   more parts than two similar sets can differ in. Similar sets therefore agree on
   a whole part, so texts that share no part need never meet. Shingles that very
   many texts contain say little and are left out of the parts. Texts with a common
   passage may still share a small part. So each text also has a parity sketch, in which
   every shingle flips one bit: two sketches never differ in more bits than the sets do in
   shingles. Neighbourhoods fall apart where that already rules out a link.
2. *Signature trees.* The texts of a neighbourhood meet in one task, as leaves of a
   tree whose nodes hold the OR of their token bitmaps and their range of sizes. Two
   trees are descended together; a pair of nodes is dropped once even the largest
   overlap it allows is too small, or once all its texts are known to be connected.
3. *Components* of the links found.

A neighbourhood too large for a task is cut into cells that share a few members; only
texts which that leaves unconnected then meet all the others. No step lists all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakeline.llm.components import connected_components
from quakeline.llm.scratch import TEXTS, settle
from quakeline.llm.shingles import mix, shingle_set
from quakeline.sources.tables import read_table

#: Gives the pairs of row positions to link, from the rows of a cell and the labels of those already connected.
Connect = Callable[[pd.DataFrame, np.ndarray], np.ndarray]

#: Ratio of the upper to the lower edge of a size class of shingle sets.
CLASS_RATIO = 1.5
#: Shingles are counted in this many buckets to find the very frequent ones.
BUCKETS, BLOCK = 1 << 18, 1 << 12
#: A bucket is frequent when it holds this share of all texts beyond the mean of the buckets.
FREQUENT_SHARE = 0.01
#: Shingles that one task compares at most.
CELL_SHINGLES = 4_000_000
#: Sketches take so much less room than shingles that a task compares those of this many times more.
SKETCH_GAIN = 16
ANCHORS = 8
#: Up to this many texts with neighbours are picked by a broadcast of their ids, else by a shuffle of all texts.
BROADCAST_TEXTS = 500_000


def similar_components(
    docs: DataFrame, id_col: str, text_col: str, words: int = 5, percent: int = 80, cell_shingles: int = CELL_SHINGLES
) -> DataFrame:
    """Return ``(id, n_shingles, component_id)`` for each row of ``docs``.

    A text's set holds its distinct shingles of ``words`` words; a shorter text is one
    shingle. Two texts link when ``100 * intersection >= percent * union``, and
    ``component_id`` is the smallest id reachable by links, the text's own included.

    A null or wordless text has no shingles and links with nothing. Rows that repeat an id
    each get the component of their own text. A row with a null id is returned with a null
    component and links nothing. Other columns of ``docs`` are not read.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    frequent = frequent_buckets(texts, words)
    profiles = settle(_profiles(texts, words, percent, frequent), "profiles", TEXTS)
    classes = settle(
        profiles.where("id is not null and n > 0").groupBy("fp").agg(F.min("id").alias("rep"), F.max("n").alias("size")), "classes"
    )
    hoods = _neighbourhoods(profiles, classes)
    sketches = profiles.where("n > 0").select("id", "n", "sketch")
    possible = _links(sketches, hoods, lambda rows, labels: connect_sketches(rows["sketch"], rows["n"].to_numpy(), labels, percent), SKETCH_GAIN * cell_shingles)
    hoods = connected_components(possible).toDF("rep", "hood").join(classes.select("rep", "size"), "rep")
    links = _links(texts, hoods, lambda rows, labels: connect([shingle_set(t, words) for t in rows["text"]], labels, percent), cell_shingles)
    labels = connected_components(links).toDF("rep", "component")
    found = classes.join(labels, "rep", "left").select("fp", F.coalesce("component", "rep").alias("component"))
    return profiles.join(found, "fp", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")
    )


def frequent_buckets(texts: DataFrame, words: int) -> np.ndarray:
    """Mark the hash buckets that hold shingles of very many texts, counted over all of them.

    The table has a fixed size, whatever the number of texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n, held = np.zeros(BUCKETS, np.int64), 0, []
        for batch in batches:
            for text in batch.column(0):
                held.append(shingle_set(text.as_py(), words))
                n += 1
                if len(held) >= 1000:
                    seen += _bucket_counts(held)
                    held.clear()
        if n:
            seen += _bucket_counts(held)
            blocks = [part.tobytes() for part in seen.reshape(-1, BLOCK)]
            yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(blocks)), pa.int32()), "part": pa.array([n % 64] * len(blocks), pa.int32()), "counts": blocks, "texts": [n] * len(blocks)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(BLOCK, np.int64)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, np.int64)
        return pd.DataFrame({"block": rows["block"][:1], "part": 0, "counts": [total.tobytes()], "texts": rows["texts"].sum()})

    schema = "block int, part int, counts binary, texts long"
    sums = texts.select("text").mapInArrow(count, schema).groupBy("block", "part").applyInPandas(add, schema)
    rows = sums.groupBy("block").applyInPandas(add, schema).collect()  # always BUCKETS / BLOCK rows
    if not rows:
        return np.zeros(BUCKETS, bool)
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows, key=lambda r: r["block"])])
    return counts > counts.mean() + max(FREQUENT_SHARE * rows[0]["texts"], 50)


def _bucket_counts(sets: list[np.ndarray]) -> np.ndarray:
    tokens = np.concatenate([np.zeros(0, np.uint64), *sets])
    return np.bincount((tokens & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)


def blocking_keys(tokens: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """Keys of a sorted shingle set, of which any two similar sets share at least one.

    A set has keys for its own size class and for each larger one that a similar set can be
    in. The sets of a class, and smaller ones similar to them, use a common number of parts: the
    most shingles in which two similar ones differ, one more, and a margin. They agree on
    one part more than the margin, which gives a common key unless all those parts are
    empty. Sets with that many empty parts add keys of a plainer kind for each other: parts
    of all their shingles, frequent ones included, and if many of those are empty too, the
    smallest hashes, of which similar sets share one.
    """
    n, out = len(tokens), []
    level = int(np.floor(np.log(n) / np.log(CLASS_RATIO) + 1e-9))
    top = level
    while 100 * n >= percent * CLASS_RATIO ** (top + 1) - 1e-6:
        top += 1
    rest = tokens[~frequent[(tokens & np.uint64(BUCKETS - 1)).astype(np.int64)]]
    for tag in range(level, top + 1):
        differ = int(2 * CLASS_RATIO ** (tag + 1) * (100 - percent) / (100 + percent) + 1e-9)
        parts = differ + 1 + -(-differ // 10)
        for kind, some in enumerate((rest, tokens)):
            place = ((some >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            first = np.flatnonzero(np.diff(place, prepend=np.uint64(parts)))
            if len(first):
                out.append(mix(np.add.reduceat(mix(some, 1), first) + place[first], 2 * tag + kind + 2))
            if len(first) > differ:
                break
        else:
            out.append(mix(tokens[: n - -(-percent * n // 100) + 1], 1000 + tag))
    return np.concatenate(out)


def _profiles(texts: DataFrame, words: int, percent: int, frequent: np.ndarray) -> DataFrame:
    from hashlib import blake2b

    packed = np.packbits(frequent).tobytes()

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        for batch in batches:
            sizes, prints, keys, sketches = [], [], [], []
            for text in batch.column(1):
                tokens = shingle_set(text.as_py(), words)
                sizes.append(len(tokens))
                prints.append(blake2b(tokens.tobytes(), digest_size=16).digest() if len(tokens) else None)
                keys.append(blocking_keys(tokens, percent, common) if len(tokens) else np.zeros(0, np.uint64))
                sketches.append(parity_sketch(tokens, percent))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), flat), pa.array(sketches, pa.binary())],
                ["id", "n", "fp", "keys", "sketch"],
            )

    return texts.mapInArrow(profile, "id long, n long, fp binary, keys array<long>, sketch binary")


def _neighbourhoods(profiles: DataFrame, classes: DataFrame) -> DataFrame:
    """``(rep, size, hood)`` for each distinct set that shares a key with another one."""
    keys = profiles.where("id is not null").select(F.explode("keys").alias("key"), F.col("id").alias("rep"))
    stars = settle(
        keys.repartitionByRange("key", "rep").sortWithinPartitions("key", "rep").mapInArrow(_star, "key long, a long, b long"), "key_links"
    )
    ends = stars.where("key is not null")  # two rows per partition
    across = ends.select("a", F.lag("a").over(Window.partitionBy("key").orderBy("a")).alias("b")).where("b is not null")
    edges = stars.where("key is null").select("a", "b").unionByName(across)
    return connected_components(edges).toDF("rep", "hood").join(classes.select("rep", "size"), "rep")


def _star(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link rows with equal keys to the first one in a sorted partition; then give its first and last row.

    A key with very many texts may span partitions: those rows link its parts.
    """
    ends, root = [], np.zeros((2, 0), np.int64)
    for batch in batches:
        if not len(batch):
            continue
        rows = np.concatenate([root, np.array([batch.column(0).to_numpy(), batch.column(1).to_numpy()])], axis=1)
        ends = [ends[0] if ends else rows[:, 0], rows[:, -1]]
        starts = np.flatnonzero(np.diff(rows[0], prepend=rows[0, 0] - 1))
        roots = np.repeat(rows[1, starts], np.diff(starts, append=rows.shape[1]))
        link = rows[1] != roots
        yield pa.RecordBatch.from_pydict({"key": pa.nulls(int(link.sum()), pa.int64()), "a": rows[1, link], "b": roots[link]})
        root = rows[:, starts[-1:]]
    if ends:
        yield pa.RecordBatch.from_pydict({"key": [int(e[0]) for e in ends], "a": [int(e[1]) for e in ends], "b": [int(e[1]) for e in ends]})


def _links(items: DataFrame, hoods: DataFrame, connect: Connect, cell_shingles: int) -> DataFrame:
    """Links that connect, within each neighbourhood, exactly the items that pairs accepted by ``connect`` connect."""
    hoods = settle(hoods.distinct(), "hoods")
    cells = F.ceil(F.col("total") / cell_shingles).cast("int")
    sums = hoods.groupBy("hood").agg(
        F.count("*").alias("members"), F.sum("size").alias("total"), *(F.min(F.struct(F.xxhash64("rep", F.lit(i)), "rep"))["rep"].alias(f"anchor{i}") for i in range(ANCHORS))
    ).where("members > 1").withColumn("cells", cells)
    cell = F.pmod(F.xxhash64("rep"), F.col("cells")).cast("int")
    anchor = F.array_contains(F.array(*(F.col(f"anchor{i}") for i in range(ANCHORS))), F.col("rep"))
    placed = hoods.join(sums, "hood").withColumn("cell", F.when(anchor, F.sequence(F.lit(0), F.col("cells") - 1)).otherwise(F.array(cell)))
    first = placed.select("hood", "rep", F.col("rep").alias("label"), F.lit(0).alias("chunk"), F.explode("cell").alias("cell"))
    links = settle(_compare(items, first, connect), "cell_links")

    large = sums.where("cells > 1").select("hood", "cells")
    if large.isEmpty():
        return links
    known = connected_components(links).toDF("rep", "label")
    members = settle(
        hoods.join(large, "hood").join(known, "rep", "left").select("hood", "rep", "size", "cells", F.coalesce("label", "rep").alias("label")), "members"
    )
    bulk = members.groupBy("hood", "label").agg(F.sum("size").alias("held")).groupBy("hood").agg(F.max_by("label", "held").alias("bulk"))
    split = members.join(bulk, "hood").withColumn("stray", F.col("label") != F.col("bulk"))
    chunks = split.where("stray").groupBy("hood").agg(F.ceil(F.sum("size") / cell_shingles).cast("int").alias("chunks"))
    split = split.join(chunks, "hood")
    every_cell, every_chunk = F.sequence(F.lit(0), F.col("cells") - 1), F.sequence(F.lit(0), F.col("chunks") - 1)
    own_chunk = F.pmod(F.xxhash64("rep", F.lit("chunk")), F.col("chunks")).cast("int")
    # a stray meets every cell with its own chunk, and every chunk in its own cell
    again = (
        split.withColumn("chunk", F.explode(every_chunk))
        .withColumn("cell", F.explode(F.when(F.col("stray") & (F.col("chunk") == own_chunk), every_cell).otherwise(F.array(cell))))
        .select("hood", "rep", "label", "chunk", "cell")
    )
    return links.unionByName(_compare(items, again, connect))


def _compare(items: DataFrame, placed: DataFrame, connect: Connect) -> DataFrame:
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = connect(rows, rows["label"].to_numpy())
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    if placed.count() <= BROADCAST_TEXTS:
        placed = F.broadcast(placed)
    met = placed.withColumnRenamed("rep", "id").join(items, "id")
    return met.groupBy("hood", "chunk", "cell").applyInPandas(compare, "a long, b long")


def most_differing(total: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The most shingles in which two similar sets differ that have ``total`` shingles together."""
    return total + 2 * (-percent * total // (100 + percent))


def parity_sketch(tokens: np.ndarray, percent: int) -> bytes:
    """Bitmap in which each shingle flips one bit, wide enough to tell unrelated sets of this size apart.

    Widths are powers of two. XOR of its two halves gives the sketch of half the width.
    """
    bits = 1 << max(8, int(3.4 * most_differing(2 * len(tokens), percent)).bit_length())
    flips = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).tobytes()


def connect_sketches(sketches: Sequence[bytes], size: np.ndarray, labels: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of positions that connect all sets which, by their sketches, may be similar.

    Sets with equal ``labels`` count as connected from the start. Each set meets those of
    its own size or up to as much larger as a similar one can be.
    """
    order = np.argsort(size, kind="stable")
    size, label = size[order], np.unique(labels[order], return_inverse=True)[1]
    sketches = [np.frombuffer(sketches[i], np.uint64) for i in order]
    width = np.array([len(s) for s in sketches])
    reach = np.searchsorted(size, 100 * size // percent, "right")
    found: list[tuple[int, int]] = []
    for words in np.unique(width):
        low, high = np.searchsorted(width, [words, words + 1])
        maps = np.array([np.bitwise_xor.reduce(s.reshape(-1, words), axis=0) for s in sketches[low : reach[high - 1]]]).T.copy()
        for i in range(low, high, 64):
            rows = np.arange(i, min(i + 64, high))
            for j in range(i, reach[rows[-1]], 16384):
                others = np.arange(j, min(j + 16384, reach[rows[-1]]))
                differ = np.zeros((len(rows), len(others)), np.int32)
                for part in maps:
                    differ += np.bitwise_count(part[rows - low, None] ^ part[None, others - low])
                near = differ <= most_differing(size[rows, None] + size[None, others], percent)
                near &= label[rows, None] != label[None, others]
                for r in np.flatnonzero(near.any(1)):
                    row, met = rows[r], others[near[r]]
                    groups, first = np.unique(label[met], return_index=True)
                    new = groups != label[row]
                    found += [(order[row], order[k]) for k in met[first[new]]]
                    label[np.isin(label, groups[new])] = label[row]
    return np.array(found, np.int64).reshape(-1, 2)


def connect(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of positions that link similar sets and connect all that such links connect.

    Sets with equal ``labels`` count as connected from the start. The sets become the
    leaves of a signature tree, ordered by smallest hash so that similar ones lie together.
    """
    sets_at = [i for i in np.lexsort(([len(s) for s in sets], [s[0] if len(s) else 0 for s in sets])) if len(sets[i])]
    if len(sets_at) < 2:
        return np.zeros((0, 2), np.int64)
    sets = [sets[i] for i in sets_at]
    size = np.array([len(s) for s in sets])
    parent = np.unique(labels[sets_at], return_index=True, return_inverse=True)
    parent = parent[1][parent[2]].copy()
    found: list[tuple[int, int]] = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def roots() -> np.ndarray:
        up = parent
        while not np.array_equal(up, up[up]):
            up = up[up]
        return up

    def need(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return -(-percent * (a + b) // (100 + percent))

    def test(i: int, j: int) -> None:
        a, b = root(i), root(j)
        if a != b and min(size[i], size[j]) >= (least := need(size[i], size[j])):
            if len(np.intersect1d(sets[i], sets[j], assume_unique=True)) >= least:
                parent[max(a, b)] = min(a, b)
                found.append((sets_at[i], sets_at[j]))

    for i in range(len(sets) - 1):
        test(i, i + 1)

    bits = 1 << int(np.clip(np.ceil(np.log2(4 * np.median(size))), 9, 15))
    while bits > 512 and bits * len(sets) > 8 * 64_000_000:
        bits //= 2
    maps = np.zeros((len(sets), bits // 64), np.uint64)
    for i, s in enumerate(sets):
        at = s & np.uint64(bits - 1)
        np.bitwise_or.at(maps[i], (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    # a bitmap counts shingles that fall on one bit once: "extra" holds how many it misses
    top = roots()
    levels = [(maps, size, size, size - np.bitwise_count(maps).sum(1, dtype=np.int64), top, top)]
    while len(levels[-1][0]) > 1:
        maps, low, high, extra, least, most = levels[-1]
        at = np.arange(0, len(maps), 4)
        levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at)))

    step = max(1, 4_000_000 // (bits // 64))
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        depth, a, b = stack.pop()
        if len(a) > step:
            stack += [(depth, a[i : i + step], b[i : i + step]) for i in range(0, len(a), step)]
            continue
        maps, low, high, extra, least, most = levels[depth]
        # similar sets have similar sizes; nodes whose texts are all connected already have nothing to add
        fits = 100 * np.minimum(high[a], high[b]) >= percent * np.maximum(low[a], low[b])
        fits &= (least[a] != most[a]) | (least[b] != most[b]) | (least[a] != least[b])
        a, b = a[fits], b[fits]
        overlap = np.bitwise_count(maps[a] & maps[b]).sum(1, dtype=np.int64) + np.minimum(extra[a], extra[b])
        fits = overlap >= need(low[a], low[b])
        a, b = a[fits], b[fits]
        if depth == 0:
            top = roots()
            for i, j in zip(a[top[a] != top[b]].tolist(), b[top[a] != top[b]].tolist(), strict=True):
                test(i, j)
        elif len(a):
            below = len(levels[depth - 1][0])
            x = np.repeat(4 * a, 16).reshape(-1, 16) + np.repeat(np.arange(4), 4)
            y = np.repeat(4 * b, 16).reshape(-1, 16) + np.tile(np.arange(4), 4)
            keep = (x < below) & (y < below) & ((x < y) | ((x == y) & (depth > 1)))
            stack.append((depth - 1, x[keep], y[keep]))
    return np.array(found, np.int64).reshape(-1, 2)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` that share at least 90 % of their three-word shingles."""
    return similar_components(read_table(spark, root, "documents"), "doc_id", "text", words=3, percent=90)
