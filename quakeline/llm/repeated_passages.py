"""Remove long passages that occur more than once in a corpus, exactly, with suffix arrays.

Equal passages first have to meet. A passage of ``shared`` bytes contains many short grams; the
one with the smallest hash is its anchor, wherever the passage stands. Neighbouring passages with
one anchor make a stretch of text, and stretches meet in the group of their anchor's hash.
Groups whose anchor occurs once hold nothing repeated.

The stretches of a block of groups are then put into one suffix array by two-stage sorting, and
passages are repeated where neighbours in that order have a common prefix of ``shared`` bytes.
A group too large for one task is divided by more of the text around its anchor.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeline.llm.scratch import TEXTS, settle
from quakeline.sources.tables import read_table

SHARED = 400
#: Different stretches that one task sorts together, about.
BLOCK = 1000

STRETCH = "at int, n int, grp long, digest long"


def remove_repeats(docs: DataFrame, id_col: str, text_col: str, shared: int = SHARED, block: int = BLOCK) -> DataFrame:
    """Cut every byte that lies in a passage of ``shared`` bytes found in more than one place.

    Texts are taken as UTF-8. Passages do not cross texts, may overlap, and may repeat within
    one text. All are judged on the texts as given. Returns one row per row of ``docs``: the id
    column, ``kept`` (the remaining bytes, as binary, since a cut may split a character) and
    ``spans`` (the removed runs in order, as ``start`` and ``stop`` in bytes).

    A null text is an empty one. Null and repeated ids are treated like others, and equal texts
    of ``shared`` bytes or more lose everything. Other columns of ``docs`` are not read.
    """
    if shared < 8:
        raise ValueError("passages need 8 bytes at least")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    named = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), F.unhex(F.md5(text)).alias("key"))
    spans = repeated_spans(named.select("key", "text"), shared, block).groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    kind = named.schema["id"].dataType.simpleString()
    cut = named.join(spans, "key", "left").select("id", "text", "found").mapInArrow(_cut, f"id {kind}, kept binary, spans array<struct<start:int,stop:int>>")
    return cut.withColumnRenamed("id", id_col)


def repeated_spans(texts: DataFrame, shared: int, block: int) -> DataFrame:
    """Places ``(key, start, stop)`` of repeated passages in ``texts``, which has ``key`` and ``text``; they may overlap."""
    long = texts.where(F.octet_length("text") >= shared)
    stretches = settle(long.mapInArrow(lambda batches: _stretches(batches, shared), f"key binary, start int, {STRETCH}"), "stretches", TEXTS)
    often = stretches.groupBy("grp").agg(F.count("*").alias("size")).where("size > 1")
    places = settle(stretches.join(often, "grp", "left_semi"), "places")

    distinct = places.groupBy("grp", "digest", "at", "n").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("first"))
    wanted = distinct.groupBy("first.key").agg(F.collect_list(F.struct("first.start", "at", "n", "grp", "digest", "copies")).alias("wanted"))
    sources = long.groupBy("key").agg(F.first("text").alias("text")).join(wanted, "key").select("text", "wanted")
    whole = f"{STRETCH}, copies long, bytes binary"
    sorts = settle(sources.mapInArrow(lambda batches: _extract(batches, shared), whole), "texts_of_stretches", TEXTS)
    places = places.select("key", "start", "grp", "digest")

    width = 1 << (shared - 1).bit_length()
    fitting = []
    while not (large := sorts.groupBy("grp").count().where(F.col("count") > block)).isEmpty():
        width //= 2
        large = settle(large.select("grp"), "large_groups")
        fitting.append((sorts.join(large, "grp", "left_anti"), places.join(large, "grp", "left_anti")))
        parts = sorts.join(large, "grp").mapInArrow(lambda batches, width=width: _divide(batches, shared, width), f"{whole}, of long, of_digest long, shift int")
        parts = settle(parts, "parts")
        merged = parts.groupBy("grp", "digest", "at", "n").agg(F.sum("copies").alias("copies"), F.first("bytes").alias("bytes"))
        repeated = parts.groupBy("grp").agg(F.sum("copies").alias("size")).where("size > 1")
        sorts = settle(merged.join(repeated, "grp", "left_semi"), "texts_of_stretches")
        moves = parts.join(repeated, "grp", "left_semi").select(F.col("of").alias("grp"), F.col("of_digest").alias("digest"), "shift", F.struct("grp", "digest").alias("to"))
        moved = places.join(moves, ["grp", "digest"]).select("key", (F.col("start") + F.col("shift")).alias("start"), "to.grp", "to.digest")
        places = settle(moved, "places")
    for few, where in fitting:
        sorts, places = sorts.select(few.columns).unionByName(few), places.unionByName(where)

    blocks = 2 * sorts.count() // block + 1
    by_block = sorts.groupBy(F.pmod(F.xxhash64("grp"), F.lit(blocks)))
    found = settle(by_block.applyInArrow(lambda rows: _repeated(rows, shared), "grp long, digest long, lead int, reach int"), "repeats")
    return places.join(found, ["grp", "digest"]).select("key", (F.col("start") + F.col("lead")).alias("start"), (F.col("start") + F.col("reach")).alias("stop")).distinct()


def anchors(text: bytes, shared: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of a text: first passage, number of passages, and place of their common anchor.

    Returned with the hash at each anchor. The anchor of a passage is its gram with the smallest
    hash, the first one if several have it, so equal passages have it at the same distance.
    """
    gram = 1 << (shared // 4).bit_length() - 1
    h = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    size = 1
    while size < gram:
        h ^= h >> np.uint64(29)
        h = h[:-size] * np.uint64(0xBF58476D1CE4E5B9) + h[size:]
        size *= 2
    h ^= h >> np.uint64(32)
    places = np.uint64((1 << len(h).bit_length()) - 1)
    least = (h & ~places) | np.arange(len(h), dtype=np.uint64)
    size, window = 1, shared - gram + 1
    while size < window:
        step = min(size, window - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    anchor = (least[first] & places).astype(np.int64)
    return first, np.diff(np.append(first, len(least))), anchor, h[anchor]


def _stretches(batches: Iterator[pa.RecordBatch], shared: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, columns, digests = [], [], []
        for text in batch.column(1):
            data = text.as_py().encode()
            first, n, anchor, h = anchors(data, shared)
            sizes.append(len(first))
            columns.append((first, anchor - first, n, h.view(np.int64)))
            digests += [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), (first + n + shared - 1).tolist())]
        if sizes:
            key = batch.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
            start, at, n, grp = map(np.concatenate, zip(*columns))
            small = [pa.array(c, pa.int32()) for c in (start, at, n)]
            yield pa.RecordBatch.from_arrays([key, *small, pa.array(grp), pa.array(np.array(digests, np.uint64).view(np.int64))], ["key", "start", "at", "n", "grp", "digest"])


def _extract(batches: Iterator[pa.RecordBatch], shared: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, wanted in zip(batch.column(0), batch.column(1)):
            data = text.as_py().encode()
            rows += [row | {"bytes": data[row["start"] : row["start"] + row["n"] + shared - 1]} for row in wanted.as_py()]
        yield _batch(rows, ("at", "n"), ("grp", "digest", "copies"))


def _divide(batches: Iterator[pa.RecordBatch], shared: int, width: int) -> Iterator[pa.RecordBatch]:
    """Divide stretches by the distance of a passage from its anchor, into ranges of ``width``.

    The passages of a range have more text in common than the anchor, and that names the new group.
    """
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            data, at, last = row["bytes"], row["at"], row["at"] - row["n"] + 1
            for low in range(last // width * width, at + 1, width):
                far, near = min(at, low + width - 1), max(last, low)
                part = data[at - far : at - near + shared]
                common = data[at - low : at - low - width + 1 + shared]
                grp = _signed(xxhash.xxh3_64_intdigest(common, low * shared + width))
                made = {"at": far, "n": far - near + 1, "grp": grp, "digest": _signed(xxhash.xxh3_64_intdigest(part)), "copies": row["copies"], "bytes": part}
                rows.append(made | {"of": row["grp"], "of_digest": row["digest"], "shift": at - far})
        yield _batch(rows, ("at", "n"), ("grp", "digest", "copies"), ("of", "of_digest"), ("shift",))


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _batch(rows: list[dict], small: tuple, large: tuple, more: tuple = (), last: tuple = ()) -> pa.RecordBatch:
    kinds = [(c, pa.int32()) for c in small] + [(c, pa.int64()) for c in large] + [("bytes", pa.binary())]
    kinds += [(c, pa.int64()) for c in more] + [(c, pa.int32()) for c in last]
    return pa.RecordBatch.from_arrays([pa.array([row[c] for row in rows], kind) for c, kind in kinds], [c for c, _ in kinds])


def _repeated(rows: pa.Table, shared: int) -> pa.Table:
    """Runs of repeated passages of the stretches in a block: the bytes from ``lead`` to ``reach`` of each."""
    # a stretch with copies goes in twice, so that it meets itself
    times = np.minimum(rows["copies"].to_numpy(), 2)
    row = np.repeat(np.arange(len(rows)), times)
    pieces = rows["bytes"].to_pylist()
    text = b"".join(piece * n for piece, n in zip(pieces, times.tolist()))
    n = rows["n"].to_numpy()[row].astype(np.int64)
    begin = np.cumsum(n + shared - 1) - (n + shared - 1)
    marks = np.zeros(len(text) + 1, np.int8)
    marks[repeated_passages(text, begin, n, shared)] = 1
    edges = np.flatnonzero(np.diff(marks, prepend=0)).reshape(-1, 2)
    piece = np.searchsorted(begin, edges[:, 0], side="right") - 1
    found = rows.select(["grp", "digest"]).take(pa.array(row[piece]))
    lead, reach = edges[:, 0] - begin[piece], edges[:, 1] - begin[piece] + shared - 1
    return found.append_column("lead", pa.array(lead, pa.int32())).append_column("reach", pa.array(reach, pa.int32()))


def repeated_passages(text: bytes, begin: np.ndarray, n: np.ndarray, shared: int) -> np.ndarray:
    """Starts of the passages in ``text`` that occur more than once.

    The text is a row of stretches. Each has ``n`` passages, the first one at ``begin``.
    """
    letters = np.frombuffer(text, np.uint8)
    places = np.arange(len(text))
    end = np.repeat(begin + n + shared - 1, n + shared - 1)
    stop = np.minimum(places + shared, end)
    changes = np.append(np.where(letters[1:] != letters[:-1], places[1:], len(text)), len(text))
    changes = np.minimum.accumulate(changes[::-1])[::-1]
    # suffixes smaller than their successors, and those of one letter only
    direct = (changes >= stop) | (letters[np.minimum(changes, len(text) - 1)] > letters)
    following = np.minimum.accumulate(np.where(direct, places, len(text))[::-1])[::-1]
    # the last passage of a stretch is induced from what follows it, up to a directly sorted suffix
    used = np.zeros(len(text) + 1, np.int64)
    used[begin] += 1
    used[following[begin + n - 1] + 1] -= 1
    used = np.cumsum(used[:-1]) > 0

    order = suffix_order(text, letters, used, direct, stop)
    passages = order[end[order] - order >= shared].tolist()
    same = [text[a : a + shared] == text[b : b + shared] for a, b in zip(passages, passages[1:])]
    same = np.array([False, *same, False])
    return np.array(passages, np.int64)[same[1:] | same[:-1]]


def suffix_order(text: bytes, letters: np.ndarray, used: np.ndarray, direct: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The ``used`` suffixes in the order of their bytes up to ``stop``, by two-stage sorting.

    Only the ``direct`` ones are compared. Every other suffix is greater than its successor, so
    scanning the buckets of first letters in order meets each successor before its place is due.
    """
    induced = used & ~direct
    sorts = np.flatnonzero(used & direct)
    sorts = sorts[np.argsort(letters[sorts], kind="stable")]
    bounds = np.searchsorted(letters[sorts], np.arange(257))
    waiting: dict[int, list[np.ndarray]] = defaultdict(list)
    order = []

    def scan(suffixes: np.ndarray) -> None:
        order.append(suffixes)
        before = suffixes - 1
        before = before[induced[before]]
        before = before[np.argsort(letters[before], kind="stable")]
        for part in np.split(before, np.flatnonzero(np.diff(letters[before])) + 1):
            if len(part):
                waiting[int(letters[part[0]])].append(part)

    for letter in range(256):
        while ready := waiting.pop(letter, None):
            scan(np.concatenate(ready))
        bucket = sorts[bounds[letter] : bounds[letter + 1]]
        if len(bucket):
            keys = [text[a:b] for a, b in zip(bucket.tolist(), stop[bucket].tolist())]
            scan(bucket[sorted(range(len(keys)), key=keys.__getitem__)])
    return np.concatenate(order)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    for batch in batches:
        kept, spans = [], []
        for text, found in zip(batch.column(1), batch.column(2)):
            data, runs = text.as_py().encode(), []
            for start, stop in sorted((s["start"], s["stop"]) for s in found.as_py() or ()):
                if runs and start <= runs[-1]["stop"]:
                    runs[-1]["stop"] = max(stop, runs[-1]["stop"])
                else:
                    runs.append({"start": start, "stop": stop})
            edges = [0, *(edge for run in runs for edge in run.values()), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append(runs)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(spans, spans_type)], ["id", "kept", "spans"])


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere, as digests."""
    cut = remove_repeats(read_table(spark, root, "documents"), "doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
