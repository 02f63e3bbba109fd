"""Pack tokenized documents into training sequences of a fixed length, best-two-fit.

Documents are cut only if they are longer than a sequence. How pieces share sequences
depends on their lengths alone, so the plan is made from a count per length, a table of
fixed size whatever the corpus. One pass of the packing rule gives a pattern of lengths,
which is used as often as the counts allow. Every piece has a rank among those of its length,
and the plan gives the sequence and offset of every rank.

Ranks need no sort and no shuffle of tokens. The task that cuts a piece numbers it among its own
pieces of that length, and a small table tells where each task's numbers begin.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakeline.llm.scratch import TEXTS, settle
from quakeline.sources.tables import read_table

CAPACITY = 2048
#: Distinct words, of up to so many letters, whose tokens a Python worker remembers.
KNOWN_WORDS, LONGEST_KNOWN = 1_000_000, 40
#: The same where pieces carry their tokens, which take room themselves.
KNOWN_WORDS_WHOLE = 200_000


def pack_documents(
    docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id``. Returns one row per piece: the id
    column, ``piece`` from 0, ``start`` (tokens of the document before it), ``length``,
    ``ids`` (its tokens), ``sequence_id`` and ``offset``; each sequence is filled from 0
    without gaps.

    A null or empty text is one end token. Null and repeated ids are packed like others.
    Other columns of ``docs`` are not read. ``tokenizer_file`` must exist on every node.
    """
    return _packed(docs, id_col, text_col, tokenizer_file, capacity, end_id, False)


def pack_digests(
    docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """As :func:`pack_documents`, with ``ids_crc32`` in place of ``ids``: the CRC-32 of the little-endian 32-bit ids."""
    return _packed(docs, id_col, text_col, tokenizer_file, capacity, end_id, True)


def _packed(docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str, capacity: int, end_id: int, digests: bool) -> DataFrame:
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = settle(_pieces(texts, tokenizer_file, capacity, end_id, digests), "pieces", TEXTS)
    # never more rows than the capacity
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = plan(counts, capacity)

    sizes = pieces.groupBy("length", "task").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("length").orderBy("task")) - F.col("size")
    # never more rows than pieces; Spark broadcasts the table only below its size limit for that
    begins = settle(sizes.select("length", "task", before.alias("before")), "ranks")
    ranked = pieces.join(begins, ["length", "task"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = slots["length"] * (1 << 44) + slots["rank"]
        for whole in batches:
            for first in range(0, len(whole), TEXTS):
                rows = whole.slice(first, TEXTS)
                length, rank = (rows.column(c).to_numpy() for c in ("length", "rank"))
                at = np.searchsorted(keys, length * (1 << 44) + rank, side="right") - 1
                copy, slot = np.divmod(rank - slots["rank"][at], slots["times"][at])
                made = {c: rows.column(c) for c in ("id", "piece", "start", "length")}
                made[content] = rows.column(content) if digests else _unpacked(rows.column(content), length)
                yield pa.RecordBatch.from_pydict(made | {"sequence_id": slots["sequence"][at] + copy, "offset": slots["offset"][at] + slot * length})

    content, kind = ("ids_crc32", "long") if digests else ("ids", "array<int>")
    rank = (F.col("nth") + F.col("before")).alias("rank")
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, {content} {kind}"
    placed = ranked.select("id", "piece", "start", "length", content, rank).mapInArrow(place, schema + ", sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)


def _compact(ids: bytes) -> bytes:
    """32-bit ids in 16 bits each, if all of them fit."""
    wide = np.frombuffer(ids, "<u4")
    return wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else ids


def _unpacked(column: pa.Array, length: np.ndarray) -> pa.Array:
    """Lists of ids from what :func:`_compact` made of them."""
    ids = [np.frombuffer(x, f"<u{len(x) // n}").astype(np.int32) for x, n in zip(column.to_pylist(), length.tolist(), strict=True)]
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *length]), pa.int32()), np.concatenate(ids))


def plan(counts: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Sequences for ``counts`` documents of each length, by best-two-fit.

    A sequence takes the longest document left that fits, again and again. While that
    leaves a gap, its smallest document makes way for two others that together fill the
    gap and its place more tightly. The same pattern then repeats while documents last.

    Returns sorted arrays, one entry per length of a pattern: documents of ``length`` from
    ``rank`` on go to ``sequence`` and the following ones, ``times`` to each from ``offset``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used, sequence = np.zeros(capacity + 1, np.int64), 0
    lengths, slots = np.arange(capacity + 1), []
    while left.any():
        free, taken, gap = left.copy(), Counter(), capacity
        while gap and (fitting := np.flatnonzero(free[: gap + 1])).size:
            length = int(fitting[-1])
            n = min(int(free[length]), gap // length)
            taken[length] += n
            free[length] -= n
            gap -= n * length
        while gap and taken.total() > 1:
            least = min(taken)
            room = gap + least
            largest = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            one = np.flatnonzero(free[:room])
            two = largest[room - one]
            two = np.where((two == one) & (free[one] < 2), largest[np.maximum(one - 1, 0)], two)
            sums = np.where(two > 0, one + two, 0)
            if not len(one) or sums.max() <= least:
                break
            best = int(sums.argmax())
            taken = taken - Counter([least]) + Counter([int(one[best]), int(two[best])])
            free[least] += 1
            free[one[best]] -= 1
            free[two[best]] -= 1
            gap = room - int(sums.max())
        repeats = min(int(left[length]) // n for length, n in taken.items())
        offset = 0
        for length, n in taken.items():
            slots.append((length, used[length], n, sequence, offset))
            used[length] += repeats * n
            left[length] -= repeats * n
            offset += n * length
        sequence += repeats
    columns = np.array(sorted(slots), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "times", "sequence", "offset"), columns, strict=True))


class WordTokenizer(dict):
    """Token ids by word, for a tokenizer that ignores case and white space.

    No token spans a space or a line feed, or a letter and a mark after it. So every distinct
    word is tokenized once, without regard to case and closing marks. A word is remembered as
    written from its second time on, since most distinct words occur once.
    """

    MARKS = ".,;:!?%$&*#"

    def __init__(self, path: str, known: int = KNOWN_WORDS) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known = known
        self.stems: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers."""
        if len(self) > 2 * self.known // 5:
            self.clear()
        if len(self.stems) > 3 * self.known // 5:
            self.stems.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONGEST_KNOWN:
            return self._tokenized(word)
        stem = word.rstrip(self.MARKS)
        lower = stem.lower()
        seen = lower in self.stems
        # special tokens are read as written, and a final capital sigma has two lower-case forms
        if not lower[-1:].isalpha() or "<" in word or "Σ" in word:
            ids, seen = self._tokenized(word), True
        else:
            ids = self._stem(lower)
            if len(stem) < len(word):
                ids += self._stem(word[len(stem) :])
        if seen:
            self[word] = ids
        return ids

    def _stem(self, part: str) -> bytes:
        ids = self.stems.get(part)
        if ids is None:
            ids = self.stems[part] = self._tokenized(part)
        return ids

    def _tokenized(self, part: str) -> bytes:
        return array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()


@lru_cache(1)
def word_tokenizer(path: str, known: int) -> WordTokenizer:
    """The tokenizer of a file, loaded once in a Python process."""
    return WordTokenizer(path, known)


def _pieces(texts: DataFrame, tokenizer_file: str, capacity: int, end_id: int, digests: bool) -> DataFrame:
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # earlier work may have left this process memory that Arrow holds for reuse
        pa.default_memory_pool().release_unused()
        tokenizer = word_tokenizer(tokenizer_file, KNOWN_WORDS if digests else KNOWN_WORDS_WHOLE)
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            of: list[int] = []
            parts: list[bytes] = []
            for n, text in enumerate(batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    length = len(part) // 4
                    rows.append((k, at // 4, length, zlib.crc32(part), seen[length]))
                    seen[length] += 1
                    of.append(n)
                    if not digests:
                        parts.append(_compact(part))
            piece, start, lengths, crc, nth = np.array(rows, np.int64).reshape(-1, 5).T
            made = {"id": batch.column(0).take(pa.array(of, pa.int64())), "piece": pa.array(piece, pa.int32()), "start": start, "length": lengths, "ids_crc32": crc}
            made |= {"task": pa.array([task] * len(rows), pa.int32()), "nth": nth}
            yield pa.RecordBatch.from_pydict(made if digests else made | {"ids": pa.array(parts, pa.binary())})

    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, task int, nth long"
    return texts.mapInArrow(cut, schema if digests else schema + ", ids binary")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all ``documents``, packed into sequences of 2,048 tokens."""
    return pack_digests(read_table(spark, root, "documents"), "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
