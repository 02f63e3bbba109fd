"""Encode and decode texts with a merge-type sentencepiece model, by backtracking.

An encoding by merges is the one sequence of pieces in which every piece, and every pair
of neighbours, would come out of the merges unchanged. So it can be found from the left:
take the longest piece at a position that is compatible with the piece before it, step
back where none is, and remember positions that led nowhere in a bitfield. An Aho-Corasick
automaton lists the pieces at every position in one pass over the word.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakeline.sources.tables import read_table

SPACE = "▁"
#: Encoded words that a Python worker remembers.
KNOWN_WORDS = 900_000


class PieceCodec(dict):
    """Encoder and decoder for one model file, equal to the sentencepiece library's.

    Holds the ids of the words met so far, so that each distinct word is encoded once.
    """

    MARKS = ".,"

    def __init__(self, model_file: str) -> None:
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.get_piece_size())
        ordinary = [i for i in ids if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i))]
        self.ids = {self.model.id_to_piece(i): i for i in ordinary}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.chars = {c for piece in self.ids for c in piece}
        # merges never cross a boundary that no piece contains: before a space mark that follows
        # another character, and around a character outside all pieces
        if "\n" in self.chars or any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("the model has pieces that span words")
        self.marks_apart = not any(a.isalpha() and b in self.MARKS for piece in self.ids for a, b in zip(piece, piece[1:], strict=False))
        self.compatible = lru_cache(1 << 18)(self._compatible)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()

    def merged(self, text: str) -> list[str]:
        """Pieces that the merges make of a short text: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -float("inf")) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -float("inf"):
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, left: str, right: str) -> bool:
        return self.merged(left + right) == [left, right]

    def encode_run(self, run: str) -> list[str]:
        """Pieces of a run of characters that the model knows."""
        at_start: list[list[int]] = [[] for _ in run]
        for end, length in self.automaton.iter(run):
            at_start[end + 1 - length].append(end + 1)
        failed, taken, ends = 0, [0], []
        options = [at_start[0]]
        tries = [len(at_start[0])]
        while True:
            position = taken[-1]
            if position == len(run):
                return ends
            while tries[-1]:
                tries[-1] -= 1
                end = options[-1][tries[-1]]
                piece = run[position:end]
                if not failed >> end & 1 and (not ends or self.compatible(ends[-1], piece)):
                    ends.append(piece)
                    taken.append(end)
                    options.append(at_start[end] if end < len(run) else [])
                    tries.append(len(options[-1]))
                    break
            else:
                failed |= 1 << position
                taken.pop(), options.pop(), tries.pop()
                if not ends:
                    raise ValueError(f"no encoding of {run!r}")
                ends.pop()

    def __missing__(self, word: str) -> tuple[int, ...]:
        stem = word.rstrip(self.MARKS) if self.marks_apart else word
        if len(stem) < len(word) and stem[-1:].isalpha():
            ids = self[stem] + self[word[len(stem) :]]
        elif self.chars.issuperset(word):
            ids = tuple([self.ids[piece] for piece in self.encode_run(word)])
        else:
            ids = self._with_unknown(word)
        self[word] = ids
        return ids

    def _with_unknown(self, word: str) -> tuple[int, ...]:
        """Ids of a word in which a character outside all pieces becomes its UTF-8 bytes."""
        out: list[int] = []
        start = 0
        for i, c in enumerate(word + "\n"):
            if c not in self.chars:
                if start < i:
                    out += [self.ids[piece] for piece in self.encode_run(word[start:i])]
                if i < len(word):
                    out += [self.bytes[b] for b in c.encode()]
                start = i + 1
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without begin and end marks."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        words = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
        return list(chain.from_iterable(map(self.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


#: A line feed alone, or space marks and what follows up to the next one.
WORD = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")


@lru_cache(1)
def codec(model_file: str) -> PieceCodec:
    """The codec of a file, loaded once in a Python process."""
    return PieceCodec(model_file)


def encode_texts(docs: DataFrame, id_col: str, text_col: str, model_file: str) -> DataFrame:
    """Return ``(id, ids, decoded)``: the piece ids of each whole text, and their decoding.

    A null or empty text has no ids and decodes to an empty text. Rows stay as they are:
    null and repeated ids are kept, and other columns are not read. ``model_file`` must
    exist on every node.
    """
    return _encoded(docs, id_col, text_col, model_file, False)


def encode_digests(docs: DataFrame, id_col: str, text_col: str, model_file: str) -> DataFrame:
    """As :func:`encode_texts`, with digests made in place of the long columns.

    Returns the id column, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded text in UTF-8), both in lower-case hex.
    """
    return _encoded(docs, id_col, text_col, model_file, True)


def _encoded(docs: DataFrame, id_col: str, text_col: str, model_file: str, digests: bool) -> DataFrame:
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        decimal = [str(i) for i in range(pieces.model.get_piece_size())]
        for whole in batches:
            for at in range(0, len(whole), 200):
                batch = whole.slice(at, 200)
                ids = [pieces.encode(text.as_py() or "") for text in batch.column(1)]
                decoded = [pieces.decode(x) if x else "" for x in ids]
                if digests:
                    made = {"n_tokens": pa.array(map(len, ids), pa.int64()), "ids_sha256": [sha(",".join([decimal[i] for i in x])) for x in ids], "decoded_sha256": [*map(sha, decoded)]}
                else:
                    made = {"ids": pa.array(ids, pa.list_(pa.int32())), "decoded": decoded}
                yield pa.RecordBatch.from_pydict({"id": batch.column(0)} | made)

    made = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return texts.mapInArrow(encode, f"id {texts.schema['id'].dataType.simpleString()}, {made}").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all ``documents``, encoded to pieces and decoded again."""
    return encode_digests(read_table(spark, root, "documents"), "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
