import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from quakeline.llm import packing, piece_codec

PIECES = ["a", "the", " ", "  ", "\n", "\t", "é", "梦", "😀", "ing", "▁", "1", "'s", "<s>", "<|endoftext|>", "\u3000", "\r", "\u0301", "Σ", "\x1c", "İ", "É", "The", ".", ",", "!!", "ά", "<|EndOfText|>"]


def made_up_texts(n, seed=0):
    r = random.Random(seed)
    return ["".join(r.choice(PIECES) for _ in range(r.randint(0, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_pieces_equal_those_of_the_library(folder):
    codec = piece_codec.PieceCodec(f"{folder}/piece_bpe_32k.model")
    for text in [*made_up_texts(5000), *(" " * n + "b" for n in range(60)), "x" * 3000]:
        assert codec.encode(text) == codec.model.encode(text), repr(text)


def test_words_once_tokenized_equal_whole_texts(folder):
    words = packing.WordTokenizer(f"{folder}/word_bpe_49k.json")
    for text in made_up_texts(5000, 2):
        assert np.frombuffer(words.encode(text), np.uint32).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_encoded_texts_and_digests(spark, folder):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    rows = [(i, t, "x") for i, t in enumerate([None, "", *made_up_texts(50), "long text " * 20_000])]
    docs = spark.createDataFrame([*rows, rows[5], (None, "a", "x")], "doc_id long, text string, ids string")
    whole = {r.doc_id: r for r in piece_codec.encode_texts(docs, "doc_id", "text", f"{folder}/piece_bpe_32k.model").collect()}
    found = piece_codec.encode_digests(docs, "doc_id", "text", f"{folder}/piece_bpe_32k.model").collect()
    assert len(found) == len(rows) + 2
    found = {r.doc_id: r for r in found}
    for i, text, _ in rows:
        ids = model.encode(text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), model.decode(ids) if ids else "")]
        assert [found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256] == [len(ids), *digests]
        assert (whole[i].ids, whole[i].decoded) == (ids, model.decode(ids) if ids else "")


def test_packed_sequences_hold_every_token_once(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    rows = [(i, t, 0) for i, t in enumerate([None, "", *made_up_texts(300, 1), "many words here " * 500])]
    docs = spark.createDataFrame([*rows, (None, "a b", 0), (None, "a b", 0)], "doc_id long, text string, length int").repartition(3)
    found = packing.pack_digests(docs, "doc_id", "text", f"{folder}/word_bpe_49k.json", capacity=64).collect()
    whole = packing.pack_documents(docs, "doc_id", "text", f"{folder}/word_bpe_49k.json", capacity=64).collect()
    place = lambda r: (r.sequence_id, r.offset, r.length)
    assert sorted(map(place, whole)) == sorted(map(place, found))
    for i, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in own] == [(k, s, min(64, len(ids) - s)) for k, s in enumerate(range(0, len(ids), 64))]
        assert [t for r in sorted((r for r in whole if r.doc_id == i), key=lambda r: r.piece) for t in r.ids] == ids
        assert [r.ids_crc32 for r in own] == [zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in own]
    bins = {}
    for r in found:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in bins.values():
        ends = np.cumsum([0, *(n for _, n in sorted(placed))])
        assert [o for o, _ in sorted(placed)] == ends[:-1].tolist()
        assert ends[-1] <= 64
    assert len(bins) <= 1.03 * sum(r.length for r in found) / 64 + 1


def test_two_documents_replace_the_smallest_where_they_fit_better():
    slots = packing.plan({60: 1, 30: 1, 22: 1, 18: 1}, 100)
    by_length = dict(zip(slots["length"].tolist(), slots["sequence"].tolist(), strict=True))
    assert by_length == {60: 0, 22: 0, 18: 0, 30: 1}


def test_packed_ids_beyond_16_bits(spark, folder):
    docs = spark.createDataFrame([(2**60 + 1, "a b"), (None, "")], "doc_id long, text string")
    found = {r.doc_id: r.ids for r in packing.pack_documents(docs, "doc_id", "text", f"{folder}/word_bpe_49k.json", end_id=70_000).collect()}
    assert found.keys() == {2**60 + 1, None}
    assert {ids[-1] for ids in found.values()} == {70_000}


def test_packing_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, "doc_id", "text", f"{folder}/word_bpe_49k.json").collect() == []
