import os

from tokenizers import Tokenizer

import corpus_pipeline
from quakeline.sources.tables import read_table


def test_stages_keep_clean_documents_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = read_table(spark, root, "documents")
    labels = {r.doc_id: r for r in read_table(spark, root, "labels").collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns, name
        docs = kept
    left = {r.doc_id: r.text for r in docs.collect()}
    packed = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in packed} == left.keys()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in left.items():
        ids = [t for r in sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece) for t in r.ids]
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    assert len(set(left.values())) == len(left)
    clean = {i for i, r in labels.items() if r.quality == 1 and r.toxic == 0}
    firsts = {min(j for j, t in texts.items() if t == texts[i]) for i in clean}
    assert len(firsts & left.keys()) >= 0.8 * len(firsts)  # the rest are near duplicates


def test_pipeline_of_an_empty_corpus(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = read_table(spark, root, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
        assert docs.collect() == []


def test_repeated_ids_lose_no_text(spark):
    # texts made up for the test; ids 7 and 8 repeat
    words = lambda start: " ".join(f"word{i}" for i in range(start, start + 60))
    rows = [(2, words(0)), (7, words(0) + " more"), (7, words(100)), (8, words(100) + " more"), (8, words(200)), (8, words(200)), (9, None), (9, None), (None, words(300)), (1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(2, words(0)), (7, words(100)), (8, words(200)), (9, None), (None, words(300)), (1, "")], key=str)
