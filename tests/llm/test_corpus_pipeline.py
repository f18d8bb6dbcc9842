"""The pipeline as a whole, and each stage's columns."""

from __future__ import annotations

import corpus_pipeline
from starsift.llm.bpe_codec import VOCABULARY, decode_ids
from starsift.llm.vocabularies import vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def test_stages_on_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(60))
    rows = [(1, base, "en", "a", 1, "s"), (2, base, "en", "a", 1, None), (3, base.upper(), None, "b", 1, None),
            (4, "12 34", "en", "a", 1, None), (5, None, None, None, None, None), (6, "another text", "en", "b", 1, "s"),
            (7, base + " end", "en", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == spark.createDataFrame([], SCHEMA).columns
        ids.append({r.doc_id for r in docs.collect()})
    assert ids == [{1, 2, 3, 6, 7}, {2, 3, 6, 7}, {2, 6}, {2, 6}]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    texts = {r.doc_id: bytes(r.decoded).decode() for r in decode_ids(encoded, vocabulary_path(VOCABULARY)).collect()}
    assert texts == {2: base, 6: "another text"}


def test_run(spark, small_dir):
    got = corpus_pipeline.run(spark, small_dir)
    assert got.count() > 100 and "text" not in got.columns
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, small_dir).count() == 0
