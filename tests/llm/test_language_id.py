"""Language profiles: held-out accuracy and defined results for odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from starsift.llm import language_id
from starsift.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_accuracy(spark, sf_dir):
    got = language_id.language_id(spark, sf_dir).where("held_out")
    both = got.join(read_table(spark, sf_dir, "documents").select("doc_id", "lang"), "doc_id")
    right, rows = both.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 100 and right >= 0.98


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog " * 5, "en", "x"), (2, "der hund und die katze " * 5, "de", None),
            (3, None, "en", None), (4, "12 %% --", None, None), (None, "the dog", None, None), (6, "", None, None),
            (1, "the cat and the dog " * 5, "en", "x"), (8, "THE DOG " * 40_000, None, None)]
    got = {(r.doc_id, r.lang_pred) for r in language_id.predictions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, "en"), (2, "de"), (3, "und"), (4, "und"), (None, "en"), (6, "und"), (8, "en")}


def test_no_labels_and_empty_table(spark):
    got = language_id.predictions(spark.createDataFrame([(1, "some words", None, None)], SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(1, False, "und", 0.0)]
    assert language_id.predictions(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bundle_is_the_sum_of_bound_trigrams():
    encoder = language_id.Encoder()
    letter = lambda c: encoder._letters(np.array([ord(c)]))[0].astype(int)
    bind = lambda a, b, c: np.roll(letter(a), 2) * np.roll(letter(b), 1) * letter(c)
    want = bind(" ", "a", "b") + bind("a", "b", " ") + bind("b", " ", "c") + bind(" ", "c", " ") + bind("c", " ", " ")
    got = encoder.bundle(["Ab--1 c!"])[0]
    np.testing.assert_allclose(got, want / np.linalg.norm(want), rtol=1e-5, atol=1e-6)


def test_unlabelled_texts_are_kept(spark):
    rows = [(1, "some words", None, None), (2, "12 %%", None, None), (3, None, None, None), (4, "\u0436", None, None)]
    got = language_id.drop_unidentified(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.doc_id for r in got) == [1, 4]


def test_score_limit_on_held_out_rows(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    rng = random.Random(3)
    noise = [(-i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=300)), None) for i in range(1, 101)]  # made up
    kept = language_id.drop_unidentified(docs.union(spark.createDataFrame(noise, docs.schema)))
    count = lambda rows: rows.where(~language_id.learnable() & F.col("text").rlike(r"\p{L}") & (F.col("doc_id") >= 0)).count()
    assert count(kept) >= 0.995 * count(docs)
    assert kept.where("doc_id < 0").count() <= 5
