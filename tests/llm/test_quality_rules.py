"""Quality measures against plain Python, and cutoffs against exact binomial tails."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsift.llm import quality_rules

SPACE = r"[\x20\x09-\x0D]+"


def plain(text):
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered), failed)


def test_measures_match_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a", "a b c", "a b c a b c", "x x x x", "x y　z \u0085", "é😀 " * 60,
             "w1 w2 w3 " * 20_000]
    for _ in range(60):
        words = [rng.choice(["a", "b", "c", "d#", "é", "<E>"]) + str(rng.randrange(rng.choice([2, 9, 99])))
                 for _ in range(rng.randrange(200))]
        texts.append("".join(w + rng.choice([" ", "\n", "  ", "\r\n", "\x0b"]) for w in words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit(None))
    got = {r.doc_id: tuple(r)[1:] for r in quality_rules.measures(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_binomial_tail_is_exact(spark):
    cases = [(0, 100), (3, 2_000), (9, 2_500), (40, 10_000), (900, 200_000)]
    df = spark.createDataFrame(cases, "k long, n long")
    got = df.select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.005).alias("p")).collect()
    log_choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    for k, n, p in got:
        want = math.fsum(math.exp(log_choose(n, i) + i * math.log(0.005) + (n - i) * math.log(0.995))
                         for i in range(k + 1))
        assert p == pytest.approx(want, rel=1e-6)


def labelled(spark, stratum, good, bad):
    shares = [(stratum, True, x) for x in good] + [(stratum, False, x) for x in bad]
    return spark.createDataFrame(shares, "stratum string, good boolean, s double")


def test_cutoffs_separate_where_labels_suffice(spark):
    rows = (labelled(spark, "many", [0.01] * 3000 + [0.3] * 3, [0.2] * 300)
            .union(labelled(spark, "few", [0.01] * 300, [0.2] * 300))
            .union(labelled(spark, None, [0.2] * 3000, [0.2] * 30)))
    found = {r.stratum: r.s for r in quality_rules.safe_cutoffs(rows, ["s"], risk=0.005).collect()}
    assert 0.01 <= found["many"] < 0.2
    assert found["few"] is None  # 300 documents can't show a rate below half a percent
    assert found[None] >= 0.2


def test_verdicts(spark, sf_dir):
    got = quality_rules.quality_rules(spark, sf_dir)
    assert got.where("base_failed AND kept").count() == 0
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    clean = got.where("NOT base_failed").join(labels, "doc_id")
    assert clean.where("kept").count() >= 0.98 * clean.count()


def test_rules_catch_bad_documents_in_every_language_with_enough_labels(spark):
    words = lambda i, end: " ".join(f"w{(i * 7 + k) % 997}{end if k % 3 == 0 else ''}" for k in range(60))
    rows = [(i, words(i, "##$" if i % 5 == 0 else ""), lang) for n, lang in enumerate(("aa", "bb")) for i in range(n * 1000, n * 1000 + 600)]
    docs = spark.createDataFrame([*rows, (5000, words(1, "##$"), "cc"), (5001, words(1, "##$"), "aa")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i, *_ in rows], "doc_id long, quality int")
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judge(docs, labels).collect()}
    assert not any(failed for failed, _ in got.values())
    assert all(got[i][1] == (i % 5 > 0) for i, *_ in rows)
    assert got[5000][1] and not got[5001][1]  # no labels say anything about the third language


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, stratum string, kept string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.judge(docs, labels).count() == 0
    one = spark.createDataFrame([(1, "w " * 60, None, "x", "y")], docs.schema)
    assert [r.kept for r in quality_rules.judge(one, labels).collect()] == [False]
    words = " ".join(map(str, range(60)))
    one = spark.createDataFrame([(None, words, None, "x", "y"), (1, words, None, "x", "y")], docs.schema)
    assert [r.kept for r in quality_rules.judge(one, labels).collect()] == [True, True]
