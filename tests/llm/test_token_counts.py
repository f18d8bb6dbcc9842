"""Token counts against the tokenizers library."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from starsift.llm import token_counts
from starsift.llm.vocabularies import read_merges, vocabulary_path

TEXTS = ["", None, "Hello  world's\n\n end ", " " * 300, "a" * 5_001, "x<|endoftext|> y<|endoftext|><|endoftext|>",
         "naïve 北京市 ١٢٣ 👩‍👩‍👧 é", "\x1c\x1d x\x85y z 　 ", "\x00\x07", " a  b\n c \td 's e", "x\n y", "a ", "ABCdef123___---===" * 40, "aaa aaaa aaaaa"]


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(token_counts.VOCABULARY)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_equal_to_the_library(path, library):
    counter, rng = token_counts.Counter(*read_merges(path)), random.Random(5)
    noise = ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0x2FF), rng.randrange(0xD7FF)]))
                     for _ in range(rng.randrange(400))) for _ in range(150)]
    texts = [t or "" for t in TEXTS] + noise + ["".join(rng.choices("abcdefgh", k=20_000))]
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counter.count(texts) == want
    counter.together = 50  # many small batches
    counter.words.words.clear()
    assert counter.count(texts) == want


def test_rows(spark, path, library):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (0, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    want = []
    for doc_id, text, _ in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want.append((doc_id, len((text or "").encode()), n, n > 512))
    got = token_counts.token_lengths(docs, path).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert token_counts.token_lengths(docs.limit(0), path).count() == 0
