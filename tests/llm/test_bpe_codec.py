"""The codec against the tiktoken library, exact round trips, appends and edits."""

from __future__ import annotations

import hashlib
import random

import pytest
import tiktoken

from starsift.llm import bpe_codec
from starsift.llm.vocabularies import SPLIT_PATTERN, read_ranks, vocabulary_path

TEXTS = ["", None, "Hello  world's\n\n end ", " " * 300, "a" * 5_000, "<|endoftext|>", "naïve 北京市 ١٢٣ 👩‍👩‍👧 é",
         "\x1c\x1d x\x85y z 　 ", "\x00\x07", " a  b\n c \td 's e", "x\n y", "a ", "ABCdef123___---===" * 40, "x" * 127 + " " + "=" * 500]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(bpe_codec.VOCABULARY))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equal_to_the_library(ranks, library):
    codec, rng = bpe_codec.Codec(ranks), random.Random(5)
    noise = ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0x2FF), rng.randrange(0xD7FF)]))
                     for _ in range(rng.randrange(400))) for _ in range(150)]
    for text in [*TEXTS, *noise, "".join(rng.choices("abcdefgh", k=4_000))]:
        ids = codec.encode(text)
        assert ids == library.encode_ordinary(text or "")
        assert codec.decode(ids) == (text or "").encode()


def test_appends_and_edits_equal_a_fresh_encoding(ranks):
    codec, rng = bpe_codec.Codec(ranks), random.Random(6)
    draw = lambda n: bytes(rng.choices(b"theandion ", k=n))
    for _ in range(60):
        data, table = draw(rng.randrange(1, 700)), []
        codec.extend(table, data)
        data += draw(20)
        codec.extend(table, data)
        start = rng.randrange(len(data))
        end = min(len(data), start + rng.randrange(12))
        table, data = codec.edit(table, data, start, end, draw(rng.randrange(12)))
        fresh = []
        codec.extend(fresh, data)
        assert table == fresh and codec.decode(codec.tokens_of(table)) == data


def test_digests_of_each_row(spark, library):
    rows = [(i, t, i, None) for i, t in enumerate(TEXTS)] + [(None, "no id", 0, None), (0, "", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long, decoded string")
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for doc_id, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        want.append((doc_id, len(ids), sha(" ".join(map(str, ids)).encode()), sha((text or "").encode())))
    got = bpe_codec.round_trip(docs, vocabulary_path(bpe_codec.VOCABULARY)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe_codec.round_trip(docs, vocabulary_path(bpe_codec.VOCABULARY)).count() == 0
