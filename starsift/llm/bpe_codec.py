"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

For each prefix of a byte string, the encoding ends in exactly one token.  That token ``t``
is the only one for which the rest of the prefix ends in a token that ``t`` may follow; two
tokens may follow each other if encoding their joined bytes gives them back.  A table of
last tokens therefore grows byte by byte, whatever the length of the string.  Appending
only adds to it.  After an edit, the table is rebuilt from the edited place until as many
entries as the longest token has bytes agree with the old ones; from there the rest holds.

Defined results: a null text is encoded as the empty one, to no ids.  Special tokens are
never produced: their spelling is ordinary text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsift.llm.batches import remembered, replace_column
from starsift.llm.vocabularies import WordMemory, read_ranks, vocabulary_path
from starsift.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
WORDS = 500_000  # words and pairs of tokens that a worker remembers; fewer take less memory and more time


class Remembered(dict):
    """Values of a function, worked out when first asked for; emptied when it gets large."""

    largest = WORDS

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= self.largest:
            self.clear()
        value = self[key] = self.function(key)
        return value


class Codec:
    """Encodes and decodes single strings with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], words: int = WORDS):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        ordered = [self.tokens.get(i, b"") for i in range(max(self.tokens) + 1)]
        self.sizes = np.array([len(t) for t in ordered])
        self.lengths = self.sizes.tolist()  # for single look-ups
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(ordered), np.uint8)
        self.endings = {token[k:] for token in ranks for k in range(len(token))}
        self.follows = Remembered(self._may_follow)
        self.words = WordMemory(self._encode_pieces, b"".join)
        self.follows.largest = self.words.largest = words

    def _merged(self, data: bytes) -> list[int]:
        """The encoding by its definition, for the few bytes of one or two tokens."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            joined = [self.ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
            lowest = min(joined)
            if lowest == 1 << 60:
                break
            i = joined.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _may_follow(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens can be neighbours; the first is -1 at the start of the string."""
        ids = [i for i in pair if i >= 0]
        return self._merged(b"".join(map(self.tokens.__getitem__, ids))) == ids

    def extend(self, last: list[int], data: bytes, stop: int | None = None) -> None:
        """Grow the table ``last`` for prefixes of ``data``, up to ``stop`` bytes."""
        rank_of, follows, endings, sizes = self.ranks.get, self.follows, self.endings, self.lengths
        for end in range(len(last) + 1, (len(data) if stop is None else stop) + 1):
            # Often the new byte just lengthens the last token.
            start = end - 1 - sizes[last[-1]] if last else 0
            token = rank_of(data[start:end])
            if token is not None and follows[last[start - 1] if start else -1, token]:
                last.append(token)
                continue
            for start in range(end - 1, -1, -1):
                part = data[start:end]
                token = rank_of(part)
                if token is not None:
                    if follows[last[start - 1] if start else -1, token]:
                        last.append(token)
                        break
                elif part not in endings:
                    raise ValueError(f"the vocabulary can't encode byte {end - 1}")

    def edit(self, last: list[int], old: bytes, start: int, end: int, new: bytes) -> tuple[list[int], bytes]:
        """The table and bytes after ``old[start:end]`` is replaced by ``new``."""
        data, shift = old[:start] + new + old[end:], len(new) - (end - start)
        table, same = last[:start], 0
        while len(table) < len(data):
            self.extend(table, data, len(table) + 1)
            at = len(table) - 1
            same = same + 1 if at >= start + len(new) and table[at] == last[at - shift] else 0
            if same == self.longest:
                table += last[at - shift + 1:]
        return table, data

    def tokens_of(self, last: list[int]) -> list[int]:
        """The encoding that a table of last tokens stands for."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Encode pieces in order, so that each one keeps the table of what it shares with the last."""
        out, before, last = {}, b"", []
        for piece in sorted(pieces):
            data = piece.encode("utf-8", "replace")
            shared = 0
            for a, b in zip(before, data):
                if a != b:
                    break
                shared += 1
            del last[shared:]
            self.extend(last, data)
            out[piece] = array("i", self.tokens_of(last)).tobytes()
            before = data
        return out

    def encode_all(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text, as 32-bit numbers."""
        return [np.frombuffer(ids, np.int32) for ids in self.words([t or "" for t in texts])]

    def encode(self, text: str | None) -> list[int]:
        return self.encode_all([text])[0].tolist()

    def decode(self, ids: Sequence[int]) -> bytes:
        if not len(ids):
            return b""
        ids = np.asarray(ids)
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        # Each byte's place in the table of all tokens.
        return self.letters[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes()


def _codec(path: str, ranks, words: int = WORDS) -> Codec:
    return remembered((path, words), lambda: Codec(ranks.value, words))


def encode_texts(df: DataFrame, path: str, text_col: str = "text", ids_col: str = "ids", words: int = WORDS) -> DataFrame:
    """``df`` with the token ids of a text column in place of the text."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(path))

    def convert(texts: list[str | None]) -> list[pa.Array]:
        ids = _codec(path, ranks, words).encode_all(texts)
        ends = np.cumsum([0, *map(len, ids)])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))]

    return replace_column(df, text_col, [T.StructField(ids_col, T.ArrayType(T.IntegerType()))], convert, rows=512)


def decode_ids(df: DataFrame, path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``df`` with the bytes that a column of token ids stands for in place of the ids."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(path))

    def convert(ids: list[np.ndarray | None]) -> list[pa.Array]:
        codec = _codec(path, ranks)
        return [pa.array([b"" if x is None else codec.decode(x) for x in ids], pa.binary())]

    return replace_column(df, ids_col, [T.StructField(bytes_col, T.BinaryType())], convert)


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` after encoding and decoding each text."""
    encoded = encode_texts(docs.select("doc_id", "text"), path)
    digests = encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return decode_ids(digests, path).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def token_round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every text of the ``documents`` table encoded, and decoded again, with digests of both."""
    return round_trip(read_table(spark, data_dir, "documents"), vocabulary or vocabulary_path(VOCABULARY))
