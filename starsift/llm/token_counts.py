"""Token counts of texts by merging whole batches of words at once.

The pre-tokens of a batch that weren't counted before lie end to end in one array, a
ragged batch.  In every round each sequence looks up its lowest-ranked pair of neighbours
and merges all its occurrences, from the left; symbols that survive when no pair can be
merged are the tokens.  Only counts are kept, so no ids are ever listed.

Defined results: a null text counts as the empty one, with no bytes and no tokens.  The
spelling of a special token inside a text is one token, as the tokenizers library has it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsift.llm.batches import remembered, replace_column
from starsift.llm.vocabularies import WordMemory, read_merges, vocabulary_path
from starsift.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

_NEVER = np.int64(1) << 40  # the rank of a pair that is not merged


class Counter:
    """Counts tokens with one vocabulary."""

    together = 4_000_000  # bytes merged in one batch

    def __init__(self, byte_ids: list[int], merges: list[tuple[int, int, int]], special: list[str]):
        self.byte_ids = np.array(byte_ids, np.int64)
        table = np.array(merges, np.int64)
        pairs = (table[:, 0] << 32) | table[:, 1]
        order = np.argsort(pairs)
        self.pairs, self.ranks, self.joined = pairs[order], order, table[:, 2]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words = WordMemory(self._count_pieces, sum)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], _NEVER)

    def merge(self, sequences: list[bytes]) -> np.ndarray:
        """How many symbols each byte string, none of them empty, is merged into."""
        counts = np.array([len(s) for s in sequences])
        symbols = self.byte_ids[np.frombuffer(b"".join(sequences), np.uint8)]
        active, lengths = np.arange(len(sequences)), counts.copy()
        last = np.cumsum(lengths) - 1
        # rank[i] is that of symbols i and i + 1; a sequence's last symbol has no right neighbour.
        rank = np.append(self._rank(symbols[:-1], symbols[1:]), _NEVER)
        rank[last] = _NEVER
        while len(active):
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(rank, starts)
            counts[active] = lengths
            going = lowest < _NEVER
            if not going.all():
                inside = np.repeat(going, lengths)
                symbols, rank = symbols[inside], rank[inside]
                active, lengths, lowest = active[going], lengths[going], lowest[going]
                if not len(active):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, lengths))
            # In a run like "aaa" the pairs overlap: take every other one from its left end.
            run = np.cumsum(np.concatenate([[True], np.diff(at) > 1]))
            first = np.concatenate([[0], np.flatnonzero(np.diff(run)) + 1])
            at = at[(np.arange(len(at)) - first[run - 1]) % 2 == 0]
            owner = np.searchsorted(np.cumsum(lengths), at, side="right")
            symbols[at] = self.joined[rank[at]]
            ends = np.zeros(len(symbols), bool)
            ends[np.cumsum(lengths) - 1] = True
            ends[at] = ends[at + 1]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            at -= np.arange(len(at))
            symbols, rank, ends = symbols[stays], rank[stays], ends[stays]
            lengths = lengths - np.bincount(owner, minlength=len(lengths))
            # Only pairs with a new symbol have a new rank.
            changed = np.unique(np.concatenate([at, at[at > 0] - 1]))
            right = np.minimum(changed + 1, len(symbols) - 1)
            rank[changed] = np.where(ends[changed], _NEVER, self._rank(symbols[changed], symbols[right]))
        return counts

    def _count_pieces(self, pieces: set[str]) -> dict[str, int]:
        ordered, start, out = sorted(pieces, key=len), 0, {}
        while start < len(ordered):
            end, held = start, 0
            while end < len(ordered) and held < self.together:
                held += len(ordered[end])
                end += 1
            part = ordered[start:end]
            out.update(zip(part, self.merge([p.encode("utf-8", "replace") for p in part]).tolist()))
            start = end
        return out

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        parts = [self.special.split(t) if self.special else [t] for t in texts]
        counts = iter(self.words([x for p in parts for x in p]))
        return [len(p) - 1 + sum(next(counts) for _ in p) for p in parts]


def count_tokens(df: DataFrame, path: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens of a text column in place of the text."""
    tables = df.sparkSession.sparkContext.broadcast(read_merges(path))

    def convert(texts: list[str | None]) -> list[pa.Array]:
        counter = remembered(path, lambda: Counter(*tables.value))
        return [pa.array(counter.count([t or "" for t in texts]), pa.int64())]

    return replace_column(df, text_col, [T.StructField(count_col, T.LongType())], convert, rows=1024)


def token_lengths(docs: DataFrame, path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row."""
    texts = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return count_tokens(texts, path).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """How many tokens each text of the ``documents`` table has, and which exceed the limit."""
    return token_lengths(read_table(spark, data_dir, "documents"), vocabulary or vocabulary_path(VOCABULARY))
