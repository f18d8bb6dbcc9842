"""Near-duplicate documents by a multi-index join of MinHash signatures.

A document's set holds its distinct five-word shingles.  Its signature is
``CHUNKS * WIDTH`` MinHash values of 16 bits.  If two signatures differ in at most
``2 * CHUNKS - 1`` values, then by the pigeonhole principle some chunk differs in at
most one; so each chunk is filed once per value left out, and such a pair always
meets under some key.  Two sets with similarity 0.85 miss each other with a
probability of about 2e-5 (each of six chunks would need two or more differences).

Documents that meet are compared on their full sets.  All documents under one key go
to the group named by the smallest id there, so members of a dense cluster share very
few groups.  A group too large for one task is dealt into blocks, and each pair of
blocks is a task of its own.  A task reports which documents are connected, never all
pairs, and skips pairs already connected.  Equal sets are collapsed before any of this.

Defined results: a text without words (or null) has no shingles and links with nothing.
With one to four words the whole sequence is the only shingle.  A row without an id can
join only rows with the same set.  Repeated rows get the same answer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsift.llm.batches import remembered, replace_column
from starsift.llm.components import connected_components
from starsift.llm.tables import probably_in, stored
from starsift.session import ship_package
from starsift.sources.tables import read_table

SHINGLE_WORDS = 5
CHUNKS, WIDTH = 6, 5
# Links need 100 * intersection >= PERCENT * union.
PERCENT = 85
# Shingles of one block of a group; a task holds two blocks.
BLOCK_SHINGLES = 1_000_000

SIGNED = [T.StructField("n_shingles", T.LongType()), T.StructField("set_hash", T.BinaryType()),
          T.StructField("keys", T.ArrayType(T.LongType()))]

_U = np.uint64
_MIX = _U(0xBF58476D1CE4E5B9)
_STEP = [_U(pow(0x9E3779B97F4A7C15, k, 1 << 64)) for k in range(SHINGLE_WORDS)]
_HASHES = np.random.default_rng(20).integers(0, 1 << 63, CHUNKS * WIDTH, dtype=np.uint64) * _U(2) + _U(1)


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes."""

    largest = 200_000  # words whose hash is kept

    def __init__(self):
        self.words: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        # bytes.lower and bytes.split know exactly A-Z and the ASCII white space.
        words = (text or "").encode("utf-8", "replace").lower().split()
        if len(words) < SHINGLE_WORDS:
            return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], dtype=np.uint64)
        known = self.words
        if len(known) > self.largest:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        ids = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        n = len(ids) - SHINGLE_WORDS + 1
        mixed = ids[:n].copy()
        for k in range(1, SHINGLE_WORDS):
            mixed += ids[k:n + k] * _STEP[k]
        mixed ^= mixed >> _U(31)
        mixed *= _MIX
        mixed ^= mixed >> _U(29)
        return np.unique(mixed)


def signature_keys(shingles: np.ndarray) -> list[int]:
    """The keys of a set: every chunk of its signature with each one value left out."""
    low = np.empty(len(_HASHES), np.uint64)
    for i, factor in enumerate(_HASHES):
        low[i] = (shingles * factor).min()
    values = (low >> _U(24)).astype(np.uint16).reshape(CHUNKS, WIDTH)
    return [xxhash.xxh64_intdigest(np.delete(chunk, left_out).tobytes(), seed=c * WIDTH + left_out) - (1 << 63)
            for c, chunk in enumerate(values) for left_out in range(WIDTH)]


def _sign(texts: list[str | None]) -> list[pa.Array]:
    sets = list(map(remembered("shingles", Shingler), texts))
    return [pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            pa.array([signature_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64()))]


def _connect(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
    """Connected documents of one task: each id with the smallest id it is connected to here."""
    _, first, second = key
    docs = docs.drop_duplicates("id").sort_values("id", ignore_index=True)
    sets = list(map(remembered("shingles", Shingler), docs["text"]))
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int64)
    held = np.zeros(flat.max() + 1, np.uint8)
    block = docs["block"].to_numpy()
    root = np.arange(len(docs))
    for i in range(len(docs) - 1):
        # Later documents that could reach the threshold and aren't connected with i yet.
        rest = np.arange(i + 1, len(docs))
        small, large = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
        rest = rest[(root[rest] != root[i]) & (100 * small >= PERCENT * large)
                    & ((first == second) | (block[rest] != block[i]))]
        if not len(rest):
            continue
        own = flat[starts[i]:starts[i] + sizes[i]]
        held[own] = 1
        ends = np.cumsum(sizes[rest])
        at = np.arange(ends[-1]) + np.repeat(starts[rest] - (ends - sizes[rest]), sizes[rest])
        common = np.add.reduceat(held[flat[at]], ends - sizes[rest], dtype=np.int64)
        held[own] = 0
        linked = rest[100 * common >= PERCENT * (sizes[i] + sizes[rest] - common)]
        if len(linked):
            joined = np.unique(np.append(root[linked], root[i]))
            root[np.isin(root, joined)] = joined[0]
    ids = docs["id"].to_numpy()
    moved = root != np.arange(len(docs))
    return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """``id, group, first, second, block``: the tasks in which each document is compared."""
    keys = sets.select("id", "n_shingles", F.explode("keys").alias("key"))
    shared = (keys.groupBy("key").agg(F.min("id").alias("group"), F.max("id").alias("last"))
              .where(F.col("group") < F.col("last")).drop("last"))
    members = stored(keys.join(shared, "key").select("group", "id", "n_shingles").distinct(), "near-groups")
    blocks = (members.groupBy("group").agg(F.sum("n_shingles").alias("held"))
              .select("group", F.ceil(F.col("held") / BLOCK_SHINGLES).alias("blocks")))
    dealt = (members.join(blocks, "group")
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    return dealt.select("id", "group", F.least("block", "other").alias("first"),
                        F.greatest("block", "other").alias("second"), "block")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` for every row of ``docs``."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(replace_column(texts, "text", SIGNED, _sign), "near-signatures")
    # One document stands for all with the same set.
    sets = (signed.where("n_shingles > 0").groupBy("set_hash")
            .agg(F.min("id").alias("id"), F.min("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")))
    tasks = _candidate_groups(sets.where("id IS NOT NULL"))
    links = stored(tasks.join(probably_in(texts, tasks, "id"), "id").groupBy("group", "first", "second")
                   .applyInPandas(_connect, "a long, b long"), "near-links")
    found = connected_components(links)
    stands = (sets.join(found, "id", "left")
              .select("set_hash", F.coalesce("component", "id").alias("component")))
    return (signed.drop("keys").join(stands, "set_hash", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group, that with the smallest id.

    Rows without an id can't be named, so they all stay.
    """
    groups = near_groups(docs, id_col, text_col)
    dropped = groups.where(~F.col("kept")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies in the ``documents`` table; the smallest id of each stays."""
    return near_groups(read_table(spark, data_dir, "documents"))
