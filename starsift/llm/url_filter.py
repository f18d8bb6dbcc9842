"""URL filter: which listed rule covers a URL, by Bloom filter cascades instead of joins.

A rule is a host and the start of a path, such as ``example.org/es/``; it covers the host and
all its subdomains.  So a URL is covered if one of its *keys*, an end of its host with a start
of its path, is on the list.  The longest such rule decides; a URL without one is allowed.

A cascade answers whether a key is listed.  Its first Bloom filter holds the listed keys.  Some
other keys of the corpus pass it by chance, and the second filter holds exactly those; the
third holds the listed keys that pass the second, and so on until none is left.  Since every
key of the corpus was tried, the answers for these URLs are exact.  For URLs outside the corpus
about one in 65,000 keys is taken for listed.

A cascade is sent to all tasks.  A list too long for one cascade of ``max_bits`` is cut into
parts by the keys' hashes, and the URLs are judged by one part after the other.

Defined results: a null URL, or one without ``://``, has an empty host and path and no rule.
Of two rules of equal length the one with the longer host decides, and a rule that is both
allowed and blocked blocks.  Rules without a host or path count as empty ones; repeated rules
count once.  Repeated URLs are judged each, and without rules all are allowed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.tables import stored
from starsift.session import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FIRST_RATE = 2.0**-16  # share of unlisted keys that pass the first filter
NEXT_RATE = 0.5
MAX_BITS = 2**30  # 128 MB
CHUNK_BITS = 2**15  # what one of Spark's bitmaps holds


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of a URL, both empty if it has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.translate(host, ".", "")) + 1


@dataclass(frozen=True)
class Level:
    """One Bloom filter of a cascade; its number makes its hashes independent of the others'."""

    number: int
    bits: np.ndarray
    hashes: int

    def has(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether keys, given by two hashes each, pass the filter."""
        places = _places(self.number, len(self.bits) * 8, self.hashes, first, second)
        return (self.bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).all(axis=1)


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """64-bit values with every bit spread over all others (the SplitMix64 finaliser)."""
    x = values.astype(np.int64).view(np.uint64) + np.uint64((2 * seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _places(number: int, size: int, hashes: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bits of keys in a filter, one row for each key."""
    steps = np.arange(1, hashes + 1, dtype=np.uint64)
    values = _mixed(first, number)[:, None] + steps * (_mixed(second, number) | np.uint64(1))[:, None]
    return (values % np.uint64(size)).astype(np.int64)


def _bloom_filter(keys: DataFrame, number: int, rate: float) -> Level:
    """A filter of ``keys`` (``first, second``) that lets others pass at ``rate``."""
    hashes = max(1, round(-math.log2(rate)))
    needed = max(1, keys.count()) * hashes / math.log(2)
    size = math.ceil(needed / CHUNK_BITS) * CHUNK_BITS

    @F.pandas_udf("array<long>")
    def places(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(list(_places(number, size, hashes, first.to_numpy(), second.to_numpy()) + 1))

    # Bitmaps count positions from 1; there are size / CHUNK_BITS of them.
    chunks = (keys.select(F.explode(places("first", "second")).alias("at"))
              .groupBy(F.bitmap_bucket_number("at").alias("chunk"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")))
    bits = np.zeros(size // 8, np.uint8)
    for row in chunks.toLocalIterator():
        start = (row["chunk"] - 1) * CHUNK_BITS // 8
        bits[start:start + CHUNK_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return Level(number, bits, hashes)


def _passes(level: Level, keys: DataFrame) -> Column:
    """Whether the rows of ``keys`` pass a filter."""
    shared = keys.sparkSession.sparkContext.broadcast(level)

    @F.pandas_udf("boolean")
    def passes(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(shared.value.has(first.to_numpy(), second.to_numpy()))

    return passes("first", "second")


class Cascade:
    """Exact membership of a list, for all keys of the corpus it was built over."""

    def __init__(self, listed: DataFrame, corpus: DataFrame):
        """Both tables hold two hashes of each key, ``first, second``; ``corpus`` may repeat keys."""
        self.levels: list[Level] = []
        held, others = listed, corpus
        while True:
            level = _bloom_filter(held, len(self.levels), NEXT_RATE if self.levels else FIRST_RATE)
            self.levels.append(level)
            wrong = stored(others.where(_passes(level, others)).distinct()
                           .join(held, ["first", "second"], "left_anti"), "cascade-level")
            if wrong.isEmpty():
                return
            held, others = wrong, held

    def has(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether keys are listed: they are if they pass an odd number of filters in a row."""
        passed, left = np.zeros(len(first), int), np.arange(len(first))
        for level in self.levels:
            left = left[level.has(first[left], second[left])]
            passed[left] += 1
        return passed % 2 == 1


def _hashes(keys: Column) -> tuple[Column, Column]:
    return (F.transform(keys, lambda k: F.xxhash64(k)), F.transform(keys, lambda k: F.xxhash64(k, F.lit(1))))


def _first_listed(cascade: Cascade, urls: DataFrame) -> Column:
    """The place of the first listed key in the arrays ``first, second``, from 1; null if none is."""
    shared = urls.sparkSession.sparkContext.broadcast(cascade)

    @F.pandas_udf("int")
    def first_listed(first: pd.Series, second: pd.Series) -> pd.Series:
        sizes = first.map(len).to_numpy()
        owners = np.repeat(np.arange(len(first)), sizes)
        places = np.arange(len(owners)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
        none = np.zeros(0, np.int64)
        listed = shared.value.has(np.concatenate([none, *first]), np.concatenate([none, *second]))
        found, at = np.unique(owners[listed], return_index=True)
        return pd.Series(places[listed][at], found, "Int32").reindex(range(len(first)))

    return first_listed("first", "second")


def _with_keys(urls: DataFrame, shapes: list[tuple[int, int]]) -> DataFrame:
    """``urls`` with the ``keys`` that a rule could equal, longest first, and their hashes.

    ``shapes`` are the rules' numbers of host labels and lengths of path.
    """
    shape = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(length).alias("length")) for n, length in shapes])
    fitting = F.filter(shape, lambda s: (s["labels"] <= _labels(F.col("host"))) & (s["length"] <= F.length("path")))
    keys = F.transform(fitting, lambda s: F.struct(
        F.call_function("substring_index", "host", F.lit("."), -s["labels"]).alias("host"),
        F.substring(F.col("path"), F.lit(1), s["length"]).alias("path")))
    ranked = F.array_sort(F.transform(keys, lambda k: F.struct(
        (-F.length(k["host"]) - F.length(k["path"])).alias("a"), (-F.length(k["host"])).alias("b"),
        F.concat(k["host"], k["path"]).alias("key"))))
    first, second = _hashes(F.col("keys"))
    return urls.withColumn("keys", ranked["key"]).withColumn("first", first).withColumn("second", second)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               max_bits: int = MAX_BITS) -> DataFrame:
    """``id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``host, path, verdict``, the verdict being ``allow`` or ``block``.
    """
    ship_package(pages.sparkSession)
    host = F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER)
    path = F.coalesce("path", F.lit(""))
    keyed = stored(rules.select(host.alias("host"), path.alias("path"), "verdict").select(
        _labels(F.col("host")).alias("labels"), F.length("path").alias("length"), "verdict",
        F.xxhash64(F.concat("host", "path")).alias("first"),
        F.xxhash64(F.concat("host", "path"), F.lit(1)).alias("second")).distinct(), "url-rules")
    # One row for each number of host labels and length of path among the rules.
    shapes = sorted(map(tuple, keyed.select("labels", "length").distinct().collect()))
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    if not shapes:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    bits_per_key = -math.log2(FIRST_RATE) / math.log(2)
    parts = math.ceil(keyed.count() * bits_per_key / max_bits)

    corpus = _with_keys(urls, shapes).select(F.explode(F.arrays_zip("first", "second")).alias("k")).select("k.*")
    best = urls.withColumn("allow", F.lit(None).cast("int")).withColumn("block", F.lit(None).cast("int"))
    for part in range(parts):
        if part:
            best = stored(best, "url-verdicts")  # so that a task holds the cascades of one part
        judged = _with_keys(best, shapes)
        for verdict in ("allow", "block"):
            listed = keyed.where((F.col("verdict") == verdict) & (F.pmod("second", F.lit(parts)) == part))
            cascade = Cascade(listed.select("first", "second"), corpus)
            judged = judged.withColumn(verdict, F.least(verdict, _first_listed(cascade, urls)))
        best = judged.select(*best.columns)
    at = F.least("allow", "block")
    return _with_keys(best, shapes).select(
        id_col, "host", "path", F.get("keys", at - 1).alias("rule"),
        F.when(F.col("block") == at, "block").otherwise("allow").alias("verdict"))
