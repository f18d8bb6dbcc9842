"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  Three letters in a row are bound
into one vector: the first two are rotated by their distance to the last, and all three
are multiplied.  A text is the bundle (sum) of its trigram vectors, a language is the
bundle of its texts, and a text gets the language whose bundle has the largest cosine.

Letters are what Unicode calls letters, in lower case; whatever lies between words counts
as one blank.  Profiles are sums over all labelled rows, kept in whole numbers so that
they don't depend on how the rows were dealt out.

Defined results: a null text, or one without a letter, gets ``und`` and score 0; so does
every text when no row is labelled.  Equal cosines go to the first language by name.
Rows without an id are scored but not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsift.llm.batches import remembered, replace_column
from starsift.session import ship_package
from starsift.sources.tables import read_table

DIMENSIONS = 1024
UNKNOWN = "und"
# Chance alone gives cosines that spread by 1 / sqrt(DIMENSIONS), about 0.03, around 0.
LEAST_SCORE = 0.1
# The score of a text in its own language grows with the root of its length before it levels off.
LEVEL_LETTERS = 100
# Bundles are scaled to this length before they are summed in whole numbers.
UNIT = 1 << 20

_TEXTS = 64  # texts bundled in one matrix product
_GRAMS = 8192  # trigram vectors held at once
_BITS = 21  # of a code point


class Encoder:
    """Bundles texts into vectors; holds the vectors of the letters seen so far."""

    def __init__(self):
        self.is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        self.row = np.full(0x110000, -1, np.int32)
        self.vectors = np.empty((0, DIMENSIONS), np.int8)

    def _letters(self, codes: np.ndarray) -> np.ndarray:
        new = np.unique(codes[self.row[codes] < 0])
        if len(new):
            self.row[new] = len(self.vectors) + np.arange(len(new))
            drawn = [np.random.default_rng(int(c)).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1 for c in new]
            self.vectors = np.vstack([self.vectors, np.array(drawn, np.int8)])
        return self.vectors[self.row[codes]]

    def trigrams(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct trigrams of a text, packed into 64 bits, and how often each occurs."""
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
        letter = self.is_letter[codes]
        if not letter.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        follows = np.concatenate([[False], letter[:-1]])
        codes = np.where(letter, codes, 32)[letter | follows].astype(np.int64)
        codes = np.concatenate([[32], codes, [32]])
        return np.unique((codes[:-2] << 2 * _BITS) | (codes[1:-1] << _BITS) | codes[2:], return_counts=True)

    def bundle(self, texts: list[str | None]) -> np.ndarray:
        """One vector of length 1 for each text, or zeros for a text without letters."""
        counted = [self.trigrams(t) for t in texts]
        grams, at = np.unique(np.concatenate([g for g, _ in counted]), return_inverse=True)
        owner = np.repeat(np.arange(len(texts)), [len(g) for g, _ in counted])
        times = np.concatenate([n for _, n in counted])
        out = np.zeros((len(texts), DIMENSIONS), np.float32)
        for start in range(0, len(grams), _GRAMS):
            part = grams[start:start + _GRAMS]
            bound = np.roll(self._letters(part >> 2 * _BITS), 2, axis=1)
            bound *= np.roll(self._letters((part >> _BITS) & ((1 << _BITS) - 1)), 1, axis=1)
            bound *= self._letters(part & ((1 << _BITS) - 1))
            inside = (at >= start) & (at < start + len(part))
            share = np.zeros((len(texts), len(part)), np.float32)
            share[owner[inside], at[inside] - start] = times[inside]
            out += share @ bound.astype(np.float32)
        length = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, length, out=out, where=length > 0)


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), _TEXTS):
            yield batch.iloc[start:start + _TEXTS]


def fit_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The profile of each language: one vector per language is all that reaches the driver."""
    ship_package(labelled.sparkSession)

    def bundles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, sums = remembered("letters", Encoder), {}
        for part in _parts(batches):
            vectors = np.rint(encoder.bundle(list(part["text"])) * UNIT).astype(np.int64)
            langs = part["lang"].to_numpy()
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0)
        yield pd.DataFrame({"lang": pd.Series(list(sums), dtype=object),
                            "bundle": pd.Series(list(sums.values()), dtype=object)})

    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"),
                                                              F.col(lang_col).alias("lang"))
    sums = (rows.mapInPandas(bundles, "lang string, bundle array<long>")
            .select("lang", F.posexplode("bundle").alias("at", "value"))
            .groupBy("lang", "at").agg(F.sum(F.col("value").cast("double")).alias("value")))
    found = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("v")).collect()
    profiles = {r["lang"]: np.array([x["value"] for x in r["v"]]) for r in found}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(profiles.items()) if v.any()}


def predict(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """The other columns of ``docs`` with ``lang_pred`` and ``score`` in place of the text."""
    names = [*profiles, UNKNOWN]
    matrix = np.array([*profiles.values(), np.zeros(DIMENSIONS)], np.float32).T
    languages = max(1, len(profiles))

    def convert(texts: list[str | None]) -> list[pa.Array]:
        vectors = remembered("letters", Encoder).bundle(texts)
        cosine = (vectors @ matrix).astype(np.float64)
        best = cosine[:, :languages].argmax(axis=1)
        best[~vectors.any(axis=1)] = len(names) - 1
        score = cosine[np.arange(len(best)), best].clip(0, 1)
        return [pa.array([names[i] for i in best], pa.string()), pa.array(score)]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return replace_column(docs, text_col, fields, convert, rows=_TEXTS)


def learnable() -> Column:
    """False for the quarter of the rows that is held out, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language can't be told.

    Those are texts without a letter, and those that score below a limit: ``LEAST_SCORE`` for
    long texts, and less for short ones, as their scores are lower in any language.  If no row
    is labelled, every text with a letter stays.
    """
    profiles = fit_profiles(docs.where(learnable()))
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    letters = F.length(F.regexp_replace("doc.text", r"\P{L}+", ""))
    limit = F.sqrt(letters / (letters + LEVEL_LETTERS)) * LEAST_SCORE
    return predict(whole, profiles).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= limit)).select("doc.*")


def predictions(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``: languages learned from three quarters of the rows.

    The labels of the quarter held out are never read.
    """
    profiles = fit_profiles(docs.where(learnable()))
    return predict(docs.select("doc_id", (~F.coalesce(learnable(), F.lit(True))).alias("held_out"), "text"), profiles)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every row of the ``documents`` table."""
    return predictions(read_table(spark, data_dir, "documents"))
