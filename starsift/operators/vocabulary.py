"""Vocabularies and sparse text features as long tables.

A document's features are rows ``(doc ids..., term, value)``.  Counting
happens inside each document's row right after tokenising, so the count needs
no shuffle and no memory beyond the document; vocabulary statistics
are partial-then-final aggregates, so a term in every document costs no more
than any other.  A vocabulary of up to ``SHIPPED_TERMS`` terms is sent to every
executor, so the long tables stay where their documents are; with a larger one
they are shuffled to it and back (``join_terms``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.ordinal import with_ordinal

# Some 50 MB for a term with a few numbers.
SHIPPED_TERMS = 500_000


def doc_terms(docs: DataFrame, id_cols: list[str], tokens_col: str = "tokens") -> DataFrame:
    """Term counts per document: ``(id_cols..., term, count)``.

    Each document's tokens are sorted and counted inside its own row, so no task holds a table
    of the terms of many documents, which would not fit its memory.
    """
    ordered = docs.select(*id_cols, F.sort_array(tokens_col).alias("_sorted"))
    places = F.transform("_sorted", lambda term, at: F.struct(term.alias("term"), at.alias("at")))
    # Where each term begins; it ends where the next one begins.
    begins = F.filter(places, lambda e: (e["at"] == 0) | (e["term"] != F.get(F.col("_sorted"), e["at"] - 1)))
    runs = ordered.select(*id_cols, F.size("_sorted").alias("_size"), begins.alias("_runs"))
    return runs.select(*id_cols, F.inline(F.transform("_runs", lambda e, i: F.struct(
        e["term"].alias("term"),
        (F.coalesce(F.get(F.col("_runs"), i + 1)["at"], F.col("_size")) - e["at"]).cast("long").alias("count")))))


def fit_vocabulary(train_terms: DataFrame, with_ids: bool = True) -> DataFrame:
    """Every training term with df (documents containing it) and cf (occurrences).

    With ``with_ids`` the terms are numbered 0..V-1 in code-point order.
    """
    vocab = train_terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"),
                                            F.sum("count").cast("long").alias("cf"))
    if not with_ids:
        return vocab
    return with_ordinal(vocab, ["term"], "term_id").select("term", F.col("term_id").cast("int"), "df", "cf")


def top_vocabulary(vocab: DataFrame, k: int) -> DataFrame:
    """The ``k`` terms of highest cf (ties by term), renumbered alphabetically.

    The result has at most ``k`` rows, so numbering it with a plain window is safe.
    """
    top = vocab.orderBy(F.desc("cf"), F.asc("term")).limit(k)
    return top.withColumn("term_id", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))


def with_idf(vocab: DataFrame, n_docs: int) -> DataFrame:
    """Smoothed IDF: ``ln((1 + n) / (1 + df)) + 1``."""
    return vocab.withColumn("idf", F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0)) + 1.0)


def join_terms(terms: DataFrame, table: DataFrame, id_cols: list[str], *columns: str | Column,
               group: str | None = None) -> DataFrame:
    """``columns`` of each row of ``terms`` whose term is in ``table`` (one row per term, or per ``group`` and term).

    The rows lie by document (``id_cols``) if ``terms`` did, so sums by document need no shuffle
    of their own.
    """
    keys = [group, "term"] if group else ["term"]
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    if table.count() <= SHIPPED_TERMS:
        return terms.join(F.broadcast(table), keys).select(*columns)
    return terms.join(table, keys).select(*columns).repartition(*id_cols)


def restrict(terms: DataFrame, vocab: DataFrame) -> DataFrame:
    """Keep only vocabulary terms; unseen terms are dropped."""
    return terms.join(vocab.select("term"), "term", "left_semi")


def tfidf_weights(terms: DataFrame, vocab_idf: DataFrame, id_cols: list[str]) -> DataFrame:
    """``count * idf`` scaled to unit L2 norm per document: ``(ids..., term, weight)``."""
    raw = join_terms(terms, vocab_idf.select("term", "idf"), id_cols,
                     *terms.columns, (F.col("count") * F.col("idf")).alias("weight"))
    w = Window.partitionBy(*id_cols)
    return (raw.withColumn("_norm", F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(w)))
               .withColumn("weight", F.col("weight") / F.col("_norm"))
               .drop("_norm"))


def count_rows(df: DataFrame) -> int:
    """Row count as a driver scalar (a single number, always safe to collect)."""
    return int(df.count())
