"""Exact deduplication through an extendible-hash index kept on shared files.

Each distinct text is one entry of the index: its 64-bit key, its SHA-256, the
largest id that has it and how many rows do.  The directory maps the leading bits
of a key (a *slot*) to a bucket.  A bucket that holds more entries than allowed is
split by looking at one more bit, and the directory doubles whenever the deepest
bucket needs a bit it doesn't have yet.  Owner tasks write the buckets as ranges of
keys, in one folder for each bucket.  A lookup goes from a key's slot to its bucket, and reads
only the buckets that some key leads to; so a later batch can be held against the index at the
cost of the buckets it hits.

Texts are grouped by key *and* bytes, so different texts with one key become
separate entries, chained under that key.  Copies are summed in the task that reads
them before anything moves: a text that a third of all rows share crosses the
network once per task.

Defined results: a null text counts as the empty text.  Rows without an id lose to
any row with one; in a group where no row has an id, ``keep_id`` is null and all its
rows are kept.  Repeated rows count one by one in ``group_size``.  An empty table
gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.tables import shared_folder, stored
from starsift.sources.tables import read_table

# The directory never has more than 2 ** MAX_DEPTH slots, whatever the corpus.
MAX_DEPTH = 16
BUCKET_ENTRIES = 1_000_000


@dataclass(frozen=True)
class HashIndex:
    """The two tables of an index: slots with their buckets, and the entries."""

    directory: DataFrame
    entries: DataFrame


def text_key(text: Column) -> Column:
    """The 64-bit key under which a text is filed."""
    return F.xxhash64(text)


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH)


def directory_of(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Slots ``slot, depth, bucket`` after all splits, one row per slot in use.

    Doubling splits a bucket until it holds at most ``bucket_entries``, so the depth
    of a slot is the smallest number of leading bits whose bucket is not overfull.
    All depths are counted in one pass over the histogram of slots.
    """
    slots = entries.groupBy(_slot(F.col("key")).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    depths = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth"))
    depths = depths.withColumn("prefix", F.expr(f"shiftright(slot, {MAX_DEPTH} - depth)"))
    full = depths.groupBy("depth", "prefix").agg(F.sum("n").alias("held"))
    fits = (F.col("held") <= bucket_entries) | (F.col("depth") == MAX_DEPTH)
    chosen = (depths.join(full, ["depth", "prefix"]).where(fits)
              .groupBy("slot").agg(F.min("depth").alias("depth")))
    # A bucket is named by the first slot it covers, which keeps buckets in key order.
    first = F.expr(f"shiftleft(shiftright(slot, {MAX_DEPTH} - depth), {MAX_DEPTH} - depth)")
    return chosen.select("slot", "depth", first.alias("bucket"))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                key=text_key, bucket_entries: int = BUCKET_ENTRIES) -> HashIndex:
    """Index every distinct text of ``docs`` on shared files."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    chains = (docs.select(F.col(id_col).alias("id"), text.alias("body"))
              .groupBy(key(F.col("body")).alias("key"), "body")
              .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("key", F.unhex(F.sha2("body", 256)).alias("digest"), "keep_id", "group_size"))
    chains = stored(chains, "dedup-chains")
    directory = stored(directory_of(chains, bucket_entries), "dedup-directory")
    path = shared_folder(spark, "dedup-buckets")
    owned = (chains.withColumn("slot", _slot(F.col("key"))).join(directory, "slot")
             .select("bucket", *chains.columns)
             .repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"))
    owned.write.partitionBy("bucket").parquet(path)
    return HashIndex(directory, spark.read.schema(owned.schema).parquet(path))


def look_up(docs: DataFrame, index: HashIndex, id_col: str = "doc_id", text_col: str = "text",
            key=text_key) -> DataFrame:
    """The id of every row whose text is in the index, with ``keep_id, group_size, kept, text_sha256``.

    Only ids, keys and digests are shuffled; a hot text makes a skewed partition of a
    plain join, which Spark splits.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(F.col(id_col), key(text).alias("key"), F.unhex(F.sha2(text, 256)).alias("digest")),
                  "dedup-rows")
    # The directory has at most 2 ** MAX_DEPTH rows, and there are no more buckets than that.
    placed = rows.withColumn("slot", _slot(F.col("key"))).join(F.broadcast(index.directory.select("slot", "bucket")), "slot")
    hit = [r[0] for r in placed.select("bucket").distinct().collect()]
    return (placed.join(index.entries.where(F.col("bucket").isin(hit)), ["bucket", "key", "digest"])
            .select(id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays."""
    return look_up(docs, build_index(docs, id_col, text_col), id_col, text_col)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns kept.

    Rows repeated with one id and one text come out once.
    """
    index = build_index(docs, id_col, text_col)
    stays = index.entries.select(F.struct(F.col("keep_id").alias("id"), "key", "digest").alias("_entry"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    entry = F.struct(F.col(id_col).alias("id"), text_key(text).alias("key"),
                     F.unhex(F.sha2(text, 256)).alias("digest"))
    # The join's partitioning also serves the removal of repeated rows.
    return docs.withColumn("_entry", entry).join(stays, "_entry").dropDuplicates(["_entry"]).drop("_entry")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies in the ``documents`` table: the row with the largest id of each group stays."""
    return mark_copies(read_table(spark, data_dir, "documents"))


# What the job returns, for one row per document; written for small tables.
EXACT_DEDUP_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""
