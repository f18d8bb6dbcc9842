"""Incremental ingest of landed review lines with Structured Streaming.

Landed dump files (``src_file, line_no, landed_at, line``) are read as a file
stream, so Spark's checkpoint records which files are done and a restarted
query resumes after the last committed micro-batch.  Each micro-batch is parsed
exactly as the batch ingest parses a whole dump, and then upserted on the key
``(src_file, line_no)``:

* keys already present in the target (or the quarantine) are skipped, so a
  re-delivered file or a replayed line changes nothing;
* new keys are written to a folder named after the micro-batch id.  A batch
  that is replayed after a failure overwrites its own folder and only its
  own, and earlier batches are read with ``batch_id < current``, so every key
  is written exactly once however often the query stops and restarts.

The targets are laid out by source file, in a fixed number of parts.  Only lines
of the same file can repeat, so a batch reads just the parts of its own files,
however much was loaded before.

No watermark is used: a line that lands days after the rest of its file is
simply a new key and is always accepted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsift.sources.review_dump import DUMP_COLUMNS, KEY, good_reviews, parse_dump, quarantine

LANDED_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TABLES = ("reviews", "quarantine")
LOADED_KEYS = "src_file string, line_no long, part int, batch_id long"
PARTS = 1024


def part_of(src_file: str = "src_file") -> Column:
    """The part of a target that holds a source file's lines."""
    return F.pmod(F.crc32(F.col(src_file).cast("binary")), F.lit(PARTS)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows to its own folder, laid out by source file."""
    rows = rows.withColumn("part", part_of()).repartition("part")
    rows.write.mode("overwrite").partitionBy("part").parquet(f"{path}/batch_id={batch_id}")


def loaded_part(spark: SparkSession, path: str, schema: str, batch: DataFrame, batch_id: int) -> DataFrame | None:
    """What earlier batches wrote for the source files of ``batch``; None before the first one."""
    if not _exists(spark, path):
        return None
    # At most ``PARTS`` numbers.
    parts = [r[0] for r in batch.select(part_of()).distinct().collect()]
    # A declared schema: a first write that was stopped leaves a folder without data files.
    return spark.read.schema(schema).parquet(path).where((F.col("batch_id") < batch_id) & F.col("part").isin(parts))


class KeyedUpsert:
    """``foreachBatch`` sink: parse a micro-batch and append only keys not yet loaded."""

    def __init__(self, target_dir: str):
        self.target_dir = target_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_dump(batch).persist(StorageLevel.MEMORY_AND_DISK)
        outputs = {"reviews": good_reviews(parsed), "quarantine": quarantine(parsed)}
        earlier = [loaded_part(spark, f"{self.target_dir}/{name}", LOADED_KEYS, batch, batch_id) for name in TABLES]
        for table, rows in outputs.items():
            for loaded in earlier:
                if loaded is not None:
                    rows = rows.join(loaded.select(*KEY), KEY, "left_anti")
            write_batch(rows, f"{self.target_dir}/{table}", batch_id)
        parsed.unpersist()


def landed_stream(spark: SparkSession, landing_path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed dump files as a stream, oldest file first."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path)


def run_stream(spark: SparkSession, landing_path: str, sink: Callable[[DataFrame, int], None], checkpoint_dir: str,
               max_files_per_trigger: int | None = None) -> None:
    """Hand everything landed so far to ``sink`` in micro-batches, then stop."""
    query = (landed_stream(spark, landing_path, max_files_per_trigger)
             .writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def run_ingest(spark: SparkSession, landing_path: str, target_dir: str, checkpoint_dir: str,
               max_files_per_trigger: int | None = None) -> None:
    """Load everything landed so far, then stop; progress is kept in ``checkpoint_dir``."""
    run_stream(spark, landing_path, KeyedUpsert(target_dir), checkpoint_dir, max_files_per_trigger)


def ingested_reviews(spark: SparkSession, target_dir: str) -> DataFrame:
    """The target review table: one row per good key loaded so far."""
    return spark.read.parquet(f"{target_dir.rstrip('/')}/reviews").select(*DUMP_COLUMNS)


def ingested_quarantine(spark: SparkSession, target_dir: str) -> DataFrame:
    """The quarantined lines: one row per bad key with its raw text."""
    return spark.read.parquet(f"{target_dir.rstrip('/')}/quarantine").select(*KEY, "line")
