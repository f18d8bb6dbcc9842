"""Shared intermediate tables of the training-data operators.

Lineage is cut by writing Parquet under the session's ``spark.checkpoint.dir``,
which the driver and every executor can reach, so a lost executor costs only its
running tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.session import checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name in the shared storage; nothing is created yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and return the table read back."""
    spark = df.sparkSession
    path = shared_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Bits of the id filter: 16 MB in 4,096 bitmaps, whatever the number of ids.
FILTER_BITS = 27


def probably_in(df: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``df`` without most rows whose ``column`` is not in ``wanted``; no wanted row is lost.

    Run before a join that would shuffle wide rows.  The filter has a fixed size, so it can
    be broadcast; with more than about a hundred million wanted ids it lets more rows pass.
    """
    hashed = F.xxhash64(column).bitwiseAND((1 << FILTER_BITS) - 1)
    bits = (wanted.select(hashed.alias("h"))
            .groupBy(F.bitmap_bucket_number("h").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("h")).alias("_bits")))
    placed = df.withColumn("_bucket", F.bitmap_bucket_number(hashed)).withColumn("_at", F.bitmap_bit_position(hashed))
    is_set = F.expr("shiftright(cast(conv(hex(substring(_bits, cast(_at div 8 AS int) + 1, 1)), 16, 10) AS int),"
                    " cast(_at % 8 AS int)) & 1 = 1")
    return placed.join(F.broadcast(bits), "_bucket").where(is_set).select(*df.columns)
