"""Dense positions in a global sort order, without a single-partition window.

``Window.orderBy`` with no partition funnels every row through one task.  Here
rows are range-partitioned and sorted, the result is checkpointed so the
partition layout is fixed, and each row's position is its partition's offset
(a prefix sum over one count per partition) plus its index inside the
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.session import checkpoint_dir


def with_ordinal(df: DataFrame, order_cols: list, name: str,
                 partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_cols`` order.

    ``order_cols`` holds names (ascending) or sort expressions such as ``F.desc(c)``.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so a plain window and a broadcast are safe.
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), "_pid")
                  .withColumn(name, F.col("_off") + local)
                  .drop("_pid", "_pos", "_off"))


def rank_within(df: DataFrame, group_col: str, order_cols: list, name: str) -> DataFrame:
    """0-based rank of each row inside its ``group_col`` group, in ``order_cols`` order.

    Works for a handful of huge groups (say, three sentiment classes) where a
    window partitioned by the group would run as a handful of tasks: the global
    ordinal over (group, order...) minus the group's first ordinal.
    """
    ranked = with_ordinal(df, [group_col] + list(order_cols), "_ord")
    starts = ranked.groupBy(group_col).agg(F.min("_ord").alias("_start"))
    # One row per group value; the groups here are class labels, a bounded set.
    return (ranked.join(F.broadcast(starts), group_col)
                  .withColumn(name, (F.col("_ord") - F.col("_start")).cast("long"))
                  .drop("_ord", "_start"))
