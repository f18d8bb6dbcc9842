"""Deterministic row hashing for reproducible sampling and splitting.

``h(seed, key)`` is the first 15 hex digits of ``md5(seed + ':' + key)`` read as
a 64-bit integer.  It depends only on the row's key, never on partitioning or
row order, so every split and sample is identical on any cluster layout and is
easy to restate in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def h(seed, key) -> Column:
    """Hash of ``seed:key`` as a non-negative long (60 bits)."""
    seed_col = F.lit(str(seed)) if not isinstance(seed, Column) else seed
    key_col = key if isinstance(key, Column) else F.col(key)
    digest = F.md5(F.concat(seed_col, F.lit(":"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def bucket(seed, key, buckets: int = 10000) -> Column:
    """``h(seed, key) % buckets``: a uniform bucket number in [0, buckets)."""
    return F.pmod(h(seed, key), F.lit(buckets))
