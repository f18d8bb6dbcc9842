"""Sentiment labels derived from star ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLASS_NAMES = ["negative", "neutral", "positive"]
PROB_COLS = ["p_negative", "p_neutral", "p_positive"]


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def label_zero_based(overall="overall", base: int = 0) -> Column:
    """Exact stars 1 and 2 give ``base``, 3 gives ``base+1``, 4 and 5 ``base+2``; else null."""
    o = _col(overall)
    return (F.when(o.isin(1.0, 2.0), F.lit(base))
            .when(o == 3.0, F.lit(base + 1))
            .when(o.isin(4.0, 5.0), F.lit(base + 2))
            .cast("int"))


def label_signed(overall="overall") -> Column:
    """1 above three stars, -1 below, 0 otherwise (a null rating falls to 0)."""
    o = _col(overall)
    return F.when(o > 3, F.lit(1)).when(o < 3, F.lit(-1)).otherwise(F.lit(0)).cast("int")


def label_named(overall="overall") -> Column:
    """'negative' for at most two stars, 'neutral' for three, 'positive' for four or more."""
    o = _col(overall)
    return (F.when(o <= 2, F.lit("negative"))
            .when(o == 3, F.lit("neutral"))
            .when(o >= 4, F.lit("positive")))


def combine_text(first, second, sep: str = " ") -> Column:
    """Join two texts; null when either is null (unlike ``concat_ws``)."""
    return F.concat(_col(first), F.lit(sep), _col(second))
