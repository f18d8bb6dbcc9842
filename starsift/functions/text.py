"""Text cleaning and tokenising as JVM-side column expressions.

Character classes are spelled out so that Java's regex engine treats text the
way Unicode-aware cleaning does: a word character is a letter, a number or an
underscore; white space is tab to carriage return, U+001C to U+001F, U+0085 and
the Unicode separators.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD_CLASS = r"\p{L}\p{N}_"
SPACE_CLASS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
# Vectoriser tokens: maximal runs of two or more word characters.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
DIGIT_PATTERN = r"\p{Nd}"
NON_WORD_PATTERN = f"[^{WORD_CLASS}{SPACE_CLASS}]"
SPACE_RUN = f"[{SPACE_CLASS}]+"
EDGE_SPACE = f"^[{SPACE_CLASS}]+|[{SPACE_CLASS}]+$"

NEWLINE_MODES = ("space", "delete")


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def analyze_tokens(text) -> Column:
    """The vectoriser's tokens of ``text``, lower-cased, in order with repeats."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def strip_edges(text) -> Column:
    """Trim Unicode white space from both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(text), EDGE_SPACE, "")


def clean_word_chars(text) -> Column:
    """Delete decimal digits, then every character that is neither word nor space."""
    return F.regexp_replace(F.regexp_replace(_col(text), DIGIT_PATTERN, ""), NON_WORD_PATTERN, "")


def normalize_text(text, newlines: str = "space", cap: int | None = None) -> Column:
    """Lower-case, trim, then delete digits and non-word, non-space characters.

    ``newlines`` is 'space' (a newline becomes a space first) or 'delete'.
    ``cap`` limits each of the two deletions to its first ``cap`` matches, the
    behaviour of passing a regex flag where a count was expected.
    """
    if newlines not in NEWLINE_MODES:
        raise ValueError(f"newlines must be one of {NEWLINE_MODES}, got {newlines!r}")
    t = F.regexp_replace(_col(text), "\n", " " if newlines == "space" else "")
    t = strip_edges(F.lower(t))
    if cap is None:
        return clean_word_chars(t)
    return _capped_clean(cap)(t)


_PY_SPACE = "\t-\r\x1c-\x1f\x85"


def _capped_clean(cap: int):
    digits = re.compile(r"\d")
    non_word = re.compile(r"[^\w\s]")

    @F.pandas_udf(T.StringType())
    def capped(s: pd.Series) -> pd.Series:
        def one(v):
            if v is None:
                return None
            return non_word.sub("", digits.sub("", v, count=cap), count=cap)
        return s.map(one)

    return capped


def split_runs(text) -> Column:
    """Split on runs of white space, dropping empty pieces."""
    parts = F.split(_col(text), SPACE_RUN)
    return F.filter(parts, lambda x: x != F.lit(""))


def split_single(text) -> Column:
    """Split on each single space, keeping empty pieces (leading and trailing too)."""
    return F.split(_col(text), " ", -1)


def remove_words(tokens, words: Column) -> Column:
    """Drop tokens found in the array ``words``, keeping order and repeats."""
    return F.filter(_col(tokens), lambda t: ~F.array_contains(words, t))
