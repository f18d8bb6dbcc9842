"""Compare a Spark query's rows with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["review_corpus", "review_dump", "index_pages", "model_scores", "run_ledger",
          "stop_words", "lemma_lexicon"]


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def same_rows(spark_rows, sql_rows, digits: int = 6) -> tuple[bool, str]:
    a = Counter(tuple(norm(x, digits) for x in r) for r in spark_rows)
    b = Counter(tuple(norm(x, digits) for x in r) for r in sql_rows)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, f"{sum(a.values())} vs {sum(b.values())} rows; spark only {only_a}; sql only {only_b}"
