"""The fixed-size id filter."""

from __future__ import annotations

from starsift.llm.tables import probably_in


def test_filter_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("id", "id % 7 AS _other")
    wanted = spark.range(0, 20_000, 10)
    kept = {r.id for r in probably_in(rows, wanted, "id").collect()}
    assert kept >= set(range(0, 20_000, 10)) and len(kept) < 2_020
