"""Parsing landed JSON review lines into the typed twelve-field review table.

Each raw line is parsed once into a VARIANT (``try_parse_json``), so type
checks and field extraction are native expressions with no per-row Python.
A line is good when, after trimming, it is exactly one JSON object whose
present values have the declared JSON types; everything else goes to the
quarantine with its raw text.  Re-delivered files and repeated lines collapse
on the key ``(src_file, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.sources.tables import REVIEW_FIELDS

KEY = ["src_file", "line_no"]
LANDING_ORDER = ["landed_at", "line"]
JSON_SPACE = r"^[ \t\n\r]+|[ \t\n\r]+$"
# A JSON string literal, written with possessive quantifiers so long texts do not recurse.
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
STRING_FIELDS = ["reviewTime", "reviewerID", "asin", "reviewerName", "reviewText", "summary", "vote"]
SORTED_FIELDS = sorted(REVIEW_FIELDS)

DUMP_COLUMNS = ["src_file", "line_no", "category"] + REVIEW_FIELDS + ["absent_keys"]


def _vtype(x: Column) -> Column:
    return F.schema_of_variant(x)


def _one_object_only(trimmed: Column) -> Column:
    """True when nothing but white space follows the first top-level JSON value."""
    skeleton = F.regexp_replace(F.regexp_replace(trimmed, JSON_STRING, "s"), r"\s+", "")
    brackets = F.regexp_replace(skeleton, r"[^\[\]{}]", "")
    scan = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("d"), F.lit(False).alias("closed"), F.lit(False).alias("junk")),
        lambda acc, c: F.struct(
            (acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1)).alias("d"),
            (acc["closed"] | ((acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1)) == 0)).alias("closed"),
            (acc["junk"] | acc["closed"]).alias("junk")))
    return F.endswith(skeleton, F.lit("}")) & ~scan["junk"]


def parse_lines(raw: DataFrame) -> DataFrame:
    """Add the parsed fields, ``absent_keys`` and a ``good`` flag to raw dump rows."""
    trimmed = F.regexp_replace(F.col("line"), JSON_SPACE, "")
    df = raw.withColumn("_t", trimmed).withColumn("_v", F.try_parse_json(F.col("_t")))
    v = F.col("_v")
    fields = {name: F.try_variant_get(v, f"$.{name}", "variant") for name in REVIEW_FIELDS}
    for name, val in fields.items():
        df = df.withColumn(f"_f_{name}", val)
    t = {name: _vtype(F.col(f"_f_{name}")) for name in REVIEW_FIELDS}
    nul = lambda name: F.col(f"_f_{name}").isNull() | (t[name] == "VOID")
    ok = [F.col("_v").isNotNull(), _vtype(v).startswith("OBJECT"), _one_object_only(F.col("_t"))]
    ok.append(nul("overall") | t["overall"].isin(*INT_TYPES, "DOUBLE", "FLOAT")
              | t["overall"].startswith("DECIMAL"))
    ok.append(nul("verified") | (t["verified"] == "BOOLEAN"))
    ok.append(nul("unixReviewTime") | t["unixReviewTime"].isin(*INT_TYPES))
    for name in STRING_FIELDS:
        ok.append(nul(name) | (t[name] == "STRING"))
    style_map = F.try_variant_get(F.col("_f_style"), "$", "map<string,variant>")
    ok.append(nul("style") | (t["style"].startswith("OBJECT")
                              & F.forall(F.map_values(style_map),
                                         lambda x: x.isNull() | _vtype(x).isin("STRING", "VOID"))))
    image_arr = F.try_variant_get(F.col("_f_image"), "$", "array<variant>")
    ok.append(nul("image") | (t["image"].startswith("ARRAY")
                              & F.forall(image_arr, lambda x: x.isNull() | _vtype(x).isin("STRING", "VOID"))))
    good = ok[0]
    for cond in ok[1:]:
        good = good & F.coalesce(cond, F.lit(False))
    typed = {
        "overall": F.try_variant_get(F.col("_f_overall"), "$", "double"),
        "verified": F.try_variant_get(F.col("_f_verified"), "$", "boolean"),
        "unixReviewTime": F.try_variant_get(F.col("_f_unixReviewTime"), "$", "bigint"),
        "style": F.try_variant_get(F.col("_f_style"), "$", "map<string,string>"),
        "image": F.try_variant_get(F.col("_f_image"), "$", "array<string>"),
    }
    for name in STRING_FIELDS:
        typed[name] = F.try_variant_get(F.col(f"_f_{name}"), "$", "string")
    absent = F.array_compact(F.array(*[F.when(F.col(f"_f_{k}").isNull(), F.lit(k)) for k in SORTED_FIELDS]))
    return df.select(
        *raw.columns,
        F.coalesce(good, F.lit(False)).alias("good"),
        F.substring_index(F.col("src_file"), "_5/", 1).alias("category"),
        *[typed[name].alias(name) for name in REVIEW_FIELDS],
        absent.alias("absent_keys"))


def distinct_lines(dump: DataFrame) -> DataFrame:
    """One raw row per (src_file, line_no): re-delivered files and repeats load once."""
    return dump.select(*KEY, "line").dropDuplicates(KEY)


def parse_dump(dump: DataFrame) -> DataFrame:
    """Distinct keys of the dump, parsed; keeps the ``good`` flag and raw line."""
    return parse_lines(distinct_lines(dump))


def first_good_copies(landed: DataFrame) -> DataFrame:
    """The parsed reviews of landed lines, one for each key: the good copy that landed first."""
    copies = landed.groupBy(*KEY, "line").agg(F.min("landed_at").alias("landed_at"))
    place = F.row_number().over(Window.partitionBy(*KEY).orderBy(*LANDING_ORDER))
    return parse_lines(copies).where("good").withColumn("_place", place).where("_place = 1").drop("_place", "good")


def good_reviews(parsed: DataFrame) -> DataFrame:
    """Typed rows of the lines that parsed."""
    return parsed.where(F.col("good")).select(*DUMP_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Bad lines, once per key, with their raw text."""
    return parsed.where(~F.col("good")).select(*KEY, "line")
