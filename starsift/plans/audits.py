"""Audits of reviews, labels and landed files, judged by what was not used to judge them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.hashing import h
from starsift.functions.labels import combine_text, label_zero_based
from starsift.functions.text import analyze_tokens
from starsift.operators import metrics
from starsift.operators.held_out import held_out_scores
from starsift.operators.naive_bayes import CLASSES
from starsift.operators.vocabulary import doc_terms
from starsift.plans.common import IDS, prepared
from starsift.sources.catalog import extract_catalog
from starsift.sources.review_dump import KEY, first_good_copies, parse_lines
from starsift.sources.tables import REVIEW_FIELDS, read_table


def mislabelled(docs: DataFrame, folds: int = 5, seed: str = "42") -> DataFrame:
    """Prepared reviews whose predicted class isn't their own, with the margin between both.

    Each fold is judged by a naive Bayes model of the others.  Folds go by the tokens, so equal
    texts are always in the same one.
    """
    tokens = analyze_tokens("text")
    rows = docs.select(*IDS, "class", tokens.alias("tokens"), F.lit(1).alias("copies")).withColumn(
        "fold", F.pmod(h(seed, F.array_join("tokens", " ")), F.lit(folds))).persist(StorageLevel.MEMORY_AND_DISK)
    terms = doc_terms(rows, [*IDS, "fold", "class", "copies"])
    scored = held_out_scores(rows.drop("tokens"), terms, IDS, "fold")
    joint = F.array(*[F.col(f"score{c}") for c in CLASSES])
    return scored.where(F.col("prediction") != F.col("class")).select(
        *IDS, F.col("class").alias("label"), "prediction",
        (F.get(joint, F.col("prediction")) - F.get(joint, F.col("class"))).alias("margin"))


def find_mislabelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose text speaks against their stars."""
    return mislabelled(prepared(spark, data_dir))


def category_transfer(reviews: DataFrame) -> DataFrame:
    """How well a model of all other categories does on each category.

    ``reviews`` has the category and the twelve review fields.  A review that several
    categories have is never trained on for any of them.
    """
    alike = F.to_json(F.struct(*[F.array_sort(F.map_entries("style")).alias(c) if c == "style" else F.col(c)
                                 for c in REVIEW_FIELDS]), {"ignoreNullFields": "false"})
    rows = reviews.select("category", F.sha2(alike, 256).alias("row"), label_zero_based("overall").alias("class"),
                          combine_text("summary", "reviewText").alias("text")).where("class IS NOT NULL AND text IS NOT NULL")
    rows = rows.dropDuplicates(["category", "row"])
    copies = rows.groupBy("row").agg(F.count("*").alias("copies"))
    docs = rows.join(copies, "row").persist(StorageLevel.MEMORY_AND_DISK)
    ids = ["row", "category"]
    terms = doc_terms(docs.withColumn("tokens", analyze_tokens("text")), [*ids, "class", "copies"])
    scored = held_out_scores(docs.drop("text"), terms, ids, "category").withColumnRenamed("class", "label")
    found = metrics.summary_metrics(scored, ["category"])
    sizes = scored.groupBy("category").agg(F.first("n_train").cast("long").alias("n_train"),
                                           F.avg((F.col("label") == 2).cast("double")).alias("baseline_accuracy"))
    trained = F.col("n_train") > 0
    return found.join(sizes, "category").select(
        "category", "n_train", F.col("n").cast("long").alias("n_test"), F.when(trained, F.col("accuracy")).alias("accuracy"),
        F.when(trained, F.col("macro_f1")).alias("macro_f1"), "baseline_accuracy")


def category_transfer_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment models on landed categories that they have never seen."""
    return category_transfer(first_good_copies(read_table(spark, data_dir, "review_dump")))


ENDING = "_5.json.gz"


def reconcile(pages: DataFrame, dump: DataFrame) -> DataFrame:
    """Per category, the reviews that the newest index page lists and those that landed."""
    small = extract_catalog(pages).where("dataset = 'small'").join(pages.select("page_id", "fetched_at"), "page_id")
    newest = small.agg(F.max(F.struct("fetched_at", "page_id")).alias("newest")).select("newest.page_id")
    file = F.substring_index("url", "/", -1)
    number = F.regexp_replace(F.regexp_extract("size", r"\d[\d,]*", 0), ",", "")
    listing = (small.join(newest, "page_id").where(F.endswith(file, F.lit(ENDING)))
               .select(F.substring(file, F.lit(1), F.length(file) - len(ENDING)).alias("category"), "row_no",
                       number.try_cast("long").alias("listed"))
               .groupBy("category").agg(F.min_by(F.struct("listed"), "row_no").alias("first"))
               .select("category", "first.listed"))
    lines = parse_lines(dump.select(*KEY, "line").distinct()).groupBy("category", *KEY).agg(F.max("good").alias("good"))
    landed = lines.groupBy("category").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    good = F.coalesce("good", F.lit(0))
    return listing.join(landed, "category", "full").select(
        "category", "listed", good.alias("good"), F.coalesce("bad", F.lit(0)).alias("bad"), (F.col("listed") - good).alias("missing"))


def reconcile_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the landed files hold as many reviews as the index page lists."""
    return reconcile(read_table(spark, data_dir, "index_pages"), read_table(spark, data_dir, "review_dump"))
