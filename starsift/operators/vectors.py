"""MLlib feature vectors built from a fitted vocabulary.

With a vocabulary of any size, vectors are put together from long tables of term weights
(``as_vectors``).  A vectoriser that is to be saved with its model, or has a capped vocabulary, is an ordinary ``PipelineModel``: the same token expression as
the long tables (a ``SQLTransformer``), ``CountVectorizerModel`` over the
vocabulary in term_id order, and for TF-IDF an ``ElementwiseProduct`` with the
IDF vector followed by an L2 ``Normalizer``.  Only the vocabulary (model-sized
state, size-checked) is collected, exactly as a fitted vectoriser holds it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct, Normalizer,
                                SQLTransformer)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsift.functions.text import TOKEN_PATTERN
from starsift.session import output_dir

MAX_VOCABULARY = 5_000_000


def tokenizer_stage(text_col: str, tokens_col: str) -> SQLTransformer:
    """Vectoriser tokens of ``text_col`` (lower-cased runs of 2+ word characters)."""
    pattern = TOKEN_PATTERN.replace("\\", "\\\\")
    return SQLTransformer(statement=(
        f"SELECT *, regexp_extract_all(lower({text_col}), '{pattern}', 0) AS {tokens_col} FROM __THIS__"))


def collect_vocabulary(vocab: DataFrame, with_idf: bool) -> tuple[list[str], list[float]]:
    """Terms in term_id order (and their IDF), with a size check."""
    cols = ["term_id", "term"] + (["idf"] if with_idf else [])
    rows = vocab.select(*cols).orderBy("term_id").limit(MAX_VOCABULARY + 1).collect()
    if len(rows) > MAX_VOCABULARY:
        raise ValueError("vocabulary too large for a vector model; cap it with top_vocabulary")
    return [r["term"] for r in rows], [float(r["idf"]) for r in rows] if with_idf else []


def vectorizer(vocab: DataFrame, kind: str = "tfidf", text_col: str = "text",
               out_col: str = "features") -> PipelineModel:
    """A fitted vectoriser from ``vocab`` (term, term_id[, idf]): 'counts' or 'tfidf'."""
    if kind not in ("counts", "tfidf"):
        raise ValueError(f"vectorizer must be 'counts' or 'tfidf', got {kind!r}")
    terms, idf = collect_vocabulary(vocab, kind == "tfidf")
    stages = [tokenizer_stage(text_col, "_tokens")]
    if kind == "counts":
        stages.append(CountVectorizerModel.from_vocabulary(terms, inputCol="_tokens", outputCol=out_col))
    else:
        stages += [CountVectorizerModel.from_vocabulary(terms, inputCol="_tokens", outputCol="_tf"),
                   ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_tfidf"),
                   Normalizer(p=2.0, inputCol="_tfidf", outputCol=out_col)]
    return PipelineModel(stages=stages)


def as_vectors(rows: DataFrame, size: int, out_col: str = "features") -> DataFrame:
    """``rows`` with the arrays ``idx`` (ascending) and ``val`` turned into sparse vectors.

    The table is written once in the form in which Parquet holds ML vectors and read back
    with their type, so neither Python nor a vocabulary on the driver takes part.
    """
    spark = rows.sparkSession
    parts = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(size).cast("int").alias("size"),
                     F.col("idx").alias("indices"), F.col("val").alias("values"))
    packed = rows.withColumn(out_col, parts).drop("idx", "val")
    path = output_dir(spark, "vectors")
    packed.write.parquet(path)
    schema = T.StructType([T.StructField(out_col, VectorUDT()) if f.name == out_col else f for f in packed.schema])
    return spark.read.schema(schema).parquet(path)


def probabilities(df: DataFrame, prob_col: str = "probability", names=None) -> DataFrame:
    """Split a probability vector into p_negative, p_neutral, p_positive columns."""
    from starsift.functions.labels import PROB_COLS
    names = names or PROB_COLS
    arr = vector_to_array(F.col(prob_col))
    return df.select("*", *[arr[i].alias(n) for i, n in enumerate(names)])
