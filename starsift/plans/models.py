"""Vector-model sentiment classifiers on prepared reviews, and model persistence.

Features are fitted on the training split only.  Linear models, forests and
boosted trees are ``pyspark.ml`` estimators over vectors from a fitted
vectoriser; nearest neighbours use the blocked exact search; Naive Bayes
models are saved as weight tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import (GBTClassifier, LinearSVC, LogisticRegression, OneVsRest,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import PROB_COLS
from starsift.operators import naive_bayes as nb
from starsift.operators.neighbors import knn_predict
from starsift.operators.ordinal import with_ordinal
from starsift.operators.persistence import NaiveBayesTextModel, complete_versions, fingerprint
from starsift.operators.vectors import as_vectors, probabilities, vectorizer
from starsift.operators.vocabulary import (fit_vocabulary as fit_vocab, join_terms,
                                           top_vocabulary as top_vocab, with_idf)
from starsift.plans.common import IDS, Corpus, dealt_for_fit, prepared, tokenised_corpus
from starsift.plans.sampling import balanced
from starsift.session import lasting_dir, output_dir
from starsift.sources.tables import read_reviews

OUT = IDS + ["label", "prediction"] + PROB_COLS


def train_vocabulary(corpus: Corpus, k: int | None = None, split: str = "train") -> DataFrame:
    """(term, term_id, df, cf, idf) over one split, optionally capped to the k most frequent."""
    vocab = fit_vocab(corpus.split_terms(split), with_ids=k is None)
    if k is not None:
        vocab = top_vocab(vocab, k)
    n = corpus.split_docs(split).count()
    return with_idf(vocab, n)


def featurize(corpus: Corpus, kind: str = "tfidf", k: int | None = None,
              split: str = "train") -> DataFrame:
    """The IDS, split and class of each document, and its ``features`` over the vocabulary of ``split``.

    Without a cap ``k`` the vocabulary grows with the corpus, so it stays a table.
    """
    vocab = train_vocabulary(corpus, k, split)
    if k is None:
        docs = corpus.docs.select(*IDS, "split", "class")
        data = as_vectors(sparse_docs(Corpus(docs, corpus.terms), vocab, kind), vocab.count())
    else:
        data = vectorizer(vocab, kind).transform(corpus.docs).select(*IDS, "split", "class", "features")
    return data.persist(StorageLevel.MEMORY_AND_DISK)


def _scored(model_out: DataFrame, with_probs: bool = True) -> DataFrame:
    out = model_out.withColumn("label", F.col("class")).withColumn(
        "prediction", F.col("prediction").cast("int"))
    if with_probs:
        out = probabilities(out)
        return out.select(*OUT)
    return out.select(*IDS, "label", "prediction")


def logistic_model(n_train: int, C: float = 1.0, max_iter: int = 300,
                   features: str = "features", weight_col: str | None = None,
                   tol: float = 1e-10) -> LogisticRegression:
    """Softmax regression minimising C * total log-loss + 1/2 ||W||^2 (intercepts free)."""
    lr = LogisticRegression(featuresCol=features, labelCol="class", family="multinomial",
                            regParam=1.0 / (C * n_train), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    return lr


def logistic_regression(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """L2 softmax regression on TF-IDF; class probabilities for each test row."""
    data = featurize(tokenised_corpus(prepared(spark, data_dir)))
    train = data.where(F.col("split") == "train")
    n = train.count()
    model = logistic_model(n, C).fit(dealt_for_fit(train, rows=n))
    return _scored(model.transform(data.where(F.col("split") == "test")))


def linear_svm(n_train: int, C: float = 1.0, features: str = "features",
               max_iter: int = 100) -> OneVsRest:
    """One-vs-rest hinge-loss SVMs minimising C * total hinge + 1/2 ||w||^2 per class."""
    svc = LinearSVC(regParam=1.0 / (C * n_train), maxIter=max_iter, standardization=False,
                    tol=1e-6, featuresCol=features)
    # The per-class fits are independent; run them as concurrent jobs.
    return OneVsRest(classifier=svc, labelCol="class", featuresCol=features, parallelism=3)


def svm_linear(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """Multiclass linear SVM on TF-IDF; predicted class per test row."""
    data = featurize(tokenised_corpus(prepared(spark, data_dir)))
    train = data.where(F.col("split") == "train")
    n = train.count()
    model = linear_svm(n, C).fit(dealt_for_fit(train, rows=n))
    return _scored(model.transform(data.where(F.col("split") == "test")), with_probs=False)


def margins_to_probs(df: DataFrame, raw_col: str = "rawPrediction", scale: float = 1.0) -> DataFrame:
    """Softmax of per-class margins into p_* columns."""
    arr = vector_to_array(F.col(raw_col))
    s = [arr[i] * scale for i in range(3)]
    top = F.greatest(*s)
    e = [F.exp(x - top) for x in s]
    total = e[0] + e[1] + e[2]
    return df.select("*", *[(x / total).alias(n) for x, n in zip(e, PROB_COLS)])


def random_forest(spark: SparkSession, data_dir: str, trees: int = 10,
                  depth: int | None = None) -> DataFrame:
    """Random forest on TF-IDF of the 2,000 most frequent training terms."""
    data = featurize(tokenised_corpus(prepared(spark, data_dir)), k=2000)
    train = data.where(F.col("split") == "train")
    rf = RandomForestClassifier(labelCol="class", numTrees=trees, maxDepth=depth or 30,
                                featureSubsetStrategy="sqrt", seed=42, minInstancesPerNode=1)
    model = rf.fit(dealt_for_fit(train))
    return _scored(model.transform(data.where(F.col("split") == "test")))


def boosted_model(rounds: int = 100, rate: float = 0.3, depth: int = 6,
                  weight_col: str | None = None) -> OneVsRest:
    """Three-class boosting as one-vs-rest gradient-boosted trees."""
    gbt = GBTClassifier(maxIter=rounds, stepSize=rate, maxDepth=min(depth, 30), seed=42,
                        cacheNodeIds=True, checkpointInterval=10)
    ovr = OneVsRest(classifier=gbt, labelCol="class", parallelism=3)
    if weight_col:
        ovr = ovr.setWeightCol(weight_col)
    return ovr


def boosted_trees(spark: SparkSession, data_dir: str, rounds: int = 100, rate: float = 0.3,
                  depth: int = 6, weighted: bool = False) -> DataFrame:
    """Gradient-boosted trees on capped TF-IDF, optionally with balanced row weights."""
    data = featurize(tokenised_corpus(prepared(spark, data_dir)), k=2000)
    train = data.where(F.col("split") == "train")
    if weighted:
        train = balanced(train)
    model = boosted_model(rounds, rate, depth, "weight" if weighted else None).fit(
        dealt_for_fit(train))
    out = margins_to_probs(model.transform(data.where(F.col("split") == "test")), scale=2.0)
    return out.withColumn("label", F.col("class")).withColumn(
        "prediction", F.col("prediction").cast("int")).select(*OUT)


def sparse_docs(corpus: Corpus, vocab: DataFrame, kind: str = "tfidf") -> DataFrame:
    """Prepared docs with their term ids (``idx``, ascending) and weights or counts (``val``).

    TF-IDF weights have unit length in each document; one without a known term has empty arrays.
    """
    if kind not in ("counts", "tfidf"):
        raise ValueError(f"kind must be 'counts' or 'tfidf', got {kind!r}")
    columns = ["term", "term_id"] + (["idf"] if kind == "tfidf" else [])
    value = F.col("count") * (F.col("idf") if kind == "tfidf" else F.lit(1.0))
    entries = join_terms(corpus.terms, vocab.select(*columns), IDS, *IDS, F.struct("term_id", value.alias("v")).alias("_e"))
    rows = entries.groupBy(*IDS).agg(F.array_sort(F.collect_list("_e")).alias("_e")) \
        .select(*IDS, F.col("_e.term_id").alias("idx"), F.col("_e.v").alias("val"))
    if kind == "tfidf":
        norm = F.sqrt(F.aggregate("val", F.lit(0.0), lambda total, x: total + x * x))
        rows = rows.withColumn("_norm", norm).withColumn("val", F.transform("val", lambda x: x / F.col("_norm")))
    return corpus.docs.join(rows, IDS, "left").select(
        *corpus.docs.columns, F.coalesce("idx", F.array().cast("array<int>")).alias("idx"),
        F.coalesce("val", F.array().cast("array<double>")).alias("val"))


def knn_scores(corpus: Corpus, vocab: DataFrame, k: int,
               train_split: str = "train", test_splits=("test",)) -> DataFrame:
    """k-NN predictions for test rows: review_key, row_no, label, prediction, votes."""
    docs = corpus.docs.select(*IDS, "split", "class", "h", "text")
    full = sparse_docs(Corpus(docs, corpus.terms), vocab)
    train = with_ordinal(full.where(F.col("split") == train_split), ["h", "text", "row_no"], "tid")
    test = with_ordinal(full.where(F.col("split").isin(*test_splits)), IDS, "qid")
    pred = knn_predict(test.select(F.col("qid").cast("long"), "idx", "val"),
                       train.select(F.col("tid").cast("long"), F.col("class").alias("cls"), "idx", "val"), k)
    return test.join(pred, "qid").select(*IDS, F.col("class").alias("label"), "prediction", "votes")


def knn_classify(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Majority vote of the k nearest training reviews in TF-IDF space, per test review."""
    corpus = tokenised_corpus(prepared(spark, data_dir))
    vocab = train_vocabulary(corpus)
    return knn_scores(corpus, vocab, k)


def append_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF vectors with the verified flag (null as 0) appended as feature V."""
    corpus = tokenised_corpus(prepared(spark, data_dir))
    vocab = train_vocabulary(corpus)
    v = vocab.count()
    flag = F.coalesce("verified", F.lit(False)).cast("double")
    rows = (sparse_docs(corpus, vocab).withColumn("idx", F.array_append("idx", F.lit(v)))
            .withColumn("val", F.array_append("val", flag)))
    last = VectorSlicer(inputCol="features", outputCol="last", indices=[v]).transform(as_vectors(rows, v + 1))
    return last.select(*IDS, F.lit(v + 1).alias("size"), vector_to_array("last")[0].alias("verified_value"))


def densify_features(spark: SparkSession, data_dir: str, k: int = 2000) -> DataFrame:
    """Dense arrays of term counts over the k most frequent training terms."""
    data = featurize(tokenised_corpus(prepared(spark, data_dir)), kind="counts", k=k)
    return data.select(*IDS, vector_to_array(F.col("features")).alias("values"))


def fit_text_nb(corpus: Corpus, alpha: float = 1.0) -> NaiveBayesTextModel:
    """Multinomial NB over training counts, kept as a saveable text model."""
    counts = nb.class_counts(corpus.split_docs("train"))
    weights = nb.multinomial_weights(nb.class_term_sums(corpus.split_terms("train")), alpha)
    return NaiveBayesTextModel(weights, nb.log_priors(counts), alpha)


def model_save_load(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit, save with its vectoriser, reload in a new session and compare test scores."""
    corpus = tokenised_corpus(prepared(spark, data_dir))
    model = fit_text_nb(corpus)
    path = model_dir or output_dir(spark, "nb_text_model")
    model.save(path)
    test = corpus.split_docs("test").select(*IDS, "text", F.col("class").alias("label"))
    a = model.transform(test, IDS)
    # The reloaded model scores raw held-out text prepared afresh in a separate session;
    # its scores are written to the shared folder and read back for the comparison.
    other = spark.newSession()
    loaded = NaiveBayesTextModel.load(other, path)
    fresh = tokenised_corpus(prepared(other, data_dir), persist=False).split_docs("test")
    b_path = f"{path.rstrip('/')}-rescored"
    loaded.transform(fresh.select(*IDS, "text", F.col("class").alias("label")), IDS) \
        .write.mode("errorifexists").parquet(b_path)
    b = spark.read.parquet(b_path)
    diff = F.greatest(*[F.abs(F.col(f"a.{p}") - F.col(f"b.{p}")) for p in PROB_COLS])
    return (a.alias("a").join(b.alias("b"), IDS)
             .select("a.review_key", "a.label", F.col("a.prediction").alias("prediction_saved"),
                     F.col("b.prediction").alias("prediction_loaded"), diff.alias("max_prob_diff")))


def load_or_fit(spark: SparkSession, corpus: Corpus, path: str) -> tuple[NaiveBayesTextModel, bool]:
    """Load the newest complete model under ``path``, or fit, save and return a new one."""
    if complete_versions(spark, path):
        return NaiveBayesTextModel.load(spark, path), False
    model = fit_text_nb(corpus)
    model.save(path)
    return NaiveBayesTextModel.load(spark, path), True


def model_load_or_fit(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Scores from a reused saved model, or from one trained and saved in this run."""
    corpus = tokenised_corpus(prepared(spark, data_dir))
    # Without a model folder the run gets a fresh one, so it trains and saves; pass the
    # same ``model_dir`` again to reuse that model.
    path = model_dir or output_dir(spark, "nb_multinomial_text")
    model, fitted = load_or_fit(spark, corpus, path)
    test = corpus.split_docs("test").select(*IDS, "text", F.col("class").alias("label"))
    return model.transform(test, IDS).select("review_key", "label", "prediction",
                                             F.lit(fitted).alias("fitted"))


def saved_sentiment_model(spark: SparkSession, data_dir: str) -> str:
    """The folder of the naive Bayes model of this very corpus; one is fitted and saved if there is none."""
    path = lasting_dir(spark, f"sentiment-nb-{fingerprint(read_reviews(spark, data_dir))}")
    if not complete_versions(spark, path):
        fit_text_nb(tokenised_corpus(prepared(spark, data_dir))).save(path)
    return path


def score_reviews_with_saved_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                                   out_dir: str | None = None) -> DataFrame:
    """Score every prepared review with the saved model; the scores table is written."""
    corpus = tokenised_corpus(prepared(spark, data_dir))
    # Without a model folder a new model is saved and used, so an old one never scores new data.
    path = model_dir or output_dir(spark, "nb_multinomial_text")
    model, _ = load_or_fit(spark, corpus, path)
    docs = corpus.docs.select(*IDS, "split", "text", F.col("class").alias("label"))
    scored = model.transform(docs, IDS).select("review_key", "split", "label", "prediction", *PROB_COLS)
    out = out_dir or output_dir(spark, "review_scores")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
