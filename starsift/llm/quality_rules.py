"""Quality rules whose cutoffs come with a bound on the clean documents they reject.

Each rule is a share between 0 and 1 that is high in bad documents.  Labelled documents
say, for every stratum and possible cutoff, how many good ones the cutoff would reject.  A
cutoff is *safe* if a true false-rejection rate of ``RULE_RISK`` would give so few with a
probability of at most ``DOUBT`` divided by the number of strata and rules (an exact
binomial tail with Bonferroni's correction).  Cutoffs are tested from the loosest to the
strictest, and the first failure ends the sequence, so the steps of one rule need no
further correction.  With a probability of ``1 - DOUBT``, then, no stratum loses more than
``RULE_RISK`` of its good documents to any rule.  Among the safe cutoffs, the one that best
separates the labels is used; without a safe one the rule rejects nothing there.

Defined results: a null text has no words and fails the fixed base rules, which ask for 50
words and for at most half of them in repeated passages.  A null stratum is one of its own.
Labels without a document, and documents without a label, don't count; of several labels for
one document the lowest does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.expressions import with_value
from starsift.llm.tables import stored
from starsift.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

RULES = ["symbol_share", "repeat_share", "dup_line_share", "capital_share"]
RULE_RISK = 0.02
DOUBT = 0.05
# Cutoffs from 0.1 % to 100 %, each a fifth above the one before.
CUTOFFS = [round(0.001 * 1.2 ** k, 6) for k in range(38)]


def _without(text: Column, letters: str) -> Column:
    return F.length(F.translate(text, letters, ""))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of three words found at least twice."""
    def counted(grams: Column) -> Column:
        def marked(ordered: Column) -> Column:
            n = F.size(ordered)
            twice = F.filter(ordered, lambda x, i: (
                ((i > 0) & (x["gram"] == F.get(ordered, i - 1)["gram"]))
                | ((i < n - 1) & (x["gram"] == F.get(ordered, i + 1)["gram"]))))
            return F.size(F.array_distinct(F.flatten(F.transform(
                twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

        placed = F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at")))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(
            with_value(F.sort_array(placed), marked))

    grams = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(with_value(grams, counted))


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             stratum_col: str = "lang") -> DataFrame:
    """Counts of each text: words, their characters, symbols, repeated lines and words, capitals."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        F.col(id_col), F.col(stratum_col).cast("string").alias("stratum"),
        with_value(words, lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words"))
              ).alias("w"),
        with_value(lines, lambda x: F.struct(F.size(x).alias("n_lines"),
                                        (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("l"),
        _without(text, SPACES).alias("word_chars"),
        (F.length(text) - _without(text, SYMBOLS)).alias("n_symbols"),
        (F.length(text) - _without(text, CAPITALS)).alias("n_capitals"))
    names = {"n_words": "w.n_words", "word_chars": "word_chars", "n_symbols": "n_symbols",
             "n_dup_lines": "l.n_dup_lines", "n_repeat_words": "w.n_repeat_words", "n_lines": "l.n_lines",
             "n_capitals": "n_capitals"}
    out = counted.select(id_col, "stratum", *(F.col(c).cast("long").alias(name) for name, c in names.items()))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return out.select("*", failed.alias("base_failed"), share("n_symbols", "word_chars").alias("symbol_share"),
                      share("n_repeat_words", "n_words").alias("repeat_share"),
                      share("n_dup_lines", "n_lines").alias("dup_line_share"),
                      share("n_capitals", "word_chars").alias("capital_share"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The exact probability of at most ``k`` successes in ``n`` trials, for ``k`` below ``n * p``.

    The largest term is that of ``k``; its logarithm is built up factor by factor, and the
    smaller terms follow from it by their ratios.
    """
    odds = p / (1 - p)
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    log_term = F.aggregate(steps, n * F.log1p(F.lit(-p)), lambda s, i: s + F.log((n - i + 1) / i * odds))
    sums = F.aggregate(F.reverse(steps), F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
                       lambda s, i: with_value(s["term"] * i / ((n - i + 1) * odds), lambda t: F.struct(
                           t.alias("term"), (s["total"] + t).alias("total"))))
    return F.exp(log_term) * sums["total"]


def safe_cutoffs(labelled: DataFrame, rules: list[str] = RULES, risk: float = RULE_RISK,
                 doubt: float = DOUBT) -> DataFrame:
    """``stratum`` and one cutoff for each rule, from rows with ``stratum``, ``good`` and the rules' shares."""
    scores = labelled.select("stratum", "good", F.explode(F.create_map(
        *(x for r in rules for x in (F.lit(r), F.col(r))))).alias("rule", "share"))
    # Cutoffs that a share exceeds are the first ones of the list, so a count of them will do.
    exceeded = F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: c < F.col("share")))
    held = (scores.groupBy("stratum", "rule", exceeded.alias("exceeded"))
            .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    held = (held.groupBy("stratum", "rule").agg(
        F.sum("good").alias("n"), F.collect_list(F.struct("exceeded", "good", "bad")).alias("steps")))
    total = lambda field: F.aggregate(F.filter("steps", lambda s: s["exceeded"] > F.col("at")),
                                      F.lit(0).cast("long"), lambda a, s: a + s[field])
    tests = (held.select("*", F.posexplode(F.array(*map(F.lit, CUTOFFS))).alias("at", "cutoff"))
             .select("stratum", "rule", "n", "at", "cutoff", total("good").alias("lost"), total("bad").alias("caught")))
    strata = labelled.select("stratum").distinct().count()
    tail = F.when(F.col("lost") < F.col("n") * risk, binomial_tail(F.col("lost"), F.col("n"), risk)).otherwise(1.0)
    tested = tests.withColumn("safe", tail <= doubt / max(1, strata * len(rules)))
    # The sequence runs from the loosest cutoff down to the first one that isn't safe.
    tested = tested.groupBy("stratum", "rule").agg(
        F.max(F.when(~F.col("safe"), F.col("at"))).alias("stop"),
        F.collect_list(F.struct((F.col("caught") - F.col("lost")).alias("gain"), "cutoff", "at")).alias("tests"))
    best = F.array_max(F.filter("tests", lambda t: t["at"] > F.coalesce("stop", F.lit(-1))))["cutoff"]
    return tested.groupBy("stratum").pivot("rule", rules).agg(F.first(best))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The measures of every row of ``docs`` with ``base_failed`` and the verdict ``kept``."""
    measured = stored(measures(docs), "quality-measures")
    marks = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    cutoffs = safe_cutoffs(measured.where(~F.col("base_failed")).join(marks, "doc_id"))
    renamed = cutoffs.select(F.col("stratum").alias("_stratum"), *(F.col(r).alias(f"max_{r}") for r in RULES))
    passed = ~F.col("base_failed")
    for rule in RULES:
        passed &= F.coalesce(F.col(rule) <= F.col(f"max_{rule}"), F.lit(True))
    return (measured.join(renamed, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
            .withColumn("kept", passed))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every row of ``documents``, with cutoffs from ``labels``."""
    judged = judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
