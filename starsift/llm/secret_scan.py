"""Secrets in texts: fixed patterns, and random strings told from ordinary identifiers.

Three patterns find assigned passwords and tokens, cloud access keys, and long hexadecimal
strings.  Markov models of characters then judge every other run of 16 or more key characters.
They are learned from labelled samples: random strings over each of the usual alphabets, such as
base 64, 62, 32 and 16, and ordinary identifiers, to which the texts add runs that are plain
words.  A run is judged as a random string over the smallest alphabet that has all its characters,
and reported if that explains it better than names do by a log-likelihood ratio above
``EVIDENCE``, which outweighs a million names for each secret.

Positions count code points, and ends are exclusive.  Defined results: a null text counts as
the empty one and has no spans.  Matches of one pattern don't overlap; those of different
patterns may.  Runs never overlap a match.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.expressions import with_value
from starsift.llm.tables import stored
from starsift.sources.tables import read_table

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# A run that is long enough is found as a whole, so the least length can be part of the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Kinds of spans, in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "random"]

RUN = r"[A-Za-z0-9+/_-]{16,}"
WORD = r"^([A-Za-z][a-z]+|[A-Z]+)$"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
# Runs without a letter are numbers; with few different characters, fillers such as "-----".
LEAST_DIFFERENT = 6
EVIDENCE = math.log(1e6)
# What random strings are drawn from, smallest alphabet first.
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RANDOM_ALPHABETS = [DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, UPPER, LOWER + "234567", UPPER + "234567",
                    LOWER + DIGITS, UPPER + DIGITS, UPPER + LOWER, UPPER + LOWER + DIGITS,
                    UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "_-", ALPHABET]
# How many labelled random strings of each alphabet are drawn, and their length.
SAMPLES, SAMPLE_LENGTH = 2000, 64
# Words that names of files, addresses and code are made of.
WORDS = """
access account action active address after agent all analysis and answer application archive argument array article
assert asset async attribute author backup balance base before begin binary block board body book boolean border
browser buffer build business button byte cache calendar call cancel category center change channel character check
child class clean client close cloud cluster code collection color column command comment common company compile
component config connection console constant container content context control convert cookie copy count country
create current custom data database date debug decimal default delete department description design detail device
dialog dictionary different directory disable discount display document domain download driver dynamic edit element
email employee empty enable encoding end engine entry environment equal error event example exception execute exit
expected explorer export expression extension external factory failure feature field file filter final find first flag
float folder font for format forward frame from function gallery game general generate get global graph green group
guide handler hash header health height help hidden history home host house icon identifier image implementation import
index information initialize inner input insert instance integer interface internal invalid invoice is item iterator
java job journal json keyboard kernel label language large last layout length letter level library light limit line link
list listener load local location lock logger long machine mail manager map market master match maximum member memory
menu message method middle minimum missing mobile mode model module monitor month mouse move multiple music name native
network new news next node normal not notification number object observer of office offset online open operation option
order origin output overview owner package page panel parameter parent parser partition path pattern payment people
percent permission person phone photo picture pipeline platform player plugin point policy pool position post power
prefix preview previous price primary print private process product profile program progress project property protocol
provider proxy public query question queue quick quote random range rating raw read receive record redirect reference
register relation release remote remove render replace report repository request require reset resource response
result return review right role root route rule run sample save scale schedule schema science scope screen script scroll
search section security select sender sequence series server service session set setting shadow share sheet shipping
should signal simple single size small social socket software sort source space special split stack standard start state
static statistics status step storage store stream string structure student style subject submit success suffix summary
support switch symbol system tab table target task team template temporary test text theme thread time title to toggle
tool top total traffic training transaction transfer transform travel tree trigger type unit universal unknown update
upload url user utility valid value variable vector version video view virtual visible warning weather web week weight
width window with without word work world wrapper write xml year zone
"""
# The weight of single characters in the models, in pairs.
LEANING = 10


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """All matches from the left as ``start, kind, end, found``."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int,found:string>>")

    def placed(both: Column) -> Column:
        def add(s: Column, i: Column) -> Column:
            # The i-th match follows the i-th piece between matches.
            found = F.get(both["found"], i)
            span = F.struct((s["at"] + F.length(F.get(both["between"], i))).alias("start"), found.alias("found"))
            return with_value(span, lambda x: with_value(x["start"] + F.length(x["found"]), lambda end: F.struct(
                end.alias("at"), F.array_append(s["spans"], F.struct(
                    x["start"].alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                    x["found"].alias("found"))).alias("spans"))))

        return F.aggregate(F.sequence(F.lit(0), F.size(both["found"]) - 1),
                           F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])

    matches = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                       F.split(text, pattern, -1).alias("between"))
    return F.when(text.rlike(pattern), with_value(matches, placed)).otherwise(none)


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with blanks in place of ``spans``, which may overlap but are sorted by start."""
    def cut(s: Column, x: Column) -> Column:
        start = F.greatest(s["at"], x["start"])
        return F.when(x["end"] <= s["at"], s).otherwise(F.struct(
            x["end"].alias("at"),
            F.concat(s["parts"], F.array(F.substring(text, s["at"] + 1, start - s["at"]),
                                         F.repeat(F.lit(" "), x["end"] - start))).alias("parts")))

    joined = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), cut,
                         lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(joined)


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, base, runs``: the matches of the fixed patterns, and the runs outside of them."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    assign = F.filter(_spans(text, ASSIGN, 0), lambda x: F.length(F.regexp_extract(x["found"], ASSIGN, 2)) >= 6)
    base = F.array_sort(F.concat(assign, _spans(text, ACCESS, 1), _spans(text, HEX, 2)))
    return (docs.select(F.col(id_col), text.alias("_text"), base.alias("base"))
            .select(id_col, "base", _blanked(F.col("_text"), F.col("base")).alias("_text"))
            .select(id_col, "base", _spans(F.col("_text"), RUN, 3).alias("runs")))


def ordinary_identifiers() -> list[str]:
    """Names as people write them: the words of ``WORDS``, joined in eight styles, some with numbers."""
    words, out = WORDS.split(), []
    for step in (1, 7, 31, 64):
        for i, first in enumerate(words):
            three = [first, words[(i + step) % len(words)], words[(i + 3 * step) % len(words)]]
            capital = [w.capitalize() for w in three]
            number = str(1990 + i * step % 40) if i % 2 else str(i * step % 100)
            out += ["_".join(three), "-".join(three), "/".join(three), "".join(three), "".join(capital),
                    three[0] + "".join(capital[1:]), "_".join(three).upper(), f"{three[0]}-{number}/{three[1]}_{number}"]
    return out


def _drawn(label: int, characters: str) -> Column:
    """One random string over ``characters`` for each ``id``."""
    place = lambda k: F.pmod(F.xxhash64("id", k, F.lit(label)), F.lit(len(characters))).cast("int") + 1
    letters = F.transform(F.sequence(F.lit(1), F.lit(SAMPLE_LENGTH)),
                          lambda k: F.substring(F.lit(characters), place(k), F.lit(1)))
    return F.struct(F.lit(label).alias("label"), F.array_join(letters, "").alias("sample"))


def random_strings(spark: SparkSession) -> DataFrame:
    """``label, sample``: labelled random strings, with the number of their alphabet; always the same ones."""
    return spark.range(SAMPLES).select(F.inline(F.array(*[_drawn(i, x) for i, x in enumerate(RANDOM_ALPHABETS)])))


def _pairs(samples: list[str]) -> Counter:
    return Counter((ALPHABET.index(a), ALPHABET.index(b)) for s in samples for a, b in zip(s, s[1:]))


def _shares(counts: dict[tuple[int, int], int]) -> list[float]:
    """How likely each character follows each other one."""
    size = len(ALPHABET)
    follower, first = Counter(), Counter()
    for (a, b), n in counts.items():
        first[a] += n
        follower[b] += n
    total = sum(follower.values()) + 0.5 * size
    # Pairs seen rarely lean on how common their second character is.
    return [(counts.get((a, b), 0) + LEANING * (follower[b] + 0.5) / total) / (first[a] + LEANING)
            for a in range(size) for b in range(size)]


@dataclass(frozen=True)
class RandomStringModel:
    """For each random alphabet, how much better its strings explain a pair of characters than names do, as a logarithm."""

    ratios: list[list[float]]

    def ratio(self, run: Column) -> Column:
        """How much better random strings explain a run than ordinary names do."""
        size = len(ALPHABET)
        tables = [F.split(F.lit(",".join(map(repr, r))), ",").cast("array<double>") for r in self.ratios]
        table = tables[-1]
        for characters, smaller in reversed(list(zip(RANDOM_ALPHABETS, tables[:-1]))):
            table = F.when(run.rlike(f"^[{characters}]+$"), smaller).otherwise(table)
        codes = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
        return with_value(F.struct(table.alias("table"), codes.alias("c")), lambda x: F.aggregate(
            F.sequence(F.lit(1), F.size(x["c"]) - 1), F.lit(0.0),
            lambda total, i: total + F.get(x["table"], F.get(x["c"], i - 1) * size + F.get(x["c"], i))))


def _count_pairs(samples: DataFrame) -> dict[int, Counter]:
    """The pairs of neighbouring characters under each label; only pairs of the alphabet reach the driver."""
    codes = F.filter(F.transform(F.split("sample", ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1), lambda c: c >= 0)
    coded = samples.select("label", codes.alias("c")).where("size(c) > 1")
    pairs = coded.select("label", F.explode(F.arrays_zip(F.expr("slice(c, 1, size(c) - 1)").alias("a"),
                                                         F.expr("slice(c, 2, size(c) - 1)").alias("b"))).alias("p"))
    found: dict[int, Counter] = defaultdict(Counter)
    for r in pairs.groupBy("label", "p.a", "p.b").count().collect():
        found[r["label"]][r["a"], r["b"]] = r["count"]
    return found


def fit_model(words: DataFrame) -> RandomStringModel:
    """Learn from ``random_strings``, ``ordinary_identifiers`` and the names in the column ``sample``."""
    size, names = len(ALPHABET), -1
    pairs = _count_pairs(words.select(F.lit(names).alias("label"), "sample").unionByName(random_strings(words.sparkSession)))
    known = _shares(_pairs(ordinary_identifiers()))
    # Half and half, so that many plain words don't make separators and digits look unlikely.
    counts, first = pairs[names], Counter()
    for (a, _), n in counts.items():
        first[a] += n
    found = [(counts.get(divmod(i, size), 0) + LEANING * x) / (first[i // size] + LEANING) for i, x in enumerate(known)]
    ordinary = [(x + y) / 2 for x, y in zip(known, found)]
    return RandomStringModel([[round(math.log(x / y), 4) for x, y in zip(_shares(pairs[i]), ordinary)]
                              for i in range(len(RANDOM_ALPHABETS))])


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, base, spans`` for every row; spans are ``start, kind, end, found``."""
    found = stored(find_spans(docs, id_col, text_col), "secret-spans")
    words = F.transform(F.filter("runs", lambda x: x["found"].rlike(WORD)), lambda x: x["found"])
    model = fit_model(found.select(F.explode(words).alias("sample")))
    is_random = lambda x: (x["found"].rlike("[A-Za-z]") & (F.size(F.array_distinct(F.split(x["found"], ""))) >= LEAST_DIFFERENT)
                           & (model.ratio(x["found"]) > EVIDENCE))
    return found.select(id_col, "base", F.array_sort(F.concat("base", F.filter("runs", is_random))).alias("spans"))


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def list_secrets(docs: DataFrame) -> DataFrame:
    """Counts of each pattern's matches, a digest of their places, and the list of all spans."""
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")
    return scan(docs).select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                             F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each text of the ``documents`` table holds secrets."""
    return list_secrets(read_table(spark, data_dir, "documents"))
