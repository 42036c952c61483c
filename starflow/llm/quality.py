"""Quality rules whose cutoffs are chosen with a statistical guarantee.

Each rule compares one measure of a text with a cutoff and rejects texts above
it. Cutoffs are learned from labelled documents, separately in each stratum:
a cutoff is admissible when an exact binomial test shows that it rejects at
most ``max_false_rejection`` of the good documents. The strictest admissible
cutoff is used; where none is admissible the rule does not apply.

Several rules are tested in several strata, so the significance level is
divided by the number of (rule, stratum) pairs, and the allowed rejection by
the number of rules. Within a pair, cutoffs are tested from the loosest to the
strictest and testing stops at the first failure, which needs no further
correction. With probability ``1 - delta`` all strata keep the promise.

Everything here is DataFrame code; texts are measured inside one row each and
only counts are shuffled.

Null and empty texts have no words and fail the base rules. A null stratum is a
stratum of its own. Repeated documents count as often as they occur. Without
labels no cutoff is learned and only the base rules reject.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.storage import packed, stored

#: What separates words, and one character of a word, as patterns.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Cutoffs of this many strata, some 50 bytes each, are broadcast.
MAX_BROADCAST_STRATA = 100_000

#: Measure of each learned rule, and the cutoffs to try from loose to strict.
RULES = {
    "symbols_per_char": [0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02],
    "exclamations_per_word": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05],
    "capitals_per_char": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15],
    "dup_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1],
    "repeat_word_share": [0.3, 0.25, 0.2, 0.15, 0.1, 0.05],
}


@dataclass(frozen=True)
class Risk:
    """How much false rejection is allowed, and how sure the bound must be."""

    max_false_rejection: float = 0.05
    delta: float = 0.05


def _joined_hashes(hashes: str, step: int) -> Column:
    """Each hash joined with the one ``step`` places later."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(F.col(hashes), i + step)))


def _count_of(text: str, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _covered_words(starts: Column) -> Column:
    """Words covered by windows that begin at the ascending positions ``starts``."""
    step = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, p: F.struct((s["n"] + F.least(F.lit(WINDOW), p - s["last"])).alias("n"), p.alias("last")))
    return step["n"].cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of ``text`` to every row; the text column may be null.

    ``n_repeat_words`` counts the words inside any 8-word window that occurs at
    least twice in the text, the first occurrence included.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = (docs.withColumn("_words", F.array_remove(F.split(body, SPACES), ""))
            .withColumn("_lines", F.filter(F.split(body, "\n", -1), lambda x: x.rlike(WORD)))
            .withColumn("_signs", F.regexp_replace(body, rf"[^{SYMBOLS}!\p{{Lu}}]+", ""))
            .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))))
    # Joining neighbours at distance 1, 2 and 4 gives a hash of every 8 words in three steps.
    for step in (1, 2, 4):
        rows = rows.withColumn("_hashes", _joined_hashes("_hashes", step))
    hashed = rows.withColumn("n_words", F.size("_words").cast("long")).withColumn(
        "_windows", F.when(F.size("_words") > WINDOW, F.slice("_hashes", F.lit(1), F.size("_words") - (WINDOW - 1))))
    # Only texts with a repeated window need their windows sorted.
    ordered = hashed.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = F.filter("_sorted", lambda x, i: (
        (x["h"] == F.get(F.col("_sorted"), i - 1)["h"]) | (x["h"] == F.get(F.col("_sorted"), i + 1)["h"])
    ))
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    return (ordered
            .withColumn("n_repeat_words", F.coalesce(_covered_words(starts), F.lit(0).cast("long")))
            .withColumn("word_chars", F.aggregate("_words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)))
            .withColumn("n_symbols", _count_of("_signs", SYMBOLS).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("_n_lines", F.size("_lines"))
            .withColumn("_marks", _count_of("_signs", "!"))
            .withColumn("_capitals", F.length("_signs") - F.col("n_symbols") - F.col("_marks"))
            .drop("_words", "_lines", "_signs", "_hashes", "_windows", "_sorted"))


def rule_values() -> dict[str, Column]:
    """The value that each rule compares with its cutoff, from the measures."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    return {
        "symbols_per_char": share("n_symbols", "word_chars"),
        "exclamations_per_word": share("_marks", "n_words"),
        "capitals_per_char": share("_capitals", "word_chars"),
        "dup_line_share": share("n_dup_lines", "_n_lines"),
        "repeat_word_share": share("n_repeat_words", "n_words"),
    }


def base_failed() -> Column:
    """Too few words, or more than 30 % of them in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def log_factorial(n: Column) -> Column:
    x = n.cast("double")
    series = (x * F.log(x) - x + 0.5 * F.log(2 * F.pi() * x)
              + 1 / (12 * x) - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), for k below the mean; 1 from the mean on.

    Summed downwards from k, where each term is smaller than the one before.
    Terms more than ten standard deviations below k are under 1e-20 of the sum.
    """
    top = (log_factorial(n) - log_factorial(k) - log_factorial(n - k)
           + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    terms = F.least(k, F.ceil(10 * F.sqrt(n * p) + 50)).cast("int")
    total = F.aggregate(
        F.when(terms > 0, F.sequence(F.lit(0), terms - 1)).otherwise(F.array().cast("array<int>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda s, i: F.struct(
            (s["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)).alias("term"),
            (s["sum"] + s["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)).alias("sum")))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(top) * total["sum"])


def learn_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", risk: Risk = Risk(),
                  label: str = "quality", key: str = "doc_id") -> DataFrame:
    """Cutoffs (stratum, rule, cutoff) that labelled good documents (label 1) support.

    ``measured`` comes from ``measure``. Documents that the base rules reject
    take no part: the learned rules never see them.
    """
    good = labels.where(F.col(label) == 1).select(F.col(key).alias("_key")).distinct()
    rows = measured.where(~base_failed()).join(good, F.col(key) == F.col("_key"), "left_semi")
    values = rule_values()
    counted = rows.groupBy(F.col(stratum).alias("stratum")).agg(
        F.count("*").alias("n"),
        *[F.count_if(values[rule] > c).alias(f"{rule}:{i}") for rule, cuts in RULES.items() for i, c in enumerate(cuts)])
    tests = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(float(c)).alias("cutoff"), F.col(f"{rule}:{i}").alias("k"))
        for rule, cuts in RULES.items() for i, c in enumerate(cuts)])
    strata = counted.agg(F.count("*").alias("n_strata"))
    tested = counted.crossJoin(F.broadcast(strata)).select("stratum", "n", "n_strata", F.inline(tests))
    level = F.lit(risk.delta / len(RULES)) / F.col("n_strata")
    passed = binomial_tail(F.col("k"), F.col("n"), risk.max_false_rejection / len(RULES)) <= level
    # Rejections only grow as cutoffs get stricter, so the passing ones form the start of the sequence.
    return tested.where(passed).groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured rows."""
    wide = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(*[
        F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"_cut_{rule}") for rule in RULES])
    wide = stored(wide, "cutoffs")
    # Sent to every task if few, so that complete rows are not shuffled by their stratum.
    few = wide.limit(MAX_BROADCAST_STRATA + 1).count() <= MAX_BROADCAST_STRATA
    joined = measured.join(F.broadcast(wide) if few else wide, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    broken = F.lit(False)
    for rule, value in rule_values().items():
        broken = broken | F.coalesce(value > F.col(f"_cut_{rule}"), F.lit(False))
    return (joined.withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~broken)
            .drop("_stratum", *[f"_cut_{rule}" for rule in RULES]))


def quality_report(spark, tables: str) -> DataFrame:
    """Measures and verdict of every document, strata by language."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    measured = stored(measure(docs.select("doc_id", "lang", "text")).drop("text"), "quality")
    cutoffs = learn_cutoffs(measured, spark.read.parquet(f"{tables}/labels.parquet"))
    return judge(measured, cutoffs).select("doc_id", *MEASURES, "base_failed", "kept")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    measured = stored(measure(packed(docs, "doc_id", "lang", "text")).drop("text"), "quality-docs")
    return judge(measured, learn_cutoffs(measured, labels)).where("kept").select("row.*")
