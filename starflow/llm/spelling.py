"""Spelling variants: words one edit apart, and the common form of each.

Candidates are found with pivotal grams. A word's bigrams are ordered from rare
to common; the first three are its prefix, and the two of them that do not
overlap and are rarest together, chosen by dynamic programming, are its pivots.
One edit damages at most one of two disjoint bigrams. So of two words that are
one edit apart, the one whose prefix ends earlier in the order has a pivot that
occurs in the other's prefix, at a place that the edit fixes: either all letters
up to the left pivot or all letters from the right pivot on are the same in both.
The letters beyond the pivot are cut in two halves, of which the edit leaves one
alone. Pivots, equal sides and halves make up the keys on which words are joined;
every pair found is then verified.

Words are maximal runs of Latin letters; A to Z are lower-cased, accented letters
are kept. Texts that are null, empty or hold no letters have no words; very long
texts are read completely. An empty table gives an empty result. Only the text and
the words travel, so other columns never clash.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.storage import stored

RUN = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 5, 3
#: A form is at least this many times as frequent as the word it is a form of.
TIMES = 2
PREFIX = 3


def word_runs(docs: DataFrame, text: str = "text", *keep: str) -> DataFrame:
    """Every run of letters of every text as a row ``run``, beside the columns ``keep``."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(*keep, F.explode(F.regexp_extract_all(lower, F.lit(RUN), F.lit(0))).alias("run"))


def count_words(runs: DataFrame) -> DataFrame:
    """(word, n) of the runs that are long and frequent enough to be compared."""
    return (runs.where(F.length("run") >= MIN_LENGTH).groupBy(F.col("run").alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT))


def pivots(places: list[int], cost: list[int]) -> tuple[int, int]:
    """The two places, at least two apart, of the least total cost; ``places`` ascend.

    ``best`` is the cheapest first pivot among the places that end before the current one.
    """
    best, found, behind = None, None, 0
    for i, place in enumerate(places):
        while places[behind] <= place - 2:
            best = behind if best is None or cost[behind] < cost[best] else best
            behind += 1
        if best is not None and (found is None or cost[best] + cost[i] < found[0]):
            found = (cost[best] + cost[i], places[best], place)
    return found[1:]


def _left_keys(word: str, place: int, length: int) -> Iterator[str]:
    """Keys of a word that equals one of ``length`` letters up to the bigram at ``place``."""
    start, rest = place + 2, length - place - 2
    half = rest // 2
    if rest >= 0 and len(word) >= start + half:
        yield f"a{length}{word[:start + half]}"
    if rest >= 0 and len(word) >= start + rest - half:
        yield f"b{length}{word[:start]}{word[len(word) - rest + half:]}"


def _right_keys(word: str, place: int, length: int) -> Iterator[str]:
    """Keys of a word that equals one of ``length`` letters from the bigram at ``place`` on."""
    rest = length - (len(word) - place)
    half = rest // 2
    if rest >= 0 and place >= half:
        yield f"c{length}{word[:half]}{word[place:]}"
    if rest >= 0 and place >= rest - half:
        yield f"d{length}{word[place - rest + half:]}"


def gram_keys(word: str, rank: dict[str, tuple[int, int]]) -> tuple[int, list[str], list[str]]:
    """Where the prefix of ``word`` ends in the order, its keys in the index, and the keys it looks up.

    ``rank`` gives the place of each bigram in the order from rare to common, and its count.
    """
    grams = [rank[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(grams)[PREFIX - 1][0]
    places = [i for i, gram in enumerate(grams) if gram[0] <= last]
    index = {k for p in places for keys in (_left_keys, _right_keys) for k in keys(word, p, len(word))}
    left, right = pivots(places, [grams[p][1] for p in places])
    lengths = range(len(word) - 1, len(word) + 2)
    lookup = {k for n in lengths for k in (*_left_keys(word, left, n), *_right_keys(word, right, n))}
    return last, sorted(index), sorted(lookup)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every ordered pair of words exactly one edit apart, once.

    The letters are those of Latin-1, so that the bigrams, at most a few thousand,
    can be counted on the driver. A word has at most some hundred near words.
    """
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr("word", i, F.lit(2)))
    counted = words.select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()
    rank = {gram: (i, n) for i, (n, gram) in enumerate(sorted((r["count"], r["gram"]) for r in counted))}

    def keyed(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([gram_keys(w, rank) for w in column], columns=["last", "index", "lookup"])

    keys = stored(words.select("word", "n", F.pandas_udf(keyed, "last int, index array<string>, lookup array<string>")("word").alias("keys"))
                  .select("word", "n", "keys.*"), "gram-keys")
    held = keys.select("word", "n", "last", F.explode("index").alias("key"))
    asked = keys.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("last").alias("other_last"), F.explode("lookup").alias("key"))
    pairs = stored(held.join(asked, "key").where((F.col("other_last") <= F.col("last")) & (F.levenshtein("word", "other", 1) == 1))
                   .select("word", "n", "other", "other_n"), "near-words")
    return (pairs.select("word", F.col("other").alias("near"), F.col("other_n").alias("near_n"))
            .unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))).distinct())


def variant_groups(words: DataFrame) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for distinct ``words`` (word, n).

    ``form`` is the most frequent near word (of equals the first in code-point
    order) if it is frequent enough, else null. ``root`` is reached by following
    forms to the last; a word without a form is its own root.
    """
    best = F.min(F.struct(-F.col("near_n"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    taken = -F.col("best.col1") >= TIMES * F.col("n")
    forms = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, F.col("best.near")).alias("form"), F.when(taken, -F.col("best.col1")).alias("form_n")), "forms")
    # Roots are handed down from each form to its words. A form has few words of its own, however many share the root.
    open_words = forms.where("form IS NOT NULL").select("word", "form")
    found = [forms.where("form IS NULL").select("word", F.col("word").alias("root"))]
    while not found[-1].isEmpty():
        above = found[-1].withColumnRenamed("word", "form")
        found.append(stored(open_words.join(above, "form").select("word", "root"), "roots"))
    roots = found[0]
    for level in found[1:]:
        roots = roots.unionByName(level)
    return forms.join(roots, "word")

