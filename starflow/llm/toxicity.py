"""Toxicity scores from two Kneser-Ney language models.

One model describes the words of toxic documents, one those of ordinary
documents. Both predict a word letter by letter from the four letters before,
and both back off to the same shorter-context counts, gathered from the two
classes together. A rare word, such as a new compound of a known insult, is so
judged by the parts that it shares with known words, and a word unlike any
known one is equally likely in both models.

A word's evidence is the difference of its two log-likelihoods per letter of
context that either model knows. A document is judged by its strongest words:
an insult counts as much in a long text as in a short one. A logistic curve
fitted on the training documents turns the evidence into a score from 0 to 1.

The models are fitted on at most ``max_docs`` labelled documents of each class,
drawn by a hash of their id; every document is scored whole.

Null and empty texts have no evidence and score 0. Without labels of
both classes every score is 0. Repeated and extra columns do not matter.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.storage import packed, stored

ORDER = 5
DISCOUNT = 0.75
START, END = "\x02", "\x03"
WORDS = re.compile(r"[^\W\d_]+")
MULTIPLIERS = np.array([pow(0x9E3779B97F4A7C15, j + 1, 1 << 64) for j in range(ORDER)], dtype=np.uint64)
#: Words whose evidence a task remembers, and texts whose words it holds at a time.
CACHED_WORDS, TEXTS_AT_ONCE = 200_000, 50


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the padded words, and for each the number of its word."""
    padded = [START * (ORDER - 1) + w + END for w in words]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    return codes, np.repeat(np.arange(len(words)), [len(p) for p in padded])


def _grams(codes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` letters up to and including each of ``ends``."""
    out = np.full(len(ends), length, dtype=np.uint64)
    for j in range(length):
        out += (codes[ends - j] + np.uint64(1)) * MULTIPLIERS[j]
    return out ^ (out >> np.uint64(29))


def _predicted(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters, positions of those to predict (all but the padding), and their words."""
    codes, owner = _letters(words)
    ends = np.flatnonzero(codes != ord(START))
    return codes, ends, owner[ends]


def _joined(grams: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of grams of ORDER letters, and the position of each one's last letter."""
    codes = np.frombuffer("".join(grams).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    return codes, np.arange(len(grams)) * ORDER + ORDER - 1


@dataclass
class Table:
    """Values by gram hash; grams that are not listed have the value 0."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each gram is listed, and its value."""
        if not len(self.keys):
            return np.zeros(len(grams), dtype=bool), np.zeros(len(grams), dtype=np.float32)
        at = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
        listed = self.keys[at] == grams
        return listed, np.where(listed, self.values[at], self.values.dtype.type(0))

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        return self.find(grams)[1]


def _sums(keys: np.ndarray, weights: np.ndarray) -> Table:
    unique, inverse = np.unique(keys, return_inverse=True)
    return Table(unique, np.bincount(inverse, weights=weights).astype(np.float32))


class ClassModels:
    """Two letter models with class-specific longest contexts and a shared backoff."""

    def __init__(self, grams: list[str], counts: np.ndarray):
        """``counts``: a row per gram of ORDER letters, its occurrences in ordinary and toxic texts."""
        codes, ends = _joined(grams)
        owner = np.arange(len(grams))
        full, context = _grams(codes, ends, ORDER), _grams(codes, ends - 1, ORDER - 1)
        self.full = [_sums(full, counts[owner, k]) for k in (0, 1)]
        self.context = [_sums(context, counts[owner, k]) for k in (0, 1)]
        self.followers = []
        for k in (0, 1):
            seen, first = np.unique(full[counts[owner, k] > 0], return_index=True)
            self.followers.append(_sums(context[counts[owner, k] > 0][first], np.ones(len(seen))))
        # Shared backoff: a gram counts once for each different letter before it.
        _, kinds = np.unique(full, return_index=True)
        self.shared = []
        for length in range(ORDER - 1, 0, -1):
            gram, before = _grams(codes, ends[kinds], length), _grams(codes, ends[kinds] - 1, length - 1)
            _, first = np.unique(gram, return_index=True)
            self.shared.append((_sums(gram, np.ones(len(gram))), _sums(before, np.ones(len(gram))),
                                _sums(before[first], np.ones(len(first)))))
            kinds = kinds[first]
        self.letters = max(2, len(np.unique(codes)))

    def _backoff(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        p = np.full(len(ends), 1 / self.letters)
        for length, (gram, before, followers) in zip(range(1, ORDER), reversed(self.shared), strict=True):
            context = _grams(codes, ends - 1, length - 1)
            total = before(context)
            p = np.where(total > 0, (np.maximum(gram(_grams(codes, ends, length)) - DISCOUNT, 0)
                                     + DISCOUNT * followers(context) * p) / np.maximum(total, 1), p)
        return p

    def ratios(self, codes: np.ndarray, ends: np.ndarray) -> tuple[Table, Table]:
        """Log ratio, toxic to ordinary, of every known gram and of an unseen letter after every known context.

        A smaller class leaves more to the backoff whatever its words, so an
        unseen letter can speak against toxicity but never for it.
        """
        full, context = _grams(codes, ends, ORDER), _grams(codes, ends - 1, ORDER - 1)
        shared, seen, unseen = self._backoff(codes, ends), [], []
        for k in (0, 1):
            total = self.context[k](context)
            left = np.where(total > 0, DISCOUNT * self.followers[k](context) / np.maximum(total, 1), 1.0)
            seen.append(np.maximum(self.full[k](full) - DISCOUNT, 0) / np.maximum(total, 1) + left * shared)
            unseen.append(left)
        ratios = np.log(seen[1] / seen[0]), np.minimum(np.log(unseen[1] / unseen[0]), 0)
        tables = []
        for keys, ratio in zip((full, context), ratios, strict=True):
            unique, first = np.unique(keys, return_index=True)
            tables.append(Table(unique, ratio[first].astype(np.float32)))
        return tables[0], tables[1]


def fit(grams: list[str], counts: np.ndarray) -> tuple[Table, Table]:
    """What scoring needs of the two models: the backoff of an unseen letter is shared, so it cancels."""
    return ClassModels(grams, counts).ratios(*_joined(grams))


def evidence(model: tuple[Table, Table], words: list[str]) -> np.ndarray:
    """Length-normalised log-likelihood ratio, toxic to ordinary, of each word."""
    if not words:
        return np.zeros(0)
    codes, ends, owner = _predicted(words)
    grams, contexts = model
    seen, ratio = grams.find(_grams(codes, ends, ORDER))
    known = seen.copy()
    known[~seen], ratio[~seen] = contexts.find(_grams(codes, ends[~seen] - 1, ORDER - 1))
    size = np.bincount(owner[known], minlength=len(words))
    return np.bincount(owner, weights=ratio, minlength=len(words)) / np.maximum(size, 1)


class Scorer:
    """Finds the strongest evidence in texts; keeps the evidence of recent words."""

    def __init__(self, model: tuple[Table, Table]):
        self.model, self.cache = model, {}

    def strongest(self, texts) -> np.ndarray:
        """The largest evidence among each text's words; -inf without words."""
        out = np.full(len(texts), -np.inf)
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            found = [set(WORDS.findall((t or "").lower())) for t in texts[start:start + TEXTS_AT_ONCE]]
            new = [w for w in set().union(*found) if w not in self.cache]
            if len(self.cache) + len(new) > CACHED_WORDS:
                self.cache, new = {}, list(set().union(*found))
            self.cache.update(zip(new, evidence(self.model, new).tolist(), strict=True))
            for i, words in enumerate(found, start):
                if words:
                    out[i] = max(map(self.cache.__getitem__, words))
        return out


def logistic_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Weighted logistic regression of ``y`` on ``x`` with a light ridge; returns (intercept, slope)."""
    if not len(x):
        return -2.0, 2.0
    design, beta = np.column_stack([np.ones(len(x)), x]), np.array([-2.0, 2.0])
    weight = weight / weight.sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curvature = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(curvature, design.T @ (weight * (y - p)) - ridge * beta)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(max(beta[1], 0.0))


def _gram_counts(batches):
    """Per batch, how often each gram of ORDER letters occurs in ordinary and in toxic texts."""
    for batch in batches:
        words = Counter()
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words.update((w, int(toxic)) for w in WORDS.findall((text or "").lower()))
        grams: dict[str, list[int]] = {}
        for (word, toxic), n in words.items():
            padded = START * (ORDER - 1) + word + END
            for i in range(len(word) + 1):
                grams.setdefault(padded[i:i + ORDER], [0, 0])[toxic] += n
        yield pd.DataFrame([(g, *n) for g, n in grams.items()], columns=["gram", "ordinary", "toxic"])


def _strongest(model):
    scorers = []

    def score(texts: pd.Series) -> pd.Series:
        if not scorers:
            scorers.append(Scorer(model.value))
        return pd.Series(scorers[0].strongest(texts))

    return F.pandas_udf(score, "double")


def score_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 4000) -> DataFrame:
    """Add ``score`` to every row of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, toxic 0 or 1).

    A quarter of the training documents fits the logistic curve, the others the models.
    Only ids are compared to draw the sample; its texts are then picked out by a broadcast of at most 2 * max_docs ids.
    """
    spark = docs.sparkSession
    known = stored(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
                   .join(docs.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "labelled")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return docs.withColumn("score", F.lit(0.0))
    draw = F.xxhash64("doc_id")
    drawn = [known.where(F.col("toxic") == k).orderBy(draw, "doc_id").limit(max_docs) for k in (0, 1)]
    ids = drawn[0].unionByName(drawn[1]).withColumn("curve", F.pmod(draw, F.lit(4)) == 0)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id"), "toxicity-sample")
    counts = (sample.where(~F.col("curve")).mapInPandas(_gram_counts, "gram string, ordinary long, toxic long")
              .groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toPandas())
    if counts.empty:
        return docs.withColumn("score", F.lit(0.0))
    strongest = _strongest(spark.sparkContext.broadcast(
        fit(counts["gram"].tolist(), counts[["ordinary", "toxic"]].to_numpy(dtype=float))))
    seen = sample.where("curve").select("toxic", strongest("text").alias("x")).where("x > double('-infinity')").toPandas()
    weight = seen["toxic"].map({k: n / min(n, max_docs) for k, n in sizes.items()})
    middle, slope = logistic_curve(seen["x"].to_numpy(), seen["toxic"].to_numpy(), weight.to_numpy(dtype=float))
    x = F.col("_x")
    return (docs.withColumn("_x", strongest("text"))
            .withColumn("score", F.when(x > float("-inf"), 1 / (1 + F.exp(-(middle + slope * x)))).otherwise(0.0))
            .drop("_x"))


def toxicity_report(spark, tables: str, cutoff: float = 0.3) -> DataFrame:
    """Score every document; labels of one quarter of the ids are held out of training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    scored = score_toxicity(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= cutoff).cast("int").alias("predicted"))


def keep_civil(docs: DataFrame, labels: DataFrame, cutoff: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that are not judged toxic, with their columns unchanged."""
    return score_toxicity(packed(docs, "doc_id", "text"), labels).where(F.col("score") < cutoff).select("row.*")
