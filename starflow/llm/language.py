"""Language identification by cross-parsing.

For every language a suffix automaton is built over labelled sample text; it
accepts exactly the strings that occur in the sample. A text is parsed with it
into the longest phrases that occur: close languages need few long phrases,
foreign ones many short ones. The language that needs the fewest phrases per
letter wins.

Letters are lower-cased; everything else separates words. Texts are parsed in
lanes of LANE letters, all lanes of a batch at the same time, so each lane
begins a phrase of its own; this adds the same small number of phrases for every
language. No text is cut short.

Samples hold at most ``sample_letters`` letters per language, drawn in the order of a
hash from pieces of all its texts; copies count once. Texts that are null or have no letter get ``und`` and the
score 0, as does every text when nothing is labelled. Ties go to the first
language in order. The score is the winner's share in a softmax over phrases
per letter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANE = 256
BATCH_LETTERS = 4_000_000
#: The commonest letters have a code each. All others are spelled with digits, so that every letter of the samples is told apart.
LETTERS, DIGITS = 46, 16
UNUSED = 255
#: Training texts are cut into pieces of this many characters; all pieces of all texts can be drawn.
PIECE = 2_000
SHARPNESS = 40.0
UNKNOWN = "und"


@dataclass
class Parser:
    """Automata of all languages in one table, with a code for each letter.

    ``steps[state * width + code]`` is the next state, doubled, plus 1 where the
    letter cannot continue the phrase and begins a new one.
    """

    languages: list[str]
    codes: np.ndarray
    steps: np.ndarray
    roots: np.ndarray
    width: int


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton of all substrings of ``text``; state 0 is the start."""
    following, link, length, last = [{}], [-1], [0], 0
    for letter in text:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and letter not in following[state]:
            following[state][letter] = new
            state = link[state]
        if state >= 0:
            target = following[state][letter]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and following[state].get(letter) == target:
                    following[state][letter] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return following


def _letter_codes(samples: list[str]) -> np.ndarray:
    """A row of codes per code point: 0 for separators, 1 for letters in no sample, else a letter's own code or digits."""
    counts = pd.Series(list("".join(samples).lower())).value_counts()
    letters = [c for c in sorted(counts.index, key=lambda c: (-counts[c], c)) if c.isalpha()]
    width = 1
    while DIGITS ** width < len(letters) - LETTERS:
        width += 1
    codes = np.full((0x110000, width), UNUSED, dtype=np.uint8)
    codes[:, 0] = 0
    for rank, letter in enumerate(letters):
        rare = rank - LETTERS
        codes[ord(letter)] = ([rank + 2] + [UNUSED] * (width - 1) if rare < 0
                              else [LETTERS + 2 + rare // DIGITS ** i % DIGITS for i in reversed(range(width))])
    for letter in filter(str.isalpha, map(chr, range(0x34000))):
        point, lower = ord(letter), ord(letter.lower()[0])
        if codes[point, 0] == 0:
            codes[point] = codes[lower]
            codes[point, 0] = codes[lower, 0] or 1
    return codes


def _coded(text: str, codes: np.ndarray) -> np.ndarray:
    """Codes of a text's letters, with one separator before and after each word."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    out = codes[points, 0]
    if out.max() > LETTERS + 1:  # some letters are spelled
        out = codes[points].ravel()
        out = out[out != UNUSED]
    return out[np.concatenate([[True], (out[1:] != 0) | (out[:-1] != 0)])]


def learn(samples: dict[str, str]) -> Parser:
    """A parser for the languages that name the sample texts."""
    languages = sorted(samples)
    codes = _letter_codes(list(samples.values()))
    width, tables, roots, start = LETTERS + DIGITS + 2, [], [], 0
    for language in languages:
        states = suffix_automaton(_coded(samples[language], codes).tolist())
        table = np.full((len(states), width), -1, dtype=np.int64)
        for state, following in enumerate(states):
            table[state, list(following)] = list(following.values())
        begin = np.where(table[0] < 0, 0, table[0])
        tables.append(np.where(table < 0, (begin + start) * 2 + 1, (table + start) * 2).astype(np.int32).ravel())
        roots.append(start)
        start += len(states)
    return Parser(languages, codes, np.concatenate(tables), np.array(roots), width)


def phrases_per_letter(parser: Parser, texts: list[str]) -> np.ndarray:
    """A row per text with each language's number of phrases per letter."""
    coded = [_coded(t, parser.codes) for t in texts]
    lanes = [-(-len(c) // LANE) for c in coded]
    flat = np.zeros((sum(lanes), LANE), dtype=np.int32)
    row = 0
    ends = np.zeros(sum(lanes), dtype=np.int64)
    for c, n in zip(coded, lanes, strict=True):
        flat.reshape(-1)[row * LANE:row * LANE + len(c)] = c
        ends[row:row + n] = LANE
        ends[row + n - 1] = len(c) - (n - 1) * LANE
        row += n
    order = np.argsort(-ends, kind="stable")
    columns, counts = np.ascontiguousarray(flat[order].T), np.searchsorted(-ends[order], -np.arange(LANE), side="left")
    owner = np.repeat(np.arange(len(texts)), lanes)[order]
    out = np.zeros((len(texts), len(parser.languages)))
    for k, root in enumerate(parser.roots):
        state, phrases = np.full(len(order), root * 2, dtype=np.int32), np.ones(len(order), dtype=np.int32)
        for column, n in zip(columns, counts, strict=True):
            state[:n] = parser.steps[(state[:n] >> 1) * parser.width + column[:n]]
            phrases[:n] += state[:n] & 1
        out[:, k] = np.bincount(owner, weights=phrases, minlength=len(texts))
    return out / np.array([max(1, np.count_nonzero(c)) for c in coded])[:, None]


def identify(parser: Parser, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The language and score of each text."""
    languages, scores, group, size = [UNKNOWN] * len(texts), np.zeros(len(texts)), [], 0
    for i, text in enumerate(texts):
        if text and any(map(str.isalpha, text)):
            group.append(i)
            size += len(text)
        if group and (size >= BATCH_LETTERS or i == len(texts) - 1):
            rates = phrases_per_letter(parser, [texts[j] for j in group])
            odds = np.exp(-SHARPNESS * (rates - rates.min(axis=1, keepdims=True)))
            for j, best, share in zip(group, rates.argmin(axis=1), 1 / odds.sum(axis=1), strict=True):
                languages[j], scores[j] = parser.languages[best], share
            group, size = [], 0
    return languages, scores


def identify_languages(docs: DataFrame, labelled: DataFrame, sample_letters: int = 60_000) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, learned from ``labelled`` (text, lang)."""
    spark = docs.sparkSession
    known = labelled.where("lang is not null and length(text) > 0")
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(PIECE))
    pieces = known.select("lang", F.explode(F.transform(starts, lambda i: F.substr("text", i, F.lit(PIECE)))).alias("piece"))
    # The pieces with the smallest hashes are enough. Copies share a hash and count once, so that none crowd out the others.
    hashed = F.xxhash64("piece")
    sizes = pieces.groupBy("lang").agg(F.approx_count_distinct(hashed).alias("pieces"))
    wanted = 3.0 * sample_letters / PIECE
    drawn = (pieces.join(F.broadcast(sizes), "lang").where(F.pmod(hashed, F.lit(1 << 40)) / F.lit(float(1 << 40)) <= wanted / F.col("pieces"))
             .select("lang", hashed.alias("draw"), F.col("piece").alias("part")).distinct())
    samples: dict[str, str] = {}
    for row in drawn.orderBy("lang", "draw", "part").collect():
        held = samples.get(row["lang"], "")
        if len(held) < sample_letters:
            samples[row["lang"]] = f"{held} {row['part']}"[:sample_letters]
    if not samples:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    parser = spark.sparkContext.broadcast(learn(samples))

    def named(texts: pd.Series) -> pd.DataFrame:
        languages, scores = identify(parser.value, list(texts))
        return pd.DataFrame({"lang": languages, "score": scores})

    found = F.pandas_udf(named, "lang string, score double")
    return (docs.withColumn("_found", found("text")).withColumn("lang_pred", F.col("_found.lang"))
            .withColumn("score", F.col("_found.score")).drop("_found"))


def language_report(spark, tables: str) -> DataFrame:
    """Language of every document; labels of one fifth of the ids are held out of training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out).select("text", "lang"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
