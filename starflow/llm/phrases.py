"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into phrases as a compressor would: each phrase is the shortest
string that has not been a phrase before. Texts that share long passages share
phrases. The phrases are hashed and the smallest hashes kept as the
fingerprint; the likeness of two fingerprints estimates the share of phrases
that the two texts have in common.

Equal texts have equal fingerprints. Null texts count as empty; the empty text
has an empty fingerprint, which is like itself (1) and unlike all others (0).
Long texts are parsed to their end; empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starflow.llm.shingles import FACTOR, INVERSE, mix, powers

HASHES = 64


def parse(text: str, phrases: dict[str, None]) -> None:
    """Add the phrases of ``text`` to ``phrases``, in order; what its end leaves unfinished is no phrase."""
    phrase = ""
    for letter in text:
        phrase += letter
        if phrase not in phrases:
            phrases[phrase] = None
            phrase = ""


class Hasher:
    """Hashes of substrings from running sums; equal strings have equal hashes wherever they stand."""

    def __init__(self):
        self.powers = self.inverse = np.zeros(0, np.uint64)

    def __call__(self, text: str, phrases: Iterable[str]) -> np.ndarray:
        """Hashes of ``phrases``, which follow each other from the start of ``text``."""
        if len(text) > len(self.powers):
            self.powers, self.inverse = powers(FACTOR, 2 * len(text)), powers(INVERSE, 2 * len(text))
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
        values = mix(codes + np.uint64(1)) * self.powers[:len(codes)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        cuts = np.cumsum([0, *map(len, phrases)])
        return (mix((sums[cuts[1:]] - sums[cuts[:-1]]) * self.inverse[cuts[:-1]]) >> np.uint64(32)).astype(np.uint32)


def smallest(hashes: np.ndarray) -> np.ndarray:
    """The HASHES smallest different hashes, in order."""
    few = np.unique(np.partition(hashes, 2 * HASHES)[:2 * HASHES]) if len(hashes) > 2 * HASHES else np.unique(hashes)
    return (few if len(few) >= HASHES or len(hashes) <= 2 * HASHES else np.unique(hashes))[:HASHES]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, from the smallest hashes of both together."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    one, other = set(a.tolist()), set(b.tolist())
    both = sorted(one | other)[:HASHES]
    return len((one & other).intersection(both)) / len(both)


def hexed(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u4").tobytes().hex()


def common_start(a: str, b: str) -> int:
    """How many characters two texts have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Parsed:
    """A text's phrases and fingerprint."""

    def __init__(self, text: str, hasher: Hasher):
        self.text, self.hasher, self.phrases = text, hasher, {}
        parse(text, self.phrases)
        self.hashes = hasher(text, self.phrases)
        self.fingerprint = smallest(self.hashes)

    def version(self, text: str) -> np.ndarray:
        """Fingerprint of another version of the text; the phrases of a common start are not parsed again."""
        ends = np.cumsum([0, *map(len, self.phrases)])
        n = int(np.searchsorted(ends, common_start(self.text, text), "right")) - 1
        phrases, rest = dict.fromkeys(islice(self.phrases, n)), text[ends[n]:]
        parse(rest, phrases)
        return smallest(np.concatenate([self.hashes[:n], self.hasher(rest, islice(phrases, n, None))]))


def fingerprint(text: str | None) -> np.ndarray:
    """The smallest phrase hashes of a text."""
    return Parsed(text or "", Hasher()).fingerprint


def fingerprints(texts: pd.Series) -> pd.Series:
    """Fingerprints of texts in hexadecimal digits."""
    hasher = Hasher()
    return pd.Series([hexed(Parsed(t or "", hasher).fingerprint) for t in texts], dtype=object)


def add_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``fingerprint``."""
    return docs.withColumn("fingerprint", F.pandas_udf(fingerprints, StringType())(text))


COMPARED = "fingerprint string, version_fingerprint string, near_version double, near_other double"


def _compared(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    hasher = Hasher()
    after = Parsed("", hasher)
    for batch in batches:
        out = []
        for text, version, other in zip(*batch, strict=True):
            # where rows are in order, the other text is often that of the next row
            now = after if after.text == (text or "") else Parsed(text or "", hasher)
            after = Parsed(other or "", hasher)
            changed = now.version(version or "")
            out.append((hexed(now.fingerprint), hexed(changed), likeness(now.fingerprint, changed),
                        likeness(now.fingerprint, after.fingerprint)))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in COMPARED.split(", ")])


def compared(text: str, version: str, other: str) -> Column:
    """Fingerprints of a text and another version of it, and the text's likeness to that version and to an ``other`` text.

    The arguments name columns; the result is a struct with the fields of ``COMPARED``.
    """
    return F.pandas_udf(_compared, COMPARED)(text, version, other)
