"""Byte-level BPE encoding by replaying merges over many words at once.

Texts are cut where a space follows a character that is not white space; no
token crosses such a place. The pieces repeat a lot, so each worker encodes a
piece once and reuses it. New pieces are split by the vocabulary's pattern into
words, and all new words are merged together: an index lists, for every pair of
tokens, the places where it stands in any word, and merges are applied to all
these places in order of rank. A merge changes only its two neighbours, whose
new pairs enter the index.

Token ids are packed as little-endian unsigned 32-bit integers
(``numpy.frombuffer(ids, "<u4")``). Null texts count as empty and have no ids.
Decoding gives back the exact UTF-8 bytes. Nothing else of a row matters.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACE_RUN = re.compile(f" [{SPACE}]|[{SPACE}] ")
PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
CACHED_WORDS, CACHED_PIECES = 800_000, 400_000
BATCH_CHARS = 2_000_000
SHIFT = 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file of base64 lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Encoder:
    """Encodes and decodes with one vocabulary; remembers recent pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        if max(ranks.values()) >= 1 << SHIFT:
            raise ValueError("token ids must be below 2**20")
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self.pairs = {ranks[t[:i]] << SHIFT | ranks[t[i:]]: rank for t, rank in ranks.items()
                      for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.byte_pairs = np.array([[ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)])
        self.ranks = ranks
        self.split = regex.compile(WORD_PATTERN).findall
        self.words, self.pieces = {}, {}

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """The token ids of each word, by replaying all merges in rank order."""
        pair_rank = self.pairs.get
        if not words:
            return []
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        # One -1 stands before, between and after the words.
        at = np.arange(len(data)) + owner + 1
        row = np.full(len(data) + len(words) + 1, -1, dtype=np.int64)
        row[at] = self.bytes[data]
        first = np.full(len(row), -1, dtype=np.int64)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        first[at[inner]] = self.byte_pairs[data[inner], data[inner + 1]]
        order = np.argsort(first, kind="stable")[np.count_nonzero(first < 0):]
        ranks, starts = np.unique(first[order], return_index=True)
        places = defaultdict(list, zip(ranks.tolist(), (p.tolist() for p in np.split(order, starts[1:])), strict=False))
        ids, after, before = row.tolist(), list(range(1, len(row) + 1)), list(range(-1, len(row) - 1))
        queue = list(places)
        heapq.heapify(queue)
        while queue:
            rank = heapq.heappop(queue)
            todo = sorted(places.pop(rank))
            for done, i in enumerate(todo, 1):
                j = after[i]
                if ids[i] < 0 or ids[j] < 0 or pair_rank(ids[i] << SHIFT | ids[j]) != rank:
                    continue
                ids[i], ids[j] = rank, -2
                k = after[i] = after[j]
                before[k] = i
                h, lower = before[i], False
                for place, pair in ((h, ids[h] << SHIFT | rank), (i, rank << SHIFT | ids[k])):
                    new = pair_rank(pair)
                    if new is not None:
                        if new not in places:
                            heapq.heappush(queue, new)
                        places[new].append(place)
                        lower |= new < rank
                if lower and done < len(todo):  # the new pair goes first; the other places wait
                    places[rank] = todo[done:]
                    heapq.heappush(queue, rank)
                    break
        out, word = [], []
        for i in ids[1:]:
            if i >= 0:
                word.append(i)
            elif i == -1:
                out.append(word)
                word = []
        return out

    def _learn(self, pieces: set[str]) -> None:
        if len(self.words) > CACHED_WORDS:
            self.words = {}
        split = {piece: [piece] if piece.removeprefix(" ").isalpha() else self.split(piece) for piece in pieces}
        new = list({w for words in split.values() for w in words if w not in self.words})
        encoded = [w.encode("utf-8", "replace") for w in new]
        whole = [self.ranks.get(w) for w in encoded]
        merged = iter(self.merge([w for w, rank in zip(encoded, whole, strict=True) if rank is None]))
        for word, rank in zip(new, whole, strict=True):
            self.words[word] = np.array(next(merged) if rank is None else [rank], dtype="<u4").tobytes()
        get = self.words.__getitem__
        self.pieces.update((piece, b"".join(map(get, words))) for piece, words in split.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        out, group, size = [], [], 0
        for n, text in enumerate(texts, 1):
            if not text:
                pieces = []
            elif SPACE_RUN.search(text):
                pieces = PIECES.findall(text)
            else:
                first, *rest = text.split(" ")
                pieces = [first, *[" " + p for p in rest]]
            group.append(pieces)
            size += len(text)
            if size >= BATCH_CHARS or n == len(texts):
                needed = set().union(*group)
                new = needed - self.pieces.keys()
                if len(self.pieces) + len(new) > CACHED_PIECES:
                    self.pieces, new = {}, needed
                if new:
                    self._learn(new)
                get = self.pieces.__getitem__
                out += [b"".join(map(get, pieces)) for pieces in group]
                group, size = [], 0
        return out

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``ids``, the packed token ids of ``text``, and ``decoded``, the bytes decoded from them."""
    shared, made = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path)), []

    def coded(texts: pd.Series) -> pd.DataFrame:
        if not made:
            made.append(Encoder(shared.value))
        ids = made[0].encode([t or "" for t in texts])
        return pd.DataFrame({"ids": ids, "decoded": [made[0].decode(i) for i in ids]})

    both = F.pandas_udf(coded, "ids binary, decoded binary")
    return (docs.withColumn("_coded", both("text")).withColumn("ids", F.col("_coded.ids"))
            .withColumn("decoded", F.col("_coded.decoded")).drop("_coded"))


def token_report(spark, tables: str) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    coded = round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
