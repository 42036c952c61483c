"""URL filtering with a Bloom filter cascade.

Rules name a host and the start of a path, and allow or block what they fit; a
second list names blocked sites by a label of their host. Every URL has a few
keys under which a rule or a blocked name could be listed. All different keys
of the corpus are known before any URL is judged, so a cascade of Bloom filters
can tell listed keys from others without error: the first filter holds the
listed keys, the second those other keys that the first accepts by mistake, the
third those listed keys that the second accepts, and so on until no mistake is
left. URLs are then judged with the broadcast cascade alone, without a join.

Keys are told apart by a 64-bit hash. Keys are dealt to shards by hash, each
with its own cascade, so that no task holds more than a bounded part. Where the
filters outgrow ``max_broadcast_bytes``, keys are looked up by a join instead.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
with A-Z lower-cased, the path what follows up to ``?``, ``#`` or the end. URLs
that are null or have no ``://`` have an empty host and path and are allowed.
A rule fits its host and all subdomains where the path starts with the rule's;
the longest rule wins over shorter ones and over blocked names. Repeated
rules count once.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.shingles import mix
from starflow.llm.storage import stored

BITS_PER_KEY, HASHES = 8, 4
KEYS_PER_SHARD = 1_000_000
NAME = "name:"


@dataclass(frozen=True)
class Rule:
    """``where`` is a host directly followed by the start of a path, as in ``example.org/en/``."""

    where: str
    allow: bool


def _places(keys: np.ndarray, level: int, bits: int):
    h = mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
    step = mix(h) | np.uint64(1)
    for _ in range(HASHES):
        yield (h % np.uint64(bits)).astype(np.int64)
        h = h + step


def build_cascade(listed: np.ndarray, others: np.ndarray) -> list[np.ndarray]:
    """Filters, as arrays of booleans packed to bytes, that separate the two sets of 64-bit keys."""
    filters = []
    while len(listed):
        bits = max(64, len(listed) * BITS_PER_KEY) // 8 * 8
        held = np.zeros(bits, dtype=bool)
        for places in _places(listed, len(filters), bits):
            held[places] = True
        filters.append(np.packbits(held))
        # What the other set has in this filter by mistake goes into the next.
        listed, others = others[_held(filters[-1], others, len(filters) - 1)], listed
    return filters


def _held(packed: np.ndarray, keys: np.ndarray, level: int) -> np.ndarray:
    out = np.ones(len(keys), dtype=bool)
    for places in _places(keys, level, len(packed) * 8):
        out &= (packed[places >> 3] >> (7 - (places & 7)) & 1).astype(bool)
    return out


def is_listed(filters: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Whether each key, which must be of the corpus the cascade was built for, is listed."""
    answer, going = np.zeros(len(keys), dtype=bool), np.arange(len(keys))
    for level, packed in enumerate(filters):
        going = going[_held(packed, keys[going], level)]
        answer[going] = level % 2 == 0
    return answer


def _shard_cascade(key: tuple, keys: pd.DataFrame) -> pd.DataFrame:
    hashes, listed = keys["hash"].to_numpy().view(np.uint64), keys["listed"].to_numpy(dtype=bool)
    filters = build_cascade(hashes[listed], hashes[~listed])
    return pd.DataFrame({"shard": [int(key[0])], "filters": [pickle.dumps(filters)]})


def _marks(keys: DataFrame, listed: DataFrame, max_broadcast_bytes: int):
    """A function from a column of key arrays to arrays of booleans, or None where filters are too large."""
    spark = keys.sparkSession
    universe = stored(keys.distinct().join(listed.distinct().withColumn("listed", F.lit(True)), "key", "left")
                      .groupBy(F.xxhash64("key").alias("hash")).agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed")), "keys")
    shards = max(1, -(-universe.count() // KEYS_PER_SHARD))
    cascades = stored(universe.groupBy(F.pmod("hash", F.lit(shards)).alias("shard"))
                      .applyInPandas(_shard_cascade, "shard long, filters binary"), "cascades")
    if (cascades.agg(F.sum(F.length("filters"))).first()[0] or 0) > max_broadcast_bytes:
        return None
    filters = spark.sparkContext.broadcast({r["shard"]: pickle.loads(r["filters"]) for r in cascades.collect()})

    def marks(hashes: pd.Series) -> pd.Series:
        sizes = [len(h) for h in hashes]
        flat = np.concatenate([np.zeros(0, np.int64), *hashes]).astype(np.int64)
        out, shard = np.zeros(len(flat), dtype=bool), np.mod(flat, shards)
        for s in np.unique(shard):
            out[shard == s] = is_listed(filters.value[int(s)], flat[shard == s].view(np.uint64))
        return pd.Series(np.split(out, np.cumsum(sizes)[:-1]) if sizes else [])

    return F.pandas_udf(marks, "array<boolean>")


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substr({url}, instr({url}, '://') + 3)"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    return (pages.withColumn("host", F.coalesce(host, F.lit("")))
            .withColumn("path", F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))))


def _candidates(rules: list[Rule]) -> Column:
    """Keys of a URL: host endings and path starts as long as some rule's, longest first, then host labels."""
    shapes = sorted({(r.where.partition("/")[0].count(".") + 1, len(r.where) - len(r.where.partition("/")[0])) for r in rules})
    labels = F.split("host", r"\.")
    fits = [F.when((F.size(labels) >= n) & (F.length("path") >= length),
                   F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, length))) for n, length in shapes]
    keys = F.filter(F.array(*fits), lambda k: k.isNotNull()) if fits else F.array().cast("array<string>")
    longest = F.transform(F.reverse(F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("k"))))), lambda x: x["k"])
    return F.concat(longest, F.transform(labels, lambda x: F.concat(F.lit(NAME), x)))


def judge_urls(pages: DataFrame, rules: list[Rule], blocked_names: DataFrame, url: str = "url",
               max_broadcast_bytes: int = 256 << 20) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``blocked_names`` has a column ``name``: a label that blocks hosts bearing it.
    """
    spark = pages.sparkSession
    keyed = with_host_and_path(pages, url).withColumn("_keys", _candidates(rules))
    table = spark.createDataFrame([(r.where, r.allow) for r in rules] or [], "key string, allow boolean")
    listed = table.select("key").unionByName(blocked_names.select(F.concat(F.lit(NAME), "name").alias("key")))
    universe = keyed.select(F.explode("_keys").alias("key"))
    marks = _marks(universe, listed, max_broadcast_bytes)
    if marks is None:
        listed = listed.distinct()
        hits = keyed.select(F.explode(F.array_distinct("_keys")).alias("key")).distinct().join(listed, "key", "left_semi")
        by_host = (keyed.select("host", "path", F.explode("_keys").alias("key")).distinct().join(hits, "key")
                   .groupBy("host", "path").agg(F.collect_set("key").alias("_hits")))
        keyed = keyed.join(by_host, ["host", "path"], "left").withColumn(
            "_found", F.filter("_keys", lambda k: F.array_contains(F.coalesce("_hits", F.array().cast("array<string>")), k))).drop("_hits")
    else:
        keyed = (keyed.withColumn("_marks", marks(F.transform("_keys", lambda k: F.xxhash64(k))))
                 .withColumn("_found", F.filter("_keys", lambda k, i: F.get("_marks", i))).drop("_marks"))
    first = F.get("_found", F.lit(0))
    allowed = F.coalesce(first.isin([r.where for r in rules if r.allow]), F.lit(False))
    return (keyed.withColumn("rule", F.when(~first.startswith(NAME), first))
            .withColumn("verdict", F.when(first.isNull() | allowed, "allow").otherwise("block"))
            .drop("_keys", "_found"))


#: Sections of the web that the corpus takes or leaves by rule.
SECTION_RULES = [
    Rule("org/", True), Rule("example.org/es/", False), Rule("example.org/en/1", False),
    Rule("com/fr/", True), Rule("com/de/", False),
]
#: Words in a host label that mark betting, adult, advertising and spam sites.
UNWANTED = r"(^|-)(casino|bets?|pills|adult|ads?|spam|porn|poker)(-|$)"


def url_verdicts(spark, tables: str) -> DataFrame:
    """Judge the URL of every page; sites whose name carries an unwanted word are blocked."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    names = with_host_and_path(pages).select(F.explode(F.split("host", r"\.")).alias("name")).distinct().where(F.col("name").rlike(UNWANTED))
    return judge_urls(pages, SECTION_RULES, names).select("page_id", "host", "path", "rule", "verdict")
