"""Near-duplicate documents by probability Jaccard similarity.

Each document is a distribution over its five-word shingles: a shingle's weight
is the number of times it occurs. ProbMinHash signatures are drawn from them:
every shingle receives a Poisson process of arrivals whose rate is its weight,
each arrival falls on a slot of the signature, and a slot keeps the shingle that
arrives first. Two signatures agree in a slot with a chance equal to the
probability Jaccard similarity of the documents. Arrivals are drawn in order of
time and stop as soon as no later one can win a slot.

Equal texts are first reduced to one. Signatures are cut into bands; documents
that share a band are candidates. Every document of a band's group is first
compared with one leader, which joins most copies at little cost. Groups that
then still hold several classes are compared completely, so that no link between
two of their members is missed, also where all share a long boilerplate. That
work grows with the square of such a group; it is dealt out in pairs of blocks.
Every link is verified on the complete shingles of both texts: probability or
plain Jaccard similarity of at least the threshold. Linked documents form a
class.

Null texts count as empty. Equal texts, empty ones included, are one class. A
text without words is only equal to itself. A class is named by its smallest
doc_id; rows that repeat a doc_id and text belong to the same class.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.llm.keyfilter import key_filter
from starflow.llm.shingles import in_batches, mix, shingles
from starflow.llm.storage import packed, small_batches, stored
from starflow.operators.components import components

BANDS, ROWS = 24, 5
SLOTS = BANDS * ROWS
THRESHOLD = 0.8
#: Shingles of one block of a group that is compared completely, and cells of the tables in which they are counted.
BLOCK_BYTES, CELLS = 2_000_000, 2_000_000
#: What a text adds to its block's size at least: two blocks are compared in tables with a cell for each pair of texts.
TEXT_BYTES = 2_000


def signatures(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """ProbMinHash signatures (n rows of SLOTS) of texts given by sorted shingles; 0 where a text has none."""
    first = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])) \
        if len(hashes) else np.zeros(0, dtype=np.int64)
    weight = np.diff(np.concatenate([first, [len(hashes)]])).astype(float)
    item, text = hashes[first].astype(np.uint64), owner[first]
    total = np.bincount(text, weights=weight, minlength=n)
    best, won = np.full(n * SLOTS, np.inf), np.zeros(n * SLOTS, dtype=np.uint64)
    limit = SLOTS * (np.log(SLOTS) + 1) / np.maximum(total, 1)
    state = mix(item + np.uint64(0x632BE59BD9B4E019))
    clock = np.zeros(len(item))

    def wait(x):  # exponential waiting time from the upper bits
        return -np.log(((x >> np.uint64(11)).astype(float) + 0.5) / (1 << 53))

    clock += wait(state) / weight
    open_texts = total > 0
    while open_texts.any():
        live = np.flatnonzero(open_texts[text])
        live = live[clock[live] < limit[text[live]]]
        while len(live):
            state[live] = mix(state[live] + np.uint64(0x9E3779B97F4A7C15))
            slot = text[live] * SLOTS + (state[live] % np.uint64(SLOTS)).astype(np.int64)
            np.minimum.at(best, slot, clock[live])
            wins = clock[live] == best[slot]
            won[slot[wins]] = item[live[wins]] + np.uint64(1)
            state[live] = mix(state[live] + np.uint64(0x9E3779B97F4A7C15))
            clock[live] += wait(state[live]) / weight[live]
            live = live[clock[live] < limit[text[live]]]
        # Done once every slot is taken: all later arrivals come after the limit.
        open_texts &= np.isinf(best.reshape(n, SLOTS)).any(axis=1)
        limit = np.where(open_texts, limit * 1.5, limit)
    return won.reshape(n, SLOTS)


def _bands(texts: pd.Series) -> pd.Series:
    out = []
    for _, group in in_batches(list(texts)):
        rows = signatures(*shingles(group), len(group)).reshape(len(group), BANDS, ROWS)
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(group), 1))
        for r in range(ROWS):
            keys = mix(keys + rows[:, :, r] * np.uint64(0x9E3779B97F4A7C15))
        filled = rows.any(axis=(1, 2))
        out += [k.view(np.int64) if f else np.zeros(0, dtype=np.int64) for k, f in zip(keys, filled, strict=True)]
    return pd.Series(out)


def _packed(texts: pd.Series) -> pd.Series:
    out = []
    for _, group in in_batches(list(texts)):
        hashes, owner = shingles(group)
        cuts = np.searchsorted(owner, np.arange(len(group) + 1))
        out += [hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pd.Series(out)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """The larger of plain and probability Jaccard similarity of two shingle multisets."""
    (ka, wa), (kb, wb) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    shared, ia, ib = np.intersect1d(ka, kb, assume_unique=True, return_indices=True)
    if not len(shared):
        return 0.0
    plain = len(shared) / (len(ka) + len(kb) - len(shared))
    if plain >= THRESHOLD or (wa.max() == 1 and wb.max() == 1):
        return plain
    x, y = wa[ia] / len(a), wb[ib] / len(b)
    # sum over d of 1 / sum over e of max(a_e / a_d, b_e / b_d), with shares sorted by a_d / b_d
    ratio = x / y
    order = np.argsort(ratio)
    x, y, ratio = x[order], y[order], ratio[order]
    only_a, only_b = 1 - x.sum(), 1 - y.sum()
    above = np.concatenate([np.cumsum(x[::-1])[::-1], [0.0]])[1:]
    upto = np.cumsum(y)
    return max(plain, float(np.sum(1 / ((above + only_a) / x + (upto + only_b) / y))))


def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([similarity(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) >= THRESHOLD
                      for x, y in zip(a, b, strict=True)], dtype=bool)


def _band_keys():
    return F.pandas_udf(_bands, "array<long>")


def _verified(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar; ``words`` holds (node, shingles)."""
    side = lambda name: words.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.pandas_udf(_similar, "boolean")("a_shingles", "b_shingles")).drop("a_shingles", "b_shingles"))


def _led_pairs(groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of every member with its group's leader, the member with the most neighbours in all bands."""
    placed = groups.join(nodes, "node").select("key", "node", "reach")
    leaders = (placed.groupBy("key").agg(F.min(F.struct(-F.col("reach"), "node")).alias("first"))
               .select("key", F.col("first.node").alias("leader")))
    return (placed.join(leaders, "key").where(F.col("node") != F.col("leader"))
            .select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")).distinct())


def linked_classes(texts: list[np.ndarray], roots: list[bytes], left: np.ndarray, right: np.ndarray) -> list[tuple[bytes, bytes]]:
    """Pairs of roots that join the classes of all similar texts, one from ``left`` and one from ``right``.

    What two texts share is counted for all pairs at once, as products of tables
    of texts and shingles; pairs that can be similar are then verified.
    """
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    cells, count = np.unique(np.concatenate(texts).astype(np.int64) * len(texts) + owner, return_counts=True)
    item, text = np.divmod(cells, len(texts))
    different = np.bincount(text, minlength=len(texts))
    share = (count / np.bincount(owner, minlength=len(texts))[text]).astype(np.float32)
    _, item, spread = np.unique(item, return_inverse=True, return_counts=True)
    common = spread[item] > 1
    item, text, share = np.unique(item[common], return_inverse=True)[1], text[common], share[common]
    shared, of_left, of_right = (np.zeros((len(left), len(right)), dtype=np.float32) for _ in range(3))
    width = max(1, CELLS // len(texts))
    for start in range(0, int(item[-1]) + 1 if len(item) else 0, width):
        cut = slice(*np.searchsorted(item, [start, start + width]))
        has, part = (np.zeros((len(texts), min(width, int(item[-1]) + 1 - start)), dtype=np.float32) for _ in range(2))
        has[text[cut], item[cut] - start], part[text[cut], item[cut] - start] = 1, share[cut]
        shared += has[left] @ has[right].T
        if count.max() > 1:
            of_left += part[left] @ has[right].T
            of_right += has[left] @ part[right].T
    # Probability similarity is at most the share of either text that the other one has too.
    near = THRESHOLD - 1e-3
    near_pairs = (shared >= near * (different[left][:, None] + different[right] - shared)) | ((of_left >= near) & (of_right >= near))
    joined, links = {r: r for r in roots}, []

    def top(root: bytes) -> bytes:
        while joined[root] != root:
            joined[root] = root = joined[joined[root]]
        return root

    for i, j in zip(*np.nonzero(near_pairs), strict=True):
        a, b = left[i], right[j]
        x, y = top(roots[a]), top(roots[b])
        if x != y and similarity(texts[a], texts[b]) >= THRESHOLD:
            joined[x] = y
            links.append((roots[a], roots[b]))
    return links


def _compared(members: pd.DataFrame) -> pd.DataFrame:
    part, low, high = members["part"].to_numpy(), members["low"].iat[0], members["high"].iat[0]
    links = linked_classes([np.frombuffer(x, np.uint32) for x in members["shingles"]], list(members["root"]),
                           np.flatnonzero(part == low), np.flatnonzero(part == high))
    return pd.DataFrame(links, columns=["a", "b"], dtype=object)


def _several(placed: DataFrame) -> DataFrame:
    """Groups (key) of ``placed`` texts (key, root, size) that hold several classes, and into how many blocks each is cut."""
    return (placed.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most"),
                                      F.sum(F.greatest("size", F.lit(TEXT_BYTES))).alias("size"))
            .where("least < most").select("key", F.ceil(F.col("size") / BLOCK_BYTES).cast("int").alias("parts")))


def _links_within(groups: DataFrame, nodes: DataFrame, words: DataFrame) -> DataFrame:
    """Links (a, b) between the roots of all similar texts that share a group but not yet a class.

    Groups of two are left out: their only pair is that of member and leader.
    """
    placed = groups.where("n > 2").join(nodes, "node").join(words.select("node", "size"), "node").select("key", "node", "root", "size")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (placed.join(_several(placed), "key").withColumn("part", F.pmod(F.hash("node"), "parts")).withColumn("other", other)
             .select("key", "node", "root", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    return (dealt.join(words.select("node", "shingles"), "node").groupBy("key", "low", "high")
            .applyInPandas(_compared, "a binary, b binary").distinct())


def _joined(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the classes joined whose roots are linked."""
    roots = components(links).select(F.col("node").alias("root"), F.col("root").alias("new"))
    return stored(nodes.join(roots, "root", "left").select("node", "reach", F.coalesce("new", "root").alias("root")), "nodes")


def text_key():
    """What identifies a text: 16 bytes, the same for equal texts only."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, class_id, class_key) for every row of ``docs`` (doc_id, text).

    ``class_key`` is different for every class. ``class_id`` need not be: it is
    null where no row of a class has an id, and ids can repeat.
    """
    body = F.coalesce("text", F.lit(""))
    with small_batches(docs.sparkSession):
        drawn = stored(docs.select("doc_id", text_key().alias("node"), _band_keys()(body).alias("bands")), "signatures")
        texts = drawn.groupBy("node").agg(F.min("doc_id").alias("least"), F.first("bands").alias("bands"))
        places = texts.select("node", F.explode("bands").alias("key"))
        shared = places.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        groups = stored(places.join(shared, "key"), "band-groups")
        nodes = stored(groups.groupBy("node").agg(F.sum("n").alias("reach")).withColumn("root", F.col("node")), "nodes")
        # Only texts with candidates are needed; the filter stops most others, and copies become one, before the shuffle.
        wanted = key_filter(nodes.select(F.xxhash64("node").alias("hash")))
        words = stored(docs.select(text_key().alias("node"), "text").where(wanted(F.xxhash64("node")))
                       .groupBy("node").agg(F.first("text").alias("text")).join(nodes, "node", "left_semi")
                       .select("node", F.pandas_udf(_packed, "binary")("text").alias("shingles"))
                       .withColumn("size", F.length("shingles")), "shingles")
        nodes = _joined(nodes, _verified(_led_pairs(groups, nodes), words))
        nodes = _joined(nodes, _links_within(groups, nodes, words))
    roots = nodes.select("node", "root")
    named = texts.select("node", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = named.join(named.groupBy("root").agg(F.min("least").alias("class_id")), "root").select("node", "class_id", F.col("root").alias("class_key"))
    return drawn.select("doc_id", F.col("node").alias("text_key")).join(
        classes.withColumnRenamed("node", "text_key"), "text_key").select("doc_id", "text_key", "class_id", "class_key")


def near_duplicate_report(spark, tables: str) -> DataFrame:
    """The class of every document, and whether it is the one to keep."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return near_duplicate_classes(docs).select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """One row of every class of near duplicates, with its columns unchanged."""
    classes = near_duplicate_classes(docs)
    # The row to keep has the smallest id; of rows that repeat it, one stays.
    kept = stored(classes.where(F.col("doc_id").eqNullSafe(F.col("class_id")))
                  .groupBy("class_key").agg(F.min("text_key").alias("_key"), F.first("class_id").alias("_id"), F.count("*").alias("_n")), "kept")
    rows = packed(docs, "doc_id", text_key().alias("_key")).join(
        kept.select("_key", "_id"), "_key").where(F.col("doc_id").eqNullSafe(F.col("_id")))
    if kept.where("_n > 1").isEmpty():
        return rows.select("row.*")
    return rows.dropDuplicates(["_key"]).select("row.*")
