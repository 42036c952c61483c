"""Near-duplicate embeddings: small-world graphs per shard, searched by all vectors of the same label.

Only vectors of equal, non-null label and equal length are compared. Equal vectors are
first reduced to one. The rest are dealt at random into shards of bounded size, each
with its own graph (``hnsw``), and the vectors of every shard are searched in every
graph of their label. A beam that holds nothing but links may have missed some, so
such searches are repeated with a beam twice as wide. After each search some vectors
are audited against the complete shard; while links or too many nearest vectors are
missing, all beams are widened. A beam that would touch most of a shard is replaced by
the complete shard, so widening always ends. All links are verified in double precision.

Links leave a task as counts, and as a forest that connects the same vectors. A group of
thousands of near copies therefore costs no more rows than others.

Vectors that are null, empty or zero, or hold null or non-finite numbers, link with
nothing, nor do vectors without a label. Repeated rows are linked like other copies. A
null id takes no part in naming a component: it is null where no row has an id. An
empty table gives an empty result. Only ids, labels and vectors are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starflow.llm.hnsw import AT_ONCE, LINKS, Graph
from starflow.llm.storage import stored
from starflow.operators.components import components

THRESHOLD = 0.93
SHARD_ROWS = 8192
FIRST_BEAM, AUDITED = 48, 128
#: Share of audited vectors whose nearest vector must be found; of their links, all must be.
NEAREST_FOUND = 0.9


#: What identifies a shard: vectors of one label and length, dealt into parts.
SHARD = ["label", "dims", "part"]


def _units(embeddings: pd.Series) -> np.ndarray:
    vectors = np.stack(embeddings).astype(float)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_vectors(graph: Graph, shard: np.ndarray, vectors: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``vectors``, row of ``shard``) with a cosine of at least ``threshold``, in pieces.

    Both hold unit rows in double precision and random order; ``graph`` is that of ``shard``.
    """
    near = threshold - 1e-5
    queries = vectors.astype(np.float32)
    exact = vectors[:AUDITED] @ shard.T
    width, todo = FIRST_BEAM, np.arange(len(vectors))
    while len(todo):
        if width * LINKS >= len(shard):
            for rows in np.array_split(todo, -(-len(todo) // AT_ONCE)):
                q, other = np.nonzero(vectors[rows] @ shard.T >= threshold)
                yield rows[q], other
            return
        audit = graph.search(queries[:AUDITED], width)[1]
        missed = (audit >= near).sum(1) < np.minimum((exact >= threshold).sum(1), width)
        if missed.any() or (audit.max(1) >= exact.max(1) - 1e-5).mean() < NEAREST_FOUND:
            width *= 2
            continue
        full = []
        for rows in np.array_split(todo, -(-len(todo) // AT_ONCE)):
            ids, similar = graph.search(queries[rows], width)
            whole = (similar >= near).all(1)
            full.append(rows[whole])
            q, place = np.nonzero((similar >= near) & ~whole[:, None])
            other = ids[q, place]
            sure = np.einsum("pd,pd->p", vectors[rows[q]], shard[other]) >= threshold
            yield rows[q[sure]], other[sure]
        todo, width = np.concatenate(full), width * 2


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (the smallest row known to be connected with each) after linking rows ``a`` with rows ``b``."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _with_graph(shard: pd.DataFrame) -> pd.DataFrame:
    """The rows of a shard in random order, each with its links in all layers, from the lowest up."""
    shard = shard.sort_values("node", ignore_index=True)
    layers = Graph(_units(shard["embedding"])).layers[::-1]
    held = [int((links != len(shard)).any(1).nonzero()[0].max(initial=-1)) + 1 for links in layers]
    packed = [b"".join(links[i].astype(np.int32).tobytes() for links, n in zip(layers, held, strict=True) if i < n) for i in range(len(shard))]
    return shard.assign(place=np.arange(len(shard), dtype=np.int32), links=packed)


def _graph(shard: pd.DataFrame, vectors: np.ndarray) -> Graph:
    counts = shard["links"].str.len().to_numpy() // (4 * LINKS)
    layers = []
    for level in range(max(1, counts.max())):
        links = np.full((len(shard) + 1, LINKS), len(shard))
        rows = np.flatnonzero(counts > level)
        if len(rows):
            links[rows] = np.stack([np.frombuffer(x, np.int32)[level * LINKS:(level + 1) * LINKS] for x in shard["links"].iloc[rows]])
        layers.append(links)
    return Graph(vectors, layers[::-1])


def _linked(threshold: float):
    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        """What two shards, or one with itself, add to the links of each vector, and a vector it is connected with."""
        pair = pair.sort_values(["part", "place"], ignore_index=True)
        same = pair["part"].iat[0] == pair["part"].iat[-1]
        cut = 0 if same else int((pair["part"] == pair["part"].iat[0]).sum())
        vectors, copies = _units(pair["embedding"]), pair["copies"].to_numpy()
        left, right = (slice(0, len(pair)), slice(0, len(pair))) if same else (slice(0, cut), slice(cut, len(pair)))
        met = np.zeros((right.stop - right.start, left.stop - left.start), dtype=bool)
        root = np.arange(len(pair))
        for a, b in near_vectors(_graph(pair.iloc[right], vectors[right]), vectors[right], vectors[left], threshold):
            met[b, a] = True
            root = _join(root, a, b + right.start)
        if same:  # a link may have been found from one side only
            met |= met.T
            np.fill_diagonal(met, False)
        links = np.zeros(len(pair), dtype=np.int64)
        for start in range(0, len(met), AT_ONCE):
            links[right.start + start:right.start + start + AT_ONCE] = met[start:start + AT_ONCE] @ copies[left]
            if not same:
                links[left] += copies[right][start:start + AT_ONCE] @ met[start:start + AT_ONCE]
        some = links > 0
        return pd.DataFrame({"node": pair["node"][some], "links": links[some], "other": pair["node"].to_numpy()[root[some]]})
    return compare


def near_duplicate_vectors(rows: DataFrame, threshold: float = THRESHOLD, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``rows`` (vec_id, embedding, label)."""
    vector = F.col("embedding")
    usable = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
              & F.col("label").isNotNull())
    name = F.concat_ws("-", F.hex(F.xxhash64("label", vector)), F.hex(F.xxhash64(vector, F.lit(1), "label")))
    named = rows.select("vec_id", "label", "embedding", F.when(usable, name).alias("node"))
    vectors = stored(named.where("node IS NOT NULL").groupBy("node").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.min("vec_id").alias("least"), F.count("*").alias("copies"))
        .withColumn("dims", F.size("embedding")), "vectors")
    parts = vectors.groupBy("label", "dims").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("parts"))
    dealt = vectors.drop("least").join(parts, ["label", "dims"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    graph_rows = T.StructType([*dealt.schema, T.StructField("place", T.IntegerType()), T.StructField("links", T.BinaryType())])
    graphs = dealt.groupBy(*SHARD).applyInPandas(_with_graph, graph_rows)
    pairs = stored(graphs, "graphs").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    found = stored(pairs.groupBy("label", "dims", "low", "high").applyInPandas(_linked(threshold), "node string, links long, other string"), "vector-links")

    roots = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    linked = vectors.select("node", "least", "copies").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left")
    linked = stored(linked.select("node", "least", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "linked")
    result = linked.join(linked.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "n_links", "component_id")
    alone = named.where("node IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return named.where("node IS NOT NULL").select("vec_id", "node").join(result, "node").drop("node").unionByName(alone)


def vector_report(spark, tables: str) -> DataFrame:
    """Links and component of every embedding, and whether it is the one to keep."""
    found = near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
