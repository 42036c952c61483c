"""The prefix trie of conversations: which openings they share, and what storing each once saves.

A node stands for a distinct sequence of turns, and the conversations that begin
with it are its members. It is named by its depth and its smallest member, so the
nodes of one name lie on one path, a chain, and each chain hangs below a node of
another. Sums over subtrees come from an Euler tour: every node has an arc where the
tour enters it and one where it leaves, the tour visits the nodes of a chain from top
to bottom first and the chains hanging below them on the way back. The total of all
arcs from a position to the end of the tour, at the entry of a node less that at its
exit, is the total of its subtree.

Positions are ranked by pointer jumping. The arcs of a chain between two branches
follow each other, so each such run is one element of the list and only runs are
ranked: two at most for each chain. Every jump doubles the stretch that an element has
summed up. No task holds a subtree, the children of a node or a long conversation:
orders within one key are cut into chunks.

Turns are ordered by number, null first, then by role and text; repeated rows are
turns of their own. A null role or text is empty. Rows without a conversation id
belong to no conversation and are left out. Texts of any length are reduced to 128-bit
hashes before anything is shuffled. An empty table has no nodes, not even a root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.llm.storage import stored
from starflow.operators.ordered import neighbour

WORD = r"[^\x20\x09-\x0D]+"
#: Turns of one conversation, or children of one node, that are ordered in one piece.
CHUNK = 1000


def _running(rows: DataFrame, order: list, chunk: Column, values: list[str], xor: bool = False) -> DataFrame:
    """``rows`` with each of ``values`` added up along each conversation, the own row included."""
    total = F.bit_xor if xor else F.sum
    add = (lambda a, b: a.bitwiseXOR(b)) if xor else (lambda a, b: a + b)
    rows = rows.withColumn("_chunk", chunk)
    within = Window.partitionBy("conv_id", "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "_chunk").agg(*[total(v).alias(v) for v in values])
    earlier = totals.select("conv_id", "_chunk", *[total(v).over(before).alias(f"_{v}") for v in values])
    summed = rows.withColumns({v: total(v).over(within) for v in values}).join(earlier, ["conv_id", "_chunk"], "left")
    return summed.withColumns({v: add(F.col(v), F.coalesce(f"_{v}", F.lit(0))) for v in values}).drop("_chunk", *[f"_{v}" for v in values])


def turn_digests(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, a, b, words) of every turn: its place from 1, a hash of role and text in two halves, its words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = stored(conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"), F.lit(1).cast("long").alias("place")), "turns")
    # Turns of equal number are put in order by their hashes: any fixed order of role and text will do.
    chunk = F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-(1 << 62)))
    return _running(rows, ["turn", "a", "b"], chunk, ["place"]).drop("turn")


def _nodes(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes with their hashes, and the hash and depth at which every conversation ends."""
    step = turns.select("conv_id", F.col("place").alias("depth"), "words", F.xxhash64("place", "a", "b").alias("a"), F.xxhash64("b", "place", "a").alias("b"))
    # A sequence is hashed by combining the hashes of its turns, which hold their places; taking out the last gives the parent.
    paths = _running(step.withColumns({"last_a": F.col("a"), "last_b": F.col("b")}), ["depth"], F.floor(F.col("depth") / CHUNK), ["a", "b"], xor=True)
    root = conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("words", "a", "b", "last_a", "last_b")])
    paths = stored(paths.select(root.columns).unionByName(root), "paths")
    nodes = paths.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("words").alias("words"),
        *[F.col(c).bitwiseXOR(F.first(f"last_{c}")).alias(f"up_{c}") for c in "ab"])
    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select(F.col("conv_id").alias("member"), "end.*")
    return stored(nodes, "nodes"), ends


def _ranked(runs: DataFrame, totals: list[str]) -> DataFrame:
    """``runs`` (id, next, totals) with each total summed from the element to the end of the list.

    ``id`` and ``next`` are structs; the last element has no next. Elements that
    have reached the end take no further part, but others still read them.
    """
    runs = stored(runs, "runs")
    going = F.col("next").isNotNull()
    while not runs.where(going).isEmpty():
        ahead = runs.select(F.col("id").alias("next"), F.col("next").alias("_next"), *[F.col(t).alias(f"_{t}") for t in totals])
        moved = runs.where(going).join(ahead, "next").select("id", F.col("_next").alias("next"), *[(F.col(t) + F.col(f"_{t}")).alias(t) for t in totals])
        runs = stored(moved.unionByName(runs.where(~going)), "runs")
    return runs.drop("next")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie over ``turns`` (as from ``turn_digests``), and where each conversation ends.

    Nodes: conv_id (smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves (childless nodes of the subtree) and saved_tokens (words of the
    subtree's turns that need not be stored again). Ends: member, conv_id and
    depth of its last node. ``conversations`` (conv_id) adds those without turns.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    hashed, ends = _nodes(turns, ids.distinct())
    named = hashed.select("depth", "a", "b", "conv_id")
    ends = ends.join(named, ["depth", "a", "b"]).select("member", "conv_id", "depth")

    # Chains: where each begins, and the node above.
    tops = hashed.groupBy("conv_id").agg(F.min(F.struct("depth", "up_a", "up_b")).alias("top"), F.max("depth").alias("bottom"))
    above = named.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("above"))
    tops = stored(tops.select("conv_id", "bottom", "top.*").join(above, ["depth", "up_a", "up_b"], "left")
                  .select("conv_id", "bottom", F.col("depth").alias("top"), "above"), "chains")
    hung = tops.where("above IS NOT NULL").select("above", (F.col("top") - 1).alias("depth"), "conv_id")
    branches = hung.groupBy(F.col("above").alias("conv_id"), "depth").agg(F.min("conv_id").alias("first"), F.count("*").alias("n_hung"))
    nodes = stored(hashed.join(branches, ["conv_id", "depth"], "left").join(tops, "conv_id").select(
        "conv_id", "depth", F.when(F.col("depth") == F.col("top"), F.col("above")).when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", "first", (F.coalesce("n_hung", F.lit(0)) + (F.col("depth") < F.col("bottom")).cast("long")).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")).withColumn("n_leaves", (F.col("n_children") == 0).cast("long")), "tree")
    totals = ["n_leaves", "saved_tokens"]

    # The list of runs. A run is named by its chain and the depth whose exit starts it; -1 is the way down the chain.
    at = lambda conv, depth: F.when(F.col(conv).isNotNull(), F.struct(F.col(conv).alias("conv_id"), F.lit(depth).cast("long").alias("depth")))
    beside = neighbour(hung, ["above", "depth"], ["conv_id"], F.floor(F.col("conv_id") / CHUNK), F.col("conv_id"), direction="next", out="beside")
    out = beside.withColumn("beside", F.col("beside.v")).select("conv_id", F.coalesce(at("beside", -1), at("above", F.col("depth"))).alias("out"))
    forks = nodes.where("first IS NOT NULL").select("conv_id", "depth", "first")
    higher = neighbour(forks, ["conv_id"], ["depth"], F.floor(F.col("depth") / CHUNK), F.col("first"), out="higher").withColumn("higher", F.col("higher.v"))
    chains = nodes.groupBy("conv_id").agg(F.max_by("first", F.when(F.col("first").isNotNull(), F.col("depth"))).alias("lowest"), *[F.sum(t).alias(t) for t in totals])
    chains = stored(chains.join(out, "conv_id", "left"), "chain-totals")
    down = chains.select(at("conv_id", -1).alias("id"), F.coalesce(at("lowest", -1), "out").alias("next"), *totals)
    back = higher.join(chains.select("conv_id", "out"), "conv_id").select(
        at("conv_id", F.col("depth")).alias("id"), F.coalesce(at("higher", -1), "out").alias("next"), *[F.lit(0).cast("long").alias(t) for t in totals])
    ranks = _ranked(down.unionByName(back), totals).select("id.*", F.struct(*totals).alias("rest"))

    # What follows the exit of a node follows that of the next fork below it, or else the chain's way down.
    start = ranks.where("depth = -1").select("conv_id", F.col("rest").alias("start")).join(
        chains.select("conv_id", F.struct(*totals).alias("whole")), "conv_id")
    placed = nodes.join(ranks.where("depth >= 0"), ["conv_id", "depth"], "left")
    placed = stored(placed, "placed")
    left = neighbour(placed, ["conv_id"], ["depth"], F.floor(F.col("depth") / CHUNK), F.col("rest"), F.col("rest").isNotNull(), "next", "below")
    own = {f"own_{t}": F.col(t) for t in totals}
    summed = _running(left.withColumns(own), ["depth"], F.floor(F.col("depth") / CHUNK), totals).join(start, "conv_id")
    inside = lambda t: (F.col(f"start.{t}") - F.col(t) + F.col(f"own_{t}")
                        - F.coalesce(F.col(f"rest.{t}"), F.col(f"below.v.{t}"), F.col(f"start.{t}") - F.col(f"whole.{t}")))
    return summed.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *[inside(t).alias(t) for t in totals]), ends
