"""Conversations as a prefix trie: which openings are shared, and what sharing them saves.

Every distinct opening of a conversation is a node; its parent is the opening
one turn shorter. Totals over whole subtrees are rolled up in bands of a fixed
number of depths:

1. each node adds its values to its ancestors within the band, so a row fans out
   to no more than the height of a band;
2. the totals of the nodes on top of each band are completed across bands, in a
   number of rounds that grows with the logarithm of the number of bands;
3. each completed total is added to the ancestors in the band above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanforge.llm.sizes import stored
from spanforge.session import ship_package

#: Depths in a band.
BAND = 8
#: Ids that are joined to one text before they are digested.
IDS_AT_ONCE = 4096
#: A parent with more than this share of all nodes as children is looked up by broadcast.
CROWDED = 0.001

WORD = r"[^\x20\x09-\x0D]+"
NODE = "struct<a:bigint,b:bigint>"


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, n, a, b, words)``: the place of each turn from 1, two hashes of its role and text, and its words.

    Turns with equal numbers are ordered by role and text; a missing number comes first.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = conversations.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    said = rows.select("conv_id", F.row_number().over(order).alias("n"), "role", "text")
    return said.select("conv_id", "n", F.xxhash64("role", "text").alias("a"), F.xxhash64("text", F.lit(7), "role").alias("b"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))


def share_openings(turns: DataFrame, group: int, opening: Column, longest: int) -> DataFrame:
    """Rebuild conversations so that those of a group begin with the turns of its first one.

    A group is ``group`` consecutive ids. Conversation c takes the first
    ``opening`` turns (at most ``longest``, an expression of ``conv_id``) of the
    group's first conversation, then its own turns after as many. Returns the
    columns of :func:`numbered_turns`, where ``n`` orders the turns.
    """
    own = turns.where(F.col("n") > opening)
    heads = turns.where((F.col("conv_id") % group == 0) & (F.col("n") <= longest))
    members = heads.withColumn("conv_id", F.explode(F.sequence(F.col("conv_id"), F.col("conv_id") + group - 1))).where(F.col("n") <= opening)
    present = turns.where("n = 1").select("conv_id")
    return own.union(members.join(present, "conv_id", "left_semi").select(*own.columns))


def _key(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _root() -> Column:
    return _key(F.lit(0).cast("long"), F.lit(0).cast("long"))


def openings(turns: DataFrame, band: int) -> DataFrame:
    """One row per conversation and opening: ``(conv_id, depth, node, parent, above, words, last)``.

    A node is named by two 64-bit combinations of the hashes of its turns, each
    with its depth. ``above`` lists its ancestors in the band of its parent,
    from the top.
    """
    order = Window.partitionBy("conv_id").orderBy("n")
    placed = turns.withColumn("depth", F.row_number().over(order)).withColumn("last", F.lead("n").over(order).isNull())
    mixed = placed.withColumn("a", F.xxhash64("depth", "a", "b")).withColumn("b", F.xxhash64("b", "depth", "a"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    named = mixed.withColumn("node", _key(F.bit_xor("a").over(so_far), F.bit_xor("b").over(so_far)))
    before = F.collect_list("node").over(order.rowsBetween(-band, -1))
    # The depths above this one in its parent's band, of which the root (depth 0) has no row.
    height = F.pmod(F.col("depth") - 1, F.lit(band)) + 1
    listed = named.withColumn("before", F.concat(F.array(_root()), before)).withColumn("above", F.slice("before", F.size("before") - height + 1, height))
    return listed.select("conv_id", "depth", "node", F.element_at("above", -1).alias("parent"), "above", "words", "last")


def _digests(ends: DataFrame) -> DataFrame:
    """``ends(node, conv_id)`` to ``(node, ends_sha256)``, the SHA-256 of the ascending ids joined by commas.

    Ids are first joined in blocks; a task then feeds the blocks of a node one by
    one to its digest and never holds them all.
    """
    blocks = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    rows = blocks.select("node.a", "node.b", "block", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "block").select("a", "b", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            out: list[tuple] = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == current:
                    digest.update(b",")
                else:
                    if current:
                        out.append((*current, digest.hexdigest()))
                    current, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["a", "b", "ends_sha256"])
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*current, digest.hexdigest())], names=["a", "b", "ends_sha256"])

    return rows.mapInArrow(run, "a long, b long, ends_sha256 string").select(_key(F.col("a"), F.col("b")).alias("node"), "ends_sha256")


def subtree_totals(nodes: DataFrame, values: list[str], band: int) -> DataFrame:
    """``nodes(node, depth, above, *values)`` to ``(node, *values)``, each value summed over the node's subtree."""
    sums = [F.sum(v).alias(v) for v in values]
    top = F.col("depth") % band == 0

    def handed_up(rows: DataFrame) -> DataFrame:
        return rows.select(F.explode("above").alias("node"), *values)

    within = nodes.select("node", *values).union(handed_up(nodes.where(~top)))
    within = stored(within.groupBy("node").agg(*sums), "trie-bands")
    tops = stored(nodes.where(top).select("node", "above").join(within, "node"), "trie-tops")
    # After round k a total covers the 2^k bands from its own downwards.
    state = tops.select("node", F.get("above", F.lit(0)).alias("up"), *values)
    while not (moving := state.where("up is not null")).isEmpty():
        reached = moving.select(F.col("up").alias("node"), *values)
        total = state.select("node", *values).union(reached).groupBy("node").agg(*sums)
        links = moving.select("node", "up").join(state.select(F.col("node").alias("up"), F.col("up").alias("next")), "up").select("node", "next")
        state = stored(total.join(links, "node", "left").select("node", F.col("next").alias("up"), *values), "trie-rounds")
    complete = tops.select("node", "above").join(state.select("node", *values), "node")
    return within.union(handed_up(complete)).groupBy("node").agg(*sums)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id`` and ``n_children``. Parents of very many nodes are few, so they are broadcast."""
    children = stored(nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")).where("node is not null"), "trie-children")
    crowd = F.col("n_children") > F.lit(CROWDED * nodes.count() + 1)
    names = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    crowded = children.where(crowd).select(F.col("node").alias("parent"))
    few = names.join(F.broadcast(crowded), "parent", "left_semi")
    hot = nodes.join(F.broadcast(crowded), "parent", "left_semi").join(F.broadcast(few), "parent")
    cold = nodes.join(F.broadcast(crowded), "parent", "left_anti").join(names, "parent", "left")
    return hot.unionByName(cold).join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))


def prefix_trie(turns: DataFrame, conversations: DataFrame, band: int = BAND) -> DataFrame:
    """One row per node of the trie of ``turns``, whose columns are those of :func:`numbered_turns`.

    ``conversations`` holds every ``conv_id`` once, also of those without turns;
    they end at the root, the node of depth 0. ``conv_id`` is the smallest
    conversation that begins with the node, ``n_convs`` their number,
    ``n_children`` and ``n_leaves`` count the next longer openings and the
    childless nodes of the subtree. ``saved_tokens`` adds up, over the subtree,
    the words of each node's last turn for every conversation but the first that
    repeats it. ``ends_sha256`` is a digest of the conversations that end at the
    node. Without conversations there are no nodes.
    """
    ship_package(turns.sparkSession)
    rows = stored(openings(turns, band), "trie-openings")
    nodes = rows.groupBy("node").agg(F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("above").alias("above"), F.first("words").alias("words"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(_root().alias("node"), F.lit(0).alias("depth"), F.lit(None).cast(NODE).alias("parent"), F.array().cast(f"array<{NODE}>").alias("above"), F.lit(0).cast("long").alias("words"), "conv_id", "n_convs")
    nodes = stored(_with_parents(stored(nodes.unionByName(root), "trie-nodes")), "trie-linked")
    own = nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words"))
    totals = subtree_totals(own.select("node", "depth", "above", "n_leaves", "saved_tokens"), ["n_leaves", "saved_tokens"], band)
    silent = conversations.join(rows.where("depth = 1").select("conv_id"), "conv_id", "left_anti").select(_root().alias("node"), "conv_id")
    ends = _digests(rows.where("last").select("node", "conv_id").union(silent))
    joined = nodes.join(totals, "node").join(ends, "node", "left")
    no_ends = F.lit(hashlib.sha256(b"").hexdigest())
    return joined.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", no_ends).alias("ends_sha256"))
