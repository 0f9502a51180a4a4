"""Prefix trie of conversations: which openings they share, and what sharing saves in every subtree.

A node stands for a sequence of first turns and is known by the smallest id of the
conversations that start with it, and its depth.  Totals of subtrees come from
parallel tree contraction.  Each round takes all leaves off and adds them to their
parents (rake), then joins pairs of nodes in chains without a branch (compress), so
the rounds grow with the logarithm of the tree, not with its depth.  Afterwards the
joined nodes are expanded again, last round first, and get their own totals.

No step gathers a conversation or the copies of one in a task: turns are numbered and
hashed in runs of ``RUN``, and ids of equal conversations are hashed as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskbeam.llm import common

#: Turns of one conversation, or ids of equal ones, that a task handles together.
RUN = 1024


def place_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of every conversation and replace their content by hashes.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; returns ``conv_id``, ``depth``
    (from 1), ``turn_a``, ``turn_b`` and ``n_chars`` (code points of the text).  A null
    role or text counts as empty.  Turns ascend, null first; ties by role, then text.
    Repeated rows are turns of their own.  Rows without ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = ["conv_id", "turn", "_role", "_text"]
    ranged = turns.filter(F.col("conv_id").isNotNull()).select("conv_id", "turn", role.alias("_role"), text.alias("_text"))
    ranged = ranged.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"),
        F.xxhash64(F.lit(1), "_role", "_text").alias("a"), F.xxhash64(F.lit(2), "_role", "_text").alias("b"),
        F.char_length("_text").cast("long").alias("n_chars"))
    ordered = common.stored(ranged, "turns-in-order")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ordered.groupBy("conv_id", "part").agg(F.min("row").alias("low"), F.count(F.lit(1)).alias("n")).select(
        "conv_id", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("low") + 1).alias("shift"))
    placed = ordered.join(pieces, ["conv_id", "part"]).select(
        "conv_id", (F.col("row") + F.col("shift")).alias("depth"), F.col("a").alias("turn_a"), F.col("b").alias("turn_b"), "n_chars")
    return common.stored(placed, "placed-turns")


def _run(depth: str | Column) -> Column:
    return F.floor((F.col(depth) if isinstance(depth, str) else depth) / RUN)


def _prefixes(placed: DataFrame) -> DataFrame:
    """For each turn, 128-bit hashes ``a``, ``b`` of the turns up to it, and ``up_a``, ``up_b`` of those before it.

    A prefix is the exclusive or of its turns' hashes, each mixed with its depth, so runs of a long conversation
    are hashed apart and put together afterwards.
    """
    own = placed.select("conv_id", "depth", "n_chars", _run("depth").alias("run"), F.xxhash64("turn_a", "depth").alias("own_a"),
                        F.xxhash64("turn_b", "depth").alias("own_b"))
    totals = own.groupBy("conv_id", "run").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("conv_id", "run", F.bit_xor("a").over(earlier).alias("before_a"), F.bit_xor("b").over(earlier).alias("before_b"))
    inside = Window.partitionBy("conv_id", "run").orderBy("depth")
    scanned = own.withColumns({"a": F.bit_xor("own_a").over(inside), "b": F.bit_xor("own_b").over(inside)})
    joined = scanned.join(before.filter("before_a IS NOT NULL"), ["conv_id", "run"], "left")
    for side in "ab":
        whole = F.col(side).bitwiseXOR(F.coalesce(f"before_{side}", F.lit(0)))
        joined = joined.withColumn(side, whole).withColumn(f"up_{side}", F.col(side).bitwiseXOR(F.col(f"own_{side}")))
    return joined.select("conv_id", "depth", "n_chars", "a", "b", "up_a", "up_b")


def _hash_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the id lists of each prefix; the lists of one prefix follow each other."""
    last, state, done = None, None, []

    def flush() -> pa.RecordBatch:
        rows = [pa.array(c, t) for c, t in zip(zip(*done) if done else ([], [], [], []), [pa.int64(), pa.int64(), pa.int64(), pa.string()])]
        done.clear()
        return pa.record_batch(rows, ["depth", "a", "b", "ends_sha256"])

    for batch in batches:
        for *prefix, ids in zip(*[batch.column(c).to_pylist() for c in ("depth", "a", "b", "ids")]):
            if prefix != last:
                if last is not None:
                    done.append((*last, state.hexdigest()))
                last, state = prefix, hashlib.sha256(ids.encode())
            else:
                state.update(f",{ids}".encode())
        yield flush()
    if last is not None:
        done.append((*last, state.hexdigest()))
        yield flush()


def _end_digests(ends: DataFrame) -> DataFrame:
    """For each prefix that some conversations consist of, the digest of their ids in ascending order."""
    node = ["depth", "a", "b"]
    ordered = common.in_order(ends, [*map(F.col, node), F.col("conv_id")], "conversation-ends")
    lists = ordered.groupBy(*node, "_part", _run("_row").alias("run")).agg(F.array_join(
        F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    streams = lists.repartition(*node).sortWithinPartitions(*node, "_part", "run").select(*node, "ids")
    return streams.mapInArrow(_hash_streams, "depth long, a long, b long, ends_sha256 string")


def _coin(node: str, round_: int) -> Column:
    return F.xxhash64(F.col(node), F.lit(round_)).bitwiseAND(F.lit(1)) == 1


def _rake(tree: DataFrame) -> DataFrame:
    """Take all leaves off and add their totals to their parents."""
    fallen = tree.filter("kids = 0").groupBy("up").agg(
        F.count(F.lit(1)).alias("n"), F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    return tree.filter("kids > 0").join(fallen.withColumnRenamed("up", "node"), "node", "left").select(
        "node", "up", (F.col("kids") - F.coalesce("n", F.lit(0))).alias("kids"),
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"))


def _compress(tree: DataFrame, round_: int) -> DataFrame:
    """Join only children to their parents where a coin for each node says so; no node is joined from both sides.

    A joined node stays in the result with ``into``, its parent, and what the parent had before:
    the parent's final total less that is the total of the joined node.
    """
    parent = tree.filter("kids = 1").filter(~_coin("node", round_)).select(
        F.col("node").alias("into"), F.col("leaves").alias("had_leaves"), F.col("saved").alias("had_saved"))
    pairs = tree.filter(_coin("node", round_)).join(parent, F.col("up") == F.col("into"))
    joined = pairs.select("node", "into", "had_leaves", "had_saved")
    grown = pairs.select(F.col("into").alias("node"), F.col("kids").alias("new_kids"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
    moved = pairs.select(F.col("node").alias("up"), F.col("into").alias("new_up"))
    return tree.join(joined, "node", "left").join(grown, "node", "left").join(moved, "up", "left").select(
        "node", F.coalesce("new_up", "up").alias("up"), F.coalesce("new_kids", "kids").alias("kids"),
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"), "into", "had_leaves", "had_saved")


def subtree_totals(tree: DataFrame) -> DataFrame:
    """Sum ``leaves`` and ``saved`` over every subtree of a forest given as ``node``, ``up`` (null: a root), ``kids``, ``leaves``, ``saved``."""
    totals, rounds = [], []
    while True:
        totals.append(tree.filter("kids = 0").select("node", "leaves", "saved"))
        raked = common.stored(_rake(tree), "raked-tree")
        contracted = common.stored(_compress(raked, len(rounds)), "compressed-tree")
        left, joined = contracted.agg(F.count_if(F.col("into").isNull()), F.count("into")).first()
        if joined:
            rounds.append(contracted.filter("into IS NOT NULL"))
        tree = contracted.filter("into IS NULL").drop("into", "had_leaves", "had_saved")
        if not left:
            break
    known = totals[0]
    for part in totals[1:]:
        known = known.unionByName(part)
    for joined in reversed(rounds):
        above = known.select(F.col("node").alias("into"), F.col("leaves").alias("all_leaves"), F.col("saved").alias("all_saved"))
        expanded = joined.join(above, "into").select("node", (F.col("all_leaves") - F.col("had_leaves")).alias("leaves"),
                                                     (F.col("all_saved") - F.col("had_saved")).alias("saved"))
        known = known.unionByName(common.stored(expanded, "expanded-tree"))
    return known


def trie(placed: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over turns from ``place_turns``, or over others numbered the same way.

    ``conversations`` may name more conversations by ``conv_id``; those without turns
    belong to the root only.  Without any conversation there are no nodes.

    Per node: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (the parent's
    ``conv_id``; null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes in its subtree), ``saved_tokens`` (over its subtree, code points of
    each last text times members but one) and ``ends_sha256`` (digest of the ids of the
    members that end there, ascending, comma-joined).
    """
    prefixes = common.stored(_prefixes(placed), "conversation-prefixes")
    named = prefixes.select("conv_id") if conversations is None else prefixes.select("conv_id").unionByName(conversations.select("conv_id"))
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end"))
    ends = named.distinct().join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(f"end.{c}", F.lit(0).cast("long")).alias(c) for c in ("depth", "a", "b")])
    ends = common.stored(ends, "conversation-ends")

    members = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")]
    zero = F.lit(0).cast("long")
    root = ends.agg(*members).filter("n_convs > 0").select(*[zero.alias(c) for c in ("depth", "a", "b")], "conv_id", "n_convs", zero.alias("n_chars"), zero.alias("up_a"), zero.alias("up_b"))
    nodes = prefixes.groupBy("depth", "a", "b").agg(*members, *[F.first(c).alias(c) for c in ("n_chars", "up_a", "up_b")])
    nodes = common.stored(nodes.unionByName(root), "trie-nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("parent_n_convs"))
    nodes = nodes.join(parents, ["depth", "up_a", "up_b"], "left").join(_end_digests(ends), ["depth", "a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"), "ends_sha256",
        F.struct("conv_id", "n_convs", _run("depth").alias("run")).alias("node"),
        F.when(F.col("parent_conv_id").isNotNull(), F.struct(F.col("parent_conv_id").alias("conv_id"), F.col("parent_n_convs").alias("n_convs"),
                                                             _run(F.col("depth") - 1).alias("run"))).alias("up"))
    nodes = common.stored(nodes, "linked-nodes")

    # Consecutive nodes with the same members form one chain: they start as one node of the tree that is contracted.
    chains = nodes.groupBy("node").agg(F.min_by("up", "depth").alias("up"), F.sum("saved").alias("saved"))
    kids = chains.filter("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(F.count(F.lit(1)).alias("kids"))
    tree = common.stored(chains.join(kids, "node", "left").withColumn("kids", F.coalesce("kids", zero)).withColumn(
        "leaves", F.when(F.col("kids") == 0, 1).otherwise(0).cast("long")), "node-chains")
    totals = subtree_totals(tree).select("node", "leaves", F.col("saved").alias("all_saved")).join(tree.select("node", "kids"), "node")

    chain = Window.partitionBy("node").orderBy("depth")
    above = F.coalesce(F.sum("saved").over(chain.rowsBetween(Window.unboundedPreceding, -1)), zero)
    placed_nodes = nodes.withColumns({"above": above, "below": F.lead("depth").over(chain)})
    return placed_nodes.join(totals, "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.when(F.col("below").isNull(), F.col("kids")).otherwise(1).alias("n_children"),
        F.col("leaves").alias("n_leaves"), (F.col("all_saved") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
