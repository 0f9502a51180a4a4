"""Merkle manifest of a dataset: a digest for every row, folded into one per group and one for the whole.

Runs of ``FAN`` consecutive digests are hashed into their parent until one is
left.  Only every second level is stored, as one row for each aligned subtree of
``FAN * FAN`` nodes.  A proof needs the level between two stored ones as well: it
is hashed again from the stored nodes below it, gives its siblings, and is dropped.

All work is SQL functions over subtrees of at most ``FAN * FAN`` nodes, so a group
that holds most of the rows is spread over as many tasks as it has subtrees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskbeam.llm import common

FAN = 16


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of texts one after another."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row's values: ``-`` for null, else the length in bytes, a colon and the value as text.

    The lengths keep neighbouring values apart, so moving text from one column to the next changes the digest.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


@dataclass
class Manifest:
    """Stored levels, lowest first: one tree for each group, and one over the digests of the groups."""

    groups: list[DataFrame]
    dataset: list[DataFrame]


def _hash_all(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _parents(digests: Column) -> Column:
    """The level above some consecutive digests: one for each run of ``FAN``."""
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FAN).cast("int"))
    return F.transform(runs, lambda i: _hash_all(F.slice(digests, i * FAN + 1, FAN)))


def _subtree_digest() -> Column:
    """Digest of a stored subtree; a tree ends where one node is left."""
    digests = F.col("nodes.digest")
    return (
        F.when(F.col("size") == 1, F.element_at(digests, 1))
        .when(F.col("size") <= FAN, _hash_all(digests))
        .otherwise(_hash_all(_parents(digests)))
    )


def _placed(leaves: DataFrame) -> DataFrame:
    """Give each leaf its place ``at`` in its tree, from 0, and the tree's ``size``, by one global sort."""
    ordered = common.in_order(leaves, [F.col("tree"), F.col("key"), F.col("digest")], "manifest-leaves")
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ordered.groupBy("tree", "_part").agg(F.min("_row").alias("low"), F.count(F.lit(1)).alias("n"))
    pieces = pieces.select("tree", "_part", F.sum("n").over(whole).alias("size"),
                           (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("low")).alias("shift"))
    return ordered.join(pieces, ["tree", "_part"]).select("tree", "size", (F.col("_row") + F.col("shift")).alias("at"), "digest", "row")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Store the leaves and then every second level above them, one row for each aligned subtree."""
    nodes, levels = _placed(leaves), []
    while True:
        node = F.struct("at", "digest", "row") if "row" in nodes.columns else F.struct("at", "digest")
        subtrees = nodes.groupBy("tree", F.floor(F.col("at") / (FAN * FAN)).alias("at")).agg(
            F.first("size").alias("size"), F.array_sort(F.collect_list(node)).alias("nodes"))
        levels.append(common.stored(subtrees, "manifest-level"))
        if (levels[-1].agg(F.max("size")).first()[0] or 0) <= FAN * FAN:
            return levels
        nodes = levels[-1].select("tree", "at", F.ceil(F.col("size") / (FAN * FAN)).alias("size"), _subtree_digest().alias("digest"))


def build(rows: DataFrame, group: str, keys: list[str], leaf: str, keep: list[str]) -> Manifest:
    """Store the manifest of a table that has a digest ``leaf`` for each row.

    In a group, leaves ascend by ``keys``, ties by digest, so equal rows give one
    result in any order.  Groups ascend by their UTF-8 bytes; null is a group of its
    own, before all others.  The columns in ``keep`` come back with the proofs, under
    any names; they must be sortable.  An empty table gives empty levels.
    """
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.struct(*keys).alias("key"), F.col(leaf).alias("digest"), F.struct(*keep).alias("row"))
    groups = _levels(common.stored(leaves, "manifest-digests"))
    subroots = groups[-1].select(F.lit("").alias("tree"), F.struct("tree").alias("key"), _subtree_digest().alias("digest"),
                                 F.struct("tree").alias("row"))
    return Manifest(groups, _levels(subroots))


def _siblings(digests: Column, at: Column) -> Column:
    """What stands left and right of the digest at ``at`` in its run."""
    return F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("left"),
                    F.array_join(F.slice(digests, at + 2, FAN), "").alias("right"))


def _paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Go down from the tops of trees (``tree``, ``at``, ``path``, ``tops``) to the leaves, gathering siblings."""
    for level in reversed(levels):
        subtrees = level.join(above, ["tree", "at"]).withColumn("parents", _parents(F.col("nodes.digest")))
        runs = subtrees.select("tree", "size", "nodes", "parents", "path", "tops", F.explode(
            F.sequence(F.lit(0), F.size("parents") - 1)).alias("run"))
        runs = runs.select("tree", "size", "tops", F.slice("nodes", F.col("run") * FAN + 1, FAN).alias("nodes"), F.when(
            F.col("size") > FAN, F.concat(F.array(_siblings(F.col("parents"), F.col("run"))), "path")).otherwise(F.col("path")).alias("path"))
        nodes = runs.select("tree", "size", "tops", "path", F.col("nodes.digest").alias("digests"), F.posexplode("nodes").alias("i", "node"))
        above = nodes.select("tree", "tops", "node.*", F.when(F.col("size") > 1, F.concat(
            F.array(_siblings(F.col("digests"), F.col("i"))), "path")).otherwise(F.col("path")).alias("path"))
    return above


def proofs(manifest: Manifest) -> DataFrame:
    """The proof of every row: ``row`` (kept columns), ``leaf``, ``subroot``, ``root`` and ``path``.

    ``path`` holds the siblings to the left and right of the row's ancestor on each level, from the leaf up.
    """
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    root = manifest.dataset[-1].select("tree", F.col("at"), nothing.alias("path"), F.struct(_subtree_digest().alias("root")).alias("tops"))
    groups = _paths(manifest.dataset, root).select(
        F.col("row.tree").alias("tree"), F.lit(0).cast("long").alias("at"), "path",
        F.struct("tops.root", F.col("digest").alias("subroot")).alias("tops"))
    return _paths(manifest.groups, groups).select("row", F.col("digest").alias("leaf"), "tops.subroot", "tops.root", "path")


def path_digest(path: Column) -> Column:
    """One digest of all siblings of a proof, level by level, left to right."""
    return _hash_all(F.transform(path, lambda level: F.concat(level["left"], level["right"])))


def folded(path: Column, leaf: Column) -> Column:
    """The root that a leaf gives with the siblings of a proof; only the original leaf gives the manifest's root."""
    return F.aggregate(path, leaf, lambda below, level: digest(level["left"], below, level["right"]))
