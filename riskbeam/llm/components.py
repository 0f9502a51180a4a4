"""Connected components of a link table, by repeated contraction on Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbeam.llm import common

#: So many links, 16 bytes each, are few enough for one task to finish.
LAST_LINKS = 1 << 19


def smallest_labels(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest label that each row reaches over the given links."""
    while True:
        before = label.copy()
        least = np.minimum(label[left], label[right])
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        label = label[label]
        if (label == before).all():
            return label


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name every node of the last links after the smallest node it is connected with."""
    links = [np.stack([batch.column("a").to_numpy(), batch.column("b").to_numpy()]) for batch in batches if batch.num_rows]
    if links:
        nodes, at = np.unique(np.concatenate(links, 1), return_inverse=True)
        left, right = at.reshape(2, -1)
        label = smallest_labels(np.arange(len(nodes)), left, right)
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label])], names=["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns ``a`` and ``b``, both long), the name ``root`` of its component.

    In each round every node takes the name of the neighbour, or itself, that
    comes first in a random order of that round, and links between equal names
    vanish.  Chains and stars alike shrink by a constant factor a round, until
    one task can join the ``LAST_LINKS`` that are left.  No links give no nodes.
    """
    links = common.stored(links.filter("a != b").select("a", "b").distinct(), "links")
    names = None
    step = 0
    while links.count() > LAST_LINKS:
        rank = lambda c: F.struct(F.xxhash64(F.lit(step), c).alias("draw"), F.col(c).alias("name"))
        both = links.union(links.select("b", "a"))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("other"))
        first = common.stored(first.select("node", F.least("other", rank("node"))["name"].alias("root")), "names")
        names = _renamed(names, first)
        left, right = (first.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab")
        links = common.stored(
            links.join(left, "a").join(right, "b").filter("a_root != b_root")
            .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct(), "links")
        step += 1
    return _renamed(names, common.stored(links.repartition(1).mapInArrow(_finish, "node long, root long"), "names"))


def _renamed(names: DataFrame | None, later: DataFrame) -> DataFrame:
    """The names of all nodes after a further round has renamed some of the names."""
    if names is None:
        return later
    both = names.alias("n").join(later.alias("f"), F.col("n.root") == F.col("f.node"), "left")
    return common.stored(both.select("n.node", F.coalesce("f.root", "n.root").alias("root")), "names")
