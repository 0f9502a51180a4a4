"""Exact top-k search by inner product over an impact-ordered index.

For every dimension the index keeps the vectors in segments of equal quantised
impact.  A query processes segments of all dimensions from the highest impact
down and adds what each vector is sure to have.  It stops once it has proof
that few enough vectors can still reach the top k, and scores those exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm import vectors
from riskbeam.sources.tables import table_path

LEVELS = 64
#: Impacts, as shares of the query's highest, down to which each round goes.
ROUNDS = (0.5, 0.35, 0.2, 0.1, 0.0)
#: A query stops early if at most this share of a slab can still be in the top k.
RESCORED = 0.02


class ImpactIndex:
    """Posting segments of integer vectors, by dimension and quantised value."""

    def __init__(self, x: np.ndarray):
        self.x = x
        self.low = x.min(0)
        self.step = np.maximum(-(-(x.max(0) - self.low + 1) // LEVELS), 1)
        level = (x - self.low) // self.step
        self.order = np.argsort(level, axis=0, kind="stable").T.copy()
        self.level = np.take_along_axis(level.T, self.order, 1)
        self.begins = np.stack([np.searchsorted(row, np.arange(LEVELS + 1)) for row in self.level])

    def top(self, query: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the ``k`` best vectors, and all that tie with the last; rows in ``own`` are left out."""
        weight = np.abs(query)
        height = weight * self.step
        done = np.full(len(query), LEVELS)
        sure = np.zeros(len(self.x), np.int64)
        live = np.flatnonzero(weight)
        possible = np.flatnonzero(~own)
        if len(possible) > k:
            for share in ROUNDS:
                floor = share * height.max(initial=0) * LEVELS
                for d in live:
                    # Levels count from the query's worst value, which adds nothing, to its best.
                    least = min(int(np.ceil(floor / height[d])), done[d])
                    if least == done[d]:
                        continue
                    if query[d] > 0:
                        rows = slice(self.begins[d, least], self.begins[d, done[d]])
                        levels = self.level[d, rows]
                    else:
                        rows = slice(self.begins[d, LEVELS - done[d]], self.begins[d, LEVELS - least])
                        levels = LEVELS - 1 - self.level[d, rows]
                    sure[self.order[d, rows]] += levels * height[d]
                    done[d] = least
                # A vector has at most one level more than it was counted for, or what the unread segments still give.
                missing = int((np.maximum(done[live], 1) * height[live]).sum())
                known = np.where(own, -1, sure)
                limit = np.partition(known, -k)[-k]
                possible = np.flatnonzero((known + missing >= limit) & ~own)
                if len(possible) <= max(k, RESCORED * len(self.x)):
                    break
        return possible, self.x[possible] @ query


def top_products(index: DataFrame, queries: DataFrame, k: int, scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of each query, over vectors turned into ``floor(scale * x)``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal
    scores go to the smaller id, and the query's own id is left out.  Vectors
    that are null, empty or not finite take no part, nor do queries with a null
    id; a zero vector does.  A query with fewer candidates gets them all.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    plain = lambda df: df.filter(vectors.finite(vector_col)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.size(vector_col).alias("dim"), whole.alias("vector"))

    def best(slab: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        ids, found = slab["vec_id"].to_numpy(), []
        ready = ImpactIndex(np.stack(slab["vector"]).astype(np.int64))
        for query, vector in zip(block["vec_id"], block["vector"]):
            rows, score = ready.top(np.asarray(vector, np.int64), k, ids == query)
            first = np.lexsort((ids[rows], -score))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[rows][first], "score": score[first]}))
        return pd.concat(found)

    return vectors.search(plain(index), plain(queries).filter("vec_id is not null"), best, k, "long", F.col("score").desc())


def embedding_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 highest inner products of every embedding whose id is divisible by 50."""
    table = spark.read.parquet(table_path(root, "embeddings"))
    return top_products(table, table.filter("vec_id % 50 = 0"), 5)
