"""Search a set of query vectors against all vectors, block by block.

The indexed vectors lie in slabs and the queries in blocks of bounded size.
Spark brings each slab and block together in a task of its own, which returns
the best matches of the slab for every query; the best of these are the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLAB_VECTORS = 8192
BLOCK_QUERIES = 1024


def finite(vector: str | Column) -> Column:
    """Whether a vector is not null or empty and all its components are finite numbers."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & good, F.lit(False))


def search(index: DataFrame, queries: DataFrame, best: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
           k: int, score: str, order: Column) -> DataFrame:
    """The ``k`` best matches of every query over all slabs.

    ``index`` and ``queries`` have the columns ``vec_id``, ``dim`` and what
    ``best`` needs; only vectors of equal dimension meet.  ``best`` gets a slab
    and a block and returns ``query_id``, ``vec_id`` and ``score``.
    """
    counts = index.agg(F.count("*")).first()[0], queries.agg(F.count("*")).first()[0]
    slabs, blocks = (max(1, math.ceil(n / size)) for n, size in zip(counts, (SLAB_VECTORS, BLOCK_QUERIES)))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = F.xxhash64("vec_id")
    left = index.withColumn("slab", F.pmod(key, F.lit(slabs)).cast("int")).withColumn("block", numbers(blocks))
    right = queries.withColumn("block", F.pmod(key, F.lit(blocks)).cast("int")).withColumn("slab", numbers(slabs))
    at = ["dim", "slab", "block"]
    found = left.groupBy(*at).cogroup(right.groupBy(*at)).applyInPandas(
        lambda a, b: best(a, b) if len(a) and len(b) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}),
        f"query_id long, vec_id long, score {score}")
    nearest = Window.partitionBy("query_id").orderBy(order, F.col("vec_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
