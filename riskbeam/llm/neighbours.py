"""Approximate nearest neighbours with randomly rotated one-bit codes.

Vectors are centred, scaled to unit length, padded and rotated at random; the
signs of the rotated components are the code.  The inner product of a query
with a vector is estimated from the code and one correction scalar, the inner
product of the vector with its own code.  The estimate has a known error, so a
vector is compared exactly only if its distance could be among the nearest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm import common, vectors
from riskbeam.sources.tables import table_path

#: Bits of a code for each dimension of the vectors.
BITS_PER_DIMENSION = 4
#: Width of the error bound in standard deviations of the estimate.
ERROR_WIDTH = 3.0

CODE_SCHEMA = "vec_id long, dim int, vector array<double>, code binary, norm double, own double"


def rotation(dim: int, bits: int) -> np.ndarray:
    """The first ``dim`` rows of a random orthogonal matrix of ``bits`` columns, the same in every task."""
    return np.linalg.qr(np.random.default_rng(dim).standard_normal((bits, bits)))[0][:dim]


def _unit(x: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rest = x - centre
    norms = np.sqrt((rest**2).sum(1))
    return rest / np.maximum(norms, 1e-300)[:, None], norms


def encode(df: DataFrame) -> DataFrame:
    """Code every vector of ``vec_id, dim, vector``; the centre of each dimension is the mean of all its vectors."""
    parts = df.select("dim", F.posexplode("vector").alias("axis", "x")).groupBy("dim", "axis").agg(F.avg("x").alias("mean"))
    centres: dict[int, np.ndarray] = {}
    for row in parts.groupBy("dim").agg(F.sort_array(F.collect_list(F.struct("axis", "mean"))).alias("means")).collect():
        centres[row["dim"]] = np.array([m["mean"] for m in row["means"]])

    def coded(frames):
        for frame in frames:
            for dim, some in frame.groupby("dim"):
                bits = -(-dim * BITS_PER_DIMENSION // 8) * 8
                unit, norms = _unit(np.stack(some["vector"]), centres[dim])
                turned = unit @ rotation(dim, bits)
                own = np.abs(turned).sum(1) / np.sqrt(bits)
                packed = np.packbits(turned > 0, axis=1)
                yield some.assign(code=[c.tobytes() for c in packed], norm=norms, own=own)

    return df.mapInPandas(coded, CODE_SCHEMA), centres


def _nearest(centres: dict[int, np.ndarray], k: int):
    def best(slab: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        dim = int(slab["dim"].iloc[0])
        x, q = np.stack(slab["vector"]), np.stack(block["vector"])
        bits = len(slab["code"].iloc[0]) * 8
        signs = np.unpackbits(np.frombuffer(b"".join(slab["code"]), np.uint8).reshape(len(slab), -1), axis=1)
        signs = (signs * np.float32(2) - 1) / np.float32(np.sqrt(bits))
        unit, norm = _unit(q, centres[dim])
        turned = (unit @ rotation(dim, bits)).astype(np.float32)
        own = np.maximum(slab["own"].to_numpy(), 1e-9)
        wide = ERROR_WIDTH * np.sqrt(np.maximum(1 - own**2, 0)) / own / np.sqrt(bits - 1)
        norms = slab["norm"].to_numpy()
        ids, out = slab["vec_id"].to_numpy(), []
        for row, query in enumerate(block["vec_id"]):
            cosine = signs @ turned[row] / own
            square = norms**2 + norm[row] ** 2 - 2 * norms * norm[row] * cosine
            least = square - 2 * norms * norm[row] * wide
            others = ids != query
            square, least = np.where(others, square, np.inf), np.where(others, least, np.inf)
            exact = lambda at: np.sqrt(((x[at] - q[row]) ** 2).sum(1))
            likely = np.argpartition(square, k - 1)[:k] if len(ids) > k else np.arange(len(ids))
            limit = exact(likely[others[likely]]).max(initial=0) if others[likely].sum() >= k else np.inf
            possible = np.flatnonzero((least <= limit**2) & others)
            score = exact(possible)
            first = np.lexsort((ids[possible], score))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[possible][first], "score": score[first]}))
        return pd.concat(out)

    return best


def nearest_neighbours(index: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of ``index`` for each query by Euclidean distance, without the query's own id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the exact distance
    ``score``; equal distances go to the smaller id.  Vectors that are null,
    empty, zero or not finite take no part, nor do queries with a null id.  A
    query with fewer than ``k`` candidates gets them all.
    """
    plain = lambda df: df.select(F.col(id_col).cast("long").alias("vec_id"), F.size(vector_col).alias("dim"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        vectors.finite("vector") & F.exists("vector", lambda x: x != 0))
    coded, centres = encode(plain(index))
    return vectors.search(common.stored(coded, "vector-codes"), plain(queries).filter("vec_id is not null"), _nearest(centres, k), k, "double", F.col("score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest embeddings of every embedding whose id is divisible by 100."""
    table = spark.read.parquet(table_path(root, "embeddings"))
    return nearest_neighbours(table, table.filter("vec_id % 100 = 0"), 10)
