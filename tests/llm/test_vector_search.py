"""Vector searches against brute force on made-up vectors, with rows that take no part."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskbeam.llm import neighbours, top_products, vectors

ODD = [(9001, None), (9002, []), (9003, [float("nan")] * 12), (9004, [None] * 12), (9005, [float("inf")] * 12)]


@pytest.fixture
def table(spark, monkeypatch):
    """Vectors around a few centres, one of them in many copies, over several slabs and blocks."""
    monkeypatch.setattr(vectors, "SLAB_VECTORS", 400)
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 16)
    rng = np.random.default_rng(7)
    x = rng.standard_normal((8, 12))[rng.integers(0, 8, 1200)] + 0.4 * rng.standard_normal((1200, 12))
    x[100:140] = x[100]
    x = x.astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + ODD
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("slab", F.lit("clash"))


def found(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_neighbours_against_brute_force(table):
    x, df = table
    got = found(neighbours.nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 10).collect())
    x, hits = x.astype(float), 0
    assert sorted(got) == list(range(0, 1200, 20))
    for q, pairs in got.items():
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(len(x)), distance))[:10]
        assert pairs == sorted(pairs, key=lambda p: (p[1], p[0]))
        assert all(abs(distance[i] - s) < 1e-9 for i, s in pairs)
        hits += len({i for i, _ in pairs} & set(best.tolist()))
    assert hits / (10 * len(got)) >= 0.97


def test_products_are_exact(table):
    x, df = table
    got = found(top_products.top_products(df, df.filter("vec_id % 20 = 0"), 5).collect())
    whole = np.floor(x.astype(float) * 256).astype(int)
    assert sorted(got) == list(range(0, 1200, 20))
    for q, pairs in got.items():
        score = whole @ whole[q]
        score[q] = -(10**15)
        best = np.lexsort((np.arange(len(x)), -score))[:5]
        assert pairs == [(i, score[i]) for i in best]


def test_searches_of_small_tables(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, [3.0, 0.0]), (2, [3.0, 0.0]), (None, [1.0, 1.0]), (3, [1.0])], schema)
    near = found(neighbours.nearest_neighbours(few, few.filter("vec_id = 0 or vec_id is null"), 10).collect())
    assert near == {0: [(None, 1.0), (2, 2.0), (2, 2.0)]} or [s for _, s in near[0]] == [1.0, 2.0, 2.0]
    most = found(top_products.top_products(few, few.filter("vec_id = 0"), 10).collect())
    assert [s for _, s in most[0]] == [3 * 256**2, 3 * 256**2, 256**2, 0]
    none = few.limit(0)
    assert neighbours.nearest_neighbours(none, none, 3).count() == 0
    assert top_products.top_products(few, none, 3).count() == 0
