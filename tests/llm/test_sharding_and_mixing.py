"""Curve-ordered shards and the weighted mix, held against plain Python on made-up rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from riskbeam.llm import hilbert, mixing


def test_curve_visits_every_cell_and_moves_one_step_at_a_time():
    for dims, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        index = hilbert.curve_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1)
        assert (steps == 1).all()


def test_shards_are_even_gapless_and_narrow(spark):
    rng = np.random.default_rng(0)
    rows = [(i, f"src{rng.integers(40):02d}", int(rng.integers(10_000))) for i in range(4001)]
    df = spark.createDataFrame(rows, "id long, source string, size long").withColumn("shard", F.lit("clash"))
    got = hilbert.hilbert_shards(df, ["source", "size"], "id", 16).collect()
    shards = defaultdict(list)
    for r in got:
        shards[r["shard"]].append(r)
    sizes = [len(v) for v in shards.values()]
    assert len(got) == 4001 and set(shards) == set(range(16)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(r["slot"] for r in v) == list(range(len(v))) for v in shards.values())
    # A reader that wants a tenth of both dimensions can skip most shards.
    hit = sum(any(r["size"] < 1000 for r in v) and min(r["source"] for r in v) <= "src03" and min(r["size"] for r in v) < 1000 for v in shards.values())
    assert hit <= 6


def test_shards_of_odd_rows(spark, make_documents):
    docs = make_documents([(None, None, None), (1, "a", None), (1, "a", None), (2, "", "s")])
    got = hilbert.hilbert_shards(docs, ["source", "n_chars"], "doc_id", 3).collect()
    assert Counter(r["doc_id"] for r in got) == Counter([None, 1, 1, 2])
    assert sorted(Counter(r["shard"] for r in got).values()) == [1, 1, 2]
    assert hilbert.hilbert_shards(make_documents([]), ["source", "n_chars"], "doc_id", 3).count() == 0


def plain_targets(sizes: dict, weights=(3, 1, 2), share=1.5, copies=2) -> dict:
    """Share out by weight, cut what is above the most, and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in list(free):
            if target[s] >= copies * sizes[s]:
                left += target[s] - copies * sizes[s]
                target[s] = copies * sizes[s]
                free.discard(s)
    return target


def mixed(spark, rows):
    df = spark.createDataFrame(rows, "id long, source string, words long").withColumn("target", F.lit("clash"))
    return mixing.mix(df, "source", "words", ["id"]).collect()


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(4)
    hot = ["b"] * 1500 + [None] * 300 + ["a"] * 200 + ["c"] * 700 + ["ä"] * 40
    rows = [(i, s, int(rng.integers(0, 400))) for i, s in enumerate(hot)]
    got = mixed(spark, rows)
    sizes = defaultdict(int)
    for _, s, n in rows:
        sizes[s] += n
    want, taken = plain_targets(sizes), defaultdict(int)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - want[r["source"]]) < 1e-3
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["words"]
    assert len(got) == len(rows)
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 400, (s, taken[s], want[s])
    assert sorted((r["id"], r["copies"]) for r in mixed(spark, rows[::-1])) == sorted((r["id"], r["copies"]) for r in got)


def test_targets_of_many_sources(spark):
    rng = np.random.default_rng(6)
    sizes = {f"src{i}": int(n) for i, n in enumerate(rng.integers(1, 10_000, 40))} | {None: 500}
    df = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes.items())], "id long, source string, words long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(df, "source", "words").collect()}
    want = plain_targets(sizes)
    assert all(abs(got[s] - want[s]) < 1e-3 for s in sizes)


def test_mix_of_odd_rows(spark):
    assert mixed(spark, []) == []
    assert [r["target"] for r in mixed(spark, [(1, "a", 0), (None, None, 0)])] == [0, 0]
    same = mixed(spark, [(1, "a", 10)] * 4 + [(2, "b", 10)] * 4)
    assert len(same) == 8 and all(0 <= r["copies"] <= 2 for r in same)


def test_words_are_counted_at_ascii_white_space(spark):
    # Made up for the test: a no-break space joins words.
    df = spark.createDataFrame([(" a\tb\nc  d ",), ("x y",), ("",), (None,)], "text string")
    assert [r[0] for r in df.select(mixing.word_count("text")).collect()] == [4, 1, 0, 0]


def test_sources_that_begin_alike_lie_in_few_shards(spark):
    # Eight sources whose names differ in their last letters only, and one null.
    rows = [(i, f"https://site{i % 8}.org", i * 7919 % 1000) for i in range(8000)] + [(8000, None, 1)]
    df = spark.createDataFrame(rows, "id long, source string, size long")
    got = hilbert.hilbert_shards(df, ["source", "size"], "id", shards=16)
    found = got.groupBy("source").agg(F.count_distinct("shard").alias("shards"), F.count("*").alias("rows")).collect()
    assert sum(r.rows for r in found) == 8001
    assert max(r.shards for r in found) <= 6
