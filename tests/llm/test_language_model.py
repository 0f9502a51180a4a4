"""The language model against exact counts, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from riskbeam.llm import language_model as lm


def plain_tokens(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "\n"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["the"] * 200
    return [" ".join(pick.choices(words, k=pick.randrange(60))) for _ in range(400)] + ["The THE Éa éa \t\x0b x", "", None, "  "]


def frame(spark, texts):
    # The extra columns have names that the operator uses itself.
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, id long, same string")


def test_scores_follow_from_the_counts(spark, texts):
    model = lm.train(frame(spark, texts[::2] + texts[-4:]))
    tokens = [plain_tokens(t) for t in texts[::2] + texts[-4:]]
    words = Counter(w for t in tokens for w in t)
    pairs = Counter(p for t in tokens for p in zip(["\n", *t], t))
    assert (model.tokens, model.types) == (sum(words.values()), len(words))
    got = {r.doc_id: r for r in lm.score(frame(spark, texts), model).collect()}
    close = 0
    for i, text in enumerate(texts):
        own = plain_tokens(text)
        single = [(words[w] + 0.5) / (model.tokens + 0.5 * (model.types + 1)) for w in own]
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(w in words for w in own))
        assert got[i].base_score == pytest.approx(sum(map(math.log10, single)))
        exact = sum(math.log10((pairs[p] + lm.PRIOR * s) / (words[p[0]] + lm.PRIOR)) for p, s in zip(zip(["\n", *own], own), single))
        close += abs(got[i].score - exact) <= 0.1 + 0.03 * abs(exact)
    # Counts are rounded to levels, and one pair in 128 is taken for a seen one.
    assert close >= 0.97 * len(texts)


def test_parts_and_frequent_words_change_nothing(spark, texts, monkeypatch):
    docs = frame(spark, texts)
    whole = {r.doc_id: r for r in lm.score(docs, lm.train(docs)).collect()}
    monkeypatch.setattr(lm, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(lm, "PART_BYTES", 3000)
    monkeypatch.setattr(lm, "FREQUENT", 500)
    model = lm.train(docs)
    assert len(model.frequent) == 1 and len(list(lm._parts(model))) > 3
    for row in lm.score(docs, model).collect():
        assert (row.n_tokens, row.n_known) == (whole[row.doc_id].n_tokens, whole[row.doc_id].n_known)
        assert row.base_score == pytest.approx(whole[row.doc_id].base_score)
        assert row.score == pytest.approx(whole[row.doc_id].score, rel=0.1, abs=0.5)


def test_counts_come_back_from_the_filter():
    counts = np.array([1, 1, 2, 3, 10, 100, 12345])
    pairs = np.arange(7, dtype=np.uint64) * np.uint64(999331)
    bits = lm._filter(pairs, counts)
    nothing = np.zeros(0, np.uint64)
    part = lm._Part(0, nothing, nothing, np.array([0]), np.array([len(bits) * 8]), bits)
    read = part.pair_counts(pairs, np.zeros(7, np.int64))
    assert np.all(read[:2] == 1) and np.all(np.abs(np.log(read / counts)) <= np.log(lm.STEP) * 1.01)


def test_empty_tables_and_repeated_rows(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    model = lm.train(nothing)
    assert (model.tokens, model.types) == (0, 0)
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in lm.score(twice, model).collect()) == [(1, 3, 0, 0.0), (2, 1, 0, 0.0)]
    assert lm.score(nothing, lm.train(twice)).count() == 0
