"""Risky segments against plain counts over all combinations."""

from __future__ import annotations

import itertools
import unicodedata
from collections import Counter

from riskbeam.plans import segments, study
from tests import plain_model as plain


def plain_segments(rows: list[dict], cols: list[str], least_lift: float) -> dict:
    def form(v):
        return " ".join(unicodedata.normalize("NFKC", v).split()).lower() if isinstance(v, str) else str(v)

    count, bad = Counter(), Counter()
    for r in rows:
        items = [f"{c}={form(r[c])}" for c in cols if r[c] is not None]
        for size in range(4):
            for chosen in itertools.combinations(items, size):
                count[chosen] += 1
                bad[chosen] += r["TARGET"]
    rate = {s: bad[s] / n for s, n in count.items() if n >= 0.01 * len(rows)}
    return {" & ".join(s): (len(s), count[s], bad[s]) for s, p in rate.items()
            if s and rate[()] and p / rate[()] >= least_lift and all(p > rate[s[:i] + s[i + 1:]] for i in range(len(s)))}


def test_segments(spark, small):
    stored = {r["application_id"]: r for r in plain.table(spark.read.parquet(f"{small}/loan_applications.parquet"))}
    rows = [r for r in stored.values() if r["TARGET"] in (0, 1)]
    for r in rows:
        age = None if r["DAYS_BIRTH"] is None else r["DAYS_BIRTH"] / -365
        r["age_band"] = sum(age >= e for e in (25, 35, 55)) if age is not None and 0 <= age <= 100 else None
    want = plain_segments(rows, study.RATE_COLUMNS, 2.0)
    got = {r.segment: (r.conditions, r.applications, r.defaults) for r in segments.risky_segments(spark, small).collect()}
    assert want and got == want


def test_without_defaults_there_are_no_segments(spark):
    df = spark.createDataFrame([(0, "a"), (0, "b")], "TARGET int, CODE_GENDER string")
    assert segments.segments(df, ["CODE_GENDER"]).count() == 0
    assert segments.segments(df.limit(0), ["CODE_GENDER"]).count() == 0
