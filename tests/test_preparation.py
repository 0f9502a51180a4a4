"""Preparation jobs: reference SQL, exact checks of the sketches, and edge rows."""

from __future__ import annotations

import unicodedata

import duckdb
import pytest

from riskbeam import schema as S
from riskbeam.plans import preparation as P
from tests.compare import assert_same

CASES = [
    (P.dedupe_applications, P.DEDUPE_APPLICATIONS_SQL),
    (P.write_feature_table, P.WRITE_FEATURE_TABLE_SQL),
    (P.quarantine_invalid_applications, P.QUARANTINE_INVALID_APPLICATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def _rank_ok(values, p, v, tol):
    vals = sorted(values)
    n = len(vals)
    ranks = [i + 1 for i, x in enumerate(vals) if x == v]
    return ranks and min(abs(k - p * n) for k in ranks) <= tol * n + 1


def test_numeric_quantiles(spark, medium):
    got = P.approx_numeric_quantiles(spark, medium).collect()
    cols = {
        "AMT_INCOME_TOTAL": "AMT_INCOME_TOTAL", "AMT_CREDIT": "AMT_CREDIT", "AMT_ANNUITY": "AMT_ANNUITY",
        "AGE": "CAST(DAYS_BIRTH AS DOUBLE) / -365.0 + 0.0",
        "CREDIT_INCOME_PERCENT": "AMT_CREDIT / NULLIF(AMT_INCOME_TOTAL, 0)",
    }
    assert len(got) == 35
    for r in got:
        vals = [x for (x,) in duckdb.sql(
            f"SELECT {cols[r.column_name]} FROM (SELECT DISTINCT * FROM '{medium}/loan_applications.parquet') "
            f"WHERE {cols[r.column_name]} IS NOT NULL").fetchall()]
        assert _rank_ok(vals, r.probability, r.value, 0.01), r


def test_ratio_quantiles_by_org(spark, medium):
    rows = duckdb.sql(
        "SELECT ORGANIZATION_TYPE, AMT_CREDIT / NULLIF(AMT_INCOME_TOTAL, 0) FROM "
        f"(SELECT DISTINCT * FROM '{medium}/loan_applications.parquet') "
        "WHERE AMT_CREDIT / NULLIF(AMT_INCOME_TOTAL, 0) IS NOT NULL").fetchall()
    by = {}
    for k, v in rows:
        by.setdefault(k, []).append(v)
    got = P.approx_ratio_quantiles_by_org(spark, medium).collect()
    assert {r.ORGANIZATION_TYPE for r in got} == set(by)
    for r in got:
        assert r.n == len(by[r.ORGANIZATION_TYPE])
        assert _rank_ok(by[r.ORGANIZATION_TYPE], 0.5, r.p50, 0.01)
        assert _rank_ok(by[r.ORGANIZATION_TYPE], 0.9, r.p90, 0.01)


def test_distinct_estimates(spark, medium):
    got = {r.column_name: r.distinct_estimate for r in P.approx_distinct_counts(spark, medium).collect()}
    assert len(got) == 38
    for c in [S.ID] + S.LAYOUT_COLUMNS:
        (exact,) = duckdb.sql(f"SELECT count(DISTINCT {c}) FROM '{medium}/loan_applications.parquet'").fetchall()[0]
        assert abs(got[c] - exact) <= 0.1 * exact, (c, got[c], exact)


def _norm(v):
    return " ".join(unicodedata.normalize("NFKC", v).split()).lower()


def test_category_variants_match_python(spark, odd):
    got = P.category_variant_report(spark, odd).collect()
    want = {}
    for table, dedupe in [("loan_applications", "SELECT DISTINCT * FROM loan_applications_t"),
                          ("scoring_requests", "SELECT * FROM scoring_requests_t QUALIFY row_number() OVER "
                                               "(PARTITION BY request_id ORDER BY received_at) = 1")]:
        con = duckdb.connect()
        con.execute(f"CREATE VIEW {table}_t AS SELECT * FROM '{odd}/{table}.parquet'")
        for c in S.TEXT_COLUMNS:
            counts = {}
            for v, n in con.execute(f"SELECT {c}, count(*) FROM ({dedupe}) WHERE {c} IS NOT NULL GROUP BY 1"
                                    ).fetchall():
                counts.setdefault(_norm(v), {})[v] = n
            for k, spell in counts.items():
                if len(spell) >= 2:
                    top = sorted(spell.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
                    want[(table, c, k)] = (len(spell), sum(spell.values()), top)
    assert {(r.table_name, r.column_name, r.normalized): (r.spellings, r.rows, r.top_spelling) for r in got} == want
    assert want


def test_reasons_on_edge_rows(spark):
    from riskbeam.operators import quality
    # Made-up applications: each breaks one rule, the first breaks none.
    base = {c: (1 if dt.simpleString() == "int" else 1.0 if dt.simpleString() == "double" else "x")
            for c, dt in S.LAYOUT}
    base.update(TARGET=0, DAYS_BIRTH=-12000, DAYS_EMPLOYED=-100)
    rows = [dict(base, application_id=1), dict(base, application_id=2, TARGET=None),
            dict(base, application_id=3, DAYS_BIRTH=0, AMT_CREDIT=0.0),
            dict(base, application_id=4, DAYS_BIRTH=-40000, CODE_GENDER=None, TARGET=2)]
    schema = "application_id bigint, " + ", ".join(f"{c} {t.simpleString()}" for c, t in S.LAYOUT)
    df = spark.createDataFrame([tuple(r[c] for c in [S.ID] + S.LAYOUT_COLUMNS) for r in rows], schema)
    got = {r.application_id: list(r.reasons) for r in quality.unusable(df).collect()}
    assert got == {2: ["target"], 3: ["zero_birth", "zero_credit"],
                   4: ["target", "null:CODE_GENDER", "age_range"]}


def test_usable_rows_are_exactly_the_unlisted(spark, odd):
    from riskbeam.plans import modeling
    from riskbeam.plans.study import clean_applications
    quarantined = {r.application_id for r in P.quarantine_invalid_applications(spark, odd).collect()}
    usable = {r.application_id for r in modeling.training_rows(spark, odd).collect()}
    everyone = {r.application_id for r in clean_applications(spark, odd).select(S.ID).collect()}
    assert usable.isdisjoint(quarantined)
    assert usable | quarantined == everyone
