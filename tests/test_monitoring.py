"""Population stability of model inputs between training applications and monthly requests."""

from __future__ import annotations

import datetime as dt

import duckdb

from riskbeam import schema as S
from riskbeam.plans import monitoring


def test_psi_rows_and_counts(spark, small):
    rows = monitoring.population_stability_index(spark, small).collect()
    months = {r.month for r in rows}
    assert {r.feature for r in rows} == set(S.NUMERIC_MODEL_INPUTS)
    assert len(rows) == len(months) * len(S.NUMERIC_MODEL_INPUTS)
    assert all(r.psi >= 0 for r in rows)
    counts = dict(duckdb.sql(
        "SELECT CAST(date_trunc('month', timezone('UTC', submitted_at)) AS DATE), count(*) FROM "
        f"(SELECT * FROM '{small}/scoring_requests.parquet' QUALIFY row_number() OVER "
        "(PARTITION BY request_id ORDER BY received_at) = 1) WHERE AMT_CREDIT IS NOT NULL GROUP BY 1").fetchall())
    got = {r.month: r.requests for r in rows if r.feature == "AMT_CREDIT"}
    assert got == counts


def test_psi_reads_stored_counts_only(spark, small):
    """What is returned works on counts, so the tables are not read again for each use of them."""
    files = monitoring.population_stability_index(spark, small).inputFiles()
    assert files and not [f for f in files if "loan_applications" in f or "scoring_requests" in f]


def test_bins_of_odd_values(spark):
    values = [None, float("nan"), float("-inf"), 0.0, 1.0, 1.5, 2.0, float("inf")]
    rows = spark.createDataFrame([(None, v) for v in values] + [(dt.date(2026, 1, 1), 3.0)], "month date, x double")
    counted = monitoring._bin_counts(rows, {"x": [1.0, 2.0]}).collect()
    assert {(r.month, r.feature, r.bin, r.n) for r in counted} == {(None, "x", 0, 3), (None, "x", 1, 2), (None, "x", 2, 1), (dt.date(2026, 1, 1), "x", 2, 1)}
