"""Jobs that prepare the labelled applications: clean copy, feature table, quarantine, checks, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam import schema as S
from riskbeam import workspace
from riskbeam.operators import features, quality, sketches
from riskbeam.plans.arrivals import first_arrivals
from riskbeam.plans.study import _APPS, clean_applications
from riskbeam.sources import tables

QUANTILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def dedupe_applications(spark: SparkSession, root: str) -> DataFrame:
    """Write the applications with each repeated row kept once; every later job can start from it."""
    out = workspace.job_folder(spark, "dedupe_applications", root)
    clean_applications(spark, root).write.parquet(out)
    return spark.read.parquet(out).select(S.ID, *S.LAYOUT_COLUMNS)


def write_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Write every application with its engineered columns; return the key, label and engineered columns."""
    out = workspace.job_folder(spark, "write_feature_table", root)
    features.derive_features(clean_applications(spark, root)).write.parquet(out)
    return spark.read.parquet(out).select(*features.FEATURE_TABLE_COLUMNS)


def quarantine_invalid_applications(spark: SparkSession, root: str) -> DataFrame:
    """Write the applications the model cannot use, with every reason in check order."""
    out = workspace.job_folder(spark, "quarantine_invalid_applications", root)
    quality.unusable(clean_applications(spark, root, ~quality.usable_condition())).write.parquet(out)
    return spark.read.parquet(out)


def category_variant_report(spark: SparkSession, root: str) -> DataFrame:
    """Category values of both tables that differ only in case, spacing or Unicode form."""
    frames = {
        "loan_applications": clean_applications(spark, root),
        "scoring_requests": first_arrivals(spark, root, S.TEXT_COLUMNS),
    }
    return quality.spelling_variants(frames, S.TEXT_COLUMNS).select(
        "table_name", "column_name", "normalized", "spellings", "rows", "top_spelling")


def approx_numeric_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of the amounts, age and credit-to-income ratio."""
    derived = features.derive_features(clean_applications(spark, root), label=False)
    cols = {c: F.col(c) for c in ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", S.AGE, "CREDIT_INCOME_PERCENT"]}
    return sketches.quantiles_long(derived, cols, QUANTILE_PROBABILITIES)


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-NULL values of every stored column."""
    return sketches.distinct_estimates(tables.applications(spark, root))


def approx_ratio_quantiles_by_org(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of credit-to-income ratio per employer sector.

    The sketch is merged per sector, so the hot 'Not applicable' sector costs
    one fixed-size sketch per task, not a gathering of its rows.
    """
    derived = features.derive_features(clean_applications(spark, root), label=False)
    q = sketches.grouped_quantiles(derived, "ORGANIZATION_TYPE", F.col("CREDIT_INCOME_PERCENT"), [0.5, 0.9])
    return q.select("ORGANIZATION_TYPE", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


_AGE = "(CAST(DAYS_BIRTH AS DOUBLE) / -365.0 + 0.0)"
_FIXED = "(CASE WHEN DAYS_EMPLOYED = 365243 THEN 0 ELSE DAYS_EMPLOYED END)"


def _ratio(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0) + 0.0)"


FEATURES_SQL_COLUMNS = f"""application_id, CAST(TARGET AS DOUBLE) AS label, {_AGE} AS AGE,
       CAST({_FIXED} AS INTEGER) AS DAYS_EMPLOYED, DAYS_EMPLOYED = 365243 AS DAYS_EMPLOYED_ANOM,
       {_ratio('AMT_CREDIT', 'AMT_INCOME_TOTAL')} AS CREDIT_INCOME_PERCENT,
       {_ratio('AMT_ANNUITY', 'AMT_INCOME_TOTAL')} AS ANNUITY_INCOME_PERCENT,
       {_ratio('AMT_ANNUITY', 'AMT_CREDIT')} AS CREDIT_TERM,
       {_ratio(_FIXED, 'DAYS_BIRTH')} AS DAYS_EMPLOYED_PERCENT,
       CAST(CASE WHEN {_AGE} >= 0 AND {_AGE} < 25 THEN 0 WHEN {_AGE} >= 25 AND {_AGE} < 35 THEN 1
                 WHEN {_AGE} >= 35 AND {_AGE} < 55 THEN 2 WHEN {_AGE} >= 55 AND {_AGE} <= 100 THEN 3 END
            AS INTEGER) AS age_band"""

WRITE_FEATURE_TABLE_SQL = f"""{_APPS}
SELECT {FEATURES_SQL_COLUMNS} FROM apps
"""

DEDUPE_APPLICATIONS_SQL = f"""{_APPS}
SELECT * FROM apps
"""

_REASONS = ", ".join(
    ["CASE WHEN TARGET IS NULL OR TARGET NOT IN (0, 1) THEN 'target' END"]
    + [f"CASE WHEN {c} IS NULL THEN 'null:{c}' END" for c in S.MODEL_INPUT_COLUMNS]
    + ["CASE WHEN DAYS_BIRTH IS NOT NULL AND (DAYS_BIRTH < -36500 OR DAYS_BIRTH > 0) THEN 'age_range' END",
       "CASE WHEN DAYS_BIRTH = 0 THEN 'zero_birth' END",
       "CASE WHEN AMT_INCOME_TOTAL = 0 THEN 'zero_income' END",
       "CASE WHEN AMT_CREDIT = 0 THEN 'zero_credit' END"])

QUARANTINE_INVALID_APPLICATIONS_SQL = f"""{_APPS},
r AS (SELECT application_id, list_filter([{_REASONS}], lambda x: x IS NOT NULL) AS reasons FROM apps)
SELECT application_id, reasons FROM r WHERE len(reasons) > 0
"""

USABLE_APPS_SQL = f"""{_APPS},
usable AS (SELECT * FROM apps WHERE len(list_filter([{_REASONS}], lambda x: x IS NOT NULL)) = 0)"""

