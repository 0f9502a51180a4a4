"""Profiling jobs over the labelled applications.

Each job reads ``loan_applications`` from the folder it is given, counts a
repeated application once, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam import schema as S
from riskbeam.functions.expressions import age_band, age_years
from riskbeam.operators import dedupe, features, profiling
from riskbeam.sources import tables


def clean_applications(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    """Labelled applications with each repeated row kept once.

    A repeated application id is an exact copy of its row, so a row filter
    gives the same rows before or after deduplication; applying ``where`` first
    lets Parquet skip data and shrinks the deduplicating shuffle.
    """
    return dedupe.dedupe_applications(tables.applications(spark, root), where=where)


def with_age_band(df: DataFrame) -> DataFrame:
    return df.withColumn(S.AGE_BAND, age_band(age_years("DAYS_BIRTH")))


def application_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows as stored, repeats included, and distinct applications."""
    return profiling.stored_and_distinct(tables.applications(spark, root))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Applications per TARGET class and each class's percentage."""
    return profiling.class_distribution(clean_applications(spark, root)).select(S.TARGET, "count", "percentage")


def target_share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Class counts and shares through the study's SQL view query."""
    return profiling.share_of_total(clean_applications(spark, root).select(S.TARGET))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every column in one row."""
    return profiling.null_counts(clean_applications(spark, root))


def missing_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Per column NULL count and percentage."""
    return profiling.missing_report(clean_applications(spark, root))


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Summaries of raw DAYS_EMPLOYED, DAYS_BIRTH and AGE."""
    return described(clean_applications(spark, root))


def described(apps: DataFrame) -> DataFrame:
    return profiling.describe_columns(apps, {
        "DAYS_EMPLOYED": F.col("DAYS_EMPLOYED"),
        "DAYS_BIRTH": F.col("DAYS_BIRTH"),
        S.AGE: age_years("DAYS_BIRTH"),
    })


def numeric_profile_all_columns(spark: SparkSession, root: str) -> DataFrame:
    """Summaries of every numeric layout column, TARGET included."""
    return profiling.numeric_profile(clean_applications(spark, root))


def describe_by_target(spark: SparkSession, root: str) -> DataFrame:
    """Summaries of the 27 numeric columns other than TARGET, per class 0 and 1."""
    apps = clean_applications(spark, root, F.col(S.TARGET).isin(0, 1))
    cols = [c for c in S.NUMERIC_COLUMNS if c != S.TARGET]
    return profiling.describe_by_class(apps, cols)


def sentinel_count(spark: SparkSession, root: str) -> DataFrame:
    """Applications whose DAYS_EMPLOYED holds the sentinel."""
    return profiling.sentinel_count(clean_applications(spark, root))


def sentinel_default_rate(spark: SparkSession, root: str) -> DataFrame:
    """Default rate of the sentinel cohort against the others."""
    known = F.col("DAYS_EMPLOYED").isNotNull() & F.col(S.TARGET).isNotNull()
    return profiling.sentinel_default_rate(clean_applications(spark, root, known))


def sentinel_share_by_income_type(spark: SparkSession, root: str) -> DataFrame:
    """Share of sentinel rows within each income type."""
    return profiling.sentinel_share(clean_applications(spark, root))


def age_band_target_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Applications by age band (NULL its own band) and target, one column per target."""
    return pivoted(clean_applications(spark, root, F.col(S.TARGET).isNotNull()))


def pivoted(apps: DataFrame) -> DataFrame:
    return profiling.pivot_counts(with_age_band(apps.filter(F.col(S.TARGET).isNotNull())), S.AGE_BAND, S.TARGET, [0, 1])


def age_band_default_rate(spark: SparkSession, root: str) -> DataFrame:
    """Default rate and share of applications per age band."""
    apps = with_age_band(clean_applications(spark, root, F.col(S.TARGET).isNotNull()))
    return profiling.band_default_rate(apps)


RATE_COLUMNS = S.TEXT_COLUMNS + ["CNT_CHILDREN", "REGION_RATING_CLIENT", "REGION_RATING_CLIENT_W_CITY", S.AGE_BAND]


def default_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Default rate of every value of the text columns, three small integer columns and the age band."""
    apps = with_age_band(clean_applications(spark, root, F.col(S.TARGET).isNotNull()))
    return profiling.default_rate_by_value(apps, RATE_COLUMNS)


def duplicate_application_report(spark: SparkSession, root: str) -> DataFrame:
    """Ids stored more than once and whether their copies agree."""
    return dedupe.duplicate_report(tables.applications(spark, root))


def working_set_first_rows(spark: SparkSession, root: str, n: int = S.TRAINING_ROWS) -> DataFrame:
    """The n applications with the smallest ids; a top-k, not a sort of the table."""
    return applications_with(spark, root, tables.applications(spark, root).select(S.ID).distinct().orderBy(S.ID).limit(n))


def working_set_any_rows(spark: SparkSession, root: str, n: int = S.EXPLORATION_ROWS) -> DataFrame:
    """Any n distinct applications, as the study's capped load takes them."""
    return applications_with(spark, root, tables.applications(spark, root).select(S.ID).distinct().limit(n))


def applications_with(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """The applications of a bounded set of ids, which is sent to the table, so that only their rows are shuffled."""
    picked = tables.applications(spark, root).join(F.broadcast(ids), S.ID, "left_semi")
    return picked.dropDuplicates([S.ID])


def feature_columns(spark: SparkSession, root: str) -> DataFrame:
    """Applications with label and engineered columns added."""
    return features.derive_features(clean_applications(spark, root))


# Reference SQL (DuckDB dialect) stating what each job returns, over views named as the tables.

_APPS = "WITH apps AS (SELECT DISTINCT * FROM loan_applications)"
_AGE = "(CAST(DAYS_BIRTH AS DOUBLE) / -365.0 + 0.0)"
_BAND = (f"CASE WHEN {_AGE} >= 0 AND {_AGE} < 25 THEN 0 WHEN {_AGE} >= 25 AND {_AGE} < 35 THEN 1 "
         f"WHEN {_AGE} >= 35 AND {_AGE} < 55 THEN 2 WHEN {_AGE} >= 55 AND {_AGE} <= 100 THEN 3 END")


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


APPLICATION_ROW_COUNT_SQL = """
SELECT count(*) AS stored_rows, count(DISTINCT application_id) AS applications FROM loan_applications
"""

CLASS_DISTRIBUTION_SQL = f"""{_APPS},
c AS (SELECT TARGET, count(*) AS count FROM apps GROUP BY TARGET)
SELECT TARGET, count, CAST(count AS DOUBLE) * 100 / sum(count) OVER () AS percentage FROM c
"""

TARGET_SHARE_OF_TOTAL_SQL = f"""{_APPS},
c AS (SELECT TARGET AS target, count(*) AS count FROM apps GROUP BY TARGET)
SELECT target, count, CAST(count AS DOUBLE) * 100 / sum(count) OVER () AS percentage FROM c
"""

NULL_COUNTS_SQL = f"""{_APPS}
SELECT {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in [S.ID] + S.LAYOUT_COLUMNS)} FROM apps
"""

MISSING_VALUE_REPORT_SQL = f"""{_APPS}
""" + _union([
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) * 100 / NULLIF(count(*), 0) AS null_percent FROM apps"
    for c in [S.ID] + S.LAYOUT_COLUMNS
])


def _stats_sql(expr: str) -> str:
    x = f"CAST({expr} AS DOUBLE)"
    return f"count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS stddev, min({x}) AS min, max({x}) AS max"


DESCRIBE_COLUMNS_SQL = f"""{_APPS}
""" + _union([
    f"SELECT '{name}' AS column_name, {_stats_sql(expr)} FROM apps"
    for name, expr in [("DAYS_EMPLOYED", "DAYS_EMPLOYED"), ("DAYS_BIRTH", "DAYS_BIRTH"), ("AGE", _AGE)]
])

NUMERIC_PROFILE_ALL_COLUMNS_SQL = f"""{_APPS}
""" + _union([
    f"SELECT '{c}' AS column_name, count({c}) AS count, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM apps"
    for c in S.NUMERIC_COLUMNS
])

DESCRIBE_BY_TARGET_SQL = f"""{_APPS}
""" + _union([
    f"SELECT '{c}' AS column_name, TARGET, {_stats_sql(c)} FROM apps WHERE TARGET IN (0, 1) GROUP BY TARGET"
    for c in S.NUMERIC_COLUMNS if c != S.TARGET
])

SENTINEL_COUNT_SQL = f"""{_APPS}
SELECT count(*) FILTER (WHERE DAYS_EMPLOYED = 365243) AS sentinel_rows FROM apps
"""

SENTINEL_DEFAULT_RATE_SQL = f"""{_APPS}
SELECT DAYS_EMPLOYED = 365243 AS is_sentinel, count(*) AS applications,
       count(*) FILTER (WHERE TARGET = 1) AS defaults, avg(CAST(TARGET AS DOUBLE)) * 100 AS default_rate_pct
FROM apps WHERE DAYS_EMPLOYED IS NOT NULL AND TARGET IS NOT NULL GROUP BY 1
"""

SENTINEL_SHARE_BY_INCOME_TYPE_SQL = f"""{_APPS}
SELECT NAME_INCOME_TYPE, count(*) AS applications,
       count(*) FILTER (WHERE DAYS_EMPLOYED = 365243) AS sentinel_rows,
       count(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) AS null_rows,
       CAST(count(*) FILTER (WHERE DAYS_EMPLOYED = 365243) AS DOUBLE) / count(*) AS sentinel_share
FROM apps GROUP BY NAME_INCOME_TYPE
"""

AGE_BAND_TARGET_PIVOT_SQL = f"""{_APPS}
SELECT CAST({_BAND} AS INTEGER) AS age_band,
       NULLIF(count(*) FILTER (WHERE TARGET = 0), 0) AS target_0,
       NULLIF(count(*) FILTER (WHERE TARGET = 1), 0) AS target_1
FROM apps WHERE TARGET IS NOT NULL GROUP BY 1
"""

AGE_BAND_DEFAULT_RATE_SQL = f"""{_APPS},
b AS (SELECT CAST({_BAND} AS INTEGER) AS age_band, count(*) AS applications,
             count(*) FILTER (WHERE TARGET = 1) AS defaults
      FROM apps WHERE TARGET IS NOT NULL GROUP BY 1)
SELECT age_band, applications, defaults, CAST(defaults AS DOUBLE) / applications AS default_rate,
       CAST(applications AS DOUBLE) / sum(applications) OVER () AS share FROM b
"""

DEFAULT_RATE_BY_CATEGORY_SQL = f"""{_APPS},
known AS (SELECT *, CAST({_BAND} AS INTEGER) AS age_band FROM apps WHERE TARGET IS NOT NULL)
""" + _union([
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS applications, "
    f"count(*) FILTER (WHERE TARGET = 1) AS defaults, "
    f"CAST(count(*) FILTER (WHERE TARGET = 1) AS DOUBLE) / count(*) AS default_rate FROM known GROUP BY {c}"
    for c in RATE_COLUMNS
])

DUPLICATE_APPLICATION_REPORT_SQL = """
SELECT application_id, count(*) AS copies, count(DISTINCT loan_applications) = 1 AS identical
FROM loan_applications GROUP BY application_id HAVING count(*) > 1
"""

WORKING_SET_FIRST_ROWS_SQL = f"""{_APPS}
SELECT * FROM apps ORDER BY application_id LIMIT {S.TRAINING_ROWS}
"""
