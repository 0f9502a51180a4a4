"""Data-quality checks: why a row cannot be used by the model, and category spelling variants."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbeam import schema as S


def not_finite(c: str) -> Column:
    """True for NaN and the infinities, which would make the engineered columns undefined."""
    return F.isnan(c) | F.col(c).isin(float("inf"), float("-inf"))


def input_checks(c: str) -> list[Column]:
    """What is wrong with one model input: missing, or not a finite number."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null:{c}"))]
    return checks + [F.when(not_finite(c), F.lit(f"not_finite:{c}"))] if c in S.DOUBLE_COLUMNS else checks


def range_reasons() -> list[Column]:
    """Checks on values that make an engineered column undefined or out of its bands."""
    birth = F.col("DAYS_BIRTH")
    return [
        F.when(birth.isNotNull() & ((birth < S.DAYS_BIRTH_MIN) | (birth > S.DAYS_BIRTH_MAX)), F.lit("age_range")),
        F.when(birth == 0, F.lit("zero_birth")),
        F.when(F.col("AMT_INCOME_TOTAL") == 0, F.lit("zero_income")),
        F.when(F.col("AMT_CREDIT") == 0, F.lit("zero_credit")),
    ]


def training_reasons(target: str = S.TARGET) -> Column:
    """Every reason a labelled row is unusable, in check order; an empty array for a usable row."""
    checks = [F.when(F.col(target).isNull() | ~F.col(target).isin(0, 1), F.lit("target"))]
    checks += [check for c in S.MODEL_INPUT_COLUMNS for check in input_checks(c)]
    checks += range_reasons()
    return F.array_compact(F.array(*checks))


def usable_condition(target: str = S.TARGET) -> Column:
    """True for a row the model can train on: a known 0/1 label and every input and derived column defined."""
    cond = F.col(target).isin(0, 1)
    for c in S.MODEL_INPUT_COLUMNS:
        cond = cond & F.col(c).isNotNull()
        if c in S.DOUBLE_COLUMNS:
            cond = cond & ~not_finite(c)
    birth = F.col("DAYS_BIRTH")
    cond = (cond & (birth >= S.DAYS_BIRTH_MIN) & (birth < S.DAYS_BIRTH_MAX)
            & (F.col("AMT_INCOME_TOTAL") != 0) & (F.col("AMT_CREDIT") != 0))
    return F.coalesce(cond, F.lit(False))


def usable(df: DataFrame) -> DataFrame:
    """Rows the model can train on."""
    return df.filter(usable_condition())


def unusable(df: DataFrame, key: str = S.ID) -> DataFrame:
    """Rows with at least one reason, keyed, with the ordered reasons."""
    return df.select(key, training_reasons().alias("reasons")).filter(F.size("reasons") > 0)


def scoring_reason(known: dict[str, list[str]]) -> Column:
    """The first reason a request cannot be scored, or NULL.

    Per model input in layout order: missing, not a finite number (``not_finite:COL``), then (for
    encoded columns) a value the model never saw, compared exactly as stored; then the range checks.
    """
    checks = []
    for c in S.MODEL_INPUT_COLUMNS:
        checks += input_checks(c)
        if c in known:
            checks.append(F.when(~F.col(c).isin(*known[c]), F.lit(f"unseen:{c}")))
    return F.coalesce(*checks, *range_reasons())


@F.pandas_udf(T.StringType())
def normalize_spelling(values: pd.Series) -> pd.Series:
    """Compatibility form, all white space trimmed and collapsed to one space, lower case."""
    return values.map(lambda v: None if v is None else " ".join(unicodedata.normalize("NFKC", v).split()).lower())


def spelling_variants(frames: dict[str, DataFrame], cols: list[str]) -> DataFrame:
    """Normalised values with two or more stored spellings, per table and column.

    Stored values are counted first, so the Python normaliser runs once per
    distinct spelling rather than once per row.
    """
    counted = None
    for name, df in frames.items():
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]))
        part = df.select(pairs.alias("p")).select(F.lit(name).alias("table_name"), "p.*").filter(
            F.col("value").isNotNull()).groupBy("table_name", "column_name", "value").agg(
            F.count(F.lit(1)).alias("n"))
        counted = part if counted is None else counted.unionByName(part)
    spelled = counted.withColumn("normalized", normalize_spelling("value"))
    ranked = spelled.groupBy("table_name", "column_name", "normalized").agg(
        F.count(F.lit(1)).cast("int").alias("spellings"),
        F.sum("n").alias("rows"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("top_spelling"),
    )
    return ranked.filter(F.col("spellings") >= 2)
