"""Engineered columns, profiles and encodings on hand-made rows, including edge values."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array

from riskbeam import schema as S
from riskbeam.operators import encoding, profiling


def test_empty_table_profiles(spark):
    empty = spark.createDataFrame([], "application_id bigint, TARGET int")
    assert profiling.null_counts(empty).first().asDict() == {"application_id": 0, "TARGET": 0}
    rows = profiling.missing_report(empty).collect()
    assert [(r.null_count, r.null_percent) for r in rows] == [(0, None), (0, None)]
    d = profiling.describe_columns(empty, ["TARGET"]).first()
    assert d["count"] == 0 and d.mean is None and d.stddev is None


def test_describe_one_two_null(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    r = profiling.describe_columns(df, ["x"]).first()
    assert (r["count"], r.mean, r["min"], r["max"]) == (2, 1.5, 1.0, 2.0)
    assert r.stddev == pytest.approx(0.707107, abs=1e-6)
    one = profiling.describe_columns(spark.createDataFrame([(3,)], "x int"), ["x"]).first()
    assert one.stddev is None


def test_no_sentinel_rows(spark):
    df = spark.createDataFrame([(-5, 0), (-6, 1), (None, 1)], "DAYS_EMPLOYED int, TARGET int")
    assert profiling.sentinel_count(df).first().sentinel_rows == 0
    rates = profiling.sentinel_default_rate(df).collect()
    assert len(rates) == 1 and rates[0].is_sentinel is False and rates[0].applications == 2


def test_pivot_leaves_empty_cells_null(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 0)], "age_band int, TARGET int")
    got = {r.age_band: (r.target_0, r.target_1) for r in profiling.pivot_counts(df, "age_band").collect()}
    assert got == {0: (1, 1), 1: (1, None)}


def test_codes_and_one_hot(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "NAME_INCOME_TYPE string")
    codes = {r.value: r.code for r in encoding.index_dictionary(df, ["NAME_INCOME_TYPE"]).collect()}
    assert codes == {"c": 0, "a": 1, "b": 2}
    model = Pipeline(stages=[
        StringIndexer(inputCol="NAME_INCOME_TYPE", outputCol="i", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCol="i", outputCol="v", dropLast=True)]).fit(df)
    got = {r.NAME_INCOME_TYPE: list(r.a) for r in model.transform(df).select(
        "NAME_INCOME_TYPE", vector_to_array("v").alias("a")).collect()}
    assert got == {"c": [1.0, 0.0], "a": [0.0, 1.0], "b": [0.0, 0.0]}


def test_default_rate_by_value_keeps_null_and_numbers_as_text(spark):
    df = spark.createDataFrame([("x", 1, 1), (None, 1, 0), ("x", 2, 0)], "c string, n int, TARGET int")
    got = {(r.column_name, r.value): (r.applications, r.defaults) for r in
           profiling.default_rate_by_value(df, ["c", "n"]).collect()}
    assert got == {("c", "x"): (2, 1), ("c", None): (1, 0), ("n", "1"): (2, 1), ("n", "2"): (1, 0)}


def test_single_binary_feature_gives_log_odds_ratio(spark):
    import math

    from riskbeam.operators.encoding import assemble_features
    from riskbeam.plans.model import fit_logistic
    # Made-up rows: with x = 1, three defaults in four; with x = 0, one default in five.
    rows = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 1.0)] + [(0.0, 0.0)] * 4
    df = assemble_features(spark.createDataFrame(rows, "x double, label double"), ["x"])
    lr = fit_logistic(df, reg_param=0.0, tol=1e-12, max_iter=500)
    assert lr.coefficients[0] == pytest.approx(math.log(3 / 1) - math.log(1 / 4), abs=1e-6)
    assert lr.intercept == pytest.approx(math.log(1 / 4), abs=1e-6)


def test_bucketizer_rejects_out_of_range(spark):
    from pyspark.errors import PySparkException
    from pyspark.errors.exceptions.captured import CapturedException

    from riskbeam.operators.encoding import bucketize
    ok = bucketize(spark.createDataFrame([(0.0,), (25.0,), (100.0,)], "AGE double")).collect()
    assert [r.age_band for r in ok] == [0.0, 1.0, 3.0]
    with pytest.raises((CapturedException, PySparkException, Exception)):
        bucketize(spark.createDataFrame([(100.1,)], "AGE double")).collect()
