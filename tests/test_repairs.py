"""Long and odd delivered fields, empty tables, unseen values and changed tables, on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskbeam import schema as S
from riskbeam import workspace
from riskbeam.operators import profiling
from riskbeam.plans import model, modeling
from riskbeam.sources import csv_lines


def line(**fields) -> str:
    """A delivered line with the given fields; the others are empty."""
    return ",".join(fields.get(name, "") for name in S.LAYOUT_COLUMNS)


def parsed(spark, *lines):
    rows = [("f", i, text) for i, text in enumerate(lines)]
    return csv_lines.parse_lines(spark.createDataFrame(rows, "file_name string, line_no long, value string"))


def test_long_quoted_fields_load(spark):
    # Made up for the test: a sector name as long as the longest delivered lines.
    long = "a," * 8000
    got = csv_lines.typed_rows(parsed(spark, line(ORGANIZATION_TYPE=f'"{long}"'))).first()
    assert got["ORGANIZATION_TYPE"] == long


def test_text_around_quotes_stays_as_written(spark):
    got = csv_lines.typed_rows(parsed(spark, line(ORGANIZATION_TYPE='"a"b'), line(ORGANIZATION_TYPE='"a ""b"""'), line(ORGANIZATION_TYPE='""')))
    assert [r["ORGANIZATION_TYPE"] for r in got.orderBy("line_no").collect()] == ['"a"b', 'a "b"', ""]


def test_a_number_with_a_line_end_in_it_is_bad(spark):
    last = S.LAYOUT_COLUMNS[-1]
    shapes = [r["shape"] for r in parsed(spark, line(**{last: "1"}) + "\r", line(**{last: "1\r"}) + "\r").orderBy("line_no").collect()]
    assert shapes == ["well_formed", "bad_number"]


def test_a_delivery_without_good_lines_has_no_rows(spark):
    out = workspace.fresh_folder(spark, "test-delivery")
    csv_lines.write_outcomes(parsed(spark, "a,b", ""), out)
    assert csv_lines.read_typed(spark, out).count() == 0
    assert [r["reason"] for r in csv_lines.read_quarantine(spark, out).collect()] == ["too_few"]


def test_profile_of_an_empty_table_names_every_column(spark):
    empty = spark.createDataFrame([], S.LAYOUT_SCHEMA)
    got = profiling.numeric_profile(empty).collect()
    assert sorted(r["column_name"] for r in got) == sorted(S.NUMERIC_COLUMNS)
    assert all((r["count"], r["nulls"], r["mean"]) == (0, 0, None) for r in got)


def test_shares_of_classes(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (None,)], "TARGET int")
    assert {r["target"]: (r["count"], r["percentage"]) for r in profiling.share_of_total(df, "shares_test").collect()} == {
        1: (1, 25.0), 0: (2, 50.0), None: (1, 25.0)}


def test_only_whole_versions_are_found(spark):
    folder = workspace.job_folder(spark, "test-versions", "x")
    spark.range(1).write.parquet(f"{folder}/metadata")
    assert workspace.latest_version(spark, "test-versions", "x") is None
    workspace.mark_complete(spark, folder)
    assert workspace.latest_version(spark, "test-versions", "x") == folder


def test_a_changed_table_has_another_model(spark):
    root = workspace.fresh_folder(spark, "test-root")
    spark.range(5).write.parquet(f"{root}/loan_applications.parquet")
    before = modeling.model_source(spark, root)
    assert modeling.model_source(spark, root) == before
    spark.range(1).write.mode("append").parquet(f"{root}/loan_applications.parquet")
    assert modeling.model_source(spark, root) != before


def test_export_comes_back_whole(spark):
    # Made up for the test: every value that a careless reader loses.
    texts = [None, "", " a ", 'say "no"', "two\nlines", "a,b", "\\", "\r\n"]
    numbers = [None, float("inf"), float("-inf"), 0.1, 1e300, -0.0, 5.0, 1.5]
    rows = [tuple({"string": t, "double": n, "int": i}[kind.simpleString()] for kind in (f.dataType for f in S.LAYOUT_SCHEMA.fields))
            for i, (t, n) in enumerate(zip(texts, numbers))]
    df = spark.createDataFrame(rows + [tuple(float("nan") if f.dataType.simpleString() == "double" else None for f in S.LAYOUT_SCHEMA.fields)], S.LAYOUT_SCHEMA)
    out = workspace.fresh_folder(spark, "test-export")
    csv_lines.write_csv(df, out)
    assert sorted(map(repr, csv_lines.read_layout_csv(spark, out).collect())) == sorted(map(repr, df.collect()))


def test_category_with_one_value_has_no_slots(spark, small):
    rows = modeling.training_rows(spark, small).withColumn("ORGANIZATION_TYPE", F.lit("Trade"))
    path = workspace.fresh_folder(spark, "one-value-model")
    model.save(model.fit(rows, reg_param=0.01, max_iter=5), path)
    loaded = model.load(path)
    names = model.feature_names(loaded)
    assert len(names) == len(model.classifier_of(loaded).coefficients)
    assert not any(name.startswith("ORGANIZATION_TYPE=") for name in names)
    scored = model.score(loaded, rows).select("ORGANIZATION_TYPE_Vec", "features", "probability").first()
    assert len(scored["ORGANIZATION_TYPE_Vec"]) == 0
    assert len(scored["features"]) == len(names)
    assert 0 < scored["probability"] < 1
