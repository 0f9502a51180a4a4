"""Default curves and rates against SQL, held-out comparisons, and training from delivered lines."""

from __future__ import annotations

import pytest

from riskbeam import workspace
from riskbeam.operators import profiling
from riskbeam.plans import followup, modeling, study, workflows
from riskbeam.plans import model as M
from tests import plain_model as plain
from tests.compare import assert_same

CASES = [(followup.vintage_default_curve, followup.VINTAGE_DEFAULT_CURVE_SQL),
         (followup.default_rate_by_channel_and_band, followup.DEFAULT_RATE_BY_CHANNEL_AND_BAND_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_weaker_penalties_keep_more_inputs(spark, small):
    path = sorted(modeling.regularization_path(spark, small).collect())
    share = sum(r["TARGET"] for r in plain.applications(spark, small)) / len(plain.applications(spark, small))
    strongest = path[-1]
    assert [r.nonzero for r in path] == sorted((r.nonzero for r in path), reverse=True)
    assert (strongest.nonzero, strongest.auc) == (0, 0.5)
    assert strongest.accuracy == pytest.approx(1 - share)


def test_capped_working_set(spark, small):
    rows = study.working_set_any_rows(spark, small, 50).collect()
    stored = {r.application_id: r for r in study.clean_applications(spark, small).collect()}
    assert len({r.application_id for r in rows}) == len(rows) == 50
    assert all(stored[r.application_id] == r for r in rows)
    assert study.working_set_any_rows(spark, small, 10**6).count() == len(stored)


def test_training_from_delivered_lines(spark, small):
    got = workflows.train_from_csv_files(spark, small).collect()
    lines = {(r.file_name, r.line_no): r.value.rstrip("\r").split(",") for r in spark.read.parquet(f"{small}/application_lines.parquet").collect()}
    assert got and len({(r.file_name, r.line_no) for r in got}) == len(got)
    assert all(lines[r.file_name, r.line_no][0].strip() == str(int(r.label)) for r in got)
    # With the study's penalty no input enters the model, so every probability is the share of defaults.
    share = sum(r.label for r in got) / len(got)
    assert all(r.probability == pytest.approx(share, abs=1e-6) and r.prediction == 0.0 for r in got)


def test_a_model_takes_the_place_of_an_earlier_one(spark, small):
    rows = workspace.cut_lineage(modeling.training_rows(spark, small))
    first, second = (M.fit(rows, reg_param=p, max_iter=3) for p in (0.01, 0.3))
    path = workspace.fresh_folder(spark, "test-model")
    M.save(first, path)
    with pytest.raises(FileExistsError):
        M.save(second, path)
    # Writing that breaks off leaves a folder without the mark of a whole model.
    second.write().save(workspace.new_version(path))
    assert M.classifier_of(M.load(path)).coefficients == M.classifier_of(first).coefficients
    M.save(second, path, overwrite=True)
    assert M.classifier_of(M.load(path)).coefficients == M.classifier_of(second).coefficients


def test_every_class_gets_a_column(spark):
    df = spark.createDataFrame([("a", 0), ("a", 2), ("b", 2), ("b", 2)], "row string, TARGET int")
    assert sorted(tuple(r) for r in profiling.pivot_counts(df, "row").collect()) == [("a", 1, 1), ("b", None, 2)]
    assert profiling.pivot_counts(df, "row").columns == ["row", "target_0", "target_2"]
