"""Model jobs: closed forms, encodings, reload, optimality and evaluation helpers."""

from __future__ import annotations

import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskbeam import schema as S
from riskbeam import workspace
from riskbeam.plans import model as M
from riskbeam.plans import modeling
from tests.compare import assert_same

CASES = [
    (modeling.train_default_model, modeling.TRAIN_DEFAULT_MODEL_SQL),
    (modeling.confusion_matrix, modeling.CONFUSION_MATRIX_SQL),
    (modeling.training_accuracy, modeling.TRAINING_ACCURACY_SQL),
    (modeling.category_index_dictionary, modeling.CATEGORY_INDEX_DICTIONARY_SQL),
    (modeling.unseen_categories_in_requests, modeling.UNSEEN_CATEGORIES_IN_REQUESTS_SQL),
    (modeling.request_quality_by_day, modeling.REQUEST_QUALITY_BY_DAY_SQL),
    (modeling.feature_target_correlation, modeling.FEATURE_TARGET_CORRELATION_SQL),
    (modeling.feature_correlation_matrix, modeling.FEATURE_CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, job, sql):
    assert_same(job(spark, small), small, sql)


def test_no_input_enters_default_model(spark, small):
    rows = modeling.feature_target_correlation(spark, small).collect()
    assert len(rows) == len(S.NUMERIC_MODEL_INPUTS)
    assert not any(r.enters for r in rows)


def test_slots_and_names_agree(spark, small):
    slots = modeling.assembled_feature_slots(spark, small)
    width = len(slots.first().features)
    dictionary = modeling.category_index_dictionary(spark, small).collect()
    k = {c: sum(1 for r in dictionary if r.column_name == c) for c in S.ONE_HOT_COLUMNS}
    assert width == 37 + sum(v - 1 for v in k.values())
    stats = modeling.feature_slot_statistics(spark, small).collect()
    assert [r.slot for r in sorted(stats)] == list(range(width))
    coef = modeling.model_coefficients(spark, small).collect()
    assert len(coef) == width + 1
    assert {r.feature for r in stats} | {"(intercept)"} == {r.feature for r in coef}


def test_reload_scores_identically(spark, small):
    rows = modeling.model_save_and_reload(spark, small).collect()
    assert rows and all(r.same for r in rows)


def test_weak_fit_meets_optimality(spark, small):
    """At the optimum of mean log-loss + l*(a|w|_1 + (1-a)/2|w|^2) on standardized inputs,
    each zero coefficient has |gradient| <= l*a and each non-zero one balances its penalty."""
    train = modeling.training_rows(spark, small)
    fitted = M.fit(train, S.WEAK_REG_PARAM, S.WEAK_THRESHOLD)
    lr = M.classifier_of(fitted)
    out = fitted.transform(M.with_label(train)).select("features", "label").toPandas()
    x = np.array([v.toArray() for v in out.features])
    y = out.label.to_numpy()
    sd = x.std(axis=0, ddof=1)
    w = lr.coefficients.toArray() * np.where(sd > 0, sd, 0.0)
    p = 1 / (1 + np.exp(-(x @ lr.coefficients.toArray() + lr.intercept)))
    assert abs(np.mean(p - y)) < 1e-5
    lam, alpha = S.WEAK_REG_PARAM, S.ELASTIC_NET_PARAM
    for j in range(x.shape[1]):
        if sd[j] == 0:
            continue
        g = np.mean((p - y) * x[:, j] / sd[j])
        if w[j] == 0:
            assert abs(g) <= lam * alpha + 1e-4, j
        else:
            assert abs(g + lam * (1 - alpha) * w[j] + lam * alpha * math.copysign(1, w[j])) < 1e-4, j


def test_request_reasons_and_masked_scores(spark, small):
    from riskbeam.plans.study import clean_applications
    fitted = modeling.default_model(spark, small)
    known = M.labels_of(fitted)
    base = clean_applications(spark, small).filter(F.col(S.TARGET).isin(0, 1)).join(
        modeling.training_rows(spark, small).select(S.ID), S.ID).limit(1)
    # Made-up requests built from one usable application: one clean, the others each broken in one way.
    req = base.drop(S.TARGET).withColumnRenamed(S.ID, "application_id")
    variants = [
        req.withColumn("request_id", F.lit(1)),
        req.withColumn("request_id", F.lit(2)).withColumn("AMT_ANNUITY", F.lit(None).cast("double")),
        req.withColumn("request_id", F.lit(3)).withColumn("ORGANIZATION_TYPE", F.lit("never seen sector")),
        req.withColumn("request_id", F.lit(4)).withColumn("DAYS_BIRTH", F.lit(-40000)),
        req.withColumn("request_id", F.lit(5)).withColumn("AMT_INCOME_TOTAL", F.lit(0.0)),
        req.withColumn("request_id", F.lit(6)).withColumn("CODE_GENDER", F.lit(None).cast("string"))
        .withColumn("ORGANIZATION_TYPE", F.lit("never seen sector")),
    ]
    frame = variants[0]
    for v in variants[1:]:
        frame = frame.unionByName(v)
    got = {r.request_id: r for r in modeling.score_requests(fitted, frame).collect()}
    assert got[1].reason is None and got[1].probability is not None and got[1].prediction in (0.0, 1.0)
    assert got[2].reason == "null:AMT_ANNUITY" and got[2].probability is None and got[2].prediction is None
    assert got[3].reason == "unseen:ORGANIZATION_TYPE" and got[3].probability is None
    assert got[4].reason == "age_range" and got[4].probability is None
    assert got[5].reason == "zero_income" and got[5].probability is None
    assert got[6].reason == "null:CODE_GENDER"
    assert "never seen sector" not in known["ORGANIZATION_TYPE"]


def test_cross_validation_fits_as_long_as_other_models(spark, small, monkeypatch):
    made, classifier = [], M.classifier
    monkeypatch.setattr(M, "classifier", lambda **given: made.append(classifier(**given)) or made[-1])
    monkeypatch.setattr(modeling, "CV_PENALTIES", modeling.CV_PENALTIES[:1])
    modeling._fold_aucs(modeling.training_rows(spark, small), 0)
    assert [(m.getMaxIter(), m.getTol()) for m in made] == [(M.MAX_ITER, M.TOLERANCE)]


def test_cross_validation_keeps_the_features_of_one_fold_at_a_time(spark, small, monkeypatch):
    running, most = [], []

    def fold_aucs(rows, fold):
        running.append(fold)
        time.sleep(0.1)
        most.append(len(running))
        running.remove(fold)
        return [0.5] * len(modeling.CV_PENALTIES)

    monkeypatch.setattr(modeling, "_fold_aucs", fold_aucs)
    assert modeling.cross_validated_penalty(spark, small).count() == len(modeling.CV_PENALTIES)
    assert most == [1] * modeling.FOLDS


def test_a_fit_stores_its_features_once_and_keeps_no_rows_in_memory(spark, small, monkeypatch):
    rows = workspace.cut_lineage(modeling.training_rows(spark, small))
    held = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before, seen, fit = held(), [], M.fit_to_tolerance
    monkeypatch.setattr(M, "fit_to_tolerance", lambda lr, data: seen.append((data.columns, len(data.inputFiles()) > 0, held())) or fit(lr, data))
    model = M.fit(rows)
    assert seen == [(["features", "label"], True, before)]
    assert M.score(model, M.with_label(rows)).count() == rows.count()
