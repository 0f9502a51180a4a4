"""Scores, evaluation, explanations and repair of requests against plain Python on the small tables."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskbeam import schema as S
from riskbeam import workspace
from riskbeam.operators import repair
from riskbeam.plans import decisions, followup, modeling, workflows
from riskbeam.plans import model as M
from tests import plain_model as plain


@pytest.fixture(scope="module")
def rows(spark, small):
    return plain.applications(spark, small)


@pytest.fixture(scope="module")
def values(rows):
    return plain.categories(rows)


@pytest.fixture(scope="module")
def weak(spark, small):
    """Weights of the saved weak model by slot name."""
    return {name: weight for _, name, weight in M.coefficients_table(modeling.weak_model(spark, small))}


@pytest.fixture(scope="module")
def requests(spark, small):
    """Every request at its first arrival."""
    first = {}
    for r in plain.table(spark.read.parquet(f"{small}/scoring_requests.parquet")):
        if r["request_id"] not in first or r["received_at"] < first[r["request_id"]]["received_at"]:
            first[r["request_id"]] = r
    return first


def scorable(r, values):
    return plain.usable({**r, "TARGET": 0}) and all(r[c] in values[c] for c in plain.TEXTS)


def plain_score(r, values, weak):
    return plain.probability({c: r[c] for c in S.LAYOUT_COLUMNS if c != "TARGET"}, values, weak)


@pytest.fixture(scope="module")
def matched(spark, small, requests, values, weak):
    """(probability, TARGET, current request) of each application with a known current outcome and a score."""
    current, outcome = {}, {}
    for r in requests.values():
        old = current.get(r["application_id"])
        if old is None or (r["submitted_at"], r["request_id"]) > (old["submitted_at"], old["request_id"]):
            current[r["application_id"]] = r
    for o in plain.table(spark.read.parquet(f"{small}/loan_outcomes.parquet")):
        if o["application_id"] not in outcome or o["observed_at"] > outcome[o["application_id"]]["observed_at"]:
            outcome[o["application_id"]] = o
    return [(plain_score(r, values, weak), outcome[a]["TARGET"], r) for a, r in sorted(current.items())
            if a in outcome and outcome[a]["TARGET"] is not None and scorable(r, values)]


def test_weak_training_scores(spark, small, rows, values, weak):
    got = {r.application_id: r for r in modeling.train_weak_penalty_model(spark, small).collect()}
    assert len(got) == len(rows)
    for row in rows:
        p = plain.probability(row, values, weak)
        found = got[row["application_id"]]
        assert (found.label, found.probability) == (row["TARGET"], pytest.approx(p, abs=1e-6))
        assert abs(p - 0.1) < 1e-6 or found.prediction == float(p > 0.1)


def test_feature_slots(spark, small, rows, values):
    names = M.feature_names(modeling.encoded(spark, small)[0])
    got = {r.application_id: r.features for r in modeling.assembled_feature_slots(spark, small).collect()}
    for row in rows:
        found = plain.inputs(row, values)
        assert got[row["application_id"]] == pytest.approx([found[n] for n in names])


def test_one_hot_slots(spark, small, rows, values):
    by_id = {r["application_id"]: r for r in rows}
    got = modeling.one_hot_slots(spark, small).collect()
    assert len(got) == 3 * len(rows)
    for r in got:
        known = values[r.column_name][:-1]
        assert r.vector == [float(by_id[r.application_id][r.column_name] == v) for v in known]


def test_threshold_sweep(spark, small, rows, values, weak):
    scores = [(plain.probability(r, values, weak), r["TARGET"]) for r in rows]
    for r in modeling.threshold_sweep(spark, small).collect():
        hits = [y for p, y in scores if p > r.threshold]
        assert (r.tp, r.fp, r.tp + r.fn) == (sum(hits), len(hits) - sum(hits), sum(y for _, y in scores))


def test_request_scores_and_drift(spark, small, requests, values, weak):
    got = {r.request_id: r for r in modeling.score_requests_weak_batch(spark, small).collect()}
    assert set(got) == set(requests)
    days = defaultdict(list)
    for key, r in requests.items():
        assert (got[key].reason is None) == scorable(r, values)
        if scorable(r, values):
            p = plain_score(r, values, weak)
            assert got[key].probability == pytest.approx(p, abs=1e-6)
            days[r["submitted_at"].astimezone(dt.timezone.utc).date()].append(p)
    drift = {r.day: r for r in modeling.score_drift_by_day(spark, small).collect()}
    assert {d: r.scored for d, r in drift.items()} == {d: len(p) for d, p in days.items()}
    for day, p in days.items():
        assert drift[day].mean_probability == pytest.approx(sum(p) / len(p), abs=1e-6)


def test_evaluation_on_outcomes(spark, small, matched):
    pairs = [(round(p, 9), y) for p, y, _ in matched]
    got = modeling.evaluate_on_outcomes(spark, small).first()
    hits = [y for p, y in pairs if p > 0.1]
    assert (got.matched, got.defaults) == (len(pairs), sum(y for _, y in pairs))
    assert (got.auc, got.log_loss) == (pytest.approx(plain.roc_area(pairs), abs=2e-3), pytest.approx(plain.log_loss(pairs), abs=1e-6))
    assert got.precision == pytest.approx(sum(hits) / len(hits), abs=1e-6)


def test_deciles(spark, small, matched):
    ranked = sorted(matched, key=lambda m: -m[0])
    groups = defaultdict(list)
    for i, (p, y, _) in enumerate(ranked):
        groups[10 * i // len(ranked) + 1].append((p, y))
    lift = {r.decile: r for r in modeling.score_decile_lift(spark, small).collect()}
    calibration = {r.decile: r for r in followup.calibration_by_decile(spark, small).collect()}
    for decile, pairs in groups.items():
        assert lift[decile].applications == calibration[decile].applications == len(pairs)
        assert calibration[decile].mean_probability == pytest.approx(sum(p for p, _ in pairs) / len(pairs), abs=1e-6)
        assert lift[decile].default_rate == calibration[decile].default_rate
    # Ties at the edge of a decile may fall to either side here, but not over all deciles.
    assert sum(r.default_rate * r.applications for r in calibration.values()) == pytest.approx(sum(y for _, y, _ in matched))


def test_error_rates_by_group(spark, small, matched):
    groups = defaultdict(list)
    for p, y, r in matched:
        groups["CODE_GENDER", r["CODE_GENDER"].strip().upper()].append((p > 0.1, y))
        groups["age_band", str(sum(r["DAYS_BIRTH"] / -365 >= e for e in (25, 35, 55)))].append((p > 0.1, y))
    got = {(r.grouping, r.value): r for r in followup.error_rates_by_group(spark, small).collect()}
    assert set(got) == set(groups)
    for key, found in groups.items():
        bad, good = [hit for hit, y in found if y], [hit for hit, y in found if not y]
        assert got[key].applications == len(found)
        assert got[key].recall == (sum(bad) / len(bad) if bad else None)
        assert got[key].false_positive_rate == (sum(good) / len(good) if good else None)


def test_contributions_add_up(spark, small, rows, values, weak):
    fitted = modeling.weak_model(spark, small)
    means = decisions.training_means(spark, small, fitted)
    named = dict(zip(M.feature_names(fitted), means))
    average = weak["(intercept)"] + sum(w * named[n] for n, w in weak.items() if n != "(intercept)")
    scored = modeling.score_requests(fitted, modeling.training_rows(spark, small).withColumn("request_id", F.col(S.ID)), "features")
    moved = scored.select("request_id", decisions.contributions(fitted, means).alias("moved")).collect()
    by_id = {r["application_id"]: r for r in rows}
    for r in moved:
        assert len(r.moved) == 40
        assert sum(m.contribution for m in r.moved) == pytest.approx(plain.log_odds(by_id[r.request_id], values, weak) - average, abs=1e-6)


def test_reasons_name_the_largest_contributions(spark, small):
    got = defaultdict(list)
    for r in decisions.explain_request_scores(spark, small).orderBy("request_id", "rank").collect():
        got[r.request_id].append(r)
    flagged = {r.request_id for r in modeling.score_requests_weak_batch(spark, small).filter("prediction = 1").collect()}
    assert got and set(got) <= flagged
    for found in got.values():
        assert [r.rank for r in found] == list(range(1, len(found) + 1)) and len(found) <= 4
        assert all(r.contribution >= 0.001 for r in found)
        assert found == sorted(found, key=lambda r: (-r.contribution, r.feature))


def test_repair(spark, small, rows, values, requests):
    def form(v):
        return " ".join(unicodedata.normalize("NFKC", v).split()).lower()

    known = {(c, form(v)): v for c in values for v in reversed(values[c])}
    medians = {}
    for c in repair.REPAIRED_NUMBERS:
        numbers = sorted(r[c] for r in rows if c != "DAYS_EMPLOYED" or r[c] != 365243)
        medians[c] = numbers[(len(numbers) - 1) // 2]
    got = decisions.repair_requests(spark, small)
    found = got.collect()
    assert len(found) == len(requests) and any(r.repaired for r in found)
    for r in found:
        changed = []
        for c in repair.REQUEST_COLUMNS:
            old = new = requests[r.request_id][c]
            if c in values and old is not None:
                new = known.get((c, form(old)), old)
            elif c in medians and old is None:
                new = medians[c]
            assert r[c] == new
            changed += [c] if new != old else []
        assert r.repaired == changed
    again = decisions.repaired(spark, small, got.drop("repaired"))
    assert again.filter(F.size("repaired") > 0).count() == 0


def test_medians_of_odd_columns(spark):
    # Made up for the test: NaN, the employment sentinel, an even count, and a column without values.
    nan = float("nan")
    data = [(1.0, 365243, None), (nan, 365243, None), (4.0, -5, None), (2.0, None, None), (3.0, -7, None)]
    df = spark.createDataFrame(data, "AMT_CREDIT double, DAYS_EMPLOYED int, CNT_CHILDREN int")
    assert repair.lower_medians(df, df.columns) == {"AMT_CREDIT": 2.0, "DAYS_EMPLOYED": -7.0}


def test_amounts_that_are_not_numbers(spark, small):
    """Such a request gets a reason, and the others their scores; such a training row is left out."""
    good = modeling.training_rows(spark, small).withColumn("request_id", F.col(S.ID))
    bad = good.limit(2).withColumns({"AMT_ANNUITY": F.lit(float("nan")), "request_id": F.lit(-1)}).unionByName(
        good.limit(2).withColumns({"AMT_CREDIT": F.lit(float("inf")), "request_id": F.lit(-2)}))
    mixed = good.unionByName(bad)
    scored = modeling.score_requests(modeling.weak_model(spark, small), mixed)
    assert {(r.request_id, r.reason) for r in scored.filter("probability IS NULL").collect()} == {
        (-1, "not_finite:AMT_ANNUITY"), (-2, "not_finite:AMT_CREDIT")}
    assert modeling.quality.usable(mixed).count() == good.count()


def test_decisions(spark, small, requests, values):
    got = {r.application_id: r for r in decisions.decide_requests(spark, small).collect()}
    assert set(got) == {r["application_id"] for r in requests.values()}
    batch = {r.request_id: r for r in modeling.score_requests_weak_batch(spark, small).collect()}
    for r in got.values():
        assert r.decision == ("review" if r.reason else "flag" if r.probability > 0.1 else "pass")
        assert r.repaired is not None and (r.decision == "flag" or r.main_inputs == [])
        if not r.repaired:
            assert (r.reason, r.probability) == (batch[r.request_id].reason, batch[r.request_id].probability)


def test_retraining_ignores_later_reports(spark, small):
    """Outcomes and requests after the cut-off change no training row."""
    cut = followup.CUT_OFF
    early = workspace.fresh_folder(spark, "test-early")
    spark.read.parquet(f"{small}/scoring_requests.parquet").filter(F.col("submitted_at") < F.lit(cut)).write.parquet(f"{early}/scoring_requests.parquet")
    spark.read.parquet(f"{small}/loan_outcomes.parquet").filter(F.col("observed_at") < F.lit(cut)).write.parquet(f"{early}/loan_outcomes.parquet")
    then, now = followup.reported_rows(spark, early, cut), followup.reported_rows(spark, small, cut)
    assert now.count() > 0 and then.exceptAll(now).count() == now.exceptAll(then).count() == 0
    got = {r.model: r for r in followup.retrain_with_outcomes(spark, small).collect()}
    assert got["current"].test_rows == got["retrained"].test_rows > 0
    assert got["retrained"].train_rows - got["current"].train_rows == now.filter(modeling.quality.usable_condition()).count()


def test_exploration_report(spark, small, rows):
    got = {(r.section, r.item, r.metric): r.value for r in workflows.exploration_report(spark, small).collect()}
    stored = {r["application_id"]: r for r in plain.table(spark.read.parquet(f"{small}/loan_applications.parquet"))}
    assert got["class_balance", "1", "count"] == sum(r["TARGET"] == 1 for r in stored.values())
    assert got["missing_values", "AMT_ANNUITY", "null_count"] == sum(r["AMT_ANNUITY"] is None for r in stored.values())
    assert got["accuracy", "training", "rows"] == len(rows)
    assert got["summaries", "DAYS_BIRTH", "max"] == max(r["DAYS_BIRTH"] for r in stored.values() if r["DAYS_BIRTH"] is not None)


def test_infinite_loss_counts(spark):
    scored = spark.createDataFrame([(0.0, 1.0), (1.0, 1.0)], "probability double, label double")
    assert modeling.evaluation.binary_summary(scored, 0.1).first().log_loss == math.inf
