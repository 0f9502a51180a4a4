"""What became of scored applications: default curves, errors by group, calibration, and retraining on outcomes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbeam import schema as S
from riskbeam import workspace
from riskbeam.functions.expressions import age_band, age_years, utc_month
from riskbeam.operators import dedupe, evaluation, quality, repair
from riskbeam.plans import arrivals, modeling
from riskbeam.plans import model as M
from riskbeam.sources import tables

#: Retraining learns what was known at this moment and is judged on what was submitted later.
CUT_OFF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
#: Length of one step of an application's age.
AGE_MICROS = 30 * 86_400 * 1_000_000


def current_requests(spark: SparkSession, root: str, cols: list[str], where: Column | None = None) -> DataFrame:
    """Each application's newest request, taken at its first arrival, with ``cols``; ``where`` picks requests first."""
    first = arrivals.first_arrivals(spark, root, ["application_id", "submitted_at", *cols])
    return dedupe.newest_rows(first if where is None else first.filter(where), "application_id", ["submitted_at", "request_id"])


def vintage_default_curve(spark: SparkSession, root: str) -> DataFrame:
    """Default share of each month's applications at every age that the whole month has reached.

    Each report changes its application's state from one age on.  The changes
    are added up per month and age, and the curve is their running sum, so no
    table of applications times ages is made.
    """
    apps = arrivals.latest_request_per_application(spark, root).select(
        "application_id", utc_month("submitted_at").alias("cohort"), F.unix_micros("submitted_at").alias("start"))
    reports = tables.outcomes(spark, root).select("application_id", F.unix_micros("observed_at").alias("seen"), S.TARGET).distinct()
    dated = reports.join(apps, "application_id")
    before = F.lag(S.TARGET).over(Window.partitionBy("application_id").orderBy("seen", S.TARGET))

    def change(of: Column, was: Column) -> Column:
        return F.sum(F.coalesce(of.cast("int"), F.lit(0)) - F.coalesce(was.cast("int"), F.lit(0)))

    age = F.greatest(F.lit(1), F.ceil((F.col("seen") - F.col("start")) / F.lit(AGE_MICROS))).cast("int")
    changes = dated.withColumns({"was": before, "age": age}).groupBy("cohort", "age").agg(
        change(F.col(S.TARGET).isNotNull(), F.col("was").isNotNull()).alias("known"),
        change(F.col(S.TARGET) == 1, F.col("was") == 1).alias("defaults"))
    last = reports.agg(F.max("seen").alias("last"))
    month_end = F.datediff(F.add_months("cohort", 1), F.lit("1970-01-01").cast("date")).cast("long") * 86_400_000_000
    cohorts = apps.groupBy("cohort").agg(F.count(F.lit(1)).alias("applications")).crossJoin(F.broadcast(last))
    cohorts = cohorts.withColumn("ages", F.floor((F.col("last") - month_end) / F.lit(AGE_MICROS)).cast("int"))
    ages = cohorts.filter("ages >= 1").select("cohort", "applications", F.explode(F.sequence(F.lit(1), "ages")).alias("age"))
    upto = Window.partitionBy("cohort").orderBy("age")
    return ages.join(changes, ["cohort", "age"], "left").select(
        "cohort", "age", "applications", *[F.sum(F.coalesce(c, F.lit(0))).over(upto).alias(c) for c in ("known", "defaults")]
    ).withColumn("default_share", F.col("defaults") / F.col("applications"))


def default_rate_by_channel_and_band(spark: SparkSession, root: str) -> DataFrame:
    """Default rate per request channel and age band, beside the band's rate over all channels."""
    outcomes = arrivals.latest_outcome_per_application(spark, root).filter(F.col(S.TARGET).isNotNull()).select("application_id", S.TARGET)
    matched = current_requests(spark, root, ["channel", "DAYS_BIRTH"]).join(outcomes, "application_id")
    cells = matched.groupBy("channel", age_band(age_years("DAYS_BIRTH")).alias(S.AGE_BAND)).agg(
        F.count(F.lit(1)).alias("applications"), F.count_if(F.col(S.TARGET) == 1).alias("defaults"))
    channel, band = Window.partitionBy("channel"), Window.partitionBy(S.AGE_BAND)
    return cells.withColumns({
        "default_rate": F.col("defaults") / F.col("applications"),
        "channel_share": F.col("applications") / F.sum("applications").over(channel),
        "band_default_rate": F.sum("defaults").over(band) / F.sum("applications").over(band)})


def calibration_by_decile(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted probability against the observed default rate, per decile of predicted risk."""
    matched = modeling.matched_outcomes(spark, root)
    return evaluation.decile_calibration(evaluation.with_global_rank(matched, [F.col("probability").desc(), F.col("application_id")]))


def error_rates_by_group(spark: SparkSession, root: str) -> DataFrame:
    """How often the weak model flags and misjudges applicants of each gender and age band."""
    groups = current_requests(spark, root, ["CODE_GENDER", "DAYS_BIRTH"]).drop("request_id")
    gender = F.upper(F.regexp_replace("CODE_GENDER", r"(?U)^\s+|\s+$", ""))
    matched = modeling.matched_outcomes(spark, root).join(groups, "application_id").select(
        "label", (F.col("probability") > S.WEAK_THRESHOLD).alias("flagged"), F.inline(F.array(
            F.struct(F.lit("CODE_GENDER").alias("grouping"), gender.alias("value")),
            F.struct(F.lit(S.AGE_BAND).alias("grouping"), age_band(age_years("DAYS_BIRTH")).cast("string").alias("value")))))
    return evaluation.error_rates(matched, ["grouping", "value"])


def reported_rows(spark: SparkSession, root: str, until: dt.datetime) -> DataFrame:
    """Applications requested and reported before ``until``, each with the request and outcome known at that moment."""
    requests = current_requests(spark, root, repair.REQUEST_COLUMNS, F.col("submitted_at") < F.lit(until))
    outcomes = tables.outcomes(spark, root).filter(F.col("observed_at") < F.lit(until))
    known = dedupe.latest_outcomes(outcomes).filter(F.col(S.TARGET).isNotNull()).select("application_id", S.TARGET)
    return requests.join(known, "application_id").select(S.ID, *S.LAYOUT_COLUMNS)


def later_applications(spark: SparkSession, root: str, since: dt.datetime) -> DataFrame:
    """Applications first requested at ``since`` or later that have an outcome by now, with their current request."""
    requests = current_requests(spark, root, repair.REQUEST_COLUMNS)
    began = arrivals.first_arrivals(spark, root, ["application_id", "submitted_at"]).groupBy("application_id").agg(
        F.min("submitted_at").alias("began")).filter(F.col("began") >= F.lit(since))
    known = arrivals.latest_outcome_per_application(spark, root).filter(F.col(S.TARGET).isNotNull())
    return requests.join(began.select("application_id"), "application_id").join(
        known.select("application_id", F.col(S.TARGET).alias("actual")), "application_id")


def retrain_with_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Retrain the weak model with the outcomes reported before the cut-off and compare both on later applications.

    The retrained model is saved under its own name, so the current one stays in use.
    """
    old = modeling.training_rows(spark, root).select(S.ID, *S.LAYOUT_COLUMNS)
    rows = workspace.cut_lineage(old.withColumn("new", F.lit(False)).unionByName(
        quality.usable(reported_rows(spark, root, CUT_OFF)).withColumn("new", F.lit(True))))
    current = modeling.weak_model(spark, root)
    retrained = M.fit(rows.drop("new"), S.WEAK_REG_PARAM, S.WEAK_THRESHOLD)
    folder = modeling.model_folder(spark, root, "retrained")
    M.save(retrained, folder)
    workspace.mark_complete(spark, folder)

    test = later_applications(spark, root, CUT_OFF)
    once = modeling.score_requests(current, test, "actual", *S.MODEL_INPUT_COLUMNS).filter("reason IS NULL")
    once = once.select("request_id", "application_id", F.col("probability").alias("current"), "actual", *S.MODEL_INPUT_COLUMNS)
    both = workspace.cut_lineage(modeling.score_requests(retrained, once, "current", "actual").filter("reason IS NULL").withColumnRenamed("probability", "retrained"))
    all_rows, new_rows = rows.agg(F.count(F.lit(1)), F.count_if("new")).first()
    found = []
    for name, n in (("current", all_rows - new_rows), ("retrained", all_rows)):
        tested, loss = both.agg(F.count(F.lit(1)), F.avg(evaluation.log_loss_expr(name, "actual"))).first()
        found.append((name, n, tested, evaluation.defined_roc_auc(both, name, "actual"), loss))
    return spark.createDataFrame(found, "model string, train_rows bigint, test_rows bigint, auc double, log_loss double")


# Reference SQL (DuckDB dialect), written per application and age rather than by changes.

_CURRENT = """WITH first AS (SELECT * FROM scoring_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1),
cur AS (SELECT * FROM first
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY submitted_at DESC, request_id DESC) = 1)"""

VINTAGE_DEFAULT_CURVE_SQL = f"""{_CURRENT},
apps AS (SELECT application_id, epoch_us(submitted_at) AS start,
                CAST(date_trunc('month', timezone('UTC', submitted_at)) AS DATE) AS cohort FROM cur),
grid AS (SELECT *, CAST(unnest(range(1, 100)) AS INTEGER) AS age FROM apps),
reached AS (SELECT * FROM grid WHERE epoch_us(CAST(cohort + INTERVAL 1 MONTH AS TIMESTAMP)) + age * 2592000000000
            <= (SELECT max(epoch_us(observed_at)) FROM loan_outcomes)),
states AS (SELECT r.cohort, r.age, r.application_id, arg_max_null(o.TARGET, o.observed_at) AS state
           FROM reached r LEFT JOIN loan_outcomes o ON o.application_id = r.application_id
                AND epoch_us(o.observed_at) <= r.start + r.age * 2592000000000 GROUP BY ALL)
SELECT cohort, age, count(*) AS applications, count(state) AS known, count(*) FILTER (WHERE state = 1) AS defaults,
       CAST(count(*) FILTER (WHERE state = 1) AS DOUBLE) / count(*) AS default_share
FROM states GROUP BY cohort, age
"""

DEFAULT_RATE_BY_CHANNEL_AND_BAND_SQL = f"""{_CURRENT},
o AS (SELECT application_id, arg_max_null(TARGET, observed_at) AS bad FROM loan_outcomes GROUP BY application_id),
m AS (SELECT channel, o.bad, DAYS_BIRTH / -365.0 AS age FROM cur JOIN o USING (application_id) WHERE o.bad IS NOT NULL),
b AS (SELECT channel, bad, CASE WHEN age < 0 OR age > 100 THEN NULL WHEN age < 25 THEN 0 WHEN age < 35 THEN 1
                                WHEN age < 55 THEN 2 WHEN age <= 100 THEN 3 END AS age_band FROM m)
SELECT channel, CAST(age_band AS INTEGER) AS age_band, count(*) AS applications, count(*) FILTER (WHERE bad = 1) AS defaults,
       CAST(count(*) FILTER (WHERE bad = 1) AS DOUBLE) / count(*) AS default_rate,
       count(*) / sum(count(*)) OVER (PARTITION BY channel) AS channel_share,
       sum(count(*) FILTER (WHERE bad = 1)) OVER (PARTITION BY age_band) / sum(count(*)) OVER (PARTITION BY age_band) AS band_default_rate
FROM b GROUP BY channel, age_band
"""
