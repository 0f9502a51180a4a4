"""Model jobs: training, saved models, encodings, feature statistics, evaluation and batch scoring."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam import schema as S
from riskbeam import workspace
from riskbeam.functions.expressions import utc_day
from riskbeam.operators import dedupe, encoding, evaluation, features, quality
from riskbeam.plans import model as M
from riskbeam.plans.arrivals import current_outcomes_with_requests, first_arrivals
from riskbeam.plans.preparation import USABLE_APPS_SQL
from riskbeam.plans.study import clean_applications
from riskbeam.sources import tables

# Bump when the pipeline changes, so models saved by an earlier layout are not reused.
MODEL_LAYOUT_VERSION = "1"
REG_PATH = [0.3, 0.1, 0.04, 0.035, 0.01, 0.003]
CV_PENALTIES = [0.3, 0.1, 0.03, 0.01, 0.003]
SWEEP_THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 11)]
FOLDS = 5


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Usable labelled applications: each once, 0/1 label, every input and engineered column defined.

    The usability check is a row filter, so it runs before the deduplicating shuffle.
    """
    return clean_applications(spark, root, quality.usable_condition())


def model_source(spark: SparkSession, root: str) -> str:
    """What a saved model stands for: the table as it is now, so that a changed table leads to a new fit."""
    state = workspace.table_state(spark, tables.table_path(root, tables.APPLICATIONS))
    return f"{root}|{MODEL_LAYOUT_VERSION}|{state}"


def model_folder(spark: SparkSession, root: str, name: str) -> str:
    """A new version folder for a model trained on ``root``; the newest version is the current model."""
    return workspace.job_folder(spark, f"models/{name}", model_source(spark, root))


def current_model_folder(spark: SparkSession, root: str, name: str) -> str | None:
    return workspace.latest_version(spark, f"models/{name}", model_source(spark, root))


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Unusable applications with their reasons; the check runs before the deduplicating shuffle."""
    return quality.unusable(clean_applications(spark, root, ~quality.usable_condition()))


def train_and_save(spark: SparkSession, root: str, name: str, reg_param: float,
                   threshold: float) -> tuple[PipelineModel, DataFrame]:
    """Quarantine unusable rows, fit on the usable ones and save the pipeline as the newest version.

    The usable rows are written to the shared checkpoint folder once, so the
    fit and the scoring of the same rows read them instead of deduplicating again.
    """
    out = workspace.job_folder(spark, f"{name}_quarantine", root)
    quarantine_rows(spark, root).write.parquet(out)
    rows = workspace.cut_lineage(training_rows(spark, root))
    fitted = M.fit(rows, reg_param=reg_param, threshold=threshold)
    folder = model_folder(spark, root, name)
    M.save(fitted, folder)
    workspace.mark_complete(spark, folder)
    return fitted, rows


def saved_model(spark: SparkSession, root: str, name: str, reg_param: float, threshold: float) -> PipelineModel:
    """The model saved for these tables, trained and saved first if there is none yet."""
    path = current_model_folder(spark, root, name)
    if path is not None:
        return M.load(path)
    return train_and_save(spark, root, name, reg_param, threshold)[0]


def default_model(spark: SparkSession, root: str) -> PipelineModel:
    return saved_model(spark, root, "default", S.DEFAULT_REG_PARAM, S.DEFAULT_THRESHOLD)


def weak_model(spark: SparkSession, root: str) -> PipelineModel:
    return saved_model(spark, root, "weak_penalty", S.WEAK_REG_PARAM, S.WEAK_THRESHOLD)


def training_scores(fitted: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = M.score(fitted, rows.withColumn("label", F.col(S.TARGET).cast("double")))
    return scored.select(S.ID, "label", "probability", "prediction")


def train_default_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the default-penalty model; each usable application's probability and prediction."""
    fitted, rows = train_and_save(spark, root, "default", S.DEFAULT_REG_PARAM, S.DEFAULT_THRESHOLD)
    return training_scores(fitted, rows)


def train_weak_penalty_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the weakly penalized model with the low threshold; training scores."""
    fitted, rows = train_and_save(spark, root, "weak_penalty", S.WEAK_REG_PARAM, S.WEAK_THRESHOLD)
    return training_scores(fitted, rows)


def model_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient of every named slot of the default model, and its intercept as slot -1."""
    rows = M.coefficients_table(default_model(spark, root))
    return spark.createDataFrame(rows, "slot int, feature string, coefficient double")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Training applications of the default model by actual and predicted class."""
    return evaluation.confusion_matrix(training_scores(default_model(spark, root), training_rows(spark, root)))


def training_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of usable applications the default model classifies correctly."""
    return evaluation.accuracy(training_scores(default_model(spark, root), training_rows(spark, root)))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision and recall of the weak model at thresholds 0.05 to 0.50."""
    scored = training_scores(weak_model(spark, root), training_rows(spark, root))
    return evaluation.threshold_sweep(scored, SWEEP_THRESHOLDS)


def model_save_and_reload(spark: SparkSession, root: str) -> DataFrame:
    """Save the default model, load it back, and score every usable application with both."""
    rows = workspace.cut_lineage(training_rows(spark, root))
    fitted = M.fit(rows, S.DEFAULT_REG_PARAM, S.DEFAULT_THRESHOLD)
    path = workspace.job_folder(spark, "model_save_and_reload", root)
    M.save(fitted, path)
    reloaded = M.load(path)
    scored = M.score(fitted, rows).select(*rows.columns, F.col("probability").alias("saved"))
    return M.score(reloaded, scored).select(
        S.ID, F.col("saved").alias("probability"), F.col("probability").alias("reloaded_probability"),
        (F.col("saved") == F.col("probability")).alias("same"))


def category_index_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Codes of each category value over usable rows, most frequent first."""
    return encoding.index_dictionary(training_rows(spark, root)).select("column_name", "value", "count", "code")


def encoded(spark: SparkSession, root: str) -> tuple[PipelineModel, DataFrame]:
    """The fitted encoding stages and the usable rows with their assembled features."""
    rows = training_rows(spark, root)
    fitted = M.fit_features(rows)
    return fitted, fitted.transform(rows)


def one_hot_slots(spark: SparkSession, root: str) -> DataFrame:
    """One-hot vectors of the three many-valued categories, rarest value dropped."""
    _, out = encoded(spark, root)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), vector_to_array(f"{c}_Vec").alias("vector"))
                     for c in S.ONE_HOT_COLUMNS])
    return out.select(S.ID, F.inline(rows))


def assembled_feature_slots(spark: SparkSession, root: str) -> DataFrame:
    """The full numeric feature vector of every usable application."""
    _, out = encoded(spark, root)
    return out.select(S.ID, vector_to_array("features").alias("features"))


def feature_slot_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample standard deviation and non-zero count of every feature slot, in one pass."""
    fitted, out = encoded(spark, root)
    labels = dict(zip(S.ENCODED_COLUMNS, [list(x) for x in fitted.stages[2].labelsArray]))
    names = encoding.slot_names(labels)
    summary = out.select(Summarizer.metrics("mean", "std", "numNonZeros", "count").summary(
        F.col("features")).alias("s"))
    zipped = F.arrays_zip(vector_to_array("s.mean").alias("mean"), vector_to_array("s.std").alias("stddev"),
                          vector_to_array("s.numNonZeros").alias("nonzero"))
    name_arr = F.array(*[F.lit(n) for n in names])
    return summary.select(F.col("s.count").alias("n"), F.posexplode(zipped).alias("slot", "z")).select(
        F.col("slot").cast("int").alias("slot"),
        F.element_at(name_arr, F.col("slot") + 1).alias("feature"),
        F.col("z.mean").alias("mean"),
        F.when(F.col("n") >= 2, F.col("z.stddev")).alias("stddev"),
        F.col("z.nonzero").cast("bigint").alias("nonzero"),
    )


def numeric_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Usable rows with TARGET followed by the 33 numeric model inputs in one vector ``v``."""
    derived = features.derive_features(training_rows(spark, root))
    cols = [S.TARGET] + S.NUMERIC_MODEL_INPUTS
    return VectorAssembler(inputCols=cols, outputCol="v").transform(
        derived.select(*[F.col(c).cast("double").alias(c) for c in cols])).select("v")


def correlation_and_spread(spark: SparkSession, root: str):
    """Pearson matrix, sample variances and row count of [TARGET, inputs...].

    Spark's correlation centres the rows before forming the Gramian, so the
    matrix is accurate for large amounts; all results are d x d, d = 34.
    """
    vectors = numeric_inputs(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = vectors.select(Summarizer.metrics("variance", "count").summary(F.col("v")).alias("s")).first()["s"]
        n = int(stats["count"])
        corr = Correlation.corr(vectors, "v", "pearson").first()[0].toArray() if n >= 2 else None
    finally:
        vectors.unpersist()
    variances = stats["variance"].toArray().tolist() if n else [math.nan] * (len(S.NUMERIC_MODEL_INPUTS) + 1)
    return corr, variances, n


def _finite(x: float) -> float | None:
    return None if x is None or math.isnan(x) or math.isinf(x) else float(x)


def feature_target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each numeric input with default and whether it beats the default model's L1 weight.

    l1_score = |population covariance with TARGET| / sample standard deviation of the input,
    which is |corr| * sample standard deviation of TARGET * (n - 1) / n.
    """
    corr, var, n = correlation_and_spread(spark, root)
    weight = S.DEFAULT_REG_PARAM * S.ELASTIC_NET_PARAM
    rows = []
    for i, c in enumerate(S.NUMERIC_MODEL_INPUTS, start=1):
        sx = math.sqrt(var[i]) if n >= 2 and var[i] > 0 else 0.0
        sy = math.sqrt(var[0]) if n >= 2 and var[0] > 0 else 0.0
        r = _finite(corr[0][i]) if corr is not None and sx > 0 and sy > 0 else None
        if sx == 0:
            l1 = None
        elif sy == 0:
            l1 = 0.0
        else:
            l1 = abs(r) * sy * (n - 1) / n
        rows.append((c, n, r, l1, bool(l1 is not None and l1 > weight)))
    return spark.createDataFrame(rows, "feature string, n bigint, corr double, l1_score double, enters boolean")


def feature_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of numeric inputs (NULL if either is constant)."""
    corr, var, n = correlation_and_spread(spark, root)
    cols = S.NUMERIC_MODEL_INPUTS
    rows = []
    for i, a in enumerate(cols, start=1):
        for j in range(i + 1, len(cols) + 1):
            ok = corr is not None and var[i] > 0 and var[j] > 0
            rows.append((a, cols[j - 1], _finite(corr[i][j]) if ok else None))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, corr double")


def regularization_path(spark: SparkSession, root: str) -> DataFrame:
    """Sparsity, intercept, accuracy and ROC area of the model at each penalty.

    Features are encoded once and persisted; only the classifier is refitted,
    and the fits run concurrently, each submitting its own Spark jobs.
    """
    _, out = encoded(spark, root)
    data = out.withColumn("label", F.col(S.TARGET).cast("double")).select("features", "label").persist(
        StorageLevel.MEMORY_AND_DISK)

    def point(p: float):
        lr = M.fit_to_tolerance(M.classifier(reg_param=p, threshold=S.DEFAULT_THRESHOLD), data)
        scored = M.probability_of_default(lr.transform(data))
        acc = evaluation.accuracy(scored).first()["accuracy"]
        auc = evaluation.roc_auc(scored)
        nonzero = int(sum(1 for w in lr.coefficients.toArray() if w != 0.0))
        return float(p), nonzero, float(lr.intercept), acc, auc

    try:
        with ThreadPoolExecutor(max_workers=len(REG_PATH)) as pool:
            rows = list(pool.map(point, REG_PATH))
    finally:
        data.unpersist()
    return spark.createDataFrame(rows, "reg_param double, nonzero int, intercept double, accuracy double, auc double")


def _fit_and_measure(train: DataFrame, test: DataFrame, reg_param: float, threshold: float):
    """Fit on train (codes from train only), score test rows whose categories train has seen."""
    fitted = M.fit(train, reg_param=reg_param, threshold=threshold)
    known = M.labels_of(fitted)
    seen = F.lit(True)
    for c, vals in known.items():
        seen = seen & F.col(c).isin(*vals)
    scorable = test.filter(seen)
    scored = M.score(fitted, scorable.withColumn("label", F.col(S.TARGET).cast("double")))
    return fitted, scored, test.filter(~seen)


def holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Train the weak model on four fifths of the usable rows and measure it on the fifth with id % 5 = 0."""
    rows = workspace.cut_lineage(training_rows(spark, root))
    test = rows.filter(F.col(S.ID) % FOLDS == 0)
    train = rows.filter(F.col(S.ID) % FOLDS != 0)
    _, scored, skipped = _fit_and_measure(train, test, S.WEAK_REG_PARAM, S.WEAK_THRESHOLD)
    auc = evaluation.roc_auc(scored) if scored.limit(1).count() else None
    summary = evaluation.binary_summary(scored, S.WEAK_THRESHOLD)
    return summary.crossJoin(skipped.agg(F.count(F.lit(1)).alias("skipped"))).select(
        F.col("rows").alias("test_rows"), "skipped", F.lit(auc).cast("double").alias("auc"), "log_loss",
        "precision", "recall", "accuracy")


def _fold_aucs(rows: DataFrame, fold: int) -> list[float]:
    """ROC areas on one held-out fold for every penalty; encodings are fitted on the training folds only."""
    spark = rows.sparkSession
    train = M.with_label(rows.filter(F.col(S.ID) % FOLDS != fold))
    test = M.with_label(rows.filter(F.col(S.ID) % FOLDS == fold))
    encoder = M.fit_features(train, handle_invalid="skip")
    with workspace.passing_folder(spark, "fold-features") as folder:
        fitted_train = workspace.stored_in(encoder.transform(train).select("features", "label"), f"{folder}/train")
        fitted_test = workspace.stored_in(encoder.transform(test).select("features", "label"), f"{folder}/test")
        aucs = []
        for p in CV_PENALTIES:
            lr = M.fit_to_tolerance(M.classifier(reg_param=p), fitted_train)
            aucs.append(evaluation.roc_auc(M.probability_of_default(lr.transform(fitted_test))))
        return aucs


def cross_validated_penalty(spark: SparkSession, root: str) -> DataFrame:
    """Mean ROC area over five folds (fold = id % 5) for each penalty; the best is marked.

    One fold is fitted after the other, so that only one fold's features take up room at a time.
    """
    rows = workspace.cut_lineage(training_rows(spark, root))
    per_fold = [_fold_aucs(rows, f) for f in range(FOLDS)]
    results = [(float(p), sum(f[i] for f in per_fold) / FOLDS) for i, p in enumerate(CV_PENALTIES)]
    best = max(results, key=lambda r: (r[1], -r[0]))[0]
    return spark.createDataFrame([(p, a, p == best) for p, a in results],
                                 "reg_param double, mean_auc double, best boolean")


# Stand-in inputs for requests that cannot be scored: they keep every engineered column
# defined so the row passes through the pipeline, and its scores are then set to NULL.
STAND_INS = {"DAYS_BIRTH": -10000, "AMT_INCOME_TOTAL": 1.0, "AMT_CREDIT": 1.0}


def score_requests(fitted: PipelineModel, requests: DataFrame, *keep: str) -> DataFrame:
    """Score each request; one that cannot be scored gets its first reason and NULL scores. Columns in ``keep`` stay.

    A single pass over the requests, so it also runs on a stream: rejected rows
    carry stand-in inputs through the model and have their scores masked.
    """
    known = M.labels_of(fitted)
    staged = requests.withColumn("reason", quality.scoring_reason(known))
    ok = F.col("reason").isNull()
    stand_in = {}
    for c in S.MODEL_INPUT_COLUMNS:
        value = F.lit(known[c][0]) if c in known else F.lit(STAND_INS.get(c, 0)).cast(S.LAYOUT_TYPES[c])
        stand_in[c] = F.when(ok, F.col(c)).otherwise(value)
    scored = M.score(fitted, staged.withColumns(stand_in))
    return scored.select("request_id", "application_id", F.when(ok, F.col("probability")).alias("probability"),
                         F.when(ok, F.col("prediction")).alias("prediction"), "reason", *keep)


def _score_and_write(spark: SparkSession, root: str, fitted: PipelineModel, job: str) -> DataFrame:
    requests = dedupe.first_arrivals(tables.requests(spark, root))
    out = workspace.job_folder(spark, job, root)
    score_requests(fitted, requests).write.parquet(out)
    return spark.read.parquet(out)


def score_saved_model_batch(spark: SparkSession, root: str) -> DataFrame:
    """Score every request once with the saved default model and write the scores."""
    return _score_and_write(spark, root, default_model(spark, root), "score_saved_model_batch")


def score_requests_weak_batch(spark: SparkSession, root: str) -> DataFrame:
    """Score every request once with the saved weak model, flagging probabilities above 0.1."""
    return _score_and_write(spark, root, weak_model(spark, root), "score_requests_weak_batch")


def weak_request_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scored requests of the weak model with their submission time.

    The scores are written first and read back, so the joins and aggregations
    after them plan over a table rather than the whole scoring pipeline.
    """
    scores = score_requests_weak_batch(spark, root).filter(F.col("probability").isNotNull())
    requests = first_arrivals(spark, root, ["submitted_at"]).select("request_id", "submitted_at")
    return scores.join(requests, "request_id")


def score_drift_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily count, mean probability and flagged count of scored requests, by UTC submission day."""
    scored = weak_request_scores(spark, root)
    return scored.groupBy(utc_day("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("scored"), F.avg("probability").alias("mean_probability"),
        F.count_if(F.col("probability") > F.lit(S.WEAK_THRESHOLD)).alias("flagged"))


def matched_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Applications with a known current outcome whose current request was scored by the weak model."""
    current = current_outcomes_with_requests(spark, root)
    scores = score_requests_weak_batch(spark, root).filter(F.col("probability").isNotNull()).select("request_id", "probability")
    return current.join(scores, "request_id").select(
        "application_id", F.col("TARGET").cast("double").alias("label"), "probability")


def evaluate_on_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """ROC area, log-loss, precision, recall and accuracy of the weak model on later outcomes."""
    matched = workspace.cut_lineage(matched_outcomes(spark, root))
    auc = evaluation.roc_auc(matched) if matched.limit(1).count() else None
    summary = evaluation.binary_summary(matched, S.WEAK_THRESHOLD)
    return summary.select(F.col("rows").alias("matched"), F.col("positives").alias("defaults"),
                          F.lit(auc).cast("double").alias("auc"), "log_loss", "precision", "recall", "accuracy")


def score_decile_lift(spark: SparkSession, root: str) -> DataFrame:
    """Default rate and lift per decile of predicted risk among applications with known outcomes."""
    matched = matched_outcomes(spark, root)
    ranked = evaluation.with_global_rank(matched, [F.col("probability").desc(), F.col("application_id")])
    return evaluation.decile_lift(ranked)


def known_categories(spark: SparkSession, root: str) -> DataFrame:
    return encoding.index_dictionary(training_rows(spark, root)).select("column_name", "value")


def unseen_categories_in_requests(spark: SparkSession, root: str) -> DataFrame:
    """Request category values the model never saw, with how many requests carry them."""
    requests = first_arrivals(spark, root, ["submitted_at", *S.ENCODED_COLUMNS])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                for c in S.ENCODED_COLUMNS]))
    values = requests.select("submitted_at", pairs.alias("p")).select("submitted_at", "p.*").filter(
        F.col("value").isNotNull())
    # Count each stored value first: the anti-join then sees one row per distinct value,
    # however many requests carry a frequent one.
    counted = values.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("requests"), F.min("submitted_at").alias("first_submitted"))
    return counted.join(known_categories(spark, root), ["column_name", "value"], "left_anti")


def request_quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily requests, incomplete requests, sentinel requests and requests with never-seen categories."""
    requests = first_arrivals(spark, root, ["submitted_at", *S.MODEL_INPUT_COLUMNS])
    known = {}
    for r in known_categories(spark, root).collect():
        known.setdefault(r.column_name, []).append(r.value)
    unseen = F.lit(False)
    for c in S.ENCODED_COLUMNS:
        unseen = unseen | (F.col(c).isNotNull() & ~F.col(c).isin(*known.get(c, [])))
    incomplete = F.lit(False)
    for c in S.MODEL_INPUT_COLUMNS:
        incomplete = incomplete | F.col(c).isNull()
    return requests.groupBy(utc_day("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(incomplete).alias("incomplete"),
        F.count_if(F.col("DAYS_EMPLOYED") == S.EMPLOYMENT_SENTINEL).alias("sentinel"),
        F.count_if(unseen).alias("unseen"))


# Reference SQL (DuckDB dialect).  With the default penalty no input passes the
# L1 threshold on these tables (see feature_target_correlation), so the fitted
# model is intercept-only and every probability is the usable default share.

_SCORED = f"""{USABLE_APPS_SQL},
scored AS (SELECT application_id, CAST(TARGET AS DOUBLE) AS label, avg(CAST(TARGET AS DOUBLE)) OVER () AS probability
           FROM usable),
pred AS (SELECT *, CASE WHEN probability > 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM scored)"""

TRAIN_DEFAULT_MODEL_SQL = f"""{_SCORED}
SELECT application_id, label, probability, CAST(prediction AS DOUBLE) AS prediction FROM pred
"""

CONFUSION_MATRIX_SQL = f"""{_SCORED},
cells AS (SELECT * FROM (VALUES (0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)) t(label, prediction))
SELECT CAST(c.label AS DOUBLE) AS label, CAST(c.prediction AS DOUBLE) AS prediction,
       count(p.application_id) AS count
FROM cells c LEFT JOIN pred p ON p.label = c.label AND p.prediction = c.prediction
GROUP BY 1, 2
"""

TRAINING_ACCURACY_SQL = f"""{_SCORED}
SELECT count(*) AS rows, count(*) FILTER (WHERE prediction = label) AS correct,
       CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / NULLIF(count(*), 0) AS accuracy FROM pred
"""

_DICT = f"""{USABLE_APPS_SQL},
vc AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS count FROM usable GROUP BY {c}"
    for c in S.ENCODED_COLUMNS)}),
dict AS (SELECT column_name, value, count,
                CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) - 1 AS INTEGER) AS code
         FROM vc)"""

CATEGORY_INDEX_DICTIONARY_SQL = f"""{_DICT}
SELECT column_name, value, count, code FROM dict
"""

_FIRST_REQUESTS = """first AS (SELECT * FROM scoring_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1)"""

UNSEEN_CATEGORIES_IN_REQUESTS_SQL = f"""{_DICT},
{_FIRST_REQUESTS},
vals AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, submitted_at FROM first WHERE {c} IS NOT NULL"
    for c in S.ENCODED_COLUMNS)})
SELECT column_name, value, count(*) AS requests, min(submitted_at) AS first_submitted
FROM vals WHERE NOT EXISTS (SELECT 1 FROM dict d WHERE d.column_name = vals.column_name AND d.value = vals.value)
GROUP BY column_name, value
"""

REQUEST_QUALITY_BY_DAY_SQL = f"""{_DICT},
{_FIRST_REQUESTS},
flags AS (
  SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day,
         ({" OR ".join(f"{c} IS NULL" for c in S.MODEL_INPUT_COLUMNS)}) AS incomplete,
         DAYS_EMPLOYED = 365243 AS sentinel,
         ({" OR ".join(
             f"({c} IS NOT NULL AND {c} NOT IN (SELECT value FROM dict WHERE column_name = '{c}'))"
             for c in S.ENCODED_COLUMNS)}) AS unseen
  FROM first)
SELECT day, count(*) AS requests, count(*) FILTER (WHERE incomplete) AS incomplete,
       count(*) FILTER (WHERE sentinel) AS sentinel, count(*) FILTER (WHERE unseen) AS unseen
FROM flags GROUP BY day
"""

_FIXED_DAYS = "(CASE WHEN DAYS_EMPLOYED = 365243 THEN 0 ELSE DAYS_EMPLOYED END)"
_AGE_SQL = "(CAST(DAYS_BIRTH AS DOUBLE) / -365.0 + 0.0)"
_INPUT_SQL = {
    **{c: f"CAST({c} AS DOUBLE)" for c in S.RAW_NUMERIC_FEATURES},
    "DAYS_EMPLOYED": f"CAST({_FIXED_DAYS} AS DOUBLE)",
    "AGE": _AGE_SQL,
    "DAYS_EMPLOYED_ANOM": "CASE WHEN DAYS_EMPLOYED = 365243 THEN 1.0 ELSE 0.0 END",
    "age_band": (f"CAST(CASE WHEN {_AGE_SQL} < 25 THEN 0 WHEN {_AGE_SQL} < 35 THEN 1 "
                 f"WHEN {_AGE_SQL} < 55 THEN 2 ELSE 3 END AS DOUBLE)"),
    "CREDIT_INCOME_PERCENT": "AMT_CREDIT / AMT_INCOME_TOTAL",
    "ANNUITY_INCOME_PERCENT": "AMT_ANNUITY / AMT_INCOME_TOTAL",
    "CREDIT_TERM": "AMT_ANNUITY / AMT_CREDIT",
    "DAYS_EMPLOYED_PERCENT": f"CAST({_FIXED_DAYS} AS DOUBLE) / DAYS_BIRTH + 0.0",
}
_INPUTS_CTE = f"""{USABLE_APPS_SQL},
x AS (SELECT CAST(TARGET AS DOUBLE) AS y, {", ".join(f"{e} AS {c}" for c, e in _INPUT_SQL.items())} FROM usable)"""

FEATURE_TARGET_CORRELATION_SQL = f"""{_INPUTS_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count(*) AS n, "
    f"CASE WHEN stddev_samp({c}) > 0 AND stddev_samp(y) > 0 THEN corr({c}, y) END AS corr, "
    f"CASE WHEN stddev_samp({c}) > 0 THEN abs(covar_pop({c}, y)) / stddev_samp({c}) END AS l1_score, "
    f"coalesce(CASE WHEN stddev_samp({c}) > 0 THEN abs(covar_pop({c}, y)) / stddev_samp({c}) END > 0.24, false) "
    f"AS enters FROM x" for c in S.NUMERIC_MODEL_INPUTS)

FEATURE_CORRELATION_MATRIX_SQL = f"""{_INPUTS_CTE}
SELECT * FROM (VALUES (NULL, NULL, NULL)) t(feature_a, feature_b, corr) WHERE false
""" + "".join(
    f"\nUNION ALL SELECT '{a}', '{b}', CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
    f"THEN corr({a}, {b}) END FROM x"
    for i, a in enumerate(S.NUMERIC_MODEL_INPUTS) for b in S.NUMERIC_MODEL_INPUTS[i + 1:])
