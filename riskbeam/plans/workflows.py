"""The two end-to-end programs: the exploration study and training from delivered CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam import schema as S
from riskbeam import workspace
from riskbeam.operators import evaluation, profiling, quality
from riskbeam.plans import delivery, modeling, study
from riskbeam.plans import model as M
from riskbeam.sources import tables

REPORT_COLUMNS = ["section", "item", "metric", "value"]


def _long(df: DataFrame, section: str, item: Column, metrics: list[str]) -> DataFrame:
    """Rows of (section, item, metric, value) from a frame with one column per metric."""
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"), F.inline(cells))


def exploration_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole study in one long table: class balance, missing values, summaries,
    sentinel cohorts, age pivot, model coefficients, confusion matrix and accuracy."""
    apps = workspace.cut_lineage(study.clean_applications(spark, root))
    fitted = modeling.default_model(spark, root)
    lr = M.classifier_of(fitted)
    coefficients = [("(intercept)", float(lr.intercept))] + list(
        zip(M.feature_names(fitted), [float(w) for w in lr.coefficients.toArray()]))
    coef_df = spark.createDataFrame(coefficients, "item string, coefficient double")
    scored = modeling.training_scores(fitted, quality.usable(apps))
    parts = [
        _long(profiling.class_distribution(apps), "class_balance", F.col(S.TARGET), ["count", "percentage"]),
        _long(profiling.missing_report(apps), "missing_values", F.col("column_name"),
              ["null_count", "null_percent"]),
        _long(study.described(apps), "summaries", F.col("column_name"),
              ["count", "mean", "stddev", "min", "max"]),
        _long(profiling.sentinel_default_rate(apps), "sentinel_cohorts", F.col("is_sentinel"),
              ["applications", "defaults", "default_rate_pct"]),
        _long(study.pivoted(apps), "age_pivot", F.col(S.AGE_BAND), ["target_0", "target_1"]),
        _long(coef_df, "coefficients", F.col("item"), ["coefficient"]),
        _long(evaluation.confusion_matrix(scored), "confusion_matrix",
              F.concat_ws("/", F.col("label").cast("string"), F.col("prediction").cast("string")), ["count"]),
        _long(evaluation.accuracy(scored), "accuracy", F.lit("training"), ["rows", "correct", "accuracy"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_from_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Read delivered CSV lines, quarantine malformed lines and unusable rows, fit and save the default
    model, and score the usable rows, keyed by file and line."""
    out = workspace.job_folder(spark, "train_from_csv_files", root)
    typed = delivery.load_lines(spark, tables.lines(spark, root), f"{out}/load")
    keys = ["file_name", "line_no"]
    typed.select(*keys, quality.training_reasons().alias("reasons")).filter(F.size("reasons") > 0).write.parquet(f"{out}/unusable")
    usable = quality.usable(typed)
    fitted = M.fit(usable, S.DEFAULT_REG_PARAM, S.DEFAULT_THRESHOLD)
    M.save(fitted, f"{out}/model")
    scored = M.score(fitted, M.with_label(usable))
    return scored.select(*keys, "label", "probability", "prediction")


