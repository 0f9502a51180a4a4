"""From an incoming request to a decision: repair it, score it, and name the reasons."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam import schema as S
from riskbeam import workspace
from riskbeam.operators import dedupe, encoding, repair
from riskbeam.plans import model as M
from riskbeam.plans import modeling
from riskbeam.plans.arrivals import first_arrivals
from riskbeam.sources import tables

#: Most reasons named for a flagged request, and the least log-odds that count as one.
REASONS, LEAST = 4, 0.001


def repaired(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Repair requests by the spellings and medians of the usable training applications."""
    trained = workspace.cut_lineage(modeling.training_rows(spark, root).select(*S.ENCODED_COLUMNS, *repair.REPAIRED_NUMBERS))
    spellings = repair.known_spellings(requests, encoding.index_dictionary(trained))
    return repair.repair(requests, spellings, repair.lower_medians(trained))


def repair_requests(spark: SparkSession, root: str) -> DataFrame:
    """Write every request, at its first arrival, with known spellings and filled numbers, and what was changed."""
    out = workspace.job_folder(spark, "repair_requests", root)
    requests = first_arrivals(spark, root, repair.REQUEST_COLUMNS).drop("received_at")
    repaired(spark, root, requests).write.parquet(out)
    return spark.read.parquet(out)


def training_means(spark: SparkSession, root: str, fitted: PipelineModel) -> list[float]:
    """Mean of every feature slot over the usable training applications."""
    slots = fitted.transform(modeling.training_rows(spark, root)).select(Summarizer.mean(F.col("features")).alias("mean"))
    return slots.first()["mean"].toArray().tolist()


def input_slots(fitted: PipelineModel) -> dict[str, list[int]]:
    """The feature slots of each model input; a one-hot category has several, or none if it has one value."""
    slots: dict[str, list[int]] = {c: [] for c in S.ONE_HOT_COLUMNS}
    for i, name in enumerate(M.feature_names(fitted)):
        slots.setdefault(name.split("=")[0], []).append(i)
    return slots


def contributions(fitted: PipelineModel, means: list[float], features: str = "features") -> Column:
    """For each model input, how far its value moves the log-odds of default from those of the training means.

    Together they are the row's log-odds less the model's log-odds at the means.
    """
    weights = M.classifier_of(fitted).coefficients.toArray().tolist()
    values = vector_to_array(features)
    found = []
    for name, slots in input_slots(fitted).items():
        moved = [F.lit(weights[i]) * (F.get(values, F.lit(i)) - F.lit(means[i])) for i in slots if weights[i] != 0.0]
        found.append(F.struct(sum(moved, F.lit(0.0)).alias("contribution"), F.lit(name).alias("feature")))
    return F.array(*found)


def main_inputs(moved: Column, most: int = REASONS, least: float = LEAST) -> Column:
    """The inputs that raise the risk most: largest contribution first, ties by name."""
    raising = F.transform(F.filter(moved, lambda m: m["contribution"] >= least),
                          lambda m: F.struct((-m["contribution"]).alias("order"), m["feature"].alias("feature"), m["contribution"].alias("contribution")))
    return F.slice(F.array_sort(raising), 1, most)


def explain_request_scores(spark: SparkSession, root: str) -> DataFrame:
    """The inputs that raised the predicted risk of each flagged request most, as reasons for the applicant."""
    fitted = modeling.weak_model(spark, root)
    scored = modeling.score_requests(fitted, dedupe.first_arrivals(tables.requests(spark, root)), "features")
    flagged = scored.filter(F.col("prediction") == 1.0)
    reasons = main_inputs(contributions(fitted, training_means(spark, root, fitted)))
    return flagged.select("request_id", F.posexplode(reasons).alias("i", "reason")).select(
        "request_id", (F.col("i") + 1).alias("rank"), "reason.feature", "reason.contribution")


def decide_requests(spark: SparkSession, root: str) -> DataFrame:
    """Decide on the current request of every application: repair it, score it, and write the decision.

    ``review`` where it can't be scored even so, with the first reason; ``flag`` above the
    weak model's threshold, with the inputs that raise the risk most; else ``pass``.  Requests
    for review are written once more, apart from the others.
    """
    first = dedupe.first_arrivals(tables.requests(spark, root).select(*S.REQUEST_KEY_COLUMNS, *repair.REQUEST_COLUMNS))
    current = dedupe.newest_rows(first, "application_id", ["submitted_at", "request_id"])
    fitted = modeling.weak_model(spark, root)
    scored = modeling.score_requests(fitted, repaired(spark, root, current), "repaired", "features")
    reasons = F.transform(main_inputs(contributions(fitted, training_means(spark, root, fitted))), lambda m: m["feature"])
    flag = F.coalesce(F.col("prediction") == 1.0, F.lit(False))
    decided = scored.select(
        "application_id", "request_id", F.when(F.col("reason").isNotNull(), "review").when(flag, "flag").otherwise("pass").alias("decision"),
        "probability", "reason", "repaired", F.when(flag, reasons).otherwise(F.array().cast("array<string>")).alias("main_inputs"))
    out = workspace.job_folder(spark, "decide_requests", root)
    decided.write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    decisions.filter(F.col("decision") == "review").select("application_id", "request_id", "reason").write.parquet(f"{out}/review")
    return decisions
