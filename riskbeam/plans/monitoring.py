"""Monitoring of incoming requests against the training population."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbeam import schema as S
from riskbeam import workspace
from riskbeam.functions.expressions import utc_month
from riskbeam.operators import dedupe, features
from riskbeam.plans.modeling import training_rows
from riskbeam.sources import tables

# Decile edges of the training distribution, and the share given to an empty bin so the log stays finite.
PSI_PROBABILITIES = [0.1 * i for i in range(1, 10)]
PSI_FLOOR = 1e-4


def _inputs(df: DataFrame, month: Column) -> DataFrame:
    """The month and every numeric model input as a double."""
    return features.derive_features(df, label=False).select(month.alias("month"), *[F.col(c).cast("double").alias(c) for c in S.NUMERIC_MODEL_INPUTS])


def _count_bins(batches: Iterator[pa.RecordBatch], edges: dict[str, list[float]]) -> Iterator[pa.RecordBatch]:
    """For each month and input, the values of a batch in each bin; NULL and NaN are in none."""
    for batch in batches:
        months = batch.column("month").dictionary_encode(null_encoding="encode")
        own = months.indices.to_numpy()
        for name, cuts in edges.items():
            values = batch.column(name).to_numpy(zero_copy_only=False).astype(np.float64)
            known = ~np.isnan(values)
            # A bin's number is how many of the ascending edges lie below the value.
            cells = own[known] * (len(cuts) + 1) + np.searchsorted(cuts, values[known])
            cells, n = np.unique(cells, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [months.dictionary.take(pa.array(cells // (len(cuts) + 1))), pa.array([name] * len(n), pa.string()),
                 pa.array(cells % (len(cuts) + 1), pa.int32()), pa.array(n, pa.int64())], names=["month", "feature", "bin", "n"])


def _bin_counts(inputs: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """Stored counts of the values in each bin, by month and input."""
    counted = inputs.mapInArrow(partial(_count_bins, edges=edges), "month date, feature string, bin int, n long")
    return workspace.cut_lineage(counted.groupBy("month", "feature", "bin").agg(F.sum("n").alias("n")))


def population_stability_index(spark: SparkSession, root: str) -> DataFrame:
    """PSI of every numeric model input between the usable training applications and each UTC month of
    requests, over bins at the training deciles: sum of (a - e) * ln(a / e) over bins.

    The edges are one approximate-quantile aggregation (33 features x 9 edges). The applications are
    then counted once and the requests once; all else works on these counts.
    """
    train = _inputs(training_rows(spark, root), F.lit(None).cast("date"))
    found = train.agg(*[F.array_distinct(F.percentile_approx(F.nanvl(c, F.lit(None).cast("double")), PSI_PROBABILITIES, 10000)).alias(c)
                        for c in S.NUMERIC_MODEL_INPUTS]).first().asDict()
    edges = {name: cuts for name, cuts in found.items() if cuts is not None}
    expected = _bin_counts(train, edges).drop("month")
    expected = expected.withColumn("e", F.col("n") / F.sum("n").over(Window.partitionBy("feature"))).drop("n")

    requests = _inputs(dedupe.first_arrivals(tables.requests(spark, root)), utc_month("submitted_at"))
    actual = _bin_counts(requests, edges)
    totals = actual.groupBy("month", "feature").agg(F.sum("n").alias("requests"))
    # Every bin that either side has: a value that training never saw is drift too.
    bins = expected.select("feature", "bin").union(actual.select("feature", "bin")).distinct()
    grid = totals.join(F.broadcast(bins), "feature").join(F.broadcast(expected), ["feature", "bin"], "left").fillna(0, ["e"])
    shares = grid.join(actual, ["month", "feature", "bin"], "left").withColumn(
        "a", F.coalesce(F.col("n"), F.lit(0)) / F.col("requests"))
    a = F.greatest(F.col("a"), F.lit(PSI_FLOOR))
    e = F.greatest(F.col("e"), F.lit(PSI_FLOOR))
    return shares.groupBy("month", "feature").agg(
        F.sum((a - e) * F.log(a / e)).alias("psi"), F.first("requests").alias("requests"))
