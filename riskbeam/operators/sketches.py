"""Approximate quantiles and distinct counts.

``percentile_approx`` and ``approx_count_distinct`` keep fixed-size sketches per
group that merge map-side, so their memory does not grow with the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantiles_long(df: DataFrame, cols: dict[str, Column], probabilities: list[float],
                   accuracy: int = 10000) -> DataFrame:
    """One row per column and probability, NULLs ignored; rank error at most n / accuracy."""
    aggs = [F.percentile_approx(c, probabilities, accuracy).alias(f"_{i}") for i, c in enumerate(cols.values())]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"_{i}").alias("q")) for i, name in enumerate(cols)
    ])
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return one.select(F.inline(rows)).select(
        "column_name", F.posexplode(F.arrays_zip(probs.alias("probability"), F.col("q").alias("value"))).alias(
            "i", "z")
    ).select("column_name", F.col("z.probability").alias("probability"), F.col("z.value").alias("value")).filter(
        F.col("value").isNotNull())


def grouped_quantiles(df: DataFrame, by: str, value: Column, probabilities: list[float],
                      accuracy: int = 10000) -> DataFrame:
    """Per group: non-NULL count and the approximate quantiles as an array."""
    return df.filter(value.isNotNull()).groupBy(by).agg(
        F.count(value).alias("n"), F.percentile_approx(value, probabilities, accuracy).alias("q"))


def distinct_estimates(df: DataFrame, cols: list[str] | None = None, rsd: float = 0.02) -> DataFrame:
    """Estimated number of distinct non-NULL values of every column, in one pass.

    Each value is hashed to 64 bits and the (column, hash) pairs feed one
    HyperLogLog++ sketch per column as a grouped aggregation, which keeps one
    small sketch per group instead of a very wide row of sketches.  A relative
    standard deviation of 2% puts a 10% error five deviations away.
    """
    cols = cols or df.columns
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h"))
        for c in cols]))
    hashed = df.select(pairs.alias("p")).select("p.*")
    counted = hashed.groupBy("column_name").agg(F.approx_count_distinct("h", rsd).alias("distinct_estimate"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(F.broadcast(counted), "column_name", "left").select(
        "column_name", F.coalesce(F.col("distinct_estimate"), F.lit(0)).alias("distinct_estimate"))
