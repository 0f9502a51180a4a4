"""Rows kept once per key: which ones are kept, and that only rows whose key repeats are moved."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskbeam.operators import dedupe


def moved_parts(df) -> bool:
    """Whether some partition of ``df`` holds rows of several values of ``part``."""
    per = df.filter("NOT again").groupBy(F.spark_partition_id().alias("at")).agg(F.count_distinct("part").alias("parts"))
    return per.filter("parts > 1").count() > 0


def test_applications_are_kept_once_and_single_ones_stay_in_place(spark):
    ids = spark.range(0, 4000, 1, 8).select("id", F.lit(False).alias("again"), F.spark_partition_id().alias("part"))
    repeated = spark.range(5000, 5020).select("id", F.lit(True).alias("again"), F.lit(0).alias("part"))
    without_id = spark.sql("SELECT CAST(NULL AS BIGINT) AS id, true AS again, 0 AS part")
    rows = ids.union(repeated).union(repeated).union(without_id).union(without_id)
    once = dedupe.dedupe_applications(rows, "id")
    assert once.count() == once.distinct().count() == 4021
    assert not moved_parts(once)
    assert dedupe.dedupe_applications(rows, "id", F.col("again")).count() == 21


def test_first_arrivals_are_whole_rows_and_single_ones_stay_in_place(spark):
    at = [dt.datetime(2024, 1, day) for day in (1, 2, 3)]
    single = spark.range(0, 4000, 1, 8).select(
        F.col("id").alias("request_id"), F.lit(at[0]).alias("received_at"), F.lit("x").alias("channel"), F.lit(False).alias("again"),
        F.spark_partition_id().alias("part"))
    several = spark.createDataFrame(
        [(9000, at[1], "late", True, 0), (9000, at[0], None, True, 0), (9001, at[2], "b", True, 0), (9001, at[1], "a", True, 0), (9002, None, "c", True, 0)],
        single.schema.simpleString())
    first = dedupe.first_arrivals(single.union(several))
    assert first.count() == 4003
    assert not moved_parts(first.filter("again IS NOT NULL"))
    found = {r.request_id: (r.received_at, r.channel) for r in first.filter("request_id >= 9000").collect()}
    assert found == {9000: (at[0], None), 9001: (at[1], "a"), 9002: (None, None)}
