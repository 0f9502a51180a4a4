"""Intermediate tables of jobs: what they keep, and how little room they take."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from riskbeam import workspace


def test_stored_rows_are_compressed_columns(spark):
    rows = spark.range(100_000).select("id", *[(F.col("id") % 10).cast("double").alias(f"c{i}") for i in range(20)])
    kept = workspace.cut_lineage(rows)
    sizes = [os.path.getsize(f.removeprefix("file:")) for f in kept.inputFiles()]
    assert 0 < sum(sizes) < 100_000 * 21 * 8 / 8
    assert kept.dtypes == rows.dtypes
    assert kept.exceptAll(rows).isEmpty() and kept.count() == 100_000


def test_small_stored_tables_are_joined_without_a_shuffle(spark):
    names = workspace.cut_lineage(spark.createDataFrame([(0, "even"), (1, "odd")], "parity long, name string"))
    joined = spark.range(1000).withColumn("parity", F.col("id") % 2).join(names, "parity")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert joined.filter("name = 'odd'").count() == 500
