"""Continuous ingestion of delivered CSV lines into the typed application layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbeam import schema as S
from riskbeam.sources import csv_lines
from riskbeam.streaming.common import append_to_table, read_landing

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])


def ingest_lines(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_trigger: int = 1):
    """Append the typed rows of newly landed line files to ``out/outcome=typed`` and their malformed lines
    to ``out/outcome=quarantine``; each file is processed exactly once across restarts.

    A landed file is often a single piece to Spark, so its lines are dealt out to all cores before they are parsed.
    """
    lines = read_landing(spark, landing, LINE_SCHEMA, files_per_trigger).repartition(spark.sparkContext.defaultParallelism)
    return append_to_table(csv_lines.split_outcomes(csv_lines.parse_lines(lines)), out, checkpoint, ["outcome"])


def ingested_rows(spark: SparkSession, out: str) -> DataFrame:
    """The typed table: every well-formed line ingested so far."""
    lines = spark.read.parquet(out)
    return lines.filter(F.col("outcome") == "typed").select("file_name", "line_no", *S.LAYOUT_COLUMNS)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    lines = spark.read.parquet(out)
    return lines.filter(F.col("outcome") == "quarantine").select("file_name", "line_no", "text", "reason")
