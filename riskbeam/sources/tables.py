"""Read the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APPLICATIONS = "loan_applications"
LINES = "application_lines"
REQUESTS = "scoring_requests"
OUTCOMES = "loan_outcomes"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``; Parquet keeps filters and column pruning at the scan."""
    return spark.read.parquet(table_path(root, name))


def applications(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, APPLICATIONS)


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LINES)


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REQUESTS)


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, OUTCOMES)


def sql_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Expose a frame to SQL under ``name`` and run ``query`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)
