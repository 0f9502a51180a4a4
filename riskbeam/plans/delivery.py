"""Jobs over the delivered CSV lines and the CSV export of the applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskbeam import schema as S
from riskbeam import workspace
from riskbeam.plans.study import clean_applications
from riskbeam.sources import csv_lines, tables


def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    return csv_lines.parse_lines(tables.lines(spark, root))


def load_lines(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Parse the lines once and write the typed rows and the quarantine under ``out``; return the typed rows."""
    csv_lines.write_outcomes(csv_lines.parse_lines(lines), out)
    return csv_lines.read_typed(spark, out)


def load_application_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed 37-column rows of every well-formed line; malformed lines go to a quarantine table."""
    out = workspace.job_folder(spark, "load_application_csv", root)
    return load_lines(spark, tables.lines(spark, root), out)


def load_csv_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Typed rows of every well-formed line in the files below a folder, however the lines are spread over them.

    Both tables are written under ``out``: the typed rows, and the malformed lines with their file, text and reason.
    """
    return load_lines(spark, csv_lines.scan_text(spark, folder), out).select(*S.LAYOUT_COLUMNS)


def parse_application_records(spark: SparkSession, root: str) -> DataFrame:
    """The first ten fields of every line, split at every comma, typed where they parse."""
    return csv_lines.parse_records(tables.lines(spark, root))


def infer_csv_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Narrowest type of each CSV position over the delivered 37-field lines."""
    return csv_lines.infer_types(parsed_lines(spark, root))


def line_shape_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file, lines counted by shape, and lines ending in a carriage return."""
    return csv_lines.shape_report(parsed_lines(spark, root)).select(
        "file_name", "lines", *csv_lines.SHAPES, "crlf")


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Texts occurring more than once within a file."""
    return csv_lines.repeated_lines(tables.lines(spark, root))


def export_applications_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the applications as headerless layout CSV ordered by id, and read the files back."""
    out = workspace.job_folder(spark, "export_applications_csv", root)
    ordered = clean_applications(spark, root).orderBy(S.ID).select(*S.LAYOUT_COLUMNS)
    csv_lines.write_csv(ordered, out)
    return csv_lines.read_layout_csv(spark, out)



REPEATED_LINE_REPORT_SQL = f"""
WITH t AS (SELECT file_name, line_no, CASE WHEN suffix(value, chr(13)) THEN value[1:-2] ELSE value END AS value
           FROM application_lines)
SELECT file_name, value, count(*) AS occurrences, min(line_no) AS first_line_no
FROM t WHERE value <> '' GROUP BY file_name, value HAVING count(*) >= 2
"""
