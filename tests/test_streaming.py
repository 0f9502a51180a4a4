"""Streaming jobs on small hand-made arrivals: late rows, redeliveries and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbeam.schema import LAYOUT_SCHEMA
from riskbeam.streaming import ingest

UTC = dt.timezone.utc
SCHEMA = "request_id bigint, application_id bigint, submitted_at timestamp, received_at timestamp, " \
         "channel string, AMT_CREDIT double"


def t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, tzinfo=UTC)


def land(spark, folder: str, rows, stamp: int) -> None:
    """Write one landing file and date it, so files are read in landing order."""
    path = tempfile.mkdtemp(dir=os.path.dirname(folder), prefix="batch-")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            target = os.path.join(folder, f"{stamp:05d}-{name}")
            os.rename(os.path.join(path, name), target)
            os.utime(target, (1_700_000_000 + stamp, 1_700_000_000 + stamp))


def test_lines_of_one_file_are_parsed_by_several_tasks(spark):
    base = tempfile.mkdtemp(prefix="lines-")
    # Made-up lines: each has the layout's number of fields, all of them empty.
    lines = [("a.csv", i, "," * (len(LAYOUT_SCHEMA) - 1)) for i in range(100)]
    spark.createDataFrame(lines, ingest.LINE_SCHEMA).coalesce(1).write.parquet(f"{base}/landing")
    ingest.ingest_lines(spark, f"{base}/landing", f"{base}/out", f"{base}/ckpt")
    rows = ingest.ingested_rows(spark, f"{base}/out")
    assert sorted(r.line_no for r in rows.collect()) == list(range(100))
    assert rows.select(F.input_file_name()).distinct().count() > 1
