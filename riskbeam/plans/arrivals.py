"""Jobs over the scoring-request arrivals and the late repayment outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam import workspace
from riskbeam.functions.expressions import seconds_between, utc_month
from riskbeam.operators import dedupe, sketches
from riskbeam.sources import tables

LATE_SECONDS = 3600
DELAY_PROBABILITIES = [0.5, 0.9, 0.99, 0.999]


KEY_COLUMNS = ["request_id", "application_id", "submitted_at", "received_at", "channel"]


def first_arrivals(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    """Every request once, at its first arrival; ``cols`` narrows the columns read and shuffled.

    The earliest delivery is picked as a whole row, which Catalyst cannot
    prune afterwards, so callers name the columns they need up front.
    """
    requests = tables.requests(spark, root)
    if cols is not None:
        requests = requests.select(*dict.fromkeys(["request_id", "received_at", *cols]))
    return dedupe.first_arrivals(requests)


def dedupe_scoring_requests(spark: SparkSession, root: str) -> DataFrame:
    """Write each request once, at its earliest received_at, with all columns; return its key columns."""
    out = workspace.job_folder(spark, "dedupe_scoring_requests", root)
    first_arrivals(spark, root).write.parquet(out)
    return spark.read.parquet(out).select("request_id", "application_id", "submitted_at", "received_at", "channel")


def latest_request_per_application(spark: SparkSession, root: str) -> DataFrame:
    """The current request of each application and how many requests it has."""
    return dedupe.latest_requests(first_arrivals(spark, root, KEY_COLUMNS))


def latest_outcome_per_application(spark: SparkSession, root: str) -> DataFrame:
    """The current outcome of each application and how many distinct reports it has."""
    return dedupe.latest_outcomes(tables.outcomes(spark, root))


def late_request_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests first received more than an hour after submission."""
    first = first_arrivals(spark, root, KEY_COLUMNS)
    late = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) > F.lit(LATE_SECONDS * 1_000_000)
    return first.filter(late).select(
        "request_id", "application_id", "submitted_at", "received_at",
        seconds_between("submitted_at", "received_at").alias("delay_seconds"))


def approx_arrival_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delay quantiles per channel, rank error within 1/10000 of the channel's rows."""
    first = first_arrivals(spark, root, KEY_COLUMNS)
    delay = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) / F.lit(1e6)
    q = sketches.grouped_quantiles(first.withColumn("delay", delay), "channel", F.col("delay"),
                                   DELAY_PROBABILITIES, accuracy=20000)
    probs = F.array(*[F.lit(p) for p in DELAY_PROBABILITIES])
    return q.select("channel", F.inline(F.arrays_zip(probs.alias("probability"), F.col("q").alias("value"))))


def current_outcomes_with_requests(spark: SparkSession, root: str) -> DataFrame:
    """Applications whose current outcome has a result, joined to their current request.

    Both sides are aggregates keyed by application_id, so the join reuses
    their hash partitioning and needs no further shuffle.
    """
    outcomes = latest_outcome_per_application(spark, root).filter(F.col("TARGET").isNotNull())
    current = latest_request_per_application(spark, root)
    return outcomes.select("application_id", "TARGET").join(
        current.select("application_id", "request_id", "submitted_at", "channel"), "application_id")


def outcome_default_rate_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Observed default rate by request channel and UTC month of submission."""
    matched = current_outcomes_with_requests(spark, root)
    return matched.groupBy("channel", utc_month("submitted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("applications"), F.count_if(F.col("TARGET") == 1).alias("defaults")
    ).withColumn("default_rate", F.col("defaults") / F.col("applications"))


_FIRST = """WITH first AS (
  SELECT request_id, min(received_at) AS received_at, arg_min(application_id, received_at) AS application_id,
         arg_min(submitted_at, received_at) AS submitted_at, arg_min(channel, received_at) AS channel
  FROM scoring_requests GROUP BY request_id)"""

DEDUPE_SCORING_REQUESTS_SQL = f"""{_FIRST}
SELECT request_id, application_id, submitted_at, received_at, channel FROM first
"""

LATEST_REQUEST_PER_APPLICATION_SQL = f"""{_FIRST}
SELECT application_id, arg_max(request_id, (submitted_at, request_id)) AS request_id,
       max(submitted_at) AS submitted_at, arg_max(channel, (submitted_at, request_id)) AS channel,
       count(*) AS requests
FROM first GROUP BY application_id
"""

LATEST_OUTCOME_PER_APPLICATION_SQL = """
WITH o AS (SELECT DISTINCT * FROM loan_outcomes)
SELECT application_id, arg_max_null(TARGET, observed_at) AS TARGET, max(observed_at) AS observed_at,
       arg_max_null(source, observed_at) AS source, count(*) AS reports
FROM o GROUP BY application_id
"""

LATE_REQUEST_REPORT_SQL = f"""{_FIRST}
SELECT request_id, application_id, submitted_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(submitted_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM first WHERE epoch_us(received_at) - epoch_us(submitted_at) > 3600000000
"""

OUTCOME_DEFAULT_RATE_BY_CHANNEL_SQL = f"""{_FIRST},
cur AS (SELECT application_id, max((submitted_at, request_id)) AS k,
               arg_max(channel, (submitted_at, request_id)) AS channel
        FROM first GROUP BY application_id),
o AS (SELECT DISTINCT * FROM loan_outcomes),
oc AS (SELECT application_id, arg_max_null(TARGET, observed_at) AS TARGET FROM o GROUP BY application_id)
SELECT cur.channel, CAST(date_trunc('month', timezone('UTC', cur.k[1])) AS DATE) AS month, count(*) AS applications,
       count(*) FILTER (WHERE oc.TARGET = 1) AS defaults,
       CAST(count(*) FILTER (WHERE oc.TARGET = 1) AS DOUBLE) / count(*) AS default_rate
FROM oc JOIN cur USING (application_id) WHERE oc.TARGET IS NOT NULL GROUP BY 1, 2
"""
