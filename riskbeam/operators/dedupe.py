"""Deduplication and latest-record selection.

Each is an aggregation on its key, so Spark combines copies map-side
before the shuffle and a hot key is reduced to one partial row per task.
Where whole rows are kept, only those whose key may repeat are aggregated,
as Spark sorts wide rows to do so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbeam import schema as S

#: Repeated keys are marked in 2**26 bits, 64 to a row, so the table of marks has at most a million rows.
MARK_BITS = 26


def _may_repeat(df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Add ``_marks`` to each row, and a condition that holds for every row whose key repeats and for few others.

    Only hashes of the keys are shuffled to count them.
    """
    place = F.shiftrightunsigned("_hash", 64 - MARK_BITS)
    bit = F.expr("shiftleft(1L, cast(_place & 63 AS int))")
    repeated = df.select(F.xxhash64(key).alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    marks = repeated.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.bit_or(bit).alias("_marks"))
    own = F.shiftrightunsigned(F.xxhash64(key), 64 - MARK_BITS)
    marked = df.join(F.broadcast(marks), F.shiftright(own, 6) == F.col("_word"), "left").drop("_word")
    own_bit = F.call_function("shiftleft", F.lit(1).cast("long"), own.bitwiseAND(F.lit(63)).cast("int"))
    return marked, F.coalesce(F.col("_marks").bitwiseAND(own_bit) != 0, F.lit(False))


def dedupe_applications(apps: DataFrame, key: str = S.ID, where: Column | None = None) -> DataFrame:
    """Keep one row per application id, of those that meet ``where``; repeated ids are exact copies, so any copy will do.

    The rows are read more than once, so they should come from a table.
    """
    marked, repeats = _may_repeat(apps, key)
    if where is not None:
        marked = marked.filter(where)
    once = marked.filter(~repeats).drop("_marks")
    return once.union(marked.filter(repeats).drop("_marks").dropDuplicates([key]))


def duplicate_report(apps: DataFrame, key: str = S.ID) -> DataFrame:
    """Ids stored more than once, their copy count and whether all copies are equal.

    The smallest and largest whole row of each id are equal exactly when every
    copy is equal (NULL equal to NULL), so one aggregation answers it without
    gathering the copies of an id together.
    """
    others = [c for c in apps.columns if c != key]
    row = F.struct(*[F.col(c) for c in others])
    grouped = apps.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    return grouped.filter(F.col("copies") > 1).select(
        key, "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def first_arrivals(requests: DataFrame) -> DataFrame:
    """One row per request id: the row of its earliest arrival.

    Redeliveries should differ only in received_at; taking the whole earliest
    row keeps the first delivery even where a copy disagrees.  A request
    without any time of arrival keeps its id alone.
    """
    others = [c for c in requests.columns if c not in ("request_id", "received_at")]
    marked, repeats = _may_repeat(requests, "request_id")
    compared = repeats | F.col("received_at").isNull()
    first = F.min_by(F.struct(*[F.col(c) for c in others]), F.col("received_at"))
    earliest = marked.filter(compared).groupBy("request_id").agg(
        F.min("received_at").alias("received_at"), first.alias("_first")
    ).select("request_id", "received_at", "_first.*").select(*requests.columns)
    return marked.filter(~compared).drop("_marks").union(earliest)


def newest_rows(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The whole row of each key that is last by ``order``; rows equal in key and order count as copies."""
    others = [c for c in df.columns if c != key]
    last = F.max_by(F.struct(*others), F.struct(*order))
    return df.groupBy(key).agg(last.alias("_last")).select(key, "_last.*").select(*df.columns)


def latest_requests(requests: DataFrame) -> DataFrame:
    """The current request of each application: latest submission, then larger request id.

    Redelivered copies carry the same submitted_at and request id, so the
    maximum is the same whether or not they were removed first.
    """
    pick = F.max(F.struct("submitted_at", "request_id", "channel"))
    return requests.groupBy("application_id").agg(
        pick.alias("_cur"), F.count_distinct("request_id").alias("requests")
    ).select(
        "application_id",
        F.col("_cur.request_id").alias("request_id"),
        F.col("_cur.submitted_at").alias("submitted_at"),
        F.col("_cur.channel").alias("channel"),
        "requests",
    )


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """The current outcome of each application: the report with the latest observed_at.

    Reports equal in (application_id, observed_at) are copies, so distinct
    observation times count the distinct reports.
    """
    pick = F.max(F.struct("observed_at", "TARGET", "source"))
    return outcomes.groupBy("application_id").agg(
        pick.alias("_cur"), F.count_distinct("observed_at").alias("reports")
    ).select(
        "application_id",
        F.col("_cur.TARGET").alias("TARGET"),
        F.col("_cur.observed_at").alias("observed_at"),
        F.col("_cur.source").alias("source"),
        "reports",
    )
