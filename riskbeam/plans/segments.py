"""Groups of applicants, described by up to three attributes together, that default unusually often.

A segment that holds a hundredth of the applications consists of conditions that
each hold as many, and no column has more than a hundred of those.  Rows are
therefore reduced to their frequent conditions and counted by them before any
combination is formed; the segments that are kept number some ten thousand at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam import schema as S
from riskbeam.operators.quality import normalize_spelling
from riskbeam.plans import study
from riskbeam.workspace import cut_lineage

#: Least share of all applications in a segment, and least multiple of the overall default rate.
LEAST_SHARE, LEAST_LIFT = 0.01, 2.0


def frequent_conditions(rows: DataFrame, cols: list[str], least: float) -> DataFrame:
    """Stored values whose normalized form holds the share ``least`` of the rows: ``i`` (column), ``value``, ``form``.

    Spellings are normalized once for each distinct value; NULL is no value.
    """
    pairs = F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("value")) for i, c in enumerate(cols)]))
    counted = rows.select(pairs).filter(F.col("value").isNotNull()).groupBy("i", "value").agg(F.count(F.lit(1)).alias("n"))
    is_text = F.col("i").isin([i for i, c in enumerate(cols) if c in S.TEXT_COLUMNS])
    formed = cut_lineage(counted.withColumn("form", F.when(is_text, normalize_spelling("value")).otherwise(F.col("value"))))
    total = rows.agg((F.count(F.lit(1)) * least).alias("least"))
    often = formed.groupBy("i", "form").agg(F.sum("n").alias("all")).crossJoin(F.broadcast(total)).filter(F.col("all") >= F.col("least"))
    return formed.join(often.select("i", "form"), ["i", "form"]).select("i", "value", "form")


def _combinations(items: Column) -> Column:
    """All choices of one to three items, each in the order given."""
    rest = lambda at: F.slice(items, at + 2, F.size(items))
    singles = F.transform(items, lambda x: F.array(x))
    pairs = F.flatten(F.transform(items, lambda x, i: F.transform(rest(i), lambda y: F.array(x, y))))
    triples = F.flatten(F.flatten(F.transform(items, lambda x, i: F.transform(
        rest(i), lambda y, j: F.transform(rest(i + j + 1), lambda z: F.array(x, y, z))))))
    return F.concat(singles, pairs, triples)


def segments(rows: DataFrame, cols: list[str], target: str = S.TARGET, least_share: float = LEAST_SHARE,
             least_lift: float = LEAST_LIFT) -> DataFrame:
    """Segments of rows with a 0/1 ``target`` that default more than each segment with one condition less."""
    conditions = cut_lineage(frequent_conditions(rows, cols, least_share))
    coded = rows.select(F.col(target).alias("_bad"), *[F.col(c).cast("string").alias(f"_{i}") for i, c in enumerate(cols)])
    for i in range(len(cols)):
        forms = conditions.filter(F.col("i") == i).select(F.col("value").alias(f"_{i}"), F.struct("i", "form").alias(f"_c{i}"))
        coded = coded.join(forms, f"_{i}", "left")
    items = F.array_compact(F.array(*[F.col(f"_c{i}") for i in range(len(cols))]))
    alike = cut_lineage(coded.groupBy(items.alias("items")).agg(F.count(F.lit(1)).alias("n"), F.sum("_bad").alias("bad")))
    overall = alike.agg(F.sum("n").alias("total"), (F.sum("bad") / F.sum("n")).alias("overall"))
    found = alike.select(F.explode(_combinations(F.col("items"))).alias("items"), "n", "bad").groupBy("items").agg(
        F.sum("n").alias("applications"), F.sum("bad").alias("defaults")).crossJoin(F.broadcast(overall))
    found = cut_lineage(found.filter(F.col("applications") >= F.col("total") * least_share).withColumn(
        "default_rate", F.col("defaults") / F.col("applications")))
    # What is left of a segment without one of its conditions holds more rows, so it is in the table too.
    without = found.select("items", "default_rate", F.explode("items").alias("gone")).select(
        F.col("items").alias("whole"), F.array_except("items", F.array("gone")).alias("items"))
    wider = without.join(found.select("items", F.col("default_rate").alias("wider_rate")), "items").groupBy(
        F.col("whole").alias("items")).agg(F.max("wider_rate").alias("wider_rate"))
    names = F.array(*[F.lit(c) for c in cols])
    text = F.array_join(F.transform("items", lambda c: F.concat(F.get(names, c["i"]), F.lit("="), c["form"])), " & ")
    lift = F.try_divide(F.col("default_rate"), F.col("overall"))
    return found.join(wider, "items", "left").filter(
        (F.col("default_rate") > F.coalesce("wider_rate", "overall")) & (lift >= least_lift)).select(
        text.alias("segment"), F.size("items").alias("conditions"), "applications", "defaults", "default_rate", lift.alias("lift"))


def risky_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments of the labelled applications with at least twice the overall default rate."""
    apps = study.with_age_band(study.clean_applications(spark, root, F.col(S.TARGET).isin(0, 1)))
    return segments(cut_lineage(apps.select(S.TARGET, *study.RATE_COLUMNS)), study.RATE_COLUMNS)
