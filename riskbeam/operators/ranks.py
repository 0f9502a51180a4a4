"""Exact order statistics of many columns at once, without a task that holds a whole column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.workspace import cut_lineage


def values_at(cells: DataFrame, shares: list[tuple[int, int]]) -> dict[str, list[float]]:
    """For each ``name`` and share (p, q): its smallest ``value`` that p/q of its values don't exceed.

    ``cells`` has a row for each value, none of them NULL.  Equal values are counted
    first and sorted over the cluster; then only the pieces that hold a wanted
    rank are looked through.  Names without values are left out.
    """
    counted = cells.groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    ordered = cut_lineage(counted.repartitionByRange("name", "value").withColumn("part", F.spark_partition_id()))
    whole = Window.partitionBy("name")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(p).alias("p"), F.lit(q).alias("q")) for i, (p, q) in enumerate(shares)]))
    pieces = ordered.groupBy("name", "part").agg(F.sum("n").alias("rows")).select(
        "name", "part", F.sum("rows").over(whole).alias("all"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), "rows")
    holding = pieces.select("*", wanted).filter("before * q < p * all AND (before + rows) * q >= p * all")
    upto = F.sum("n").over(Window.partitionBy("name", "part", "i").orderBy("value")) + F.col("before")
    reached = ordered.join(holding, ["name", "part"]).withColumn("upto", upto).filter("upto * q >= p * all")
    found: dict[str, list[float]] = {}
    # One row for each name and share, sorted here: a sort in Spark would first run all of the above once more to sample it.
    for row in sorted(reached.groupBy("name", "i").agg(F.min("value").alias("value")).collect(), key=lambda r: (r["name"], r["i"])):
        found.setdefault(row["name"], []).append(row["value"])
    return found
