"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order.  A document copy
gets a virtual time: the words its source has sent by then, divided by the
source's weight.  Sorting all copies by virtual time and stopping at the total
budget takes words from the sources in proportion to their weights; a source
that runs out leaves its share to the others.  All of it is DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskbeam.llm import common

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix, as a share of all words.
SHARE = 1.5
#: Copies that the mix may take of one document.
COPIES = 2
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, source: str, size: str, weights=WEIGHTS, share: float = SHARE, copies: int = COPIES) -> DataFrame:
    """One row per source: ``source_size``, ``weight``, ``target`` and the words of all sources before it.

    Targets share ``share`` of all words by weight.  None exceeds ``copies``
    times its source's words; what is cut off there goes to the other sources
    by weight.  The windows here see one row per source.
    """
    by_name, by_ratio = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    earlier = (Window.unboundedPreceding, -1)
    named = (
        docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("words_before", F.coalesce(F.sum("source_size").over(by_name.rowsBetween(*earlier)), F.lit(0)))
        .withColumn("most", F.col("source_size") * copies)
        .withColumn("ratio", F.col("most") / F.col("weight"))
    )
    # Sources fill up in the order of their ratio.  The level rises with each one that does and falls after that.
    full = F.coalesce(F.sum("most").over(by_ratio.rowsBetween(*earlier)), F.lit(0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    levels = named.withColumn("level", (F.sum("source_size").over(everything) * share - full) / open_weight)
    target = F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", "weight", target.alias("target"), "words_before")


def mix(docs: DataFrame, source: str, size: str, identity: list[str], weights=WEIGHTS, share: float = SHARE, copies: int = COPIES, seed: int = 1) -> DataFrame:
    """Add to every row ``source_size``, ``target`` and ``copies``, how often the mix takes it (0 to ``copies``).

    The shuffled order follows a hash of the ``identity`` columns, so reruns
    agree; rows equal in all of them are taken alike.  A null source is a
    source of its own, ordered last.  Rows of no words are taken with their
    neighbours and change no total.  An empty table stays empty.  Columns named
    as an added one are replaced.
    """
    docs = docs.drop(*[c for c in ("source_size", "target", "copies") if c not in (source, size)])
    key = F.xxhash64(F.lit(seed), *identity)
    targets = common.stored(source_targets(docs, source, size, weights, share, copies), "mix-targets")
    queues = common.in_order(
        docs.select(F.col(source).alias("source"), key.alias("key"), F.col(size).alias("size")),
        [F.col("source").asc_nulls_last(), F.col("key")], "mix-queues")
    sent = common.with_running_total(queues, "size", "sent").withColumnRenamed("source", "own")
    # Counted to the middle of the document, so that the cut takes a document if at least half of it lies before.
    words = F.col("sent") - F.col("words_before") + F.col("size") / 2 + F.col("copy") * F.col("source_size")
    copied = (
        sent.join(targets, F.col("own").eqNullSafe(F.col("source")))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
        .select("source", "key", "size", "copy", (words / F.col("weight")).alias("time"))
    )
    timeline = common.in_order(copied, [F.col("time"), F.col("source"), F.col("key")], "mix-timeline")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    taken = common.with_running_total(timeline, "size", "words").filter(F.col("words") + F.col("size") / 2 <= budget)
    # Within a source the copies are taken in key order, so the last key taken tells for every document.
    last = [F.max(F.when(F.col("copy") == c, F.col("key"))).alias(f"last{c}") for c in range(copies)]
    cuts = common.stored(taken.groupBy(F.col("source").alias("cut_source")).agg(*last), "mix-cuts")
    cuts = targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        F.struct(F.col("source").alias("name")).alias("_source"), "source_size", "target", *[f"last{c}" for c in range(copies)])
    times = sum((F.coalesce((F.col("_key") <= F.col(f"last{c}")).cast("int"), F.lit(0)) for c in range(copies)), F.lit(0))
    return (
        docs.select(F.struct("*").alias("_whole"), key.alias("_key"), F.struct(F.col(source).alias("name")).alias("_own"))
        .join(common.stored(cuts, "mix-cuts"), F.col("_own").eqNullSafe(F.col("_source")))
        .select("_whole.*", "source_size", "target", times.alias("copies"))
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix the whole document table, counted in words: how many words of each document the mix takes."""
    docs = common.documents(spark, root).select("doc_id", "source", word_count("text").alias("size"))
    sized = common.stored(docs, "document-sizes")
    return mix(sized, "source", "size", ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
