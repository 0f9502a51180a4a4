"""Shard documents along a Hilbert curve through their metadata.

Each dimension is cut into cells of about equal row counts.  The Hilbert curve
visits the cells so that neighbours on it are neighbours in every dimension;
rows sorted by their place on the curve and cut into runs therefore give files
with narrow ranges of all dimensions at once, which readers can skip by their
minimum and maximum values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbeam.llm import common
from riskbeam.operators.ranks import values_at

SHARDS = 24
CELL_BITS = 5
#: Relative rank error of the cell limits is one in so many rows.
LIMIT_ACCURACY = 10_000


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer points (rows of ``cells``, each coordinate below ``2**bits``)."""
    x = cells.T.astype(np.int64).copy()
    top = 1 << (bits - 1)
    # From the axes to the transposed index: undo the reflections and exchanges of each level, coarse to fine.
    q = top
    while q > 1:
        for i in range(len(x)):
            set_ = (x[i] & q) > 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(set_, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | axis >> bit & 1
    return index


def _cells(df: DataFrame, name: str, bits: int) -> tuple[Column, np.ndarray]:
    """A number in the order of a column, and the limits between its cells in those numbers.

    A text's number is how many of the exact limits lie below it, so texts that begin alike are told apart.
    """
    if isinstance(df.schema[name].dataType, T.StringType):
        texts = df.select(F.lit(name).alias("name"), F.col(name).alias("value")).filter(F.col(name).isNotNull())
        cuts = values_at(texts, [(i, 1 << bits) for i in range(1, 1 << bits)]).get(name, [])
        below = sum((F.when(F.col(name) > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
        return F.when(F.col(name).isNotNull(), below).cast("double"), np.arange((1 << bits) - 1, dtype=float)
    number = F.col(name).cast("double")
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    limits = df.agg(F.percentile_approx(number, shares, LIMIT_ACCURACY)).first()[0]
    return number, np.array(limits or [], float)


def hilbert_shards(df: DataFrame, dimensions: list[str], tie: str, shards: int = SHARDS, bits: int = CELL_BITS) -> DataFrame:
    """Store the rows in curve order and add ``shard`` and ``slot``, the place in the shard from 0.

    Shards are runs of the curve whose row counts differ by one at most.  Rows
    of one cell are ordered by ``tie``.  A null dimension lies in the first
    cell; repeated rows are kept; an empty table has no shards; a column named
    ``shard`` or ``slot`` is replaced.
    """
    df = df.drop("shard", "slot")
    columns, limits = zip(*[_cells(df, d, bits) for d in dimensions])

    @F.pandas_udf("long")
    def place(numbers: pd.DataFrame) -> pd.Series:
        cells = [np.where(v.isna(), 0, np.searchsorted(cuts, v.to_numpy(float), "left")) for (_, v), cuts in zip(numbers.items(), limits)]
        return pd.Series(curve_index(np.stack(cells, 1), bits))

    numbers = F.struct(*[c.alias(f"d{i}") for i, c in enumerate(columns)])
    ordered = common.in_order(df.withColumn("_curve", place(numbers)), [F.col("_curve"), F.col(tie)], "hilbert-shards")
    rows = ordered.count()
    rank = F.col("_row") + F.col("_before")
    ranked = ordered.join(common.partition_offsets(ordered, _before=F.count("*")), "_part").withColumn("_rank", rank)
    sharded = ranked.withColumn("shard", F.floor(F.col("_rank") * shards / max(rows, 1)).cast("int"))
    first = F.ceil(F.col("shard") * F.lit(rows) / shards)
    return sharded.withColumn("slot", F.col("_rank") - first).select(*df.columns, "shard", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The whole document table in 24 shards along source, language and length, with size and checksum of each text."""
    docs = common.documents(spark, root, "doc_id", "text", "source", "lang", "n_chars")
    text = F.coalesce("text", F.lit(""))
    return hilbert_shards(docs, ["source", "lang", "n_chars"], "doc_id").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
