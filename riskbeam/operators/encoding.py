"""Category dictionaries and the model's feature layout.

A dictionary is one grouped count over all encoded columns at once; its size
is the number of distinct category values, not the number of rows.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbeam import schema as S

REPAIRED_DAYS_EMPLOYED = "DAYS_EMPLOYED_REPAIRED"


def value_counts(df: DataFrame, cols: list[str] = S.ENCODED_COLUMNS) -> DataFrame:
    """(column_name, value, count) of every non-NULL value of the columns, in one aggregation."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]))
    return df.select(pairs.alias("p")).select("p.*").filter(F.col("value").isNotNull()).groupBy(
        "column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def index_dictionary(df: DataFrame, cols: list[str] = S.ENCODED_COLUMNS) -> DataFrame:
    """Codes by frequency: 0 for the most frequent value, ties by ascending code points.

    The window runs over the counted values only, partitioned by column.
    """
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value"))
    return value_counts(df, cols).withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def slot_names(labels: dict[str, list[str]]) -> list[str]:
    """Name of every slot of the assembled feature vector, in order; one-hot slots are column=value."""
    names = list(S.RAW_NUMERIC_FEATURES) + list(S.INDEXED_COLUMNS)
    for c in S.ONE_HOT_COLUMNS:
        names += [f"{c}={v}" for v in labels[c][:-1]]
    return names + list(S.DERIVED_FEATURES)


def assembler_inputs() -> list[str]:
    """Columns the vector assembler reads, in slot order."""
    raw = [REPAIRED_DAYS_EMPLOYED if c == "DAYS_EMPLOYED" else c for c in S.RAW_NUMERIC_FEATURES]
    return raw + [f"{c}_Index" for c in S.INDEXED_COLUMNS] + [f"{c}_Vec" for c in S.ONE_HOT_COLUMNS] + list(
        S.DERIVED_FEATURES)


def index_categories(df: DataFrame, cols: list[str] = S.ENCODED_COLUMNS, handle_invalid: str = "error"):
    """Code string columns as ``<col>_Index``, 0 for the most frequent value; returns (frame, fitted indexer).

    One multi-column indexer counts all columns in a single pass.
    """
    model = StringIndexer(inputCols=cols, outputCols=[f"{c}_Index" for c in cols], stringOrderType="frequencyDesc",
                          handleInvalid=handle_invalid).fit(df)
    return model.transform(df), model


def one_hot(df: DataFrame, cols: list[str] = S.ONE_HOT_COLUMNS, drop_last: bool = True):
    """One-hot vectors ``<col>_Vec`` of indexed columns; with ``drop_last`` the rarest value is all zeros."""
    model = OneHotEncoder(inputCols=[f"{c}_Index" for c in cols], outputCols=[f"{c}_Vec" for c in cols],
                          dropLast=drop_last).fit(df)
    return model.transform(df), model


def bucketize(df: DataFrame, col: str = S.AGE, splits: list[float] = S.AGE_SPLITS, out: str = S.AGE_BAND,
              handle_invalid: str = "error") -> DataFrame:
    """Band index of ``col`` by ``splits`` (last band closed) with Spark's bucketizer."""
    return Bucketizer(inputCol=col, outputCol=out, splits=splits, handleInvalid=handle_invalid).transform(df)


def assemble_features(df: DataFrame, cols: list[str] | None = None, out: str = "features",
                      handle_invalid: str = "error") -> DataFrame:
    """Concatenate numeric, Boolean and vector columns into one vector; a Boolean becomes 0 or 1."""
    return VectorAssembler(inputCols=cols or assembler_inputs(), outputCol=out,
                           handleInvalid=handle_invalid).transform(df)
