"""Repair of incoming rows before scoring: known spellings for categories, medians for missing numbers.

Distinct values are few beside the rows, so spellings are normalized once for
each value.  Medians are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbeam import schema as S
from riskbeam.operators.encoding import value_counts
from riskbeam.operators.quality import normalize_spelling
from riskbeam.operators.ranks import values_at

#: The 36 columns that a request shares with the training table.
REQUEST_COLUMNS = [c for c in S.LAYOUT_COLUMNS if c != S.TARGET]
REPAIRED_NUMBERS = [c for c in S.NUMERIC_COLUMNS if c != S.TARGET]


def is_number(c: str) -> Column:
    """Neither NULL nor NaN."""
    known = F.col(c).isNotNull()
    return known & ~F.isnan(c) if c in S.DOUBLE_COLUMNS else known


def lower_medians(df: DataFrame, cols: list[str] = REPAIRED_NUMBERS) -> dict[str, float]:
    """For each column the smallest value that at least half of its values don't exceed.

    NULL, NaN and the employment sentinel are no values; a column without values is left out.
    """
    def value(c: str) -> Column:
        known = is_number(c) & (F.col(c) != S.EMPLOYMENT_SENTINEL) if c == "DAYS_EMPLOYED" else is_number(c)
        return F.when(known, F.col(c).cast("double"))

    cells = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), value(c).alias("value")) for c in cols])))
    medians = values_at(cells.filter(F.col("value").isNotNull()), [(1, 2)])
    return {name: values[0] for name, values in medians.items()}


def known_spellings(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Stored request values that the model knows in another spelling: ``column_name``, ``value``, ``known``.

    ``known`` is the training value of the same normalized form with the lowest code.
    """
    trained = dictionary.withColumn("form", normalize_spelling("value")).groupBy("column_name", "form").agg(
        F.min_by("value", "code").alias("known"))
    asked = value_counts(requests).withColumn("form", normalize_spelling("value"))
    return asked.join(trained, ["column_name", "form"]).filter(F.col("known") != F.col("value")).select("column_name", "value", "known")


def repair(requests: DataFrame, spellings: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Apply spellings and medians, and add ``repaired``: the columns that changed, in layout order.

    A category without a known spelling, and a missing number of a column without a median, stay as stored.
    """
    fixed, changed = requests, {}
    for c in S.ENCODED_COLUMNS:
        known = spellings.filter(F.col("column_name") == c).select(F.col("value").alias(c), F.col("known").alias(f"_known_{c}"))
        fixed = fixed.join(known, c, "left")
        changed[c] = F.col(f"_known_{c}")
    for c, median in medians.items():
        kind: T.DataType = S.LAYOUT_TYPES[c]
        changed[c] = F.when(~is_number(c), F.lit(median).cast(kind))
    names = F.array_compact(F.array(*[F.when(changed[c].isNotNull(), F.lit(c)) for c in REQUEST_COLUMNS if c in changed]))
    others = [F.col(c) for c in requests.columns if c not in changed]
    values = [F.coalesce(v, F.col(c)).alias(c) for c, v in changed.items()]
    return fixed.select(*others, *values, names.alias("repaired")).select(*requests.columns, "repaired")
