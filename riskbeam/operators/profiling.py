"""Profiles of the application table: counts, class balance, missing values, summaries, cohorts.

Every report is a single aggregation pass; per-column results are computed
side by side in one ``agg`` and only then turned into rows, so the table is
scanned once however many columns are profiled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbeam import schema as S


def _rows(named: list[tuple[str, list[Column]]], fields: list[str], name_col: str = "column_name") -> Column:
    """``inline`` argument turning per-column aggregates of one row into one row per column."""
    return F.inline(F.array(*[
        F.struct(F.lit(n).alias(name_col), *[v.alias(f) for v, f in zip(vals, fields)]) for n, vals in named
    ]))


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def stored_and_distinct(df: DataFrame, key: str = S.ID) -> DataFrame:
    """Rows as stored and distinct keys, in one pass."""
    return df.agg(F.count(F.lit(1)).alias("stored_rows"), F.count_distinct(key).alias("applications"))


def class_distribution(df: DataFrame, col: str = S.TARGET) -> DataFrame:
    """Count per class, NULL its own class, and the class's percentage of all rows.

    The total is a window over the grouped counts, which hold one row per class.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("percentage", F.col("count") * F.lit(100.0) / total)


SHARE_OF_TOTAL_SQL = """
SELECT TARGET AS target, count(*) AS count, 100D * count(*) / sum(count(*)) OVER () AS percentage
FROM {view}
GROUP BY TARGET
"""


def share_of_total(df: DataFrame, view: str = "loan_applications_view") -> DataFrame:
    """Class counts and their share of the total, queried through a named SQL view."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(SHARE_OF_TOTAL_SQL.format(view=view))


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row with each column's NULL count; NaN, empty text and sentinels are values."""
    cols = cols or df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def missing_report(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: NULL count and percentage of rows (NULL for an empty table)."""
    cols = cols or df.columns
    one = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return one.select(
        _rows([(c, [F.col(c)]) for c in cols], ["null_count"]), F.col("_n")
    ).select(
        "column_name", "null_count",
        F.try_divide(F.col("null_count") * F.lit(100.0), F.col("_n").cast("double")).alias("null_percent"),
    )


def _spread(x: Column) -> Column:
    """Sample standard deviation; exactly 0 for equal values, whose partial means may differ by rounding."""
    equal = (F.max(x).cast("double") - F.min(x).cast("double") == 0) & (F.count(x) > 1)
    return F.when(equal, F.lit(0.0)).otherwise(F.stddev_samp(x))


def _stats(c: Column) -> list[Column]:
    x = c.cast("double")
    return [F.count(x), F.avg(x), _spread(x), F.min(x), F.max(x)]


STAT_FIELDS = ["count", "mean", "stddev", "min", "max"]


def describe_columns(df: DataFrame, cols: dict[str, Column] | list[str]) -> DataFrame:
    """Non-null count, mean, sample standard deviation, min and max per column, as numbers.

    ``stddev_samp`` is NULL below two values, and every statistic but the count
    is NULL for a column without values.
    """
    named = cols if isinstance(cols, dict) else {c: F.col(c) for c in cols}
    return df.select(_rows([(n, _stats(c)) for n, c in named.items()], STAT_FIELDS))


def _long_numbers(df: DataFrame, cols: list[str], keep: list[str] = ()) -> DataFrame:
    """One (kept columns..., column_name, x) row per row and column, x the value as a double."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
                                for c in cols]))
    return df.select(*keep, pairs.alias("p")).select(*keep, "p.*")


def numeric_profile(df: DataFrame, cols: list[str] = S.NUMERIC_COLUMNS) -> DataFrame:
    """Count, NULL count, mean, spread, min and max of every numeric column, raw values.

    The columns are unpivoted and grouped by name: six small aggregates per
    group keep the aggregation inside generated code, where one row holding
    every column's statistics would be too wide for it.  Partial aggregation
    still reduces each task to one row per column before the shuffle.
    """
    x = F.col("x")
    profiled = _long_numbers(df, cols).groupBy("column_name").agg(
        F.count(x).alias("count"), F.count_if(x.isNull()).alias("nulls"), F.avg(x).alias("mean"),
        _spread(x).alias("stddev"), F.min(x).alias("min"), F.max(x).alias("max"))
    # A table without rows still has a row for each column.
    named = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, cols))).alias("column_name"))
    return named.join(F.broadcast(profiled), "column_name", "left").fillna(0, ["count", "nulls"])


def describe_by_class(df: DataFrame, cols: list[str], target: str = S.TARGET) -> DataFrame:
    """describe_columns of each column within each class of ``target``, in one grouped pass."""
    x = F.col("x")
    return _long_numbers(df, cols, [target]).groupBy("column_name", target).agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), _spread(x).alias("stddev"),
        F.min(x).alias("min"), F.max(x).alias("max"))


def sentinel_count(df: DataFrame, col: str = "DAYS_EMPLOYED", value: int = S.EMPLOYMENT_SENTINEL) -> DataFrame:
    return df.agg(F.count_if(F.col(col) == F.lit(value)).alias("sentinel_rows"))


def sentinel_default_rate(df: DataFrame, col: str = "DAYS_EMPLOYED", value: int = S.EMPLOYMENT_SENTINEL,
                          target: str = S.TARGET) -> DataFrame:
    """Default rate of the sentinel cohort and of the others; rows with NULL value or target are left out.

    An empty cohort has no group and so no row.
    """
    known = df.filter(F.col(col).isNotNull() & F.col(target).isNotNull())
    return known.groupBy((F.col(col) == F.lit(value)).alias("is_sentinel")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col(target) == 1).alias("defaults"),
        (F.avg(F.col(target).cast("double")) * F.lit(100.0)).alias("default_rate_pct"),
    )


def sentinel_share(df: DataFrame, by: str = "NAME_INCOME_TYPE", col: str = "DAYS_EMPLOYED",
                   value: int = S.EMPLOYMENT_SENTINEL) -> DataFrame:
    """Share of rows carrying the sentinel within each value of ``by``, NULL its own value."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col(col) == F.lit(value)).alias("sentinel_rows"),
        F.count_if(F.col(col).isNull()).alias("null_rows"),
    ).withColumn("sentinel_share", F.col("sentinel_rows") / F.col("applications"))


def pivot_counts(df: DataFrame, row: str, col: str = S.TARGET, values: list | None = None,
                 prefix: str = "target_") -> DataFrame:
    """Counts by ``row`` with one column per value of ``col``; an empty cell is NULL.

    Passing ``values`` spares Spark the extra job that discovers them; without it every value gets a column.
    """
    pivoted = df.groupBy(row).pivot(col, values).count()
    return pivoted.select(row, *[F.col(f"`{v}`").alias(f"{prefix}{v}") for v in pivoted.columns[1:]])


def band_default_rate(df: DataFrame, band: str = S.AGE_BAND, target: str = S.TARGET) -> DataFrame:
    """Applications, defaults, default rate and share of all counted rows per band (NULL its own band)."""
    grouped = df.groupBy(band).agg(
        F.count(F.lit(1)).alias("applications"), F.count_if(F.col(target) == 1).alias("defaults")
    )
    total = F.sum("applications").over(Window.partitionBy(F.lit(0)))
    return grouped.select(
        band, "applications", "defaults",
        (F.col("defaults") / F.col("applications")).alias("default_rate"),
        (F.col("applications") / total).alias("share"),
    )


def default_rate_by_value(df: DataFrame, cols: list[str], target: str = S.TARGET) -> DataFrame:
    """Default rate per (column, value) over many columns in one aggregation.

    Each row is unpivoted into one (column, value) pair per column and the
    pairs are counted; partial aggregation collapses them before the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    exploded = df.select(F.explode(pairs).alias("p"), F.col(target).alias("_t"))
    return exploded.groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value")).agg(
        F.count(F.lit(1)).alias("applications"), F.count_if(F.col("_t") == 1).alias("defaults")
    ).withColumn("default_rate", F.col("defaults") / F.col("applications"))
