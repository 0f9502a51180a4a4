"""Column expressions used across the library.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation.  Division uses ``try_divide`` so a zero
divisor gives NULL under ANSI mode, and results that can be ``-0.0`` get
``+ 0.0`` so that equal values also hash equally.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskbeam import schema as S

# Text forms accepted as numbers: an optionally signed run of digits, and a
# decimal with optional point, fraction and exponent.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clear_negative_zero(c: Column) -> Column:
    """Turn -0.0 into 0.0 and leave every other double unchanged."""
    return c + F.lit(0.0)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL for a NULL operand or a zero divisor."""
    num = col_of(numerator).cast("double")
    den = col_of(denominator).cast("double")
    return clear_negative_zero(F.try_divide(num, den))


def age_years(days_birth: str | Column = "DAYS_BIRTH") -> Column:
    """Age in years from a negative day offset: DAYS_BIRTH / -365, no leap-year correction."""
    return clear_negative_zero(col_of(days_birth).cast("double") / F.lit(-365.0))


def age_band(age: str | Column = S.AGE, splits: list[float] = S.AGE_SPLITS) -> Column:
    """Band index of an age: i for [splits[i], splits[i+1]), the last band closed; NULL outside."""
    a = col_of(age)
    expr = None
    last = len(splits) - 2
    for i in range(len(splits) - 1):
        lo, hi = splits[i], splits[i + 1]
        upper = (a <= F.lit(hi)) if i == last else (a < F.lit(hi))
        cond = (a >= F.lit(lo)) & upper
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int")).cast("int")


def is_integer_text(c: Column, bits: int = 32) -> Column:
    """True when the text is a signed integer that fits in ``bits`` bits."""
    target = "int" if bits == 32 else "bigint"
    return c.rlike(INTEGER_PATTERN) & c.try_cast(target).isNotNull()


def is_decimal_text(c: Column) -> Column:
    """True when the text is a decimal number with optional point, fraction and exponent."""
    return c.rlike(DECIMAL_PATTERN)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, rounded down."""
    diff = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return F.floor(diff / F.lit(1_000_000)).cast("bigint")


def unpivot_struct_rows(pairs: list[tuple[str, Column]], name_col: str = "column_name") -> Column:
    """An array of (name, value...) structs to explode into one row per named entry."""
    return F.array(*[F.struct(F.lit(n).alias(name_col), v.alias("v")) for n, v in pairs])
