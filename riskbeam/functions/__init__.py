"""Column expressions shared by the operators: safe ratios, ages, bands, number checks."""

from riskbeam.functions.expressions import (
    age_band,
    age_years,
    clear_negative_zero,
    is_decimal_text,
    is_integer_text,
    safe_ratio,
    seconds_between,
    utc_day,
    utc_month,
)

__all__ = [
    "age_band",
    "age_years",
    "clear_negative_zero",
    "is_decimal_text",
    "is_integer_text",
    "safe_ratio",
    "seconds_between",
    "utc_day",
    "utc_month",
]
