"""Profiling jobs against their reference SQL, on the small tables and the odd copy."""

from __future__ import annotations

import pytest

from riskbeam.plans import study
from tests.compare import assert_same

CASES = [
    (study.application_row_count, study.APPLICATION_ROW_COUNT_SQL),
    (study.class_distribution, study.CLASS_DISTRIBUTION_SQL),
    (study.target_share_of_total, study.TARGET_SHARE_OF_TOTAL_SQL),
    (study.null_counts, study.NULL_COUNTS_SQL),
    (study.missing_value_report, study.MISSING_VALUE_REPORT_SQL),
    (study.describe_columns, study.DESCRIBE_COLUMNS_SQL),
    (study.numeric_profile_all_columns, study.NUMERIC_PROFILE_ALL_COLUMNS_SQL),
    (study.describe_by_target, study.DESCRIBE_BY_TARGET_SQL),
    (study.sentinel_count, study.SENTINEL_COUNT_SQL),
    (study.sentinel_default_rate, study.SENTINEL_DEFAULT_RATE_SQL),
    (study.sentinel_share_by_income_type, study.SENTINEL_SHARE_BY_INCOME_TYPE_SQL),
    (study.age_band_target_pivot, study.AGE_BAND_TARGET_PIVOT_SQL),
    (study.age_band_default_rate, study.AGE_BAND_DEFAULT_RATE_SQL),
    (study.default_rate_by_category, study.DEFAULT_RATE_BY_CATEGORY_SQL),
    (study.duplicate_application_report, study.DUPLICATE_APPLICATION_REPORT_SQL),
    (study.working_set_first_rows, study.WORKING_SET_FIRST_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
