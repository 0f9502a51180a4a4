"""Request and outcome jobs against their reference SQL and against exact quantiles."""

from __future__ import annotations

import duckdb
import pytest

from riskbeam.plans import arrivals
from tests.compare import assert_same

CASES = [
    (arrivals.dedupe_scoring_requests, arrivals.DEDUPE_SCORING_REQUESTS_SQL),
    (arrivals.latest_request_per_application, arrivals.LATEST_REQUEST_PER_APPLICATION_SQL),
    (arrivals.latest_outcome_per_application, arrivals.LATEST_OUTCOME_PER_APPLICATION_SQL),
    (arrivals.late_request_report, arrivals.LATE_REQUEST_REPORT_SQL),
    (arrivals.outcome_default_rate_by_channel, arrivals.OUTCOME_DEFAULT_RATE_BY_CHANNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_delay_quantiles_within_rank_error(spark, medium):
    got = arrivals.approx_arrival_delay_quantiles(spark, medium).collect()
    delays = duckdb.sql(
        "SELECT channel, (epoch_us(min(received_at)) - epoch_us(any_value(submitted_at))) / 1e6 AS d "
        f"FROM '{medium}/scoring_requests.parquet' GROUP BY request_id, channel").fetchall()
    by = {}
    for ch, d in delays:
        by.setdefault(ch, []).append(d)
    assert {r.channel for r in got} == set(by)
    assert len(got) == 4 * len(by)
    for r in got:
        vals = sorted(by[r.channel])
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks, r
        assert min(abs(k - r.probability * n) for k in ranks) <= 0.001 * n + 1, r
