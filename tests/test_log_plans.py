"""Log hygiene, client profiles and approximate aggregates."""

from collections import Counter

import pytest

from countersign.operators.log_quality import deduplicated_log
from countersign.plans import inputs
from countersign.plans import log_plans as P
from tests.conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    (P.duplicate_messages, P.DUPLICATE_MESSAGES_SQL),
    (P.retry_reports, P.RETRY_REPORTS_SQL),
    (P.deduplicated_log, P.DEDUPLICATED_LOG_SQL),
    (P.late_arrivals, P.LATE_ARRIVALS_SQL),
    (P.client_activity, P.CLIENT_ACTIVITY_SQL),
    (P.idle_clients, P.IDLE_CLIENTS_SQL),
    (P.client_churn, P.CLIENT_CHURN_SQL),
    (P.top_clients, P.TOP_CLIENTS_SQL),
    (P.traffic_rollup, P.TRAFFIC_ROLLUP_SQL),
    (P.unpaired_topics, P.UNPAIRED_TOPICS_SQL),
    (P.approx_top_topics, P.APPROX_TOP_TOPICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def test_deduplication_sorts_no_whole_files(spark, small):
    plan = deduplicated_log(inputs.log(spark, small))._jdf.queryExecution().executedPlan().toString()
    before, after = plan.rsplit("Exchange", 1)  # operators are listed from the last to the first
    assert "Aggregate" in before and "Aggregate" not in after and "Sort" not in after


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_distinct_estimates_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    est = {(r[0], r[1]): r[2] for r in spark_rows(P.approx_distinct_clients(spark, folder))}
    exact = {(r[0], r[1]): r[2] for r in duck_rows(folder, P.EXACT_DISTINCT_CLIENTS_SQL)}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n == 0:
            assert est[k] == 0
        else:
            assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_percentiles_within_rank_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r[0]: r[1:] for r in spark_rows(P.approx_count_percentiles(spark, folder))}
    rows = duck_rows(folder, "SELECT DISTINCT msg_id, coalesce(topic, '') AS topic, msg_count FROM monitoring_log")
    per_topic = {}
    for _, topic, count in rows:
        per_topic.setdefault(topic, []).append(count)
    assert got.keys() == per_topic.keys()
    for topic, values in per_topic.items():
        n = len(values)
        counts = Counter(values)
        for p, v in zip((0.5, 0.9, 0.99), got[topic]):
            assert v in counts
            below = sum(c for x, c in counts.items() if x < v)
            at_or_below = below + counts[v]
            assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n, (topic, p, v)
