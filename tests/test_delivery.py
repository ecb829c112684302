"""Reconciliation and the reports derived from it."""

import pytest

from countersign.plans import delivery_plans as P
from tests.conftest import assert_same_rows

CASES = [
    (P.reconcile, P.RECONCILE_HOURLY_SQL),
    (P.cumulative_delivery, P.CUMULATIVE_DELIVERY_SQL),
    (P.loss_incidents, P.LOSS_INCIDENTS_SQL),
    (P.delivery_sla, P.DELIVERY_SLA_SQL),
    (P.group_consumption, P.GROUP_CONSUMPTION_SQL),
    (P.topic_throughput, P.TOPIC_THROUGHPUT_SQL),
    (P.replication_delivery, P.REPLICATION_DELIVERY_SQL),
    (P.replication_audit, P.REPLICATION_AUDIT_SQL),
    (P.split_audit, P.SPLIT_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)
