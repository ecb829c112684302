"""Monitor definitions: expansion, rejects and configuration reports."""

import pytest

from countersign.plans import monitor_plans as P
from tests.conftest import assert_same_rows

CASES = [
    (P.expand_roles, P.EXPAND_ROLES_SQL),
    (P.expand_mappings, P.EXPAND_MAPPINGS_SQL),
    (P.monitor_rejects, P.MONITOR_REJECTS_SQL),
    (P.loop_risk_monitors, P.LOOP_RISK_SQL),
    (P.topic_lineage, P.TOPIC_LINEAGE_SQL),
    (P.monitor_topic_coverage, P.MONITOR_TOPIC_COVERAGE_SQL),
    (P.shared_clients, P.SHARED_CLIENTS_SQL),
    (P.near_miss_selectors, P.NEAR_MISS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)
