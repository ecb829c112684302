"""Selection, mapping, rewriting and regeneration of monitored reports."""

import pytest
from pyspark.sql import functions as F

from countersign.plans import regeneration_plans as P
from countersign.schema import LOG_COLUMNS
from tests.conftest import assert_same_rows

CASES = [
    (P.select_sources, P.SELECT_SOURCES_SQL),
    (P.select_sinks, P.SELECT_SINKS_SQL),
    (P.map_topic, P.MAP_TOPIC_SQL),
    (P.match_audit, P.MATCH_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_regenerate_all_without_sessions(spark, request, which):
    folder = request.getfixturevalue(which)
    df = P.regenerate_all(spark, folder)
    cols = [c for c in df.columns if c != "session"]
    assert_same_rows(df, folder, P.REGENERATE_ALL_WITHOUT_SESSION_SQL, cols)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sessions_are_fresh(spark, request, which):
    folder = request.getfixturevalue(which)
    sessions = P.fresh_session(spark, folder).cache()
    n = sessions.count()
    assert n > 0
    assert sessions.where(F.col("session").isNull()).count() == 0
    assert sessions.select("session").distinct().count() == n
    log_sessions = spark.read.parquet(f"{folder}/monitoring_log.parquet").select("session")
    assert sessions.join(log_sessions, "session", "left_semi").count() == 0


def test_as_source_and_sink_add_up_to_regenerate_all(spark, small):
    whole = P.regenerate_all(spark, small)
    src = P.as_source(spark, small)
    snk = P.as_sink(spark, small)
    assert src.count() + snk.count() == whole.count()
    assert src.where(F.col("client_type") != "PRODUCER").count() == 0
    assert snk.where((F.col("client_id") != F.col("monitor")) | (F.col("group_id") != F.col("monitor"))).count() == 0
    assert set(src.columns) == {"monitor", *LOG_COLUMNS}


def test_regenerate_one_monitor_is_a_slice(spark, small):
    whole = P.regenerate_all(spark, small).where(F.col("monitor") == "replication-core").drop("session")
    one = P.regenerate(spark, small).drop("session")
    assert sorted(whole.collect()) == sorted(one.collect())
    assert P.regenerate(spark, small, "no-such-monitor").count() == 0


def test_chained_passes(spark, small):
    out = P.chained_regeneration(spark, small, max_passes=3).cache()
    first = out.where("pass = 1").drop("pass", "session")
    whole = P.regenerate_all(spark, small).drop("session")
    assert sorted(first.collect()) == sorted(whole.collect())
    # A selector naming another monitor's cluster picks up that output next pass.
    assert out.where("pass = 2").count() > 0
