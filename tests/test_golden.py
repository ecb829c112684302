"""Hand-built cases: the two demo pipelines in eight reports, discovery timeouts, parsing edge cases.

All reports, monitors and topics below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from countersign.operators import accounting as A
from countersign.operators import discovery as D
from countersign.operators import monitors as M
from countersign.operators import regeneration as R
from countersign.operators import routing as X
from countersign.schema import LOG_SCHEMA, MONITOR_SPECS_SCHEMA

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _log(spark, rows):
    """Rows of (msg_id, cluster_id, client_type, topic, group_id, client_id, msg_count[, seconds])."""
    full = []
    for r in rows:
        msg_id, cluster, kind, topic, group, client, count = r[:7]
        ts = T0 + dt.timedelta(seconds=r[7] if len(r) > 7 else 0)
        full.append((msg_id, ts, ts, cluster, cluster, kind, topic, 0, group, client, f"s{msg_id}", count, 0))
    return spark.createDataFrame(full, LOG_SCHEMA)


def _specs(spark, rows):
    return spark.createDataFrame(rows, MONITOR_SPECS_SCHEMA)


DEMO = [
    (1, "east", "PRODUCER", "orders", "g0", "p1", 10),
    (2, "west", "PRODUCER", "orders.replica", "g0", "r1", 9),
    (3, "east", "CONSUMER", "orders", "g1", "c1", 10),
    (4, "west", "PRODUCER", "orders", "g0", "p9", 3),
    (5, "east", "CONSUMER", "in", "g2", "app", 7),
    (6, "east", "PRODUCER", "out1", "g0", "app", 3),
    (7, "east", "PRODUCER", "out2", "g0", "app", 4),
    (8, "", "CONSUMER", "orphan", "g3", "c3", 1),
]
DEMO_SPECS = [
    ("repl", "east:PRODUCER:orders", "west:PRODUCER:orders.replica", "orders.replica=orders"),
    ("split", "east:CONSUMER:in", "east:PRODUCER:out1,east:PRODUCER:out2", "out1=in,out2=in"),
]


def _regenerate(spark, log_rows, spec_rows):
    specs = _specs(spark, spec_rows)
    return R.regenerate_all(_log(spark, log_rows), M.expand_roles(specs), M.expand_mappings(specs))


def test_demo_regeneration(spark):
    out = _regenerate(spark, DEMO, DEMO_SPECS).cache()
    got = sorted((r.msg_id, r.cluster_id, r.client_type, r.topic, r.group_id, r.client_id, r.msg_count)
                 for r in out.collect())
    assert got == [
        (1, "repl", "PRODUCER", "orders", "g0", "p1", 10),
        (2, "repl", "CONSUMER", "orders", "repl", "repl", 9),
        (5, "split", "PRODUCER", "in", "g2", "app", 7),
        (6, "split", "CONSUMER", "in", "split", "split", 3),
        (7, "split", "CONSUMER", "in", "split", "split", 4),
    ]
    assert out.select("session").distinct().count() == 5
    assert out.where(F.col("cluster_name") != F.col("cluster_id")).count() == 0


def test_demo_reconcile(spark):
    rec = {r.monitor: (r.expected, r.actual, r.status)
           for r in A.reconcile(_regenerate(spark, DEMO, DEMO_SPECS), None).collect()}
    assert rec == {"repl": (10, 9, "under"), "split": (7, 7, "ok")}


def test_demo_discovery_labels(spark):
    clients = D.distinct_clients(_log(spark, DEMO)).collect()
    assert len(clients) == 8
    assert {c.label for c in clients if c.topic == "orphan"} == {"CONSUMER:orphan"}


@pytest.mark.parametrize("arrivals,stops_at,found", [
    ([("A", 0), ("B", 10), ("A", 40), ("C", 75), ("A", 106), ("D", 110)], 106, "ABC"),
    ([("A", 0), ("B", 120), ("C", 121), ("D", 122)], 121, "ABC"),
    ([("A", 0), ("B", 20)], None, "AB"),
])
def test_discovery_timeouts(spark, arrivals, stops_at, found):
    rows = [(i + 1, "c", "PRODUCER", name, "", name, 1, sec) for i, (name, sec) in enumerate(arrivals)]
    out = D.bounded_discovery(_log(spark, rows), idle_seconds=30, limit_seconds=120).collect()
    assert "".join(sorted(r.topic for r in out)) == found
    stop_ids = {r.stop_id for r in out}
    want = None if stops_at is None else next(i + 1 for i, (_, s) in enumerate(arrivals) if s == stops_at)
    assert stop_ids == {want}


def test_selectors_are_exact(spark):
    log = [(1, "east", "PRODUCER", "orders", "g", "p", 5)]
    specs = [("m", "east:producer:orders, east:PRODUCER:orders", "", None)]
    assert _regenerate(spark, log, specs).count() == 0


def test_repeated_selector_gives_one_row_and_both_roles_give_two(spark):
    log = [(1, "east", "PRODUCER", "orders", "g", "p", 5), (2, "east", "PRODUCER", "orders", "g", "p", 5)]
    out = _regenerate(spark, log, [("m", "east:PRODUCER:orders,east:PRODUCER:orders",
                                    "east:PRODUCER:orders", None)])
    assert sorted((r.msg_id, r.role) for r in out.collect()) == [
        (1, "sink"), (1, "source"), (2, "sink"), (2, "source")]


@pytest.mark.parametrize("mappings,topic,expected", [
    ("a=b,b=c", "a", "b"),
    ("a=b,a=c", "a", "c"),
    ("a=b=c", "a", "b"),
    (None, "a", "a"),
])
def test_mappings_apply_once_and_last_wins(spark, mappings, topic, expected):
    log = [(1, "east", "PRODUCER", topic, "g", "p", 5)]
    out = _regenerate(spark, log, [("m", f"east:PRODUCER:{topic}", "", mappings)]).collect()
    assert [r.topic for r in out] == [expected]


def test_mapping_from_the_empty_topic(spark):
    specs = _specs(spark, [("m", "", "", "=b,a")])
    assert [(r.from_topic, r.to_topic) for r in M.expand_mappings(specs).collect()] == [("", "b")]


def test_empty_cluster_and_extra_parts(spark):
    log = [(1, "", "CONSUMER", "orphan", "g", "c", 1), (2, "east", "PRODUCER", "a", "g", "p", 2)]
    specs = [("m", ":CONSUMER:orphan,east:PRODUCER:a:b", "", None)]
    assert sorted(r.msg_id for r in _regenerate(spark, log, specs).collect()) == [1, 2]


def test_two_monitors_each_see_every_row(spark):
    log = [(1, "east", "PRODUCER", "orders", "g", "p", 5)]
    specs = [("m1", "east:PRODUCER:orders", "", None), ("m2", "east:PRODUCER:orders", "", None)]
    assert sorted(r.monitor for r in _regenerate(spark, log, specs).collect()) == ["m1", "m2"]


def test_malformed_entries_and_loop_risk_are_quarantined(spark):
    specs = _specs(spark, [
        ("east", "east:PRODUCER:orders,east:PRODUCER", "x:CONSUMER:y,,", "a=,b=c"),
        ("other", "east:CONSUMER:z", "", None),
    ])
    rejects = sorted((r.monitor, r.field, r.position, r.entry) for r in M.monitor_rejects(specs).collect())
    assert rejects == [("east", "mappings", 1, "a="), ("east", "sources", 2, "east:PRODUCER")]
    risky = sorted((r.monitor, r.cluster_id, r.self) for r in
                   M.loop_risk_selectors(M.expand_roles(specs), specs).collect())
    assert risky == [("east", "east", True), ("other", "east", False)]
    safe = M.safe_roles(M.expand_roles(specs), specs).collect()
    assert [(r.monitor, r.cluster_id) for r in safe] == [("east", "x")]


def test_null_payload_is_routed_and_stays_null(spark):
    df = spark.createDataFrame([(1, dt.datetime(2026, 3, 1), "t", None, None)],
                               "record_id long, ts timestamp, topic string, key binary, value string")
    out = X.routed_records(df).collect()
    assert len(out) == 1 and out[0].value is None and out[0].topic in ("t-left", "t-right")
