"""Property tests over generated logs and monitor specs (all generated data is made up)."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countersign.operators import accounting as A
from countersign.operators import monitors as M
from countersign.operators import regeneration as R
from countersign.operators import routing as X
from countersign.schema import LOG_SCHEMA, MONITOR_SPECS_SCHEMA
from countersign.sources import codec

CLUSTERS = ["east", "west", ""]
TYPES = ["PRODUCER", "CONSUMER", ""]
TOPICS = ["a", "b", "a.replica", "A"]
T0 = dt.datetime(2026, 3, 1)

reports = st.lists(st.tuples(
    st.integers(1, 40),                   # msg_id (repeats allowed)
    st.integers(0, 4 * 3600),             # seconds after T0
    st.sampled_from(CLUSTERS + [None]),
    st.sampled_from(TYPES),
    st.sampled_from(TOPICS),
    st.integers(0, 50),                   # msg_count
), min_size=1, max_size=30)

selector = st.builds(lambda c, t, p: f"{c}:{t}:{p}", st.sampled_from(CLUSTERS), st.sampled_from(TYPES[:2]),
                     st.sampled_from(TOPICS))
mapping = st.builds(lambda a, b: f"{a}={b}", st.sampled_from(TOPICS), st.sampled_from(TOPICS))
specs = st.lists(st.tuples(
    st.lists(selector, max_size=3).map(",".join),
    st.lists(selector, max_size=3).map(",".join),
    st.lists(mapping, max_size=2).map(",".join),
), min_size=1, max_size=3)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frames(spark, rows, spec_rows):
    log = spark.createDataFrame(
        [(m, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s), c, c, t, p, 0, "g", "cl", f"s{m}", n, 1)
         for m, s, c, t, p, n in rows], LOG_SCHEMA)
    sp = spark.createDataFrame([(f"m{i}", *r) for i, r in enumerate(spec_rows)], MONITOR_SPECS_SCHEMA)
    return log, sp


@SETTINGS
@given(rows=reports, spec_rows=specs)
def test_regeneration_is_sources_plus_sinks_and_keeps_counts(spark, rows, spec_rows):
    log, sp = _frames(spark, rows, spec_rows)
    roles, mappings = M.expand_roles(sp), M.expand_mappings(sp)
    out = R.regenerate_all(log, roles, mappings).cache()
    n_src = R.select_sources(log, roles).count()
    n_snk = R.select_sinks(log, roles).count()
    assert out.count() == n_src + n_snk
    kept = ["msg_id", "ts", "partition_id", "msg_count", "total_bytes"]
    src = Counter(tuple(r) for r in R.select_sources(log, roles).select("monitor", *kept).collect())
    assert src == Counter(tuple(r) for r in out.where("role = 'source'").select("monitor", *kept).collect())
    # The whole run is the union of single-monitor runs.
    per_monitor = Counter()
    for (name,) in sp.select("monitor").collect():
        one = sp.where(F.col("monitor") == name)
        per_monitor.update(tuple(r) for r in R.regenerate_all(log, M.expand_roles(one), M.expand_mappings(one))
                           .drop("session").collect())
    assert per_monitor == Counter(tuple(r) for r in out.drop("session").collect())


@SETTINGS
@given(rows=reports, spec_rows=specs, parts=st.integers(1, 5))
def test_reconcile_does_not_depend_on_partitioning(spark, rows, spec_rows, parts):
    log, sp = _frames(spark, rows, spec_rows)
    roles, mappings = M.expand_roles(sp), M.expand_mappings(sp)
    a = A.reconcile(R.regenerate_all(log, roles, mappings)).collect()
    b = A.reconcile(R.regenerate_all(log.repartition(parts), roles, mappings)).collect()
    assert Counter(tuple(r) for r in a) == Counter(tuple(r) for r in b)


@SETTINGS
@given(ids=st.lists(st.integers(0, 10**12), min_size=1, max_size=60, unique=True))
def test_branches_partition_the_input(spark, ids):
    df = spark.createDataFrame([(i, "t", None, None) for i in ids], "record_id long, topic string, key binary, value string")
    routed = X.random_split(df).collect()
    assert sorted(r.record_id for r in routed) == sorted(ids)
    assert {r.route for r in routed} <= {"first", "second"}


texts = st.one_of(st.none(), st.text(max_size=20))


@SETTINGS
@given(rows=st.lists(st.tuples(texts, texts, st.sampled_from(TYPES + ["OTHER", None]), texts,
                               st.integers(-(2**63), 2**63 - 1), st.integers(-(2**31), 2**31 - 1),
                               st.integers(-(10**12), 10**13)), min_size=1, max_size=15))
def test_decode_undoes_encode(spark, rows):
    data = [(i, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms), None, c, nm, t, tp, part, None, None, None,
             cnt, None) for i, (c, nm, t, tp, cnt, part, ms) in enumerate(rows)]
    log = spark.createDataFrame(data, LOG_SCHEMA)
    for r, src in zip(sorted(codec.encode_messages(log).collect(), key=lambda r: r.msg_id), data):
        d = codec.decode_report(bytes(r.value))
        assert d["cluster_id"] == (src[3] or "") and d["cluster_name"] == (src[4] or "")
        assert d["client_type"] == (src[5] if src[5] in ("PRODUCER", "CONSUMER") else "")
        assert d["topic"] == (src[6] or "") and d["partition_id"] == src[7] and d["msg_count"] == src[11]
        micros = (src[1] - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        assert d["millis"] == micros // 1000
