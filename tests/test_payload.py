"""The splitting app's routing, metering and conservation check."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from countersign.operators import routing as X
from countersign.plans import payload_plans as P
from tests.conftest import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("which", ["small", "odd", "medium"])
def test_random_split_is_complete_and_balanced(spark, request, which):
    folder = request.getfixturevalue(which)
    routed = P.random_split(spark, folder)
    ids = Counter(r[0] for r in spark_rows(routed.select("record_id")))
    assert ids == Counter(r[0] for r in duck_rows(folder, "SELECT record_id FROM payload_records"))
    per = routed.groupBy("topic").agg(F.count("*").alias("n"),
                                      F.count(F.when(F.col("route") == "first", True)).alias("first")).collect()
    for r in per:
        assert abs(r["first"] - r["n"] / 2) <= 2 * math.sqrt(r["n"]) + 1


def test_equal_records_draw_separately(spark):
    # Made-up records: identical key and value under different ids.
    rows = [(i, "t", b"k", "same") for i in range(400)]
    df = spark.createDataFrame(rows, "record_id long, topic string, key binary, value string")
    routes = {r["route"] for r in X.random_split(df).collect()}
    assert routes == {"first", "second"}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_meter_traffic_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(P.meter_traffic(spark, folder), folder, P.METER_TRAFFIC_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_scan_text_topic_keeps_values(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(P.scan_text_topic(spark, folder), folder, P.SCAN_TEXT_TOPIC_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_write_routes_writes_each_record_once(spark, request, which):
    folder = request.getfixturevalue(which)
    out = P.write_routes(spark, folder)
    rows = spark_rows(out)
    src = {r[0]: r for r in duck_rows(folder, "SELECT record_id, topic, key, value, ts FROM payload_records")}
    assert sorted(r[0] for r in rows) == sorted(src)
    for rid, topic, key, value, ts in rows:
        s = src[rid]
        assert topic in (s[1] + "-left", s[1] + "-right")
        assert key == s[2] and ts == s[4]
        assert value == (None if s[3] is None else s[3].encode("utf-8"))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_split_conservation_law(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = P.split_conservation(spark, folder).collect()
    counts = dict(duck_rows(folder, "SELECT topic, count(*) FROM payload_records GROUP BY 1"))
    assert {r["topic"] for r in rows} == set(counts)
    for r in rows:
        assert r["expected"] == r["actual"] == r["first"] + r["second"] == counts[r["topic"]]
        assert r["status"] == "ok" and r["delta"] == 0
