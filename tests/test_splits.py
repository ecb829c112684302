"""Suggested split monitors against a comparison of all triples."""

import datetime as dt
import random

import duckdb
import pytest

from countersign.operators import splits
from countersign.plans import anomaly_plans as P
from countersign.schema import LOG_SCHEMA
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_same_as_a_comparison_of_all_triples(spark, which):
    assert_same_rows(P.split_suggestions(spark, data_dir(which)), data_dir(which), P.SPLIT_SUGGESTIONS_SQL)


def test_splits_under_unrelated_names_and_near_the_limits(spark, tmp_path):
    # Made-up reports: random series, and outputs that share out an input with more or less error.
    rng, rows, start = random.Random(9), [], dt.datetime(2026, 3, 1)

    def report(kind, group, topic, hour, n, cluster="c"):
        ts = start + dt.timedelta(hours=hour)
        rows.append((len(rows), ts, ts, cluster, "c", kind, topic, 0, group, "p", "s", n, 0))

    for k in range(12):
        share, error = rng.choice([0.02, 0.12, 0.3, 0.5]), rng.choice([0, 0.08, 0.1, 0.12])
        for hour in range(rng.choice([1, 5, 40])):
            n = rng.randint(0, 400) * 10 ** rng.randint(0, 2)
            part = int(n * share)
            report("CONSUMER", "readers", f"in{k}", hour, n, None if k == 3 else "c")
            report("PRODUCER", None, f"a{k}", hour, part, None if k == 3 else "c")
            report("PRODUCER", "", f"z{k}", hour, n - part + int(n * error) * rng.choice([1, -1]), None if k == 3 else "c")
    rows += rng.sample(rows, 50)  # redelivered
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    log.write.parquet(f"{tmp_path}/log")
    duckdb.sql(f"COPY (SELECT * FROM read_parquet('{tmp_path}/log/*.parquet')) TO '{tmp_path}/monitoring_log.parquet'")
    found = splits.split_suggestions(log)
    assert found.count() >= 3
    assert_same_rows(found, str(tmp_path), P.SPLIT_SUGGESTIONS_SQL)


def test_candidates_that_fit_by_the_day_only_are_dropped_early(spark):
    # Made-up volumes: one app writes what it reads in the same hour, the other an hour later.
    flows = [("c", group, topic, hour + late, n) for hour in range(0, 300, 2) for k, late in (("a", 0), ("b", 1))
             for group, topic, n, late in (("g", f"{k}-in", 100, 0), ("", f"{k}-1", 60, late), ("", f"{k}-2", 40, late))]
    flows = spark.createDataFrame(flows, "cluster_id string, group_id string, topic string, hour long, records long")
    triples = [("c", "g", f"{k}-in", 15000, f"{k}-1", f"{k}-2") for k in "ab"]
    triples = spark.createDataFrame(triples, "cluster_id string, group_id string, topic string, total long, larger string, smaller string")
    assert [r.topic for r in splits.closer_candidates(triples, flows).collect()] == ["a-in"]


def test_an_empty_log(spark):
    assert splits.split_suggestions(spark.createDataFrame([], LOG_SCHEMA)).collect() == []
