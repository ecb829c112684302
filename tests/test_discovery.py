"""Client discovery, labels and role assignment."""

import random

import pytest
from pyspark.sql import functions as F

from countersign.operators import discovery as D
from countersign.plans import discovery_plans as P
from tests.conftest import assert_same_rows

CASES = [
    (P.client_label, P.CLIENT_LABEL_SQL),
    (P.distinct_clients, P.DISTINCT_CLIENTS_SQL),
    (P.new_clients, P.NEW_CLIENTS_SQL),
    (P.bounded_discovery, P.BOUNDED_DISCOVERY_SQL),
    (P.assign_roles, P.ASSIGN_ROLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_ignored_choices(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(P.ignored_choices(spark, folder), folder, P.IGNORED_CHOICES_SQL)


def _made_up_log(spark, rows):
    return spark.createDataFrame(rows, "msg_id long, topic string, seconds long").select(
        "msg_id", "topic", F.lit("c").alias("cluster_id"), F.lit("PRODUCER").alias("client_type"), F.timestamp_seconds("seconds").alias("arrival_ts"))


@pytest.mark.parametrize("seed,idle,limit", [(1, 12, None), (2, 90, 150), (3, None, None)])
def test_growing_ranges_find_the_stopping_row(spark, seed, idle, limit):
    rng = random.Random(seed)
    rows, second = [], 0
    for i in range(300):
        second += rng.randint(-1, 3)
        rows.append((5 * i, f"t{min(int(rng.expovariate(0.1)), i)}", second))
    seen, reset, stop = {}, 0, None
    for msg_id, topic, second in rows:
        if topic not in seen:
            seen[topic], reset = msg_id, second
        if idle and second - reset > idle or limit and second - rows[0][2] > limit:
            stop = msg_id
            break
    assert (stop is None) == (idle is None)
    found = D.bounded_discovery(_made_up_log(spark, rows), idle, limit, first_ids=20).collect()
    assert {r.topic: r.first_id for r in found} == seen and len(found) == len(seen)
    assert {r.stop_id for r in found} == {stop}


def test_discovery_does_not_read_beyond_the_range_that_stops_it(spark):
    log = _made_up_log(spark, [(i, f"t{i % 4}", i) for i in range(500)])
    log = log.withColumn("topic", F.when(F.col("msg_id") >= 90, F.raise_error(F.lit("read too far"))).otherwise(F.col("topic")))
    found = D.bounded_discovery(log, idle_seconds=30, limit_seconds=120, first_ids=10).collect()
    assert {r.stop_id for r in found} == {34} and len(found) == 4
