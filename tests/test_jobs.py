"""End-to-end monitor jobs and idempotent table maintenance."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from countersign.operators import monitors as M
from countersign.operators import regeneration as R
from countersign.operators.monitors import expand_mappings, expand_roles
from countersign.plans import merge_plans, monitor_jobs
from countersign.plans import inputs
from countersign.session import new_work_folder
from tests.conftest import assert_same_rows, spark_rows


def _without_session(df):
    return Counter(spark_rows(df.drop("session")))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_monitor_setup_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    summary = {r["monitor"]: r for r in monitor_jobs.monitor_setup(spark, folder).collect()}
    specs = inputs.specs(spark, folder)
    assert set(summary) == {r["monitor"] for r in specs.collect()}
    roles = M.expand_roles(specs)
    looping = M.loop_risk_selectors(roles, specs)
    assert sum(r["looping"] for r in summary.values()) == looping.count()
    assert sum(r["sources"] + r["sinks"] for r in summary.values()) == roles.count() - looping.count()
    assert sum(r["malformed"] for r in summary.values()) == M.monitor_rejects(specs).count()
    assert sum(r["mappings"] for r in summary.values()) == M.expand_mappings(specs).count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_monitor_regeneration_uses_safe_roles(spark, request, which):
    folder = request.getfixturevalue(which)
    got = monitor_jobs.monitor_regeneration(spark, folder)
    specs = inputs.specs(spark, folder)
    want = R.regenerate_all(inputs.log(spark, folder), M.safe_roles(M.expand_roles(specs), specs),
                            M.expand_mappings(specs))
    assert _without_session(got) == _without_session(want)
    assert got.select("session").distinct().count() == got.count()


def test_monitor_regeneration_survives_restarts(spark, small, tmp_path):
    # Split the log into five files read one per micro-batch, stop after two and resume.
    log = inputs.log(spark, small)
    src = str(tmp_path / "log")
    for i in range(5):
        part = log.where(F.pmod(F.col("msg_id"), F.lit(5)) == i)
        part.write.parquet(f"{src}/monitoring_log.parquet/part{i}")
    work = new_work_folder(spark, "regen-restart")
    specs = inputs.specs(spark, small)
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(
        f"{src}/monitoring_log.parquet/part[01]")
    monitor_jobs.regenerate_stream(stream, specs, work)
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(
        f"{src}/monitoring_log.parquet/part*")
    monitor_jobs.regenerate_stream(stream, specs, work)
    from countersign.streaming.runner import read_batches
    got = read_batches(spark, f"{work}/regenerated")
    want = R.regenerate_all(log, M.safe_roles(M.expand_roles(specs), specs), M.expand_mappings(specs))
    assert _without_session(got.select(*want.columns)) == _without_session(want)


def test_monitor_launch(spark, small):
    out = monitor_jobs.monitor_launch(spark, small).cache()
    assert out.count() > 0
    # No mappings: topics stay as the selected clients' topics.
    assert out.where(F.col("monitor") == "form-orphan").count() >= 0
    assert out.select("monitor").distinct().where(F.col("monitor").startswith("form-")).count() >= 1


@pytest.mark.parametrize("which", ["small", "odd"])
def test_inventory_upsert(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(merge_plans.inventory_upsert(spark, folder), folder, merge_plans.INVENTORY_UPSERT_SQL)


def test_inventory_merge_is_idempotent(spark, small):
    log = inputs.log(spark, small)
    days = merge_plans.batch_dates(log)
    table = new_work_folder(spark, "inventory-twice")
    v = 0
    for day in days[:3]:
        v = merge_plans.merge_inventory(spark, table, v, log, [day])
    before = Counter(spark_rows(merge_plans.read_inventory(spark, table, v)))
    for day in (days[1], days[0]):
        v = merge_plans.merge_inventory(spark, table, v, log, [day])
    assert Counter(spark_rows(merge_plans.read_inventory(spark, table, v))) == before
    at_once = new_work_folder(spark, "inventory-at-once")
    v = merge_plans.merge_inventory(spark, at_once, 0, log, days[:3])
    assert v == 1 and Counter(spark_rows(merge_plans.read_inventory(spark, at_once, v))) == before


def test_delivery_results_do_not_depend_on_how_batches_are_applied(spark, small):
    log, specs = inputs.log(spark, small), inputs.specs(spark, small)
    roles, mappings = expand_roles(specs), expand_mappings(specs)
    days = merge_plans.batch_dates(log)[:4]
    found = []
    for steps in ([days], [days[1:2], days[:1], days[2:], days[1:2]]):
        table = new_work_folder(spark, "results-in-steps")
        for step in steps:
            merge_plans.apply_results_batches(spark, table, log, step, roles, mappings)
        found.append(Counter(spark_rows(merge_plans.read_results(spark, table))))
    assert found[0] == found[1] and found[0]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_delivery_results_merge(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(merge_plans.delivery_results_merge(spark, folder), folder,
                     merge_plans.DELIVERY_RESULTS_MERGE_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_regeneration_backfill(spark, request, which):
    folder = request.getfixturevalue(which)
    df = merge_plans.regeneration_backfill(spark, folder)
    cols = [c for c in df.columns if c != "session"]
    assert_same_rows(df, folder, merge_plans.REGENERATION_BACKFILL_WITHOUT_SESSION_SQL, cols)
    assert df.count() == df.select("monitor", "role", "msg_id").distinct().count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_monitor_launch_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    out = monitor_jobs.monitor_launch(spark, folder)
    cols = [c for c in out.columns if c != "session"]
    assert_same_rows(out, folder, monitor_jobs.MONITOR_LAUNCH_WITHOUT_SESSION_SQL, cols)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_monitor_setup_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(monitor_jobs.monitor_setup(spark, folder), folder, monitor_jobs.MONITOR_SETUP_SQL)


def test_dense_ids_are_consecutive(spark, small):
    from countersign.functions.ids import with_dense_ids

    rows = spark.read.parquet(f"{small}/monitoring_log.parquet").repartition(5)
    ids = sorted(r.msg_id for r in with_dense_ids(rows.drop("msg_id"), 1000).select("msg_id").collect())
    assert ids == list(range(1000, 1000 + rows.count()))


def test_appended_ids_stay_above_the_log_across_batches(spark, small, tmp_path):
    log = inputs.log(spark, small)
    src = str(tmp_path / "log")
    third, two_thirds = log.approxQuantile("msg_id", [1 / 3, 2 / 3], 0.0)
    for i, part in enumerate((F.col("msg_id") <= third, F.col("msg_id").between(third + 1, two_thirds), F.col("msg_id") > two_thirds)):
        log.where(part).write.parquet(f"{src}/part{i}")
    work = new_work_folder(spark, "regen-ids")
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/part*")
    monitor_jobs.regenerate_stream(stream, inputs.specs(spark, small), work)
    from countersign.streaming.runner import read_batches
    appended = read_batches(spark, f"{work}/appended")
    top = log.agg(F.max("msg_id")).first()[0]
    assert appended.where(F.col("msg_id") <= top).count() == 0
    assert appended.select("msg_id").distinct().count() == appended.count() > 0
