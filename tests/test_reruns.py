"""Running jobs again, and on data that holds their own output."""

import pytest
from pyspark.sql import functions as F

from countersign.functions.ids import reserved_ids
from countersign.operators import monitors, regeneration
from countersign.plans import inputs, merge_plans, monitor_jobs, payload_plans, regeneration_plans, stream_plans, topic_plans
from countersign.session import new_work_folder
from countersign.streaming.runner import RUN_SECONDS_CONF, TRIGGER_CONF, read_batches


@pytest.mark.parametrize("job", [stream_plans.stream_reconcile, stream_plans.stream_delivery_alerts,
                                 stream_plans.stream_group_consumption, stream_plans.stream_meter_traffic])
def test_a_run_without_new_data_changes_nothing(spark, small, job):
    work = new_work_folder(spark, "rerun")
    first, second = (sorted(map(str, job(spark, small, work=work).collect())) for _ in range(2))
    assert first == second and first


def test_split_reports_stay_when_run_again(spark, small):
    work = new_work_folder(spark, "rerun")
    first, second = (sorted(map(str, payload_plans.payload_split_run(spark, small, work)[1].collect())) for _ in range(2))
    assert first == second and first


def test_no_row_is_lost_when_roles_are_not_broadcast(spark, medium, monkeypatch):
    log, specs = inputs.log(spark, medium), inputs.specs(spark, medium)
    want = topic_plans.append_to_log(spark, medium).count()
    monkeypatch.setattr(topic_plans, "config_is_small", lambda specs: False)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = topic_plans.append_to_log(spark, medium)
        assert found.count() == want > log.count()
        new = found.where(F.col("msg_id") > log.agg(F.max("msg_id")).first()[0])
        assert new.select("msg_id").distinct().count() == want - log.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_sessions_are_new_in_every_run(spark, small):
    log, specs = inputs.log(spark, small), inputs.specs(spark, small)
    roles, mappings = monitors.expand_roles(specs), monitors.expand_mappings(specs)
    first, second = (regeneration.regenerate_all(log, roles, mappings).select("session") for _ in range(2))
    assert first.join(second, "session").isEmpty() and not first.isEmpty()


def test_backfill_of_the_first_monitor(spark, small, tmp_path):
    for name in ("monitoring_log", "monitor_specs"):
        table = spark.read.parquet(f"{small}/{name}.parquet")
        (table.where("monitor = 'hot-consumption'") if name == "monitor_specs" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert merge_plans.regeneration_backfill(spark, str(tmp_path)).count() > 0


@pytest.mark.parametrize("job, key", [(stream_plans.stream_reconcile, ["monitor", "topic", "window_start"]),
                                      (stream_plans.stream_delivery_alerts, ["monitor", "topic", "window_start"]),
                                      (stream_plans.stream_group_consumption, ["cluster_id", "topic", "group_id", "window_start"]),
                                      (stream_plans.stream_meter_traffic, ["topic", "window_start"]),
                                      (lambda spark, folder, work: payload_plans.payload_split_run(spark, folder, work)[1], ["client_type", "topic", "window_start"])])
def test_each_window_counts_once_after_bounded_and_continuous_runs(spark, small, tmp_path, job, key):
    order = {"monitoring_log": "msg_id", "payload_records": "record_id"}
    tables = {name: spark.read.parquet(f"{small}/{name}.parquet") for name in order}
    third = {name: table.approxQuantile(order[name], [0.33, 0.66], 0.001) for name, table in tables.items()}
    spark.read.parquet(f"{small}/monitor_specs.parquet").write.parquet(f"{tmp_path}/monitor_specs.parquet")
    work = new_work_folder(spark, "mixed-runs")
    for turn in range(3):
        for name, table in tables.items():
            low, high = [-1, *third[name], 1 << 62][turn: turn + 2]
            table.where((F.col(order[name]) > low) & (F.col(order[name]) <= high)).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        if turn == 1:
            spark.conf.set(TRIGGER_CONF, "1 second")
            spark.conf.set(RUN_SECONDS_CONF, "12")
        try:
            found = job(spark, str(tmp_path), work=work)
            assert found.groupBy(*key).count().where("count > 1").isEmpty()
        finally:
            spark.conf.unset(TRIGGER_CONF)
            spark.conf.unset(RUN_SECONDS_CONF)
    whole = job(spark, small, work=new_work_folder(spark, "one-run"))
    assert sorted(map(str, found.select(*whole.columns).collect())) == sorted(map(str, whole.collect()))


@pytest.mark.parametrize("job, table, col", [(monitor_jobs.monitor_regeneration, "monitoring_log", "msg_id"), (monitor_jobs.topic_regeneration, "raw_frames", "frame_id")])
def test_appended_ids_are_new_on_a_log_with_earlier_output(spark, small, tmp_path, job, table, col):
    spark.read.parquet(f"{small}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    spark.read.parquet(f"{small}/monitor_specs.parquet").write.parquet(f"{tmp_path}/monitor_specs.parquet")
    held = spark.read.parquet(f"{tmp_path}/{table}.parquet")
    for _ in range(2):
        work = new_work_folder(spark, "appended-twice")
        job(spark, str(tmp_path), work=work)
        new = read_batches(spark, f"{work}/appended", schema=held.schema)
        top = spark.read.parquet(f"{tmp_path}/{table}.parquet").agg(F.max(col)).first()[0]
        ids = [r[0] for r in new.select(col).collect()]
        assert ids and len(set(ids)) == len(ids) and min(ids) > top
        new.write.mode("append").parquet(f"{tmp_path}/{table}.parquet")


def test_a_replayed_batch_keeps_its_ids(spark, tmp_path):
    ledger = f"{tmp_path}/ledger"
    assert [reserved_ids(spark, ledger, batch, 10, 100) for batch in (0, 1, 0, 2, 1)] == [100, 110, 100, 120, 110]
    assert reserved_ids(spark, ledger, 3, 10, 500) == 500


@pytest.mark.parametrize("job", [regeneration_plans.as_source, regeneration_plans.as_sink])
def test_sessions_of_one_side_are_new_in_every_run(spark, small, job):
    first, second = (job(spark, small).select("session") for _ in range(2))
    assert first.join(second, "session").isEmpty() and not first.isEmpty()
