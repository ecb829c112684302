"""Live jobs: stream results equal the batch results across micro-batches and restarts."""

import glob
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from countersign.plans import (
    delivery_plans, discovery_plans, payload_plans, regeneration_plans, stream_plans, topic_plans,
)
from countersign.session import new_work_folder
from tests.conftest import spark_rows


def _chunks(spark, src, name, order_col, n, dst):
    """Write table ``name`` of ``src`` as ``n`` files of ``dst`` in ``order_col`` order."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    bounds = df.approxQuantile(order_col, [i / n for i in range(1, n)], 0.0)
    edges = [None, *bounds, None]
    os.makedirs(f"{dst}/{name}.parquet", exist_ok=True)
    files = []
    for i in range(n):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order_col) <= edges[i + 1])
        tmp = f"{dst}/_tmp{i}"
        part.coalesce(1).write.parquet(tmp)
        (data,) = glob.glob(f"{tmp}/part-*.parquet")
        files.append((data, f"{dst}/{name}.parquet/chunk-{i:03d}.parquet"))
    for spec in ("monitor_specs", "monitor_choices"):
        if not os.path.exists(f"{dst}/{spec}.parquet"):
            shutil.copy(f"{src}/{spec}.parquet", f"{dst}/{spec}.parquet")
    return files


def _release(files, upto):
    """Publish the first ``upto`` chunks; modification times keep their order for the file source."""
    base = 1_700_000_000
    for i, (data, target) in enumerate(files[:upto]):
        if not os.path.exists(target):
            shutil.copy(data, target)
            os.utime(target, (base + i, base + i))


def _restartable(spark, tmp_path, src, name, order_col, job, **kw):
    """Run ``job`` over the first two chunks, stop, then over all five from the same checkpoint."""
    dst = str(tmp_path)
    files = _chunks(spark, src, name, order_col, 5, dst)
    work = new_work_folder(spark, f"stream-{job.__name__}")
    _release(files, 2)
    job(spark, dst, work=work, max_files_per_trigger=1, **kw)
    _release(files, 5)
    for name_ in ("monitoring_log", "payload_records"):
        if name_ != name and not os.path.exists(f"{dst}/{name_}.parquet"):
            shutil.copy(f"{src}/{name_}.parquet", f"{dst}/{name_}.parquet")
    return job(spark, dst, work=work, max_files_per_trigger=1, **kw), dst


def _same(a, b, cols=None):
    cols = cols or a.columns
    assert Counter(spark_rows(a.select(*cols))) == Counter(spark_rows(b.select(*cols)))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_new_clients(spark, request, which, tmp_path):
    got, dst = _restartable(spark, tmp_path, request.getfixturevalue(which), "monitoring_log", "msg_id", stream_plans.stream_new_clients)
    _same(got, discovery_plans.new_clients(spark, dst))


@pytest.mark.parametrize("idle,limit,which", [(30, 120, "small"), (6 * 3600, 72 * 3600, "small"),
                                              (None, None, "small"), (30, 120, "odd"), (3600, 12 * 3600, "odd")])
def test_stream_bounded_discovery(spark, request, tmp_path, idle, limit, which):
    got, dst = _restartable(spark, tmp_path, request.getfixturevalue(which), "monitoring_log", "msg_id",
                            stream_plans.stream_bounded_discovery, idle_seconds=idle, limit_seconds=limit)
    want = discovery_plans.bounded_discovery(spark, dst, idle, limit)
    _same(got, want, want.columns)


def test_stream_match_audit(spark, small, tmp_path):
    got, dst = _restartable(spark, tmp_path, small, "monitoring_log", "msg_id", stream_plans.stream_match_audit)
    _same(got, regeneration_plans.match_audit(spark, dst))


def test_stream_match_audit_with_one_selector(spark, small, tmp_path):
    # Without a broadcast, as on a large log, most partitions of the client counts meet no selector.
    for name in ("monitoring_log", "monitor_specs"):
        table = spark.read.parquet(f"{small}/{name}.parquet")
        if name == "monitor_specs":
            label = F.concat_ws(":", "cluster_id", "client_type", "topic")
            client = spark.read.parquet(f"{small}/monitoring_log.parquet").agg(F.max(label)).first()[0]
            table = table.limit(1).select("monitor", F.lit(client).alias("sources"), F.lit("").alias("sinks"), F.lit("").alias("mappings"))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = stream_plans.stream_match_audit(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got.count() == 1 and got.first()["reports"] > 0
    _same(got, regeneration_plans.match_audit(spark, str(tmp_path)))


def test_stream_meter_traffic(spark, small, tmp_path):
    got, dst = _restartable(spark, tmp_path, small, "payload_records", "record_id",
                            stream_plans.stream_meter_traffic)
    _same(got, payload_plans.meter_traffic(spark, dst))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_reconcile(spark, request, which, tmp_path):
    got, dst = _restartable(spark, tmp_path, request.getfixturevalue(which), "monitoring_log", "msg_id", stream_plans.stream_reconcile)
    _same(got, delivery_plans.reconcile(spark, dst))


def test_stream_delivery_alerts(spark, small, tmp_path):
    got, dst = _restartable(spark, tmp_path, small, "monitoring_log", "msg_id", stream_plans.stream_delivery_alerts)
    _same(got, delivery_plans.reconcile(spark, dst).where(F.col("status") != "ok"))


def test_stream_group_consumption(spark, small, tmp_path):
    got, dst = _restartable(spark, tmp_path, small, "monitoring_log", "msg_id",
                            stream_plans.stream_group_consumption)
    _same(got, delivery_plans.group_consumption(spark, dst))


def test_payload_split_routes_and_meters(spark, small, tmp_path):
    got, dst = _restartable(spark, tmp_path, small, "payload_records", "record_id", payload_plans.payload_split)
    records = spark.read.parquet(f"{dst}/payload_records.parquet")
    assert got.count() == records.count() == got.select("record_id").distinct().count()
    _same(got.drop("topic"), payload_plans.write_routes(spark, dst).drop("topic"))
    routes, reports = payload_plans.payload_split_run(spark, dst)
    per = {(r["window_start"], r["client_type"], r["topic"]): r["msg_count"] for r in reports.collect()}
    for (ws, kind, topic), n in per.items():
        if kind == "CONSUMER":
            assert n == per.get((ws, "PRODUCER", topic + "-left"), 0) + per.get((ws, "PRODUCER", topic + "-right"), 0)


def test_scan_topic_resumes(spark, small, tmp_path):
    got, dst = _restartable(spark, tmp_path, small, "raw_frames", "frame_id", topic_plans.scan_topic)
    _same(got, spark.read.parquet(f"{dst}/raw_frames.parquet"))


def test_scan_text_topic_resumes(spark, small, tmp_path):
    got, dst = _restartable(spark, tmp_path, small, "payload_records", "record_id", payload_plans.scan_text_topic)
    _same(got, spark.read.parquet(f"{dst}/payload_records.parquet"))


def test_monitoring_ingest_resumes(spark, small, tmp_path):
    got, dst = _restartable(spark, tmp_path, small, "raw_frames", "frame_id", topic_plans.monitoring_ingest)
    _same(got, topic_plans.decode_messages(spark, dst))


def test_metered_reports_are_appended_to_a_log(spark, small):
    work = new_work_folder(spark, "meter-log")
    reports = stream_plans.stream_meter_traffic(spark, small, work=work)
    from countersign.schema import LOG_COLUMNS
    from countersign.streaming.runner import read_batches
    from countersign.streaming.windows import drained_path

    log = read_batches(spark, f"{work}/monitoring_log").unionByName(
        spark.read.parquet(drained_path(f"{work}/monitoring_log")))
    assert log.columns == LOG_COLUMNS
    assert log.count() == reports.count() == log.select("msg_id").distinct().count()
    assert log.agg(F.sum("msg_count")).first()[0] == reports.agg(F.sum("msg_count")).first()[0]


def test_late_rows_are_dropped_and_counted(spark, tmp_path):
    import datetime as dt

    from countersign.schema import LOG_SCHEMA, MONITOR_SPECS_SCHEMA

    # Made-up reports: a monitor on one producer; the last report arrives long after the watermark passed it.
    t0 = dt.datetime(2026, 3, 1)
    dst = str(tmp_path / "tables")
    spark.createDataFrame([("m", "east:PRODUCER:t", "", None)], MONITOR_SPECS_SCHEMA) \
        .write.parquet(f"{dst}/monitor_specs.parquet")

    def report(msg_id, hours):
        ts = t0 + dt.timedelta(hours=hours)
        return (msg_id, ts, ts, "east", "east", "PRODUCER", "t", 0, "", "p", "s", 5, 1)

    # Spark judges lateness against the watermark of the previous micro-batch, so the
    # late report comes two micro-batches after the one that moved the watermark.
    chunks = [[report(1, 0), report(2, 10)], [report(3, 11)], [report(4, 1)]]
    base = 1_700_000_000
    for i, rows in enumerate(chunks):
        tmp = f"{dst}/_tmp{i}"
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(tmp)
        (data,) = glob.glob(f"{tmp}/part-*.parquet")
        os.makedirs(f"{dst}/monitoring_log.parquet", exist_ok=True)
        target = f"{dst}/monitoring_log.parquet/chunk-{i}.parquet"
        shutil.copy(data, target)
        os.utime(target, (base + i, base + i))
    work = new_work_folder(spark, "late-rows")
    out = stream_plans.stream_reconcile(spark, dst, work=work, max_files_per_trigger=1, watermark="1 hour")
    got = sorted((r.window_start.hour, r.expected) for r in out.collect())
    assert got == [(0, 5), (10, 5), (11, 5)]
    dropped = spark.read.parquet(f"{work}/dropped").agg(F.sum("dropped_rows")).first()[0]
    assert dropped == 1
