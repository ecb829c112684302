"""Explained losses, seasonal scores, compaction, session churn and the binary regenerator."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from countersign.operators import accounting, anomalies, log_quality
from countersign.plans import delivery_plans, inputs, log_plans, monitor_jobs, topic_plans
from countersign.schema import LOG_SCHEMA, MONITOR_SPECS_SCHEMA
from countersign.session import new_work_folder
from countersign.sources import codec
from tests.conftest import assert_same_rows, spark_rows

START = dt.datetime(2026, 1, 4)


def report(number, hour, kind, topic, count, cluster="c"):
    """A made-up report."""
    ts = START + dt.timedelta(hours=hour)
    return (number, ts, ts, cluster, None, kind, topic, 0, None, None, f"s{number}", count, None)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_session_churn_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(log_plans.client_session_churn(spark, folder), folder, log_plans.CLIENT_SESSION_CHURN_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_compacted_log_counts_the_same(spark, request, which):
    folder = request.getfixturevalue(which)
    log, specs = inputs.log(spark, folder), inputs.specs(spark, folder)
    compacted = log_plans.log_compaction(spark, folder)
    columns = [c for c in compacted.columns if c != "cluster_name"]
    assert_same_rows(compacted, folder, log_plans.LOG_COMPACTION_WITHOUT_NAME_SQL, columns)
    assert compacted.count() < log.count()
    for check in (lambda rows: delivery_plans.reconcile_of(rows, specs), accounting.group_consumption):
        assert sorted(map(str, spark_rows(check(compacted)))) == sorted(map(str, spark_rows(check(log))))
    again = log_quality.compact(compacted)
    assert sorted(map(str, spark_rows(again, columns))) == sorted(map(str, spark_rows(compacted, columns)))


def test_loss_causes_of_planted_faults(spark):
    specs = spark.createDataFrame([("m", "c:PRODUCER:t", "c:CONSUMER:t,c:CONSUMER:u", "u=t")], MONITOR_SPECS_SCHEMA)
    rows = [report(1, 0, "PRODUCER", "t", 10), report(2, 0, "CONSUMER", "t", 6), report(3, 0, "CONSUMER", "u", 4),
            report(4, 1, "PRODUCER", "t", 10), report(5, 1, "CONSUMER", "t", 6),
            report(6, 2, "PRODUCER", "t", 5), report(7, 2, "CONSUMER", "t", 5), report(7, 2, "CONSUMER", "t", 5),
            report(8, 3, "PRODUCER", "t", 8), report(9, 3, "CONSUMER", "t", 4), report(9, 3, "CONSUMER", "t", 4)]
    found = delivery_plans.loss_causes_of(spark.createDataFrame(rows, LOG_SCHEMA), specs)
    hour = lambda n: START + dt.timedelta(hours=n)
    assert sorted(spark_rows(found)) == [
        ("m", "t", hour(1), -4, 0, -4, 0, 1),  # one sink is silent
        ("m", "t", hour(2), 5, 5, 0, 0, 1),    # a report came twice
        ("m", "t", hour(3), 0, 4, -4, 0, 1)]   # a report came twice and hides a loss


def test_seasonal_scores_ignore_regular_peaks(spark):
    volume = lambda hour: 0 if hour % 24 == 3 else 1000 if hour % 168 == 50 else 20 + hour % 24
    weekly = {hour: volume(hour) for hour in range(6 * 168)}
    changed = {**weekly, 500: weekly[500] * 10, 700: 0}
    rows = [report(i * 10_000 + hour, hour, "PRODUCER", topic, n)
            for i, (topic, counts) in enumerate({"steady": weekly, "changed": changed}.items()) for hour, n in counts.items() if n]
    scores = {(r.topic, r.window_start): r for r in anomalies.seasonal_anomaly_scores(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert len(scores) == 2 * 6 * 168
    assert all(r.produced_score == 0 for (topic, _), r in scores.items() if topic == "steady")
    assert all(r.consumed_score == 0 for r in scores.values())
    ranked = sorted((r.produced_score, at) for (topic, at), r in scores.items() if topic == "changed")
    assert ranked[0][1] == START + dt.timedelta(hours=700) and ranked[-1][1] == START + dt.timedelta(hours=500)
    assert ranked[1][0] == ranked[-2][0] == 0


def test_regenerated_topic_decodes_to_regenerated_reports(spark, small):
    work = new_work_folder(spark, "topic")
    first = monitor_jobs.topic_regeneration(spark, small, work).cache()
    assert first.count() == monitor_jobs.topic_regeneration(spark, small, work).count() > 0
    frames = topic_plans.frames(spark, small)
    keys = first.join(frames.select("frame_id", F.col("key").alias("own")), "frame_id")
    assert keys.count() == first.count() and keys.where(~F.col("key").eqNullSafe(F.col("own"))).isEmpty()
    numbered = first.select("frame_id", F.lit(0).alias("partition_id"), F.lit(0).cast("long").alias("log_offset"),
                            F.current_timestamp().alias("ts"), "key", "value")
    got = codec.decoded_only(codec.decode_frames(numbered))
    log = topic_plans.decode_messages(spark, small).withColumnRenamed("frame_id", "msg_id").withColumn("total_bytes", F.lit(None).cast("long"))
    specs = inputs.specs(spark, small)
    want = topic_plans.R.regenerate_all(log, topic_plans.safe_roles(topic_plans.expand_roles(specs), specs), topic_plans.expand_mappings(specs))
    columns = ["ts", "cluster_id", "cluster_name", "client_type", "topic", "partition_id", "group_id", "client_id", "msg_count"]
    assert sorted(spark_rows(got, ["frame_id", *columns])) == sorted(spark_rows(want, ["msg_id", *columns]))
    assert got.select("session").distinct().count() == got.count()
    appended = spark.read.parquet(f"{work}/appended")
    assert appended.select("frame_id").distinct().count() == first.count()


def test_decoding_can_fail_at_a_bad_frame(spark, small):
    with pytest.raises(Exception, match="frame"):
        codec.decode_frames(topic_plans.frames(spark, small), fail_fast=True).collect()
