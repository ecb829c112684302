"""Late rows: the same ones in any micro-batches and after restarts, and none of them in the results."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from countersign.plans import delivery_plans, stream_plans
from countersign.session import new_work_folder
from countersign.streaming import late
from countersign.streaming.late import counted_rows
from tests.conftest import assert_same_rows, data_dir, spark_rows


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_counts_of_all_jobs(spark, which):
    assert_same_rows(stream_plans.stream_dropped_rows(spark, data_dir(which)), data_dir(which), stream_plans.STREAM_DROPPED_ROWS_SQL)


@pytest.mark.parametrize("width", [1, 40, 5000])
def test_few_rows_are_put_in_order(spark, monkeypatch, width):
    # Made-up ids, some repeated, whose times mostly grow; every 30th is up to 200 minutes behind.
    rng, ordered = random.Random(width), []
    rows = [(i - i % 7 % 2, dt.datetime(2026, 3, 1) + dt.timedelta(minutes=i - (rng.randint(0, 200) if i % 30 == 0 else 0))) for i in range(3000)]
    frame = spark.createDataFrame(rows, "id long, ts timestamp")
    in_order = late.newest_before
    monkeypatch.setattr(late, "newest_before", lambda some: ordered.append(some.count()) or in_order(some))
    start = dt.datetime(2026, 3, 1, 1, 30)
    ranges = late.id_ranges(frame, width, int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6))
    got = sorted(r.id for r in late.late_rows_of(frame, ranges, width, "1 hour").collect())
    want = sorted(i for i, ts in rows if max([start, *(t for k, t in rows if k < i)]) - ts > dt.timedelta(hours=1))
    assert want and got == want
    assert width == 5000 or sum(ordered) < len(rows) / 2


def test_micro_batches_and_restarts_do_not_matter(spark, tmp_path):
    # The log with every 50th report moved back by two or three days, in files of one day each that arrive in two runs.
    log = spark.read.parquet(f"{data_dir('sf0.001')}/monitoring_log.parquet").dropDuplicates(["msg_id"])
    moved = F.pmod("msg_id", F.lit(50)) == 0
    log = log.withColumn("ts", F.when(moved, F.col("ts") - F.make_dt_interval(2 + F.pmod("msg_id", F.lit(2)).cast("int"))).otherwise(F.col("ts"))).checkpoint()
    spark.read.parquet(f"{data_dir('sf0.001')}/monitor_specs.parquet").write.parquet(f"{tmp_path}/monitor_specs.parquet")
    work, ends = new_work_folder(spark, "late-rows"), log.approxQuantile("msg_id", [0.2, 0.4, 0.6, 0.8], 0.001)
    for k, (low, high) in enumerate(zip([-1, *ends], [*ends, 1 << 62])):
        log.where((F.col("msg_id") > low) & (F.col("msg_id") <= high)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/monitoring_log.parquet")
        if k in (1, 4):
            live = stream_plans.stream_reconcile(spark, str(tmp_path), work, 1, "24 hours")
    rows, seen, dropped = sorted((r.msg_id, r.ts) for r in log.select("msg_id", "ts").collect()), None, []
    for msg_id, ts in rows:
        if seen and (seen - ts).total_seconds() > 24 * 3600:
            dropped.append(msg_id)
        seen = max(seen or ts, ts)
    assert dropped and tuple(counted_rows(spark, work).first()) == (len(rows), len(dropped))

    kept = tmp_path / "kept"
    spark.read.parquet(f"{tmp_path}/monitor_specs.parquet").write.parquet(f"{kept}/monitor_specs.parquet")
    log.where(~F.col("msg_id").isin(dropped)).write.parquet(f"{kept}/monitoring_log.parquet")
    assert sorted(map(str, spark_rows(live))) == sorted(map(str, spark_rows(delivery_plans.reconcile(spark, str(kept)))))
