"""Live jobs: the log or the text topic read as a stream, run to the end of the input.

Each job reads its table through Spark's streaming file source (a Kafka
source has the same shape), checkpoints in a fresh work folder, and returns
what it wrote, read back.  Rerunning a job against the same work folder
resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersign.functions.broadcast import config_is_small
from countersign.functions.columns import as_text
from countersign.operators import discovery as D
from countersign.operators.monitors import expand_mappings, expand_roles
from countersign.plans import inputs
from countersign.session import new_work_folder
from countersign.sources.topics import stream_table
from countersign.streaming import discovery as SD
from countersign.streaming import windows as W
from countersign.streaming.late import counted_rows, without_late_rows
from countersign.streaming.runner import run_available


def stream_new_clients(spark: SparkSession, folder: str, work: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Each client emitted once, at its first report, across micro-batches and restarts."""
    work = work or new_work_folder(spark, "live-new-clients")
    stream = stream_table(spark, folder, "monitoring_log", max_files_per_trigger)
    return SD.new_clients_stream(spark, stream, work)


def stream_bounded_discovery(spark: SparkSession, folder: str, idle_seconds: float | None = 30,
                             limit_seconds: float | None = 120, work: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Live discovery that stops after the idle time or the total limit."""
    work = work or new_work_folder(spark, "live-discovery")
    stream = stream_table(spark, folder, "monitoring_log", max_files_per_trigger)
    return SD.bounded_discovery_stream(spark, stream, work, idle_seconds, limit_seconds)


def match_counts_stream(spark: SparkSession, log_stream: DataFrame, roles: DataFrame, work: str) -> DataFrame:
    """Live per-selector counters: a per-client streaming aggregate joined to the selectors.

    The aggregate is keyed by client (state grows with clients, not reports)
    and written in complete mode; each micro-batch overwrites the small
    per-selector table, so a replay rewrites the same result.
    """
    per_client = (log_stream.groupBy(as_text("cluster_id").alias("cluster_id"),
                                     as_text("client_type").alias("client_type"), as_text("topic").alias("topic"))
                  .agg(F.count(F.lit(1)).alias("reports"), F.sum("msg_count").alias("records")))
    roles = roles.cache()
    out = f"{work}/counters"

    def per_batch(counts: DataFrame, batch_id: int) -> None:
        # The join skips clients in partitions without selectors, but Spark fails a batch whose state is not read in full.
        counts = counts.persist()
        counts.count()
        joined = roles.join(counts, D.KEY, "left").select(
            "monitor", "role", *D.KEY,
            F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
            F.coalesce("records", F.lit(0)).cast("long").alias("records"))
        joined.write.mode("overwrite").parquet(out)
        counts.unpersist()

    run_available(per_client.writeStream.outputMode("complete").foreachBatch(per_batch), f"{work}/checkpoint")
    roles.unpersist()
    schema = "monitor string, role string, cluster_id string, client_type string, topic string, reports long, records long"
    try:
        return spark.read.schema(schema).parquet(out)
    except Exception as e:  # the stream had no batch at all
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return roles.select("monitor", "role", *D.KEY, F.lit(0).cast("long").alias("reports"),
                            F.lit(0).cast("long").alias("records"))


def stream_match_audit(spark: SparkSession, folder: str, work: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Live counters of reports and records matched per configured selector."""
    work = work or new_work_folder(spark, "live-match-audit")
    stream = stream_table(spark, folder, "monitoring_log", max_files_per_trigger)
    return match_counts_stream(spark, stream, inputs.roles(spark, folder), work)


def stream_meter_traffic(spark: SparkSession, folder: str, work: str | None = None,
                         max_files_per_trigger: int | None = None, watermark: str = "10 minutes") -> DataFrame:
    """Hourly monitoring reports of the text topic, each window written once when closed."""
    work = work or new_work_folder(spark, "live-meter")
    stream = stream_table(spark, folder, "payload_records", max_files_per_trigger)
    return W.run_meter(spark, stream, work, watermark=watermark)


def _reconcile_run(spark: SparkSession, folder: str, work: str, max_files_per_trigger: int | None,
                   watermark: str, alerts_only: bool) -> DataFrame:
    specs = inputs.specs(spark, folder)
    roles, mappings = expand_roles(specs).cache(), expand_mappings(specs).cache()
    small = config_is_small(specs)
    stream = stream_table(spark, folder, "monitoring_log", max_files_per_trigger)
    stream = without_late_rows(spark, stream, "msg_id", work, watermark)
    live = W.reconcile_stream(stream, roles, mappings, watermark=watermark, small=small)
    wanted = F.col("status") != "ok" if alerts_only else F.lit(True)
    live = live.where(wanted)
    out = f"{work}/results"
    run_available(live.writeStream.format("parquet").outputMode("append"), f"{work}/checkpoint", path=out)
    W.drain(spark, f"{work}/checkpoint", "expected:long,actual:long", lambda state: W.reconciled_windows(state).where(wanted), out)
    roles.unpersist()
    mappings.unpersist()
    return W.read_windows(spark, out, live.schema, ["monitor", "topic", "window_start"])


def stream_reconcile(spark: SparkSession, folder: str, work: str | None = None,
                     max_files_per_trigger: int | None = None, watermark: str = "72 hours") -> DataFrame:
    """Live expected-versus-actual per monitor, topic and hour."""
    work = work or new_work_folder(spark, "live-reconcile")
    return _reconcile_run(spark, folder, work, max_files_per_trigger, watermark, alerts_only=False)


def stream_delivery_alerts(spark: SparkSession, folder: str, work: str | None = None,
                           max_files_per_trigger: int | None = None, watermark: str = "72 hours") -> DataFrame:
    """One alert per monitor, topic and hour that closes with records missing or extra."""
    work = work or new_work_folder(spark, "live-alerts")
    return _reconcile_run(spark, folder, work, max_files_per_trigger, watermark, alerts_only=True)


def stream_group_consumption(spark: SparkSession, folder: str, work: str | None = None,
                             max_files_per_trigger: int | None = None, watermark: str = "72 hours") -> DataFrame:
    """Live per-group produced versus consumed records per hour."""
    work = work or new_work_folder(spark, "live-groups")
    stream = stream_table(spark, folder, "monitoring_log", max_files_per_trigger)
    stream = without_late_rows(spark, stream, "msg_id", work, watermark)
    live = W.group_parts_stream(stream, watermark=watermark)
    out = f"{work}/parts"
    run_available(live.writeStream.format("parquet").outputMode("append"), f"{work}/checkpoint", path=out)
    W.drain(spark, f"{work}/checkpoint", "records:long", W.group_windows, out)
    return W.group_view(W.read_windows(spark, out, live.schema, ["cluster_id", "topic", "client_type", "group_id", "window_start"]))


def stream_dropped_rows(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows read, and dropped as later than the watermark, of every live windowed job, so that late reports don't pass for lost records."""
    def counts(name: str, job: Callable[..., DataFrame], watermark: str) -> DataFrame:
        work = new_work_folder(spark, "live-drops")
        job(spark, folder, work, max_files_per_trigger, watermark)
        return counted_rows(spark, work).select(F.lit(name).alias("job"), "rows_read", "rows_dropped")

    return reduce(DataFrame.unionByName, (
        counts("stream_reconcile", stream_reconcile, "24 hours"),
        counts("stream_delivery_alerts", stream_delivery_alerts, "24 hours"),
        counts("stream_group_consumption", stream_group_consumption, "24 hours"),
        counts("stream_meter_traffic", stream_meter_traffic, "10 minutes")))


#: Rows more than the watermark behind the newest row with a smaller id.
STREAM_DROPPED_ROWS_SQL = """
WITH log AS (
    SELECT ts, max(ts) OVER (ORDER BY msg_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM monitoring_log
), records AS (
    SELECT ts, max(ts) OVER (ORDER BY record_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM payload_records
), counts AS (SELECT count(*) AS rows_read, count(*) FILTER (seen > ts + INTERVAL 24 HOURS) AS rows_dropped FROM log)
SELECT job, counts.* FROM counts, unnest(['stream_reconcile', 'stream_delivery_alerts', 'stream_group_consumption']) AS jobs(job)
UNION ALL
SELECT 'stream_meter_traffic', count(*), count(*) FILTER (seen > ts + INTERVAL 10 MINUTES) FROM records
"""
