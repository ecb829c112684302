"""Windowed streaming counts: metering, reconciliation, alerts, group consumption.

Each job is a Structured Streaming aggregation over an event-time watermark
in append mode: a window is written once, when the watermark passes its
end, and Spark's state store (checkpointed) carries the open windows across
micro-batches and restarts.  Rows older than the watermark are left out and
counted ahead of it, see :mod:`countersign.streaming.late`.

A bounded run (``availableNow``) ends with windows still open, since no
later record moves the watermark past them.  :func:`drain` reads them from the
query's checkpointed state once the input is exhausted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersign.functions.columns import as_text, delivery_status
from countersign.operators import regeneration as R
from countersign.operators import routing as X
from countersign.streaming.late import without_late_rows
from countersign.streaming.runner import continuous_trigger, read_batches, run_available, write_batch

HOUR = "1 hour"


def drained_path(out: str) -> str:
    """Where :func:`drain` writes: beside the sink, since readers of a streaming
    file sink's folder see only the files its own log committed."""
    return out.rstrip("/") + "-drained"


def drain(spark: SparkSession, checkpoint: str, counts: str, finish: Callable[[DataFrame], DataFrame], out: str) -> None:
    """Write the windows that a finished bounded run left open.

    They are the rows of the query's state: grouping columns and, in order, the
    aggregates that ``counts`` names.  ``finish`` turns them into results.  They
    replace those of an earlier run, since a resumed query emits or keeps them
    itself.  After a continuous run (see
    :data:`~countersign.streaming.runner.TRIGGER_CONF`) none are left here: its
    open windows close as the watermark passes them.
    """
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except Exception as e:  # no micro-batch ever ran
        if "STDS_" not in str(e):
            raise
        return
    if continuous_trigger(spark):
        state = state.where("false")
    finish(state.select("key.*", F.col("value").cast(f"struct<{counts}>").alias("value")).select("*", "value.*").drop("value")) \
        .write.mode("overwrite").parquet(drained_path(out))


def read_drained(spark: SparkSession, out: str, emitted: DataFrame, key: list[str]) -> DataFrame:
    """The windows left open by the latest bounded run, without those that the stream has ``emitted`` since.

    ``key`` names the columns that tell windows apart.  A run that was killed
    may have emitted some of them without replacing the table.
    """
    try:
        left = spark.read.schema(emitted.schema).parquet(drained_path(out))
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], emitted.schema)
    seen = emitted.select(*(F.col(c).alias(f"seen_{c}") for c in key))
    return left.join(seen, reduce(and_, (F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in key)), "left_anti")


def read_windows(spark: SparkSession, out: str, schema, key: list[str]) -> DataFrame:
    """The windows a stream emitted together with those drained at the end, each once."""
    emitted = spark.read.schema(schema).parquet(out)
    return emitted.unionByName(read_drained(spark, out, emitted, key))


def meter_stream(records: DataFrame, cluster_id: str = "lab", client_type: str = "CONSUMER",
                 width: str = HOUR, watermark: str = "10 minutes") -> DataFrame:
    """Hourly monitoring reports of a record stream, emitted once per closed window."""
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")
    per = (records.withWatermark("ts", watermark)
           .groupBy(F.window("ts", width), "topic")
           .agg(F.count(F.lit(1)).alias("msg_count"), F.sum(size).cast("long").alias("total_bytes")))
    return metered_windows(per, cluster_id, client_type)


def metered_windows(counts: DataFrame, cluster_id: str, client_type: str) -> DataFrame:
    return counts.select(F.col("window.start").alias("window_start"), F.lit(cluster_id).alias("cluster_id"),
                         F.lit(client_type).alias("client_type"), "topic", "msg_count", "total_bytes")


def run_meter(spark: SparkSession, stream: DataFrame, work: str,
              cluster_id: str = "lab", client_type: str = "CONSUMER", watermark: str = "10 minutes") -> DataFrame:
    """Meter a record stream into ``<work>/reports`` and append the reports to the
    monitoring log ``<work>/monitoring_log``; returns all reports.

    Each micro-batch's closed windows are written to both tables under the
    batch id, so a replayed batch replaces its own output.  At the end of a
    bounded run the still-open windows are drained into both as well.
    """
    out, log_out = f"{work}/reports", f"{work}/monitoring_log"

    def per_batch(closed: DataFrame, batch_id: int) -> None:
        closed = closed.persist()
        write_batch(closed, out, batch_id)
        write_batch(X.reports_as_log(closed), log_out, batch_id)
        closed.unpersist()

    stream = without_late_rows(spark, stream, "record_id", work, watermark)
    run_available(meter_stream(stream, cluster_id, client_type, watermark=watermark)
                      .writeStream.outputMode("append").foreachBatch(per_batch), f"{work}/checkpoint")
    drain(spark, f"{work}/checkpoint", "msg_count:long,total_bytes:long", lambda state: metered_windows(state, cluster_id, client_type), out)
    schema = meter_stream(stream, cluster_id, client_type).schema
    emitted = read_batches(spark, out, schema=schema)
    drained = read_drained(spark, out, emitted, ["topic", "window_start"])
    X.reports_as_log(drained).write.mode("overwrite").parquet(drained_path(log_out))
    return emitted.unionByName(drained)


def reconcile_stream(log: DataFrame, roles: DataFrame, mappings: DataFrame, width: str = HOUR,
                     watermark: str = "72 hours", small: bool | None = None) -> DataFrame:
    """Live expected-versus-actual per monitor, topic and hour.

    Regeneration is a stateless join with the static roles, so no report is
    dropped for age there; only the windowed count uses the watermark.
    """
    regenerated = R.regenerate_all(log.withWatermark("ts", watermark), roles, mappings,
                                   row_uid=F.expr("uuid()"), small=small)
    per = regenerated.groupBy("monitor", "topic", F.window("ts", width)).agg(
        F.coalesce(F.sum(F.when(F.col("role") == "source", F.col("msg_count"))), F.lit(0)).cast("long").alias("expected"),
        F.coalesce(F.sum(F.when(F.col("role") == "sink", F.col("msg_count"))), F.lit(0)).cast("long").alias("actual"))
    return reconciled_windows(per)


def reconciled_windows(counts: DataFrame) -> DataFrame:
    """Expected, actual, difference and status of each monitor, topic and window; missing counts are 0."""
    expected, actual = (F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("expected", "actual"))
    return counts.select("monitor", "topic", F.col("window.start").alias("window_start"), expected, actual).withColumn(
        "delta", F.col("actual") - F.col("expected")).withColumn("status", delivery_status("delta"))


def group_parts_stream(log: DataFrame, width: str = HOUR, watermark: str = "72 hours") -> DataFrame:
    """Per (cluster, topic, window): producer totals, and consumer totals per group.

    Producer rows are counted under an empty group, consumer rows with a
    non-empty group under that group; the per-group view joins the two sides
    of these small aggregates.
    """
    t = log.withWatermark("ts", watermark).select(
        as_text("cluster_id").alias("cluster_id"), as_text("topic").alias("topic"),
        as_text("client_type").alias("client_type"), as_text("group_id").alias("group_id"), "ts", "msg_count")
    t = t.where((F.col("client_type") == "PRODUCER")
                | ((F.col("client_type") == "CONSUMER") & (F.col("group_id") != "")))
    t = t.withColumn("group_id", F.when(F.col("client_type") == "PRODUCER", F.lit("")).otherwise(F.col("group_id")))
    per = t.groupBy("cluster_id", "topic", "client_type", "group_id", F.window("ts", width)).agg(
        F.sum("msg_count").cast("long").alias("records"))
    return group_windows(per)


def group_windows(counts: DataFrame) -> DataFrame:
    return counts.select("cluster_id", "topic", "client_type", "group_id", F.col("window.start").alias("window_start"), "records")


def group_view(parts: DataFrame) -> DataFrame:
    """Per consumer group and window: produced versus consumed, from :func:`group_parts_stream` rows."""
    produced = parts.where(F.col("client_type") == "PRODUCER").select(
        "cluster_id", "topic", "window_start", F.col("records").alias("expected"))
    consumed = parts.where(F.col("client_type") == "CONSUMER").select(
        "cluster_id", "topic", "group_id", "window_start", F.col("records").alias("actual"))
    groups = consumed.select("cluster_id", "topic", "group_id").distinct()
    out = produced.join(groups, ["cluster_id", "topic"]).join(
        consumed, ["cluster_id", "topic", "group_id", "window_start"], "full")
    return out.select("cluster_id", "topic", "group_id", "window_start",
                      F.coalesce("expected", F.lit(0)).cast("long").alias("expected"),
                      F.coalesce("actual", F.lit(0)).cast("long").alias("actual")).withColumn(
        "delta", F.col("actual") - F.col("expected"))


