"""The splitting app and its metering, over the payload topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersign.functions.columns import window_start
from countersign.operators import accounting as A
from countersign.operators import regeneration as R
from countersign.operators import routing as X
from countersign.plans.sql_snippets import hour_start
from countersign.session import new_work_folder
from countersign.sources.sinks import write_and_read
from countersign.sources.tables import read_table
from countersign.sources.topics import as_text_topic, stream_table
from countersign.streaming.runner import run_available


def payload(spark: SparkSession, folder: str) -> DataFrame:
    """The text topic read by the splitting app."""
    return read_table(spark, folder, "payload_records")


def scan_text_topic(spark: SparkSession, folder: str, work: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The text topic read as a stream from its start, values as text, read back.

    A restart with the same ``work`` folder resumes after the last file read.
    """
    work = work or new_work_folder(spark, "text-topic")
    stream = as_text_topic(stream_table(spark, folder, "payload_records", max_files_per_trigger))
    run_available(stream.writeStream.format("parquet"), f"{work}/checkpoint", path=f"{work}/records")
    return spark.read.schema(stream.schema).parquet(f"{work}/records")


def random_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Every text record routed to exactly one of two branches."""
    return X.random_split(payload(spark, folder), seed).select("record_id", "topic", "route")


def meter_traffic(spark: SparkSession, folder: str, cluster_id: str = "lab",
                  client_type: str = "CONSUMER", window_seconds: int = X.HOUR) -> DataFrame:
    """Hourly monitoring reports of the records in the text topic."""
    return X.meter(payload(spark, folder), cluster_id, client_type, window_seconds)


def write_routes(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Each branch written to its own output topic in one write, read back."""
    routed = X.routed_records(payload(spark, folder), seed)
    return write_and_read(spark, routed, "routes", partition_by=["topic"])


def split_conservation_of(records: DataFrame, seed: int = 42, cluster_id: str = "lab") -> DataFrame:
    """Check, per input topic, that the two outputs add up to the input.

    The input is metered as CONSUMER reports and the outputs as PRODUCER
    reports; a monitor per input topic takes the consumer as source and both
    producers as sinks with the output topics mapped back to the input, and
    the regenerated reports are reconciled over the whole span.  The monitor
    tables are built with Spark from the distinct input topics.
    """
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")
    # One pass over the records; everything below works on these totals.
    counted = (X.random_split(records, seed).groupBy("topic", "route", window_start("ts", X.HOUR).alias("window_start"))
               .agg(F.count(F.lit(1)).alias("msg_count"), F.sum(size).alias("total_bytes")).checkpoint())
    read = counted.groupBy("topic", "window_start").agg(*[F.sum(c).alias(c) for c in ("msg_count", "total_bytes")])
    consumed = X.as_reports(read, cluster_id, "CONSUMER")
    produced = X.as_reports(counted.withColumn("topic", X.output_topic()), cluster_id, "PRODUCER")
    reports = X.reports_as_log(consumed.unionByName(produced))
    topics = counted.select("topic").distinct()
    roles = (topics.select(F.col("topic").alias("monitor"), F.lit("source").alias("role"),
                           F.lit(cluster_id).alias("cluster_id"), F.lit("CONSUMER").alias("client_type"), "topic")
             .unionByName(topics.select(F.col("topic").alias("monitor"), F.lit("sink").alias("role"),
                                        F.lit(cluster_id).alias("cluster_id"), F.lit("PRODUCER").alias("client_type"),
                                        F.concat("topic", F.lit("-left")).alias("topic")))
             .unionByName(topics.select(F.col("topic").alias("monitor"), F.lit("sink").alias("role"),
                                        F.lit(cluster_id).alias("cluster_id"), F.lit("PRODUCER").alias("client_type"),
                                        F.concat("topic", F.lit("-right")).alias("topic"))))
    mappings = (topics.select(F.col("topic").alias("monitor"), F.concat("topic", F.lit("-left")).alias("from_topic"),
                              F.col("topic").alias("to_topic"))
                .unionByName(topics.select(F.col("topic").alias("monitor"),
                                           F.concat("topic", F.lit("-right")).alias("from_topic"),
                                           F.col("topic").alias("to_topic"))))
    totals = A.reconcile(R.regenerate_all(reports, roles, mappings), None).where(F.col("monitor") == F.col("topic"))
    branches = counted.groupBy("topic").agg(
        F.coalesce(F.sum(F.when(F.col("route") == "first", F.col("msg_count"))), F.lit(0)).cast("long").alias("first"),
        F.coalesce(F.sum(F.when(F.col("route") == "second", F.col("msg_count"))), F.lit(0)).cast("long").alias("second"))
    return totals.join(branches, "topic", "inner").select(
        "topic", "expected", "actual", "delta", "status", "first", "second")


def split_conservation(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Outputs of the splitting app add up to its input, per input topic."""
    return split_conservation_of(payload(spark, folder), seed)


METER_TRAFFIC_SQL = f"""
SELECT {hour_start("ts")} AS window_start, 'lab' AS cluster_id, 'CONSUMER' AS client_type, topic,
       count(*) AS msg_count, CAST(coalesce(sum(octet_length(encode(value))), 0) AS BIGINT) AS total_bytes
FROM payload_records GROUP BY ALL
"""

SCAN_TEXT_TOPIC_SQL = "SELECT record_id, ts, topic, key, value FROM payload_records"


def payload_split_run(spark: SparkSession, folder: str, work: str | None = None,
                      max_files_per_trigger: int | None = None, seed: int = 42):
    """Run the splitting app over the text topic; returns ``(routes, reports)``."""
    from countersign.streaming.split_app import run_split_app

    work = work or new_work_folder(spark, "split-app")
    stream = stream_table(spark, folder, "payload_records", max_files_per_trigger)
    return run_split_app(spark, stream, work, seed)


def payload_split(spark: SparkSession, folder: str, work: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The demo splitting app: every record written once to one output topic, both sides metered."""
    routes, _ = payload_split_run(spark, folder, work, max_files_per_trigger)
    return routes
