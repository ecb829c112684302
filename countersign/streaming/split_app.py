"""The splitting app as a restartable stream: route, write both outputs, meter both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersign.operators import routing as X
from countersign.streaming import windows as W
from countersign.streaming.late import without_late_rows
from countersign.streaming.runner import run_available

ROUTES_SCHEMA = "record_id long, topic string, key binary, value binary, ts timestamp"


def metered_sides(records: DataFrame, seed: int = 42) -> DataFrame:
    """One row per record and side: the input topic as read, and the output topic as written."""
    routed = X.random_split(records, seed)
    sides = F.explode(F.array(
        F.struct(F.lit("CONSUMER").alias("client_type"), F.col("topic").alias("topic")),
        F.struct(F.lit("PRODUCER").alias("client_type"), X.output_topic().alias("topic"))))
    return routed.select("ts", "value", sides.alias("side")).select(
        "ts", "value", F.col("side.client_type").alias("client_type"), F.col("side.topic").alias("topic"))


def side_reports(sides: DataFrame, cluster_id: str = "lab", watermark: str = "10 minutes") -> DataFrame:
    """Hourly reports per side and topic, shaped like the monitoring log's reports."""
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")
    per = (sides.withWatermark("ts", watermark)
           .groupBy(F.window("ts", W.HOUR), "client_type", "topic")
           .agg(F.count(F.lit(1)).alias("msg_count"), F.sum(size).cast("long").alias("total_bytes")))
    return side_windows(per, cluster_id)


def side_windows(counts: DataFrame, cluster_id: str = "lab") -> DataFrame:
    return counts.select(F.col("window.start").alias("window_start"), F.lit(cluster_id).alias("cluster_id"),
                         "client_type", "topic", "msg_count", "total_bytes")


def run_split_app(spark: SparkSession, stream: DataFrame, work: str,
                  seed: int = 42, watermark: str = "10 minutes") -> tuple[DataFrame, DataFrame]:
    """Route a text-record stream into ``<work>/routes`` (one folder per output topic)
    and meter both sides into ``<work>/reports``.

    Routes go through a file sink, which commits each micro-batch exactly
    once; the route of a record is a hash of its id, so a replay routes it the
    same way.  Returns ``(routes, reports)`` read back.
    """
    routes = X.routed_records(stream, seed)
    run_available(routes.writeStream.format("parquet").partitionBy("topic"), f"{work}/routes-checkpoint",
                  path=f"{work}/routes")
    reports_out = f"{work}/reports"
    stream = without_late_rows(spark, stream, "record_id", work, watermark)
    run_available(side_reports(metered_sides(stream, seed), watermark=watermark)
                      .writeStream.format("parquet").outputMode("append"),
                      f"{work}/reports-checkpoint", path=reports_out)
    W.drain(spark, f"{work}/reports-checkpoint", "msg_count:long,total_bytes:long", side_windows, reports_out)
    reports = W.read_windows(spark, reports_out, side_reports(metered_sides(stream, seed)).schema, ["client_type", "topic", "window_start"])
    written = spark.read.schema(ROUTES_SCHEMA).parquet(f"{work}/routes").select(
        "record_id", "topic", "key", "value", "ts")
    return written, reports
