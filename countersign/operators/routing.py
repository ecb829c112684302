"""The splitting app: route text records at random to two outputs, and meter them.

The route of a record is drawn from a hash of its id (see
:func:`countersign.functions.columns.split_draw`): each branch has
probability one half, records with equal key and value draw separately, and
a replayed record always takes the route it took before.  The route is
computed once per record, so the branches partition the input exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.functions.columns import split_draw, window_start

HOUR = 3600


def random_split(records: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``route``: ``first`` when the record's draw exceeds one half, else ``second``."""
    return records.withColumn(
        "route", F.when(split_draw("record_id", seed) > 0.5, F.lit("first")).otherwise(F.lit("second")))


def output_topic(first_suffix: str = "-left", second_suffix: str = "-right"):
    """The output topic of a routed record: its input topic plus the branch suffix."""
    return F.concat(F.col("topic"),
                    F.when(F.col("route") == "first", F.lit(first_suffix)).otherwise(F.lit(second_suffix)))


def routed_records(records: DataFrame, seed: int = 42, first_suffix: str = "-left",
                   second_suffix: str = "-right") -> DataFrame:
    """Records as written to their output topics: value as UTF-8 bytes, null stays null."""
    routed = random_split(records, seed)
    return routed.select("record_id", output_topic(first_suffix, second_suffix).alias("topic"),
                         "key", F.encode("value", "UTF-8").alias("value"), "ts")


def meter(records: DataFrame, cluster_id: str = "lab", client_type: str = "CONSUMER",
          window_seconds: int = HOUR) -> DataFrame:
    """Monitoring reports for records a job read or wrote.

    One report per (topic, window) with at least one record: the record count
    and the UTF-8 bytes of the values (null counting 0).  Works on text or
    byte values and on batch or streaming frames (windowed aggregation).
    """
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")
    per = records.groupBy("topic", window_start("ts", window_seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("msg_count"), F.sum(size).cast("long").alias("total_bytes"))
    return as_reports(per, cluster_id, client_type)


def as_reports(per: DataFrame, cluster_id: str, client_type: str) -> DataFrame:
    """Counts per topic and window as reports of one client."""
    return per.select("window_start", F.lit(cluster_id).alias("cluster_id"),
                      F.lit(client_type).alias("client_type"), "topic", "msg_count", "total_bytes")


def reports_as_log(reports: DataFrame, client_id: str = "splitter") -> DataFrame:
    """Metered reports shaped as monitoring-log rows, timed at their window start.

    The record id is a 64-bit hash of the report's client and window, so a
    report written again (a replayed batch) keeps its id.
    """
    return reports.select(
        F.xxhash64("cluster_id", "client_type", "topic", "window_start").alias("msg_id"),
        F.col("window_start").alias("ts"),
        F.col("window_start").alias("arrival_ts"), "cluster_id", F.col("cluster_id").alias("cluster_name"),
        "client_type", "topic", F.lit(0).alias("partition_id"), F.lit("").alias("group_id"),
        F.lit(client_id).alias("client_id"), F.lit(None).cast("string").alias("session"),
        "msg_count", "total_bytes")
