"""Redeliveries, client retries and late reports in the monitoring log.

Rows sharing a msg_id are redeliveries of one record and are identical.
A client retry is the same report sent again under a new msg_id: equal in
every column but msg_id and arrival_ts.  Both inflate counts downstream.
Every operator here but :func:`deduplicated_log` is a partial (map-side)
aggregate, so even a record repeated a great many times is reduced inside each
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.functions.columns import MICROS_PER_HOUR, as_text, utc_day, whole_seconds_between, window_start
from countersign.schema import LOG_COLUMNS

#: Columns that identify a report apart from its record id and arrival time.
REPORT_COLUMNS = [c for c in LOG_COLUMNS if c not in ("msg_id", "arrival_ts")]


def distinct_records(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per msg_id, with ``columns`` (all log columns by default).

    Rows sharing a msg_id are identical, so a distinct over the msg_id and
    the needed columns keeps each record once; projecting first keeps the
    shuffle to those columns, and the distinct runs as a partial aggregate,
    absorbing heavy redelivery.
    """
    cols = LOG_COLUMNS if columns is None else ["msg_id", *[c for c in columns if c != "msg_id"]]
    return log.select(*cols).distinct()


def duplicate_messages(log: DataFrame) -> DataFrame:
    """msg_ids delivered more than once, with their number of copies."""
    return (log.groupBy("msg_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.first("msg_count").alias("msg_count"))
            .where(F.col("copies") >= 2))


def retry_reports(log: DataFrame) -> DataFrame:
    """Reports sent again under a different msg_id, one row per group of retries."""
    groups = (distinct_records(log, REPORT_COLUMNS).groupBy(*REPORT_COLUMNS)
              .agg(F.min("msg_id").alias("first_msg_id"), F.count(F.lit(1)).alias("copies")))
    return groups.where(F.col("copies") >= 2).select(
        "first_msg_id", "copies", "cluster_id", "client_type", "topic", "msg_count")


def deduplicated_log(log: DataFrame) -> DataFrame:
    """The log without redeliveries and retries: the smallest msg_id of each report.

    Kept rows are unchanged, nulls included; msg_id is unique in the output.
    Few reports are repeated, so grouping them before the shuffle would only
    sort whole files in memory.
    """
    groups = (log.repartition(*REPORT_COLUMNS).groupBy(*REPORT_COLUMNS)
              .agg(F.min(F.struct("msg_id", "arrival_ts")).alias("_first")))
    return groups.select(F.col("_first.msg_id").alias("msg_id"), "ts",
                         F.col("_first.arrival_ts").alias("arrival_ts"),
                         *[c for c in LOG_COLUMNS if c not in ("msg_id", "ts", "arrival_ts")])


def late_arrivals(log: DataFrame, threshold_seconds: float = 600) -> DataFrame:
    """Reports that arrived more than ``threshold`` after the time they describe.

    Late rows are filtered before duplicates are removed, so only the (few)
    late reports take part in the shuffle.
    """
    delay_us = F.unix_micros("arrival_ts") - F.unix_micros("ts")
    late = log.where(delay_us > F.lit(int(threshold_seconds * 1_000_000)))
    late = late.select("msg_id", "ts", "arrival_ts", "msg_count",
                       as_text("cluster_id").alias("cluster_id"), as_text("topic").alias("topic")).distinct()
    return late.groupBy("cluster_id", "topic", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("late_reports"),
        F.sum("msg_count").cast("long").alias("late_records"),
        F.max(whole_seconds_between("ts", "arrival_ts")).alias("max_delay_s"))


def compact(log: DataFrame, keep_seconds: float = 7 * 86400) -> DataFrame:
    """The log with everything older than ``keep_seconds`` reduced to hourly totals.

    Age is measured from the latest report, in full UTC hours.  An older hour
    keeps one row per client, partition and consumer group, so hourly delivery
    checks count the same; client ids and sessions are given up.  Compacting
    again changes nothing until newer reports arrive.
    """
    latest = log.agg(F.unix_micros(F.max("ts"))).first()[0]
    if latest is None:
        return log.select(*LOG_COLUMNS)
    kept_from = latest - int(keep_seconds * 1_000_000)
    cut = F.timestamp_micros(F.lit(kept_from - kept_from % MICROS_PER_HOUR))
    keys = [as_text(c).alias(c) for c in ("cluster_id", "client_type", "topic", "group_id")]
    totals = log.where(F.col("ts") < cut).groupBy(window_start("ts", 3600).alias("hour"), "partition_id", *keys).agg(
        F.min("msg_id").alias("msg_id"), F.max("arrival_ts").alias("arrival_ts"), F.max("cluster_name").alias("cluster_name"),
        F.sum("msg_count").alias("msg_count"), F.sum("total_bytes").alias("total_bytes"))
    nothing = F.lit(None).cast("string")
    totals = totals.withColumnsRenamed({"hour": "ts"}).withColumns({"client_id": nothing, "session": nothing})
    return log.where((F.col("ts") >= cut) | F.col("ts").isNull()).select(*LOG_COLUMNS).unionByName(totals.select(*LOG_COLUMNS))
