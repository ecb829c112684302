"""Delivery accounting: compare expected with actual counts.

Regenerated reports of role ``source`` count as expected and those of role
``sink`` as actual.  Reconciliation groups them by monitor, compared topic
and an epoch-aligned tumbling window; later operators derive running totals,
incidents and daily summaries from that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countersign.functions.columns import (
    as_text, delivery_status, utc_day, window_start,
)

HOUR = 3600
DAY = 86400


def _sum_where(cond, value="msg_count"):
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast("long")


def reconcile(regenerated: DataFrame, window_seconds: int | None = HOUR) -> DataFrame:
    """Expected and actual per (monitor, topic, window_start).

    ``window_seconds=None`` reconciles over the whole span without windows.
    Rows exist only for windows holding at least one regenerated report.
    """
    keys = [F.col("monitor"), F.col("topic")]
    if window_seconds:
        keys.append(window_start("ts", window_seconds).alias("window_start"))
    out = regenerated.groupBy(*keys).agg(
        _sum_where(F.col("role") == "source").alias("expected"),
        _sum_where(F.col("role") == "sink").alias("actual"))
    out = out.withColumn("delta", F.col("actual") - F.col("expected"))
    return out.withColumn("status", delivery_status("delta"))


def cumulative_delivery(reconciled: DataFrame) -> DataFrame:
    """Running expected and actual totals per monitor and topic, by window."""
    w = (Window.partitionBy("monitor", "topic").orderBy("window_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return reconciled.select(
        "monitor", "topic", "window_start", "expected", "actual",
        F.sum("expected").over(w).cast("long").alias("cum_expected"),
        F.sum("actual").over(w).cast("long").alias("cum_actual"),
    ).withColumn("cum_delta", F.col("cum_actual") - F.col("cum_expected"))


def loss_incidents(reconciled: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Runs of consecutive windows with the same non-ok status, per monitor and topic.

    Gaps and islands: within one status, the window index minus its row
    number is constant along a run of consecutive windows.
    """
    width = window_seconds * 1_000_000
    bad = reconciled.where(F.col("status") != "ok").withColumn(
        "_idx", (F.unix_micros("window_start") / F.lit(width)).cast("long"))
    w = Window.partitionBy("monitor", "topic", "status").orderBy("_idx")
    runs = bad.withColumn("_run", F.col("_idx") - F.row_number().over(w))
    out = runs.groupBy("monitor", "topic", "status", "_run").agg(
        F.min("window_start").alias("start"),
        F.max("window_start").alias("_last"),
        F.count(F.lit(1)).cast("int").alias("windows"),
        F.sum("delta").cast("long").alias("delta"))
    return out.select("monitor", "topic", "status", "start",
                      F.timestamp_micros(F.unix_micros("_last") + F.lit(width)).alias("end"),
                      "windows", "delta")


def delivery_sla(reconciled: DataFrame) -> DataFrame:
    """Per monitor and UTC day: window counts by status, totals and loss ratio."""
    out = reconciled.groupBy("monitor", utc_day("window_start").alias("day")).agg(
        F.count(F.lit(1)).cast("int").alias("windows"),
        F.count(F.when(F.col("status") == "ok", True)).cast("int").alias("ok_windows"),
        F.count(F.when(F.col("status") == "under", True)).cast("int").alias("under_windows"),
        F.count(F.when(F.col("status") == "over", True)).cast("int").alias("over_windows"),
        F.sum("expected").cast("long").alias("expected"),
        F.sum("actual").cast("long").alias("actual"))
    return out.withColumn(
        "loss_ratio",
        F.when(F.col("expected") == 0, F.lit(None).cast("double"))
         .otherwise((F.col("expected") - F.col("actual")).cast("double") / F.col("expected").cast("double")))


def _typed(log: DataFrame) -> DataFrame:
    return log.select(
        as_text("cluster_id").alias("cluster_id"), as_text("client_type").alias("client_type"),
        as_text("topic").alias("topic"), as_text("group_id").alias("group_id"),
        "ts", "msg_count", "total_bytes")


def group_consumption(log: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Per consumer group, topic and window: records produced versus consumed.

    Producer totals are aggregated per (cluster, topic, window) and consumer
    totals per (cluster, topic, group, window) before they meet, so the join
    works on aggregates, never on raw reports, and a hot producer cannot skew
    it.
    """
    producer = F.col("client_type") == "PRODUCER"
    consumer = (F.col("client_type") == "CONSUMER") & (F.col("group_id") != "")
    # One pass over the log; everything below works on these totals.
    t = (_typed(log).where(producer | consumer)
         .groupBy("cluster_id", "client_type", "topic", F.when(consumer, F.col("group_id")).alias("group_id"),
                  window_start("ts", window_seconds).alias("window_start"))
         .agg(F.sum("msg_count").alias("msg_count")).checkpoint())
    produced = (t.where(producer)
                .groupBy("cluster_id", "topic", "window_start")
                .agg(F.sum("msg_count").cast("long").alias("expected")))
    consumed = (t.where(consumer)
                .groupBy("cluster_id", "topic", "group_id", "window_start")
                .agg(F.sum("msg_count").cast("long").alias("actual")))
    groups = consumed.select("cluster_id", "topic", "group_id").distinct()
    produced_per_group = produced.join(groups, ["cluster_id", "topic"], "inner")
    out = produced_per_group.join(consumed, ["cluster_id", "topic", "group_id", "window_start"], "full")
    return out.select(
        "cluster_id", "topic", "group_id", "window_start",
        F.coalesce("expected", F.lit(0)).cast("long").alias("expected"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
    ).withColumn("delta", F.col("actual") - F.col("expected"))


def topic_throughput(log: DataFrame, window_seconds: int = HOUR) -> DataFrame:
    """Hourly produced and consumed records and report counts per cluster and topic."""
    t = _typed(log)
    prod = F.col("client_type") == "PRODUCER"
    cons = F.col("client_type") == "CONSUMER"
    return t.groupBy("cluster_id", "topic", window_start("ts", window_seconds).alias("window_start")).agg(
        _sum_where(prod).alias("produced"),
        _sum_where(cons).alias("consumed"),
        F.count(F.when(prod, True)).cast("long").alias("producer_reports"),
        F.count(F.when(cons, True)).cast("long").alias("consumer_reports"),
        F.sum(F.when(prod, F.col("total_bytes"))).cast("long").alias("bytes_produced"))


def replication_delivery(log: DataFrame, standby_cluster_id: str, suffix: str = ".replica") -> DataFrame:
    """Origin producers versus the replicator's producer on the standby cluster.

    One pass: each producer report on the standby cluster whose topic ends in
    ``suffix`` counts as actual for the topic without the suffix; each
    producer report on any other cluster counts as expected for its topic.
    Only topics that have a replica on the standby cluster are reported.
    """
    t = _typed(log).where(F.col("client_type") == "PRODUCER")
    on_standby = F.col("cluster_id") == F.lit(standby_cluster_id)
    is_replica = on_standby & F.col("topic").endswith(suffix)
    origin_topic = F.when(is_replica, F.expr(f"substring(topic, 1, length(topic) - {len(suffix)})")) \
        .otherwise(F.col("topic"))
    keyed = t.where(is_replica | ~on_standby).select(
        origin_topic.alias("topic"), is_replica.alias("_replica"), "msg_count")
    out = keyed.groupBy("topic").agg(
        _sum_where(~F.col("_replica")).alias("expected"),
        _sum_where(F.col("_replica")).alias("actual"),
        F.max(F.col("_replica").cast("int")).alias("_has_replica"))
    return (out.where(F.col("_has_replica") == 1)
            .select("topic", "expected", "actual", (F.col("actual") - F.col("expected")).alias("delta"))
            .withColumn("status", delivery_status("delta")))

