"""Per-client and per-cluster profiles of reporting activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countersign.functions.columns import as_text, utc_day, whole_seconds_between
from countersign.operators.log_quality import distinct_records

KEY = ["cluster_id", "client_type", "topic"]


def _keyed(log: DataFrame) -> DataFrame:
    return log.withColumns({c: as_text(c) for c in KEY})


def client_activity(log: DataFrame) -> DataFrame:
    """Reports, records, first and last time, and reporting processes per client."""
    needed = [*KEY, "msg_count", "ts", "session", "client_id"]
    return _keyed(distinct_records(log, needed)).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum("msg_count").cast("long").alias("records"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.countDistinct("session").alias("sessions"),
        F.countDistinct("client_id").alias("client_ids"))


def idle_clients(log: DataFrame, idle_seconds: float = 6 * 3600) -> DataFrame:
    """Clients whose last report is more than ``idle`` before the log's end.

    The log's end is the largest last report over all clients: the
    per-client table (one row per client) is checkpointed, so the log is
    read once, and its maximum reaches the driver as one number.
    """
    last = _keyed(log).groupBy(*KEY).agg(F.max("ts").alias("last_ts")).checkpoint()
    end_us = last.agg(F.unix_micros(F.max("last_ts"))).collect()[0][0]
    if end_us is None:
        return last.select(*KEY, "last_ts", F.lit(None).cast("long").alias("idle_s"))
    end = F.timestamp_micros(F.lit(end_us))
    idle_us = F.lit(end_us) - F.unix_micros("last_ts")
    return (last.where(idle_us > F.lit(int(idle_seconds * 1_000_000)))
            .select(*KEY, "last_ts", whole_seconds_between(F.col("last_ts"), end).alias("idle_s")))


def client_churn(log: DataFrame) -> DataFrame:
    """Per UTC day: active clients, clients seen first and clients seen last."""
    days = _keyed(log).select(*KEY, utc_day("ts").alias("day")).distinct()
    days = days.withColumns({
        "_first": F.min("day").over(Window.partitionBy(*KEY)),
        "_last": F.max("day").over(Window.partitionBy(*KEY)),
    })
    return days.groupBy("day").agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(F.col("day") == F.col("_first"), True)).alias("first_seen"),
        F.count(F.when(F.col("day") == F.col("_last"), True)).alias("last_seen"))


def top_clients(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients per cluster with the most records, ties by type then topic."""
    totals = _keyed(log).groupBy(*KEY).agg(F.sum("msg_count").cast("long").alias("records"))
    w = Window.partitionBy("cluster_id").orderBy(F.desc("records"), "client_type", "topic")
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "cluster_id", F.col("rank").cast("int").alias("rank"), "client_type", "topic", "records")


def traffic_rollup(log: DataFrame) -> DataFrame:
    """Daily reports and records rolled up topic -> client type -> cluster -> day.

    One grouping-sets aggregate; a null marks a rolled-up column, an empty
    string is a real value.
    """
    t = _keyed(log).withColumn("day", utc_day("ts"))
    return (t.groupingSets(
        [["day", "cluster_id", "client_type", "topic"], ["day", "cluster_id", "client_type"],
         ["day", "cluster_id"], ["day"]],
        "day", "cluster_id", "client_type", "topic")
        .agg(F.count(F.lit(1)).alias("reports"), F.sum("msg_count").cast("long").alias("records")))


def unpaired_topics(log: DataFrame) -> DataFrame:
    """Topics produced but never consumed, or consumed but never produced, per cluster."""
    t = _keyed(log).where(F.col("client_type").isin("PRODUCER", "CONSUMER"))
    prod = F.col("client_type") == "PRODUCER"
    per = t.groupBy("cluster_id", "topic").agg(
        F.count(F.when(prod, True)).alias("_p"),
        F.count(F.when(~prod, True)).alias("_c"),
        F.coalesce(F.sum(F.when(prod, F.col("msg_count"))), F.lit(0)).cast("long").alias("produced"),
        F.coalesce(F.sum(F.when(~prod, F.col("msg_count"))), F.lit(0)).cast("long").alias("consumed"))
    side = F.when((F.col("_p") > 0) & (F.col("_c") == 0), F.lit("no_consumer")) \
        .when((F.col("_c") > 0) & (F.col("_p") == 0), F.lit("no_producer"))
    return per.withColumn("side", side).where(F.col("side").isNotNull()).select(
        "cluster_id", "topic", "side", "produced", "consumed")


def client_session_churn(log: DataFrame, idle_seconds: float = 6 * 3600) -> DataFrame:
    """Per client and day, the reporting processes that were active, started and stopped.

    A process is one session of one client.  It stopped if its last report lies
    more than ``idle_seconds`` before the log's end; ``lost`` says the same of
    the whole client.  A restart therefore shows as a stop without a loss.
    Reports without a session count for the client only.
    """
    daily = (_keyed(log).groupBy(*KEY, "session", utc_day("ts").alias("day"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last")).checkpoint())
    end = daily.agg(F.unix_micros(F.max("last"))).first()[0]
    idle_from = F.timestamp_micros(F.lit(None if end is None else end - int(idle_seconds * 1_000_000)).cast("long"))
    process = Window.partitionBy(*KEY, "session")
    seen = daily.withColumns({"starts": F.col("first") == F.min("first").over(process),
                              "stops": (F.col("last") == F.max("last").over(process)) & (F.col("last") < idle_from)})
    named = F.col("session").isNotNull()
    days = seen.groupBy(*KEY, "day").agg(
        F.count("session").alias("active"), F.count_if(named & F.col("starts")).alias("started"),
        F.count_if(named & F.col("stops")).alias("stopped"), F.max("last").alias("last"))
    lost = (F.col("last") == F.max("last").over(Window.partitionBy(*KEY))) & (F.col("last") < idle_from)
    return days.withColumn("lost", lost).drop("last")
