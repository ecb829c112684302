"""Idempotent table maintenance: inventory merges, result upserts, backfills.

Tables are Parquet folders.  Updates use two Spark idioms that make a rerun
harmless: dynamic partition overwrite (a job rewrites exactly the partitions
its output touches) and insert-only merges (an anti join keeps keys that are
already present).  Daily batches are the log rows of one UTC arrival date; all
batches that wait are applied by one job, however many days they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersign.functions.broadcast import config_is_small
from countersign.functions.columns import MICROS_PER_DAY, client_label, delivery_status, utc_day, window_start
from countersign.operators import regeneration as R
from countersign.operators.accounting import HOUR
from countersign.operators.monitors import expand_mappings, expand_roles
from countersign.plans import inputs
from countersign.plans.sql_snippets import (
    KEYED_LOG_CTE, MONITOR_TABLES_CTE, REGENERATED_CTE, hour_start,
)
from countersign.schema import REGENERATED_COLUMNS
from countersign.session import new_work_folder

KEY = ["cluster_id", "client_type", "topic"]


def batch_dates(log: DataFrame) -> list:
    """The UTC arrival dates of the log, in order (one per daily batch)."""
    rows = log.select(utc_day("arrival_ts").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows]


def daily_batches(log: DataFrame, days: list) -> DataFrame:
    """The log rows that arrived on the UTC dates ``days``, with that date as ``batch``.

    The dates' range on ``arrival_ts`` reaches the Parquet scan (row-group
    statistics, and partition pruning when the log is stored by arrival date).
    """
    first, last = (int(dt.datetime.combine(d, dt.time(), tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 for d in (min(days), max(days)))
    arrived = log.where((F.col("arrival_ts") >= F.timestamp_micros(F.lit(first)))
                        & (F.col("arrival_ts") < F.timestamp_micros(F.lit(last + MICROS_PER_DAY))))
    return arrived.withColumn("batch", utc_day("arrival_ts")).where(F.col("batch").isin(days))


# ------------------------------------------------------------ client inventory

INVENTORY_SCHEMA = ("cluster_id string, client_type string, topic string, label string, first_seen timestamp, "
                    "last_seen timestamp, reports long, records long, first_batch date")
INVENTORY_COLUMNS = [c.split()[0] for c in INVENTORY_SCHEMA.split(", ")]


def _batch_clients(batches: DataFrame) -> DataFrame:
    d = batches.select(*[F.coalesce(c, F.lit("")).alias(c) for c in KEY], "msg_id", "arrival_ts", "msg_count", "batch").distinct()
    return d.groupBy(*KEY).agg(
        F.min("arrival_ts").alias("first_seen"), F.max("arrival_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("reports"), F.sum("msg_count").cast("long").alias("records"), F.min("batch").alias("first_batch"))


def merge_inventory(spark: SparkSession, table: str, version: int, log: DataFrame, days: list) -> int:
    """Merge the daily batches ``days`` of the log into the inventory; returns the new version number.

    Each version is a folder ``v=<n>``: the previous one's clients together with
    those of the batches, times widened and counts added.  ``merged/v=<n>``
    lists the dates that it holds; those are left out, so merging a batch again
    changes nothing.
    """
    held = [r["batch"] for r in spark.read.schema("batch date").parquet(f"{table}/merged/v={version}").collect()] if version else []
    waiting = sorted(set(days) - set(held))
    if not waiting:
        return version
    clients = _batch_clients(daily_batches(log, waiting))
    if version:
        clients = read_inventory(spark, table, version).select(*clients.columns).unionByName(clients)
    merged = clients.groupBy(*KEY).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("reports").alias("reports"), F.sum("records").alias("records"), F.min("first_batch").alias("first_batch"))
    # A failed attempt may leave a partial version; a retry replaces it.
    merged.withColumn("label", client_label(*KEY)).select(*INVENTORY_COLUMNS).write.mode("overwrite").parquet(f"{table}/v={version + 1}")
    spark.createDataFrame([(d,) for d in held + waiting], "batch date").coalesce(1).write.mode("overwrite").parquet(f"{table}/merged/v={version + 1}")
    return version + 1


def read_inventory(spark: SparkSession, table: str, version: int) -> DataFrame:
    """The inventory as of ``version`` (empty before the first merge)."""
    if version == 0:
        return spark.createDataFrame([], INVENTORY_SCHEMA)
    return spark.read.schema(INVENTORY_SCHEMA).parquet(f"{table}/v={version}")


def inventory_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The client inventory after merging every daily batch."""
    log = inputs.log(spark, folder)
    table = new_work_folder(spark, "inventory")
    return read_inventory(spark, table, merge_inventory(spark, table, 0, log, batch_dates(log)))


# ------------------------------------------------------ reconcile result upserts

PARTIALS_SCHEMA = ("monitor string, topic string, window_start timestamp, expected long, actual long, "
                   "window_day date, batch date")
RESULTS_SCHEMA = ("monitor string, topic string, window_start timestamp, expected long, actual long, "
                  "delta long, status string, revisions int, window_day date")


def apply_results_batches(spark: SparkSession, table: str, log: DataFrame, days: list, roles: DataFrame,
                          mappings: DataFrame, window_seconds: int = HOUR, small: bool | None = None) -> None:
    """Apply the daily batches ``days`` of the log to the hourly reconcile results.

    Their regenerated reports are reduced to partial sums for each window and
    batch, stored by the window's day; a replayed batch replaces its own.
    Results are then recomputed for the days that these batches touch, from the
    partial sums of those days alone, and replace the same days of the table
    (dynamic partition overwrite).
    """
    if not days:
        return
    regenerated = R.regenerate_all(daily_batches(log, days), roles, mappings, small=small).withColumn("batch", utc_day("arrival_ts"))
    partial = regenerated.groupBy("monitor", "topic", window_start("ts", window_seconds).alias("window_start"), "batch").agg(
        F.coalesce(F.sum(F.when(F.col("role") == "source", F.col("msg_count"))), F.lit(0)).cast("long").alias("expected"),
        F.coalesce(F.sum(F.when(F.col("role") == "sink", F.col("msg_count"))), F.lit(0)).cast("long").alias("actual"))
    (partial.withColumn("window_day", utc_day("window_start")).hint("rebalance", "window_day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_day", "batch").parquet(f"{table}/partials"))
    partials = spark.read.schema(PARTIALS_SCHEMA).parquet(f"{table}/partials")
    # A short list of dates, read from the folders' names.
    touched_days = [r[0] for r in partials.where(F.col("batch").isin(days)).select("window_day").distinct().collect()]
    recomputed = (partials.where(F.col("window_day").isin(touched_days))
                  .groupBy("monitor", "topic", "window_start", "window_day")
                  .agg(F.sum("expected").cast("long").alias("expected"), F.sum("actual").cast("long").alias("actual"),
                       F.count("*").cast("int").alias("revisions")))
    recomputed = recomputed.withColumn("delta", F.col("actual") - F.col("expected")).withColumn("status", delivery_status("delta"))
    (recomputed.select("monitor", "topic", "window_start", "expected", "actual", "delta", "status", "revisions", "window_day")
     .hint("rebalance", "window_day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_day").parquet(f"{table}/results"))


def read_results(spark: SparkSession, table: str) -> DataFrame:
    """The hourly results; none before the first batch."""
    try:
        results = spark.read.schema(RESULTS_SCHEMA).parquet(f"{table}/results")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        results = spark.createDataFrame([], RESULTS_SCHEMA)
    return results.drop("window_day")


def delivery_results_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly reconcile results kept current as late reports arrive."""
    log, specs = inputs.log(spark, folder), inputs.specs(spark, folder)
    table = new_work_folder(spark, "delivery-results")
    apply_results_batches(spark, table, log, batch_dates(log), expand_roles(specs), expand_mappings(specs), small=config_is_small(specs))
    return read_results(spark, table)


# ----------------------------------------------------------- regeneration backfill

def backfill_monitor(spark: SparkSession, table: str, log: DataFrame, specs: DataFrame, monitor: str) -> None:
    """Insert the regenerated reports of ``monitor`` whose (monitor, role, msg_id) is new.

    The table is partitioned by monitor; only rows with new keys are
    appended, so other monitors are untouched and a rerun adds nothing.
    """
    s = specs.where(F.col("monitor") == monitor)
    fresh = R.regenerate_all(log, expand_roles(s), expand_mappings(s), small=config_is_small(s)).dropDuplicates(
        ["monitor", "role", "msg_id"])
    existing = (spark.read.schema(fresh.schema).parquet(table).where(F.col("monitor") == monitor)
                .select("monitor", "role", "msg_id"))
    new_rows = fresh.join(existing, ["monitor", "role", "msg_id"], "left_anti")
    new_rows.select(*REGENERATED_COLUMNS).write.mode("append").partitionBy("monitor").parquet(table)


def regeneration_backfill(spark: SparkSession, folder: str, monitor: str = "hot-consumption") -> DataFrame:
    """The regenerated table with a newly added monitor backfilled over the whole log."""
    log, specs = inputs.log(spark, folder), inputs.specs(spark, folder)
    table = new_work_folder(spark, "regenerated")
    others = specs.where(F.col("monitor") != monitor)
    start = R.regenerate_all(log, expand_roles(others), expand_mappings(others),
                             small=config_is_small(others)).dropDuplicates(["monitor", "role", "msg_id"])
    start.select(*REGENERATED_COLUMNS).write.partitionBy("monitor").parquet(table)
    backfill_monitor(spark, table, log, specs, monitor)
    like = R.regenerate_all(log.limit(0), expand_roles(specs.limit(0)), expand_mappings(specs.limit(0)), small=False)
    return spark.read.schema(like.schema).parquet(table).select(*REGENERATED_COLUMNS)


INVENTORY_UPSERT_SQL = """
WITH d AS (
  SELECT DISTINCT coalesce(cluster_id, '') AS cluster_id, coalesce(client_type, '') AS client_type,
         coalesce(topic, '') AS topic, msg_id, arrival_ts, msg_count
  FROM monitoring_log
)
SELECT cluster_id, client_type, topic,
       CASE WHEN cluster_id = '' THEN '' ELSE cluster_id || ':' END
         || CASE WHEN client_type = '' THEN '' ELSE client_type || ':' END || topic AS label,
       min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen, count(*) AS reports,
       CAST(sum(msg_count) AS BIGINT) AS records, min(CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE)) AS first_batch
FROM d GROUP BY 1, 2, 3
"""

DELIVERY_RESULTS_MERGE_SQL = f"""
WITH {MONITOR_TABLES_CTE}, {KEYED_LOG_CTE}, {REGENERATED_CTE}
SELECT monitor, topic, {hour_start("ts")} AS window_start,
       CAST(coalesce(sum(msg_count) FILTER (WHERE role = 'source'), 0) AS BIGINT) AS expected,
       CAST(coalesce(sum(msg_count) FILTER (WHERE role = 'sink'), 0) AS BIGINT) AS actual,
       actual - expected AS delta,
       CASE WHEN actual < expected THEN 'under' WHEN actual > expected THEN 'over' ELSE 'ok' END AS status,
       CAST(count(DISTINCT CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS revisions
FROM regenerated GROUP BY monitor, topic, window_start
"""

#: Backfilled table without sessions: one row per (monitor, role, msg_id).
REGENERATION_BACKFILL_WITHOUT_SESSION_SQL = f"""
WITH {MONITOR_TABLES_CTE}, {KEYED_LOG_CTE}, {REGENERATED_CTE}
SELECT DISTINCT * FROM regenerated
"""
