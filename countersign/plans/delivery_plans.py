"""Delivery accounting jobs: expected versus actual, per monitor, topic and window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersign.functions.broadcast import config_is_small
from countersign.functions.columns import as_text, window_start
from countersign.operators import accounting as A
from countersign.operators.log_quality import deduplicated_log as deduplicated_records
from countersign.operators.monitors import expand_mappings, expand_roles
from countersign.operators.regeneration import map_topic, match_roles
from countersign.plans import inputs
from countersign.plans.regeneration_plans import regenerate_all_of
from countersign.plans.sql_snippets import (
    KEYED_LOG_CTE, MONITOR_TABLES_CTE, REGENERATED_CTE, hour_start, utc_date,
)
from countersign.schema import CLIENT_KEY
from countersign.sources.sinks import write_and_read


def reconcile_of(log: DataFrame, specs: DataFrame, window_seconds: int | None = A.HOUR) -> DataFrame:
    """Regenerate every monitor of ``specs`` over ``log`` and reconcile per window (None: whole span)."""
    return A.reconcile(regenerate_all_of(log, specs), window_seconds)


def reconcile(spark: SparkSession, folder: str, window_seconds: int | None = A.HOUR) -> DataFrame:
    """Expected versus actual records per monitor, compared topic and hour."""
    return reconcile_of(inputs.log(spark, folder), inputs.specs(spark, folder), window_seconds)


def loss_causes_of(log: DataFrame, specs: DataFrame) -> DataFrame:
    """Hours of loss or excess, with what repeated reports and silent clients explain.

    ``repeated`` is the part of ``delta`` that vanishes once every report counts
    once, ``remaining`` the rest.  The silent sources and sinks are selected
    clients that reported nothing on the topic in that hour.
    """
    key, small = ["monitor", "topic", "window_start"], config_is_small(specs)
    cleaned = reconcile_of(deduplicated_records(log), specs).select(*key, F.col("delta").alias("remaining"))
    hours = reconcile_of(log, specs).join(cleaned, key, "left").fillna(0, ["remaining"])
    roles, mappings = expand_roles(specs), expand_mappings(specs)
    by_role = [F.count_if(F.col("role") == role).alias(role) for role in ("source", "sink")]
    selected = map_topic(roles, mappings, small).groupBy("monitor", F.col("mapped_topic").alias("topic")).agg(*by_role)
    heard = log.select(*[as_text(c).alias(c) for c in CLIENT_KEY], window_start("ts", A.HOUR).alias("window_start")).distinct()
    active = (map_topic(match_roles(heard, roles, small=small), mappings, small)
              .groupBy("monitor", F.col("mapped_topic").alias("topic"), "window_start").agg(*by_role)
              .withColumnsRenamed({"source": "active_source", "sink": "active_sink"}))
    silent = [(F.coalesce(role, F.lit(0)) - F.coalesce(f"active_{role}", F.lit(0))).cast("int").alias(f"silent_{role}s")
              for role in ("source", "sink")]
    return (hours.where("delta <> 0 OR remaining <> 0").join(selected, ["monitor", "topic"], "left").join(active, key, "left")
            .select(*key, "delta", (F.col("delta") - F.col("remaining")).alias("repeated"), "remaining", *silent))


def loss_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Why each hour of each monitor lost or gained records."""
    return loss_causes_of(inputs.log(spark, folder), inputs.specs(spark, folder))


def cumulative_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Running expected and actual totals: window-edge noise versus lasting loss."""
    return A.cumulative_delivery(reconcile(spark, folder))


def loss_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive hours of loss or excess grouped into incidents."""
    return A.loss_incidents(reconcile(spark, folder))


def delivery_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-monitor counts of complete, short and over windows, and the loss ratio."""
    return A.delivery_sla(reconcile(spark, folder))


def group_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer group, topic and hour: produced versus consumed records."""
    return A.group_consumption(inputs.log(spark, folder))


def topic_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly produced and consumed records per cluster and topic."""
    return A.topic_throughput(inputs.log(spark, folder))


def standby_cluster_ids(log: DataFrame, cluster_name: str) -> list[str]:
    """Cluster ids reported under ``cluster_name``, sorted.

    One distinct aggregate; its result is bounded by the number of clusters.
    """
    rows = (log.where(F.col("cluster_name") == cluster_name)
            .select(F.coalesce("cluster_id", F.lit("")).alias("c")).where(F.col("c") != "")
            .distinct().collect())
    return sorted(r["c"] for r in rows)


def replication_delivery(spark: SparkSession, folder: str, standby_cluster_name: str = "dr-standby",
                         suffix: str = ".replica", standby_cluster_id: str | None = None) -> DataFrame:
    """Origin producers versus the replicator on the standby cluster, whole log.

    The standby cluster is the one reported under ``standby_cluster_name``; if
    several share that name, ``standby_cluster_id`` must say which one.
    """
    log = inputs.log(spark, folder)
    ids = [standby_cluster_id] if standby_cluster_id else standby_cluster_ids(log, standby_cluster_name)
    if len(ids) > 1:
        raise ValueError(f"clusters {', '.join(ids)} share the name {standby_cluster_name}: pass standby_cluster_id")
    if not ids:
        return A.replication_delivery(log.limit(0), "", suffix)
    return A.replication_delivery(log, ids[0], suffix)


def replication_audit(spark: SparkSession, folder: str, monitor: str = "replication-core") -> DataFrame:
    """Daily expected and actual for one replication monitor, written as a table."""
    specs = inputs.specs(spark, folder).where(F.col("monitor") == monitor)
    daily = reconcile_of(inputs.log(spark, folder), specs, A.DAY)
    return write_and_read(spark, daily, "replication-audit")


def split_audit(spark: SparkSession, folder: str, prefix: str = "split-") -> DataFrame:
    """Whole-log check that each splitting app's outputs add up to its input."""
    specs = inputs.specs(spark, folder).where(F.col("monitor").startswith(prefix))
    return reconcile_of(inputs.log(spark, folder), specs, None)


_RECONCILE = """
SELECT monitor, topic, {ws} AS window_start,
       CAST(coalesce(sum(msg_count) FILTER (WHERE role = 'source'), 0) AS BIGINT) AS expected,
       CAST(coalesce(sum(msg_count) FILTER (WHERE role = 'sink'), 0) AS BIGINT) AS actual,
       actual - expected AS delta,
       CASE WHEN actual < expected THEN 'under' WHEN actual > expected THEN 'over' ELSE 'ok' END AS status
FROM regenerated {where} GROUP BY ALL
"""

_REGEN = f"WITH {MONITOR_TABLES_CTE}, {KEYED_LOG_CTE}, {REGENERATED_CTE}"

RECONCILE_HOURLY_SQL = _REGEN + _RECONCILE.format(ws=hour_start("ts"), where="")

DELIVERY_ALERTS_SQL = f"SELECT * FROM ({RECONCILE_HOURLY_SQL}) WHERE status <> 'ok'"

REPLICATION_AUDIT_SQL = _REGEN + _RECONCILE.format(
    ws=hour_start("ts", 86400), where="WHERE monitor = 'replication-core'")

SPLIT_AUDIT_SQL = _REGEN + """
SELECT monitor, topic,
       CAST(coalesce(sum(msg_count) FILTER (WHERE role = 'source'), 0) AS BIGINT) AS expected,
       CAST(coalesce(sum(msg_count) FILTER (WHERE role = 'sink'), 0) AS BIGINT) AS actual,
       actual - expected AS delta,
       CASE WHEN actual < expected THEN 'under' WHEN actual > expected THEN 'over' ELSE 'ok' END AS status
FROM regenerated WHERE starts_with(monitor, 'split-') GROUP BY ALL
"""

CUMULATIVE_DELIVERY_SQL = f"""
WITH rec AS ({RECONCILE_HOURLY_SQL})
SELECT monitor, topic, window_start, expected, actual,
       CAST(sum(expected) OVER w AS BIGINT) AS cum_expected,
       CAST(sum(actual) OVER w AS BIGINT) AS cum_actual,
       CAST(sum(actual) OVER w - sum(expected) OVER w AS BIGINT) AS cum_delta
FROM rec
WINDOW w AS (PARTITION BY monitor, topic ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LOSS_INCIDENTS_SQL = f"""
WITH rec AS ({RECONCILE_HOURLY_SQL}),
bad AS (
  SELECT *, epoch_us(window_start) // 3600000000 AS idx FROM rec WHERE status <> 'ok'
),
runs AS (
  SELECT *, idx - row_number() OVER (PARTITION BY monitor, topic, status ORDER BY idx) AS run FROM bad
)
SELECT monitor, topic, status, min(window_start) AS start,
       max(window_start) + INTERVAL 1 HOUR AS "end",
       CAST(count(*) AS INTEGER) AS windows, CAST(sum(delta) AS BIGINT) AS delta
FROM runs GROUP BY monitor, topic, status, run
"""

DELIVERY_SLA_SQL = f"""
WITH rec AS ({RECONCILE_HOURLY_SQL})
SELECT monitor, {utc_date("window_start")} AS day,
       CAST(count(*) AS INTEGER) AS windows,
       CAST(count(*) FILTER (WHERE status = 'ok') AS INTEGER) AS ok_windows,
       CAST(count(*) FILTER (WHERE status = 'under') AS INTEGER) AS under_windows,
       CAST(count(*) FILTER (WHERE status = 'over') AS INTEGER) AS over_windows,
       CAST(sum(expected) AS BIGINT) AS expected, CAST(sum(actual) AS BIGINT) AS actual,
       CASE WHEN sum(expected) = 0 THEN NULL
            ELSE CAST(sum(expected) - sum(actual) AS DOUBLE) / CAST(sum(expected) AS DOUBLE) END AS loss_ratio
FROM rec GROUP BY ALL
"""

GROUP_CONSUMPTION_SQL = f"""
WITH l AS (
  SELECT coalesce(cluster_id, '') AS cluster_id, coalesce(topic, '') AS topic,
         coalesce(group_id, '') AS group_id, coalesce(client_type, '') AS client_type,
         {hour_start("ts")} AS window_start, msg_count
  FROM monitoring_log
),
produced AS (
  SELECT cluster_id, topic, window_start, sum(msg_count) AS expected
  FROM l WHERE client_type = 'PRODUCER' GROUP BY ALL
),
consumed AS (
  SELECT cluster_id, topic, group_id, window_start, sum(msg_count) AS actual
  FROM l WHERE client_type = 'CONSUMER' AND group_id <> '' GROUP BY ALL
),
groups AS (SELECT DISTINCT cluster_id, topic, group_id FROM consumed),
keys AS (
  SELECT g.cluster_id, g.topic, g.group_id, p.window_start
  FROM groups g JOIN produced p ON p.cluster_id = g.cluster_id AND p.topic = g.topic
  UNION
  SELECT cluster_id, topic, group_id, window_start FROM consumed
)
SELECT k.cluster_id, k.topic, k.group_id, k.window_start,
       CAST(coalesce(p.expected, 0) AS BIGINT) AS expected, CAST(coalesce(c.actual, 0) AS BIGINT) AS actual,
       CAST(coalesce(c.actual, 0) - coalesce(p.expected, 0) AS BIGINT) AS delta
FROM keys k
LEFT JOIN produced p ON p.cluster_id = k.cluster_id AND p.topic = k.topic AND p.window_start = k.window_start
LEFT JOIN consumed c ON c.cluster_id = k.cluster_id AND c.topic = k.topic AND c.group_id = k.group_id
                    AND c.window_start = k.window_start
"""

TOPIC_THROUGHPUT_SQL = f"""
SELECT coalesce(cluster_id, '') AS cluster_id, coalesce(topic, '') AS topic, {hour_start("ts")} AS window_start,
       CAST(coalesce(sum(msg_count) FILTER (WHERE client_type = 'PRODUCER'), 0) AS BIGINT) AS produced,
       CAST(coalesce(sum(msg_count) FILTER (WHERE client_type = 'CONSUMER'), 0) AS BIGINT) AS consumed,
       CAST(count(*) FILTER (WHERE client_type = 'PRODUCER') AS BIGINT) AS producer_reports,
       CAST(count(*) FILTER (WHERE client_type = 'CONSUMER') AS BIGINT) AS consumer_reports,
       CAST(sum(total_bytes) FILTER (WHERE client_type = 'PRODUCER') AS BIGINT) AS bytes_produced
FROM monitoring_log GROUP BY ALL
"""

REPLICATION_DELIVERY_SQL = """
WITH standby AS (
  SELECT min(cluster_id) AS r FROM monitoring_log WHERE cluster_name = 'dr-standby' AND cluster_id <> ''
),
p AS (
  SELECT coalesce(cluster_id, '') AS cluster_id, topic, msg_count
  FROM monitoring_log WHERE client_type = 'PRODUCER'
),
replicas AS (
  SELECT left(topic, length(topic) - 8) AS topic, sum(msg_count) AS actual
  FROM p, standby WHERE p.cluster_id = standby.r AND ends_with(topic, '.replica') GROUP BY 1
),
origins AS (
  SELECT topic, sum(msg_count) AS expected FROM p, standby WHERE p.cluster_id <> standby.r GROUP BY 1
)
SELECT r.topic, CAST(coalesce(o.expected, 0) AS BIGINT) AS expected, CAST(r.actual AS BIGINT) AS actual,
       CAST(r.actual - coalesce(o.expected, 0) AS BIGINT) AS delta,
       CASE WHEN r.actual < coalesce(o.expected, 0) THEN 'under'
            WHEN r.actual > coalesce(o.expected, 0) THEN 'over' ELSE 'ok' END AS status
FROM replicas r LEFT JOIN origins o ON o.topic = r.topic
"""
