"""Client discovery jobs over the monitoring log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersign.operators import discovery as D
from countersign.plans import inputs
from countersign.sources.tables import read_table


def client_label(spark: SparkSession, folder: str) -> DataFrame:
    """The display label of the client behind each report, per msg_id."""
    return D.labels(inputs.log(spark, folder))


def distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Every client reporting in the log, with its label."""
    return D.distinct_clients(inputs.log(spark, folder))


def new_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Each client once, with the report and arrival time that revealed it."""
    return D.new_clients(inputs.log(spark, folder))


def bounded_discovery_of(log: DataFrame, idle_seconds: float | None = 30,
                         limit_seconds: float | None = 120) -> DataFrame:
    """Discovery over ``log`` that stops after ``idle`` without a new client or ``limit`` in all."""
    found = D.bounded_discovery(log, idle_seconds, limit_seconds)
    return found.select(*D.KEY, "label", F.col("first_id").alias("first_msg_id"), "first_seen",
                        F.col("stop_id").alias("stop_msg_id"))


def bounded_discovery(spark: SparkSession, folder: str, idle_seconds: float | None = 30,
                      limit_seconds: float | None = 120) -> DataFrame:
    """Time-bounded discovery on the arrival clock, in msg_id order."""
    return bounded_discovery_of(inputs.log(spark, folder), idle_seconds, limit_seconds)


def assign_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Roles for discovered clients from the monitor form's choices."""
    roles, _ = D.assign_roles(D.distinct_clients(inputs.log(spark, folder)),
                              read_table(spark, folder, "monitor_choices"))
    return roles


def ignored_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Form choices naming a client that never reported."""
    _, ignored = D.assign_roles(D.distinct_clients(inputs.log(spark, folder)),
                                read_table(spark, folder, "monitor_choices"))
    return ignored


LABEL_SQL = """CASE WHEN coalesce(cluster_id, '') = '' THEN '' ELSE cluster_id || ':' END
 || CASE WHEN coalesce(client_type, '') = '' THEN '' ELSE client_type || ':' END
 || coalesce(topic, '')"""

CLIENT_LABEL_SQL = f"""
SELECT DISTINCT msg_id, {LABEL_SQL} AS label FROM monitoring_log
"""

DISTINCT_CLIENTS_SQL = f"""
SELECT DISTINCT coalesce(cluster_id, '') AS cluster_id, coalesce(client_type, '') AS client_type,
       coalesce(topic, '') AS topic, {LABEL_SQL} AS label
FROM monitoring_log
"""

NEW_CLIENTS_SQL = f"""
SELECT coalesce(cluster_id, '') AS cluster_id, coalesce(client_type, '') AS client_type,
       coalesce(topic, '') AS topic, any_value({LABEL_SQL}) AS label,
       min(msg_id) AS first_msg_id, arg_min(arrival_ts, msg_id) AS first_seen
FROM monitoring_log GROUP BY 1, 2, 3
"""

BOUNDED_DISCOVERY_SQL = f"""
WITH rows AS (
  SELECT DISTINCT msg_id, arrival_ts, coalesce(cluster_id, '') AS c, coalesce(client_type, '') AS t,
         coalesce(topic, '') AS p, {LABEL_SQL} AS label
  FROM monitoring_log
),
firsts AS (
  SELECT c, t, p, any_value(label) AS label, min(msg_id) AS first_msg_id,
         arg_min(arrival_ts, msg_id) AS first_seen
  FROM rows GROUP BY c, t, p
),
clock AS (
  SELECT r.msg_id, r.arrival_ts,
         last_value(CASE WHEN f.first_msg_id IS NOT NULL THEN r.arrival_ts END IGNORE NULLS)
           OVER (ORDER BY r.msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS reset,
         first_value(r.arrival_ts) OVER (ORDER BY r.msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start
  FROM rows r LEFT JOIN firsts f
    ON r.c = f.c AND r.t = f.t AND r.p = f.p AND r.msg_id = f.first_msg_id
),
stop AS (
  SELECT min(msg_id) AS stop_msg_id FROM clock
  WHERE epoch_us(arrival_ts) - epoch_us(reset) > 30000000
     OR epoch_us(arrival_ts) - epoch_us(start) > 120000000
)
SELECT f.c AS cluster_id, f.t AS client_type, f.p AS topic, f.label, f.first_msg_id, f.first_seen,
       s.stop_msg_id
FROM firsts f, stop s
WHERE s.stop_msg_id IS NULL OR f.first_msg_id <= s.stop_msg_id
"""

ASSIGN_ROLES_SQL = f"""
WITH clients AS ({DISTINCT_CLIENTS_SQL})
SELECT DISTINCT ch.monitor, ch.role, c.cluster_id, c.client_type, c.topic
FROM monitor_choices ch JOIN clients c ON c.label = ch.label
"""

IGNORED_CHOICES_SQL = f"""
WITH clients AS ({DISTINCT_CLIENTS_SQL})
SELECT ch.monitor, ch.role, ch.label
FROM monitor_choices ch WHERE NOT EXISTS (SELECT 1 FROM clients c WHERE c.label = ch.label)
"""
