"""Log hygiene and client profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.columns import utc_day
from countersign.operators import log_quality as Q
from countersign.operators import profiles as C
from countersign.operators import sketches as S
from countersign.plans import inputs
from countersign.plans.sql_snippets import hour_start, utc_date
from countersign.sources.sinks import write_and_read


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once under the same msg_id."""
    return Q.duplicate_messages(inputs.log(spark, folder))


def retry_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports sent again by their client under a new msg_id."""
    return Q.retry_reports(inputs.log(spark, folder))


def deduplicated_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log without redeliveries and retries, written as a table.

    The table is partitioned by the UTC day of ``ts`` so later jobs over a
    time range read only their days; the partition column is not part of
    the returned rows.
    """
    clean = Q.deduplicated_log(inputs.log(spark, folder))
    # Rebalanced by day, a task writes files for few days; Spark splits the days that are large.
    by_day = clean.withColumn("report_day", utc_day("ts")).hint("rebalance", "report_day")
    written = write_and_read(spark, by_day, "deduplicated-log", partition_by=["report_day"])
    return written.drop("report_day")


def log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The log with all but its last week reduced to hourly totals, written as a table of its own."""
    return write_and_read(spark, Q.compact(inputs.log(spark, folder)), "compacted-log")


def client_session_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and day: reporting processes that started and stopped, and whether the client was lost."""
    return C.client_session_churn(inputs.log(spark, folder))


def late_arrivals(spark: SparkSession, folder: str, threshold_seconds: float = 600) -> DataFrame:
    """Reports arriving more than ten minutes after the time they describe."""
    return Q.late_arrivals(inputs.log(spark, folder), threshold_seconds)


def client_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client reports, records, first and last time and reporting processes."""
    return C.client_activity(inputs.log(spark, folder))


def idle_clients(spark: SparkSession, folder: str, idle_seconds: float = 6 * 3600) -> DataFrame:
    """Clients silent for more than six hours before the log's end."""
    return C.idle_clients(inputs.log(spark, folder), idle_seconds)


def client_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: active, first-seen and last-seen clients."""
    return C.client_churn(inputs.log(spark, folder))


def top_clients(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten busiest clients of each cluster."""
    return C.top_clients(inputs.log(spark, folder), k)


def traffic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals rolled up from topic to cluster to the whole log."""
    return C.traffic_rollup(inputs.log(spark, folder))


def unpaired_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Topics produced but never consumed, or consumed but never produced."""
    return C.unpaired_topics(inputs.log(spark, folder))


def approx_distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct client ids per cluster and day."""
    return S.approx_distinct_clients(inputs.log(spark, folder))


def approx_count_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of records per report, per topic."""
    return S.approx_count_percentiles(inputs.log(spark, folder))


def approx_top_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Topics carrying at least one percent of all records."""
    return S.approx_top_topics(inputs.log(spark, folder))


_K = "coalesce(cluster_id, '') AS cluster_id, coalesce(client_type, '') AS client_type, coalesce(topic, '') AS topic"

DUPLICATE_MESSAGES_SQL = """
SELECT msg_id, count(*) AS copies, any_value(msg_count) AS msg_count
FROM monitoring_log GROUP BY msg_id HAVING count(*) >= 2
"""

RETRY_REPORTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM monitoring_log)
SELECT min(msg_id) AS first_msg_id, count(*) AS copies, cluster_id, client_type, topic, msg_count
FROM d
GROUP BY ts, cluster_id, cluster_name, client_type, topic, partition_id, group_id, client_id, session,
         msg_count, total_bytes
HAVING count(*) >= 2
"""

DEDUPLICATED_LOG_SQL = """
SELECT arg_min(msg_id, msg_id) AS msg_id, ts, arg_min(arrival_ts, msg_id) AS arrival_ts, cluster_id,
       cluster_name, client_type, topic, partition_id, group_id, client_id, session, msg_count, total_bytes
FROM monitoring_log
GROUP BY ts, cluster_id, cluster_name, client_type, topic, partition_id, group_id, client_id, session,
         msg_count, total_bytes
"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM monitoring_log),
late AS (SELECT * FROM d WHERE epoch_us(arrival_ts) - epoch_us(ts) > 600000000)
SELECT coalesce(cluster_id, '') AS cluster_id, coalesce(topic, '') AS topic, {utc_date("ts")} AS day,
       count(*) AS late_reports, CAST(sum(msg_count) AS BIGINT) AS late_records,
       max((epoch_us(arrival_ts) - epoch_us(ts)) // 1000000) AS max_delay_s
FROM late GROUP BY ALL
"""

CLIENT_ACTIVITY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM monitoring_log)
SELECT {_K}, count(*) AS reports, CAST(sum(msg_count) AS BIGINT) AS records, min(ts) AS first_ts,
       max(ts) AS last_ts, count(DISTINCT session) AS sessions, count(DISTINCT client_id) AS client_ids
FROM d GROUP BY 1, 2, 3
"""

IDLE_CLIENTS_SQL = f"""
WITH c AS (SELECT {_K}, max(ts) AS last_ts FROM monitoring_log GROUP BY 1, 2, 3),
e AS (SELECT max(ts) AS end_ts FROM monitoring_log)
SELECT cluster_id, client_type, topic, last_ts, (epoch_us(end_ts) - epoch_us(last_ts)) // 1000000 AS idle_s
FROM c, e WHERE epoch_us(end_ts) - epoch_us(last_ts) > 21600000000
"""

CLIENT_CHURN_SQL = f"""
WITH cd AS (SELECT DISTINCT {_K}, {utc_date("ts")} AS day FROM monitoring_log),
b AS (SELECT cluster_id, client_type, topic, min(day) AS f, max(day) AS l FROM cd GROUP BY 1, 2, 3)
SELECT cd.day, count(*) AS active, count(*) FILTER (WHERE cd.day = b.f) AS first_seen,
       count(*) FILTER (WHERE cd.day = b.l) AS last_seen
FROM cd JOIN b USING (cluster_id, client_type, topic) GROUP BY cd.day
"""

TOP_CLIENTS_SQL = f"""
WITH t AS (SELECT {_K}, CAST(sum(msg_count) AS BIGINT) AS records FROM monitoring_log GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY records DESC, client_type, topic) AS rank FROM t)
SELECT cluster_id, CAST(rank AS INTEGER) AS rank, client_type, topic, records FROM r WHERE rank <= 10
"""

TRAFFIC_ROLLUP_SQL = f"""
WITH t AS (SELECT {_K}, {utc_date("ts")} AS day, msg_count FROM monitoring_log)
SELECT day, cluster_id, client_type, topic, count(*) AS reports, CAST(sum(msg_count) AS BIGINT) AS records
FROM t GROUP BY GROUPING SETS ((day, cluster_id, client_type, topic), (day, cluster_id, client_type),
                               (day, cluster_id), (day))
"""

UNPAIRED_TOPICS_SQL = f"""
WITH t AS (SELECT {_K}, msg_count FROM monitoring_log WHERE client_type IN ('PRODUCER', 'CONSUMER')),
g AS (
  SELECT cluster_id, topic, count(*) FILTER (WHERE client_type = 'PRODUCER') AS p,
         count(*) FILTER (WHERE client_type = 'CONSUMER') AS c,
         CAST(coalesce(sum(msg_count) FILTER (WHERE client_type = 'PRODUCER'), 0) AS BIGINT) AS produced,
         CAST(coalesce(sum(msg_count) FILTER (WHERE client_type = 'CONSUMER'), 0) AS BIGINT) AS consumed
  FROM t GROUP BY 1, 2
)
SELECT cluster_id, topic, CASE WHEN c = 0 THEN 'no_consumer' ELSE 'no_producer' END AS side, produced, consumed
FROM g WHERE (p > 0 AND c = 0) OR (c > 0 AND p = 0)
"""

APPROX_TOP_TOPICS_SQL = """
WITH t AS (SELECT coalesce(topic, '') AS topic, sum(msg_count) AS total FROM monitoring_log GROUP BY 1)
SELECT topic, CAST(total AS BIGINT) AS est_total FROM t WHERE total >= 0.01 * (SELECT sum(total) FROM t)
"""

#: Exact distinct client ids per cluster and day, the quantity est_clients estimates.
EXACT_DISTINCT_CLIENTS_SQL = f"""
SELECT coalesce(cluster_id, '') AS cluster_id, {utc_date("ts")} AS day, count(DISTINCT client_id) AS clients
FROM monitoring_log GROUP BY 1, 2
"""


LOG_COMPACTION_WITHOUT_NAME_SQL = f"""
WITH cut AS (SELECT {hour_start("(max(ts) - INTERVAL 7 DAY)")} AS cut FROM monitoring_log)
SELECT msg_id, ts, arrival_ts, cluster_id, client_type, topic, partition_id, group_id, client_id, session, msg_count, total_bytes
FROM monitoring_log, cut WHERE ts >= cut
UNION ALL
SELECT min(msg_id), {hour_start("ts")}, max(arrival_ts), coalesce(cluster_id, ''), coalesce(client_type, ''),
       coalesce(topic, ''), partition_id, coalesce(group_id, ''), NULL, NULL, CAST(sum(msg_count) AS BIGINT), CAST(sum(total_bytes) AS BIGINT)
FROM monitoring_log, cut WHERE ts < cut
GROUP BY {hour_start("ts")}, coalesce(cluster_id, ''), coalesce(client_type, ''), coalesce(topic, ''), partition_id, coalesce(group_id, '')
"""

CLIENT_SESSION_CHURN_SQL = f"""
WITH log AS (
  SELECT coalesce(cluster_id, '') AS cluster_id, coalesce(client_type, '') AS client_type, coalesce(topic, '') AS topic,
         session, ts, {utc_date("ts")} AS day, (SELECT max(ts) FROM monitoring_log) - INTERVAL 6 HOUR AS idle_from
  FROM monitoring_log
),
processes AS (
  SELECT cluster_id, client_type, topic, session, {utc_date("min(ts)")} AS first_day, {utc_date("max(ts)")} AS last_day,
         max(ts) < any_value(idle_from) AS gone
  FROM log WHERE session IS NOT NULL GROUP BY ALL
),
days AS (SELECT cluster_id, client_type, topic, day, count(DISTINCT session) AS active FROM log GROUP BY ALL),
clients AS (
  SELECT cluster_id, client_type, topic, {utc_date("max(ts)")} AS last_day, max(ts) < any_value(idle_from) AS gone
  FROM log GROUP BY ALL
)
SELECT d.*,
       (SELECT count(*) FROM processes p WHERE (p.cluster_id, p.client_type, p.topic, p.first_day) = (d.cluster_id, d.client_type, d.topic, d.day)) AS started,
       (SELECT count(*) FROM processes p WHERE p.gone AND (p.cluster_id, p.client_type, p.topic, p.last_day) = (d.cluster_id, d.client_type, d.topic, d.day)) AS stopped,
       c.gone AND c.last_day = d.day AS lost
FROM days d JOIN clients c USING (cluster_id, client_type, topic)
"""
