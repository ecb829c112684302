"""Reports on the monitor definitions themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countersign.operators import monitors as M
from countersign.operators.discovery import distinct_clients as _distinct_clients
from countersign.plans import inputs
from countersign.plans.sql_snippets import KEYED_LOG_CTE, MONITOR_TABLES_CTE


def expand_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Selector lists expanded to one row per monitor, role and client."""
    return inputs.roles(spark, folder)


def expand_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Mapping lists expanded to one row per monitor and source topic, last wins."""
    return inputs.mappings(spark, folder)


def monitor_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed selector and mapping entries, quarantined with their position."""
    return M.monitor_rejects(inputs.specs(spark, folder))


def loop_risk_monitors(spark: SparkSession, folder: str) -> DataFrame:
    """Selectors that would match regenerated output written back to the log."""
    s = inputs.specs(spark, folder)
    return M.loop_risk_selectors(M.expand_roles(s), s)


def topic_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Where each monitor's chains of topic renames end, and which loop."""
    return M.topic_lineage(inputs.mappings(spark, folder))


def monitor_topic_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Source and sink selectors per monitor and compared topic."""
    s = inputs.specs(spark, folder)
    return M.monitor_topic_coverage(M.expand_roles(s), M.expand_mappings(s))


def shared_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients selected by more than one monitor."""
    return M.shared_clients(inputs.roles(spark, folder))


def near_miss_selectors(spark: SparkSession, folder: str) -> DataFrame:
    """Selectors that only match a client when case and spaces are ignored."""
    clients = _distinct_clients(inputs.log(spark, folder))
    return M.near_miss_selectors(inputs.roles(spark, folder), clients)


EXPAND_ROLES_SQL = f"""
WITH {MONITOR_TABLES_CTE}
SELECT monitor, role, cluster_id, client_type, topic FROM roles
"""

EXPAND_MAPPINGS_SQL = f"""
WITH {MONITOR_TABLES_CTE}
SELECT monitor, from_topic, to_topic FROM mappings
"""

MONITOR_REJECTS_SQL = f"""
WITH {MONITOR_TABLES_CTE}
SELECT monitor, field, CAST(position AS INTEGER) AS position, entry
FROM selector_parts WHERE len(parts) < 3
UNION ALL
SELECT monitor, field, CAST(position AS INTEGER), entry
FROM mapping_parts WHERE len(parts) < 2
"""

LOOP_RISK_SQL = f"""
WITH {MONITOR_TABLES_CTE}
SELECT r.monitor, r.role, r.cluster_id, r.client_type, r.topic, r.cluster_id = r.monitor AS self
FROM roles r WHERE r.cluster_id IN (SELECT monitor FROM monitor_specs)
"""

TOPIC_LINEAGE_SQL = f"""
WITH RECURSIVE {MONITOR_TABLES_CTE},
walk(monitor, from_topic, current, visited, hops, done, cyclic) AS (
  SELECT monitor, from_topic,
         CASE WHEN to_topic = from_topic THEN from_topic ELSE to_topic END,
         [from_topic], CASE WHEN to_topic = from_topic THEN 0 ELSE 1 END,
         to_topic = from_topic, to_topic = from_topic
  FROM mappings
  UNION ALL
  SELECT w.monitor, w.from_topic,
         CASE WHEN m.to_topic IS NULL OR list_contains(list_append(w.visited, w.current), m.to_topic)
              THEN w.current ELSE m.to_topic END,
         list_append(w.visited, w.current),
         CASE WHEN m.to_topic IS NULL OR list_contains(list_append(w.visited, w.current), m.to_topic)
              THEN w.hops ELSE w.hops + 1 END,
         m.to_topic IS NULL OR list_contains(list_append(w.visited, w.current), m.to_topic),
         m.to_topic IS NOT NULL AND list_contains(list_append(w.visited, w.current), m.to_topic)
  FROM walk w LEFT JOIN mappings m ON m.monitor = w.monitor AND m.from_topic = w.current
  WHERE NOT w.done
)
SELECT monitor, from_topic, current AS final_topic, CAST(hops AS INTEGER) AS hops, cyclic
FROM walk WHERE done
"""

MONITOR_TOPIC_COVERAGE_SQL = f"""
WITH {MONITOR_TABLES_CTE},
mapped AS (
  SELECT r.monitor, r.role, coalesce(m.to_topic, r.topic) AS topic
  FROM roles r LEFT JOIN mappings m ON m.monitor = r.monitor AND m.from_topic = r.topic
)
SELECT monitor, topic,
       CAST(count(*) FILTER (WHERE role = 'source') AS INTEGER) AS source_selectors,
       CAST(count(*) FILTER (WHERE role = 'sink') AS INTEGER) AS sink_selectors
FROM mapped GROUP BY monitor, topic
"""

SHARED_CLIENTS_SQL = f"""
WITH {MONITOR_TABLES_CTE}
SELECT cluster_id, client_type, topic, CAST(count(DISTINCT monitor) AS INTEGER) AS monitors,
       list_sort(list_distinct(list(monitor))) AS monitor_list
FROM roles GROUP BY cluster_id, client_type, topic HAVING count(DISTINCT monitor) >= 2
"""

NEAR_MISS_SQL = f"""
WITH {MONITOR_TABLES_CTE}, {KEYED_LOG_CTE},
clients AS (SELECT DISTINCT k_cluster, k_type, k_topic FROM keyed_log),
unmatched AS (
  SELECT * FROM roles r WHERE NOT EXISTS (
    SELECT 1 FROM clients c
    WHERE c.k_cluster = r.cluster_id AND c.k_type = r.client_type AND c.k_topic = r.topic)
)
SELECT u.monitor, u.role, u.cluster_id, u.client_type, u.topic,
       c.k_cluster AS seen_cluster_id, c.k_type AS seen_client_type, c.k_topic AS seen_topic
FROM unmatched u JOIN clients c
  ON lower(trim(u.cluster_id, ' ')) = lower(c.k_cluster)
 AND lower(trim(u.client_type, ' ')) = lower(c.k_type)
 AND lower(trim(u.topic, ' ')) = lower(c.k_topic)
"""
