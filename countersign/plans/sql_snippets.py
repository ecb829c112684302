"""SQL building blocks for the DuckDB statements that state what jobs return.

The statements run over the project's tables registered as views under their
table names.  They are plain SQL, kept beside the jobs they describe.
"""

#: Expanded selectors (roles) and last-wins mappings of monitor_specs.
MONITOR_TABLES_CTE = """
selector_entries AS (
  SELECT monitor, 'sources' AS field, 'source' AS role,
         generate_subscripts(string_split(sources, ','), 1) AS position,
         unnest(string_split(sources, ',')) AS entry
  FROM monitor_specs WHERE sources IS NOT NULL
  UNION ALL
  SELECT monitor, 'sinks', 'sink',
         generate_subscripts(string_split(sinks, ','), 1),
         unnest(string_split(sinks, ','))
  FROM monitor_specs WHERE sinks IS NOT NULL
),
selector_parts AS (
  SELECT *, string_split(regexp_replace(entry, ':+$', ''), ':') AS parts
  FROM selector_entries WHERE entry <> ''
),
roles AS (
  SELECT DISTINCT monitor, role, parts[1] AS cluster_id, parts[2] AS client_type, parts[3] AS topic
  FROM selector_parts WHERE len(parts) >= 3
),
mapping_entries AS (
  SELECT monitor, 'mappings' AS field,
         generate_subscripts(string_split(mappings, ','), 1) AS position,
         unnest(string_split(mappings, ',')) AS entry
  FROM monitor_specs WHERE mappings IS NOT NULL
),
mapping_parts AS (
  SELECT *, string_split(regexp_replace(entry, '=+$', ''), '=') AS parts
  FROM mapping_entries WHERE entry <> ''
),
mappings AS (
  SELECT monitor, parts[1] AS from_topic, arg_max(parts[2], position) AS to_topic
  FROM mapping_parts WHERE len(parts) >= 2 GROUP BY monitor, parts[1]
)
"""

#: The log with nulls in the client key read as empty.
KEYED_LOG_CTE = """
keyed_log AS (
  SELECT *, coalesce(cluster_id, '') AS k_cluster, coalesce(client_type, '') AS k_type,
         coalesce(topic, '') AS k_topic
  FROM monitoring_log
)
"""

#: Regenerated rows of every monitor, session left out (its values are open).
REGENERATED_CTE = """
matched AS (
  SELECT r.monitor, r.role, l.*
  FROM keyed_log l JOIN roles r
    ON l.k_cluster = r.cluster_id AND l.k_type = r.client_type AND l.k_topic = r.topic
),
regenerated AS (
  SELECT m.monitor, m.role, m.msg_id, m.ts, m.arrival_ts,
         m.monitor AS cluster_id, m.monitor AS cluster_name,
         CASE WHEN m.role = 'sink' THEN 'CONSUMER' ELSE 'PRODUCER' END AS client_type,
         coalesce(p.to_topic, m.k_topic) AS topic, m.partition_id,
         CASE WHEN m.role = 'sink' THEN m.monitor ELSE m.group_id END AS group_id,
         CASE WHEN m.role = 'sink' THEN m.monitor ELSE m.client_id END AS client_id,
         m.msg_count, m.total_bytes
  FROM matched m LEFT JOIN mappings p ON p.monitor = m.monitor AND p.from_topic = m.k_topic
)
"""


def hour_start(col: str, seconds: int = 3600) -> str:
    """Epoch-aligned window start of ``col`` as a timestamp with time zone."""
    return f"to_timestamp((epoch_us({col}) // {seconds * 1_000_000}) * {seconds})"


def utc_date(col: str) -> str:
    """UTC calendar date of a timestamp with time zone."""
    return f"CAST(({col}) AT TIME ZONE 'UTC' AS DATE)"
