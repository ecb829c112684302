"""Regeneration jobs: select, map and rewrite the reports of monitored clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersign.functions.broadcast import bounded_broadcast, config_is_small
from countersign.operators import regeneration as R
from countersign.operators.monitors import expand_mappings, expand_roles
from countersign.plans import inputs
from countersign.plans.sql_snippets import KEYED_LOG_CTE, MONITOR_TABLES_CTE, REGENERATED_CTE
from countersign.schema import LOG_COLUMNS, REGENERATED_COLUMNS


def select_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Reports of each monitor's source clients, unchanged, with the monitor."""
    specs = inputs.specs(spark, folder)
    return R.select_sources(inputs.log(spark, folder), expand_roles(specs), config_is_small(specs))


def select_sinks(spark: SparkSession, folder: str) -> DataFrame:
    """Reports of each monitor's sink clients, unchanged, with the monitor."""
    specs = inputs.specs(spark, folder)
    return R.select_sinks(inputs.log(spark, folder), expand_roles(specs), config_is_small(specs))


def map_topic(spark: SparkSession, folder: str) -> DataFrame:
    """For every monitor and log topic, the topic it is compared under."""
    topics = inputs.log(spark, folder).select(F.coalesce("topic", F.lit("")).alias("topic")).distinct()
    monitors = inputs.specs(spark, folder).select("monitor")
    # The result is one row per (monitor, topic) pair by definition.  Both
    # sides are reduced first: distinct topics of the log and the monitor
    # names of the (configuration-sized) specs, which are broadcast.
    pairs = topics.crossJoin(bounded_broadcast(monitors))
    specs = inputs.specs(spark, folder)
    return R.map_topic(pairs, expand_mappings(specs), config_is_small(specs)).select(
        "monitor", "topic", "mapped_topic")


def as_source(spark: SparkSession, folder: str) -> DataFrame:
    """Source reports rewritten as expected traffic under the monitor's name."""
    s = inputs.specs(spark, folder)
    return R.as_role(inputs.log(spark, folder), expand_roles(s), expand_mappings(s), "source",
                     small=config_is_small(s))


def as_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Sink reports rewritten as actual traffic under the monitor's name."""
    s = inputs.specs(spark, folder)
    return R.as_role(inputs.log(spark, folder), expand_roles(s), expand_mappings(s), "sink",
                     small=config_is_small(s))


def regenerate_all_of(log: DataFrame, specs: DataFrame, salt: str = "") -> DataFrame:
    """Every monitor of ``specs`` over ``log``; the specs are checked once to be broadcastable."""
    return R.regenerate_all(log, expand_roles(specs), expand_mappings(specs), salt,
                            small=config_is_small(specs))


def regenerate_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every specified monitor over one pass of the log."""
    return regenerate_all_of(inputs.log(spark, folder), inputs.specs(spark, folder))


def fresh_session(spark: SparkSession, folder: str) -> DataFrame:
    """The session id each regenerated report carries."""
    return regenerate_all(spark, folder).select("monitor", "role", "msg_id", "session")


def regenerate(spark: SparkSession, folder: str, monitor: str = "replication-core") -> DataFrame:
    """One monitor over the log; a name not in the specs gives no rows."""
    s = inputs.specs(spark, folder).where(F.col("monitor") == monitor)
    return regenerate_all_of(inputs.log(spark, folder), s)


def chained_regeneration_of(log: DataFrame, specs: DataFrame, max_passes: int = 10) -> DataFrame:
    """Run all monitors over the previous pass's output until nothing new appears.

    Pass 1 reads the log; pass k+1 reads only the rows pass k produced, as
    log rows.  Each pass is checkpointed, which fixes its session ids and
    cuts the lineage, and an empty pass ends the loop.
    """
    roles, mappings = expand_roles(specs).cache(), expand_mappings(specs).cache()
    small = config_is_small(specs)
    current = log.select(*LOG_COLUMNS)
    passes = []
    for n in range(1, max_passes + 1):
        out = R.regenerate_all(current, roles, mappings, salt=f"pass{n}", small=small).checkpoint()
        if out.limit(1).count() == 0:
            break
        passes.append(out.select(F.lit(n).alias("pass"), *REGENERATED_COLUMNS))
        current = R.log_columns(out)
    roles.unpersist()
    mappings.unpersist()
    if not passes:
        return regenerate_all_of(log.limit(0), specs).select(F.lit(1).alias("pass"), *REGENERATED_COLUMNS)
    result = passes[0]
    for p in passes[1:]:
        result = result.unionByName(p)
    return result


def chained_regeneration(spark: SparkSession, folder: str, max_passes: int = 10) -> DataFrame:
    """Monitors over other monitors' regenerated output, pass after pass."""
    return chained_regeneration_of(inputs.log(spark, folder), inputs.specs(spark, folder), max_passes)


def match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per configured selector, the reports and records it matched."""
    return R.match_counts(inputs.log(spark, folder), inputs.roles(spark, folder))


_SELECT_ROLE = f"""
WITH {MONITOR_TABLES_CTE}, {KEYED_LOG_CTE}
SELECT r.monitor, {", ".join("l." + c for c in LOG_COLUMNS)}
FROM keyed_log l
JOIN roles r ON l.k_cluster = r.cluster_id AND l.k_type = r.client_type AND l.k_topic = r.topic
WHERE r.role = '{{role}}'
"""

SELECT_SOURCES_SQL = _SELECT_ROLE.replace("{role}", "source")
SELECT_SINKS_SQL = _SELECT_ROLE.replace("{role}", "sink")

MAP_TOPIC_SQL = f"""
WITH {MONITOR_TABLES_CTE},
topics AS (SELECT DISTINCT coalesce(topic, '') AS topic FROM monitoring_log)
SELECT s.monitor, t.topic, coalesce(m.to_topic, t.topic) AS mapped_topic
FROM monitor_specs s CROSS JOIN topics t
LEFT JOIN mappings m ON m.monitor = s.monitor AND m.from_topic = t.topic
"""

#: Regenerated rows without the session column, whose values are open.
REGENERATE_ALL_WITHOUT_SESSION_SQL = f"""
WITH {MONITOR_TABLES_CTE}, {KEYED_LOG_CTE}, {REGENERATED_CTE}
SELECT * FROM regenerated
"""

MATCH_AUDIT_SQL = f"""
WITH {MONITOR_TABLES_CTE}, {KEYED_LOG_CTE},
per_client AS (
  SELECT k_cluster, k_type, k_topic, count(*) AS reports, sum(msg_count) AS records
  FROM keyed_log GROUP BY ALL
)
SELECT r.monitor, r.role, r.cluster_id, r.client_type, r.topic,
       CAST(coalesce(c.reports, 0) AS BIGINT) AS reports, CAST(coalesce(c.records, 0) AS BIGINT) AS records
FROM roles r LEFT JOIN per_client c
  ON c.k_cluster = r.cluster_id AND c.k_type = r.client_type AND c.k_topic = r.topic
"""
