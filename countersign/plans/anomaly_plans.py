"""Learned baselines over the log: anomalous hours and suggested monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countersign.operators import anomalies as N
from countersign.operators import splits
from countersign.plans import inputs
from countersign.sources.tables import read_table


def traffic_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic-hour scored against the topic's usual produced and consumed volume."""
    return N.traffic_anomaly_scores(inputs.log(spark, folder))


def seasonal_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic-hour of the archive scored against the same hour of other weeks, so regular peaks raise no alarm."""
    return N.seasonal_anomaly_scores(read_table(spark, folder, "log_archive"))


def monitor_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Source and sink pairs whose hourly counts track each other, for new monitors."""
    return N.monitor_suggestions(inputs.log(spark, folder))


#: The same monitors from a comparison of all triples of series, hour by hour.
SPLIT_SUGGESTIONS_SQL = """
WITH records AS (
    SELECT DISTINCT msg_id, coalesce(cluster_id, '') AS cluster_id, coalesce(client_type, '') AS client_type,
           coalesce(group_id, '') AS group_id, coalesce(topic, '') AS topic, floor(epoch(ts) / 3600) AS hour, coalesce(msg_count, 0) AS msg_count
    FROM monitoring_log
), input AS (
    SELECT cluster_id, group_id, topic, hour, sum(msg_count) AS n FROM records
    WHERE client_type = 'CONSUMER' AND group_id != '' GROUP BY ALL
), output AS (
    SELECT cluster_id, topic, hour, sum(msg_count) AS n FROM records WHERE client_type = 'PRODUCER' GROUP BY ALL
), inputs AS (SELECT cluster_id, group_id, topic, sum(n) AS total FROM input GROUP BY ALL HAVING total > 0),
outputs AS (SELECT cluster_id, topic, sum(n) AS total FROM output GROUP BY ALL),
triples AS (
    SELECT i.*, a.topic AS first_output, b.topic AS second_output
    FROM inputs i JOIN outputs a USING (cluster_id) JOIN outputs b USING (cluster_id)
    WHERE a.topic < b.topic AND i.topic NOT IN (a.topic, b.topic)
      AND 10 * abs(i.total - a.total) > i.total AND 10 * abs(i.total - b.total) > i.total
), hours AS (
    SELECT t.*, hour, n FROM triples t JOIN input i ON (i.cluster_id, i.group_id, i.topic) = (t.cluster_id, t.group_id, t.topic)
    UNION ALL
    SELECT t.*, hour, -n FROM triples t JOIN output o ON o.cluster_id = t.cluster_id AND o.topic IN (first_output, second_output)
), differences AS (
    SELECT cluster_id, group_id, topic, total, first_output, second_output, hour, abs(sum(n)) AS off FROM hours GROUP BY ALL
)
SELECT cluster_id, group_id, topic AS input_topic, first_output, second_output,
       concat(cluster_id, ':CONSUMER:', topic) AS sources,
       concat(cluster_id, ':PRODUCER:', first_output, ',', cluster_id, ':PRODUCER:', second_output) AS sinks,
       concat(first_output, '=', topic, ',', second_output, '=', topic) AS mappings
FROM differences GROUP BY cluster_id, group_id, topic, total, first_output, second_output HAVING 10 * sum(off) <= total
"""


def split_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Ready monitors for apps that split a topic into two others, found by their hourly counts."""
    return splits.split_suggestions(inputs.log(spark, folder))
