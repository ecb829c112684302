"""Schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

#: Columns of a monitoring report, in table order.
LOG_COLUMNS = [
    "msg_id", "ts", "arrival_ts", "cluster_id", "cluster_name", "client_type",
    "topic", "partition_id", "group_id", "client_id", "session", "msg_count",
    "total_bytes",
]

#: The client key: a client is one (cluster, type, topic) triple.
CLIENT_KEY = ["cluster_id", "client_type", "topic"]

#: Regenerated reports carry the monitor and role in front of the log columns.
REGENERATED_COLUMNS = ["monitor", "role", *LOG_COLUMNS]

LOG_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("cluster_id", T.StringType()),
    T.StructField("cluster_name", T.StringType()),
    T.StructField("client_type", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("session", T.StringType()),
    T.StructField("msg_count", T.LongType()),
    T.StructField("total_bytes", T.LongType()),
])

RAW_FRAMES_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.StringType()),
])

MONITOR_SPECS_SCHEMA = T.StructType([
    T.StructField("monitor", T.StringType()),
    T.StructField("sources", T.StringType()),
    T.StructField("sinks", T.StringType()),
    T.StructField("mappings", T.StringType()),
])

MONITOR_CHOICES_SCHEMA = T.StructType([
    T.StructField("monitor", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("label", T.StringType()),
])

#: A decoded binary report, keyed by the frame it came from.
DECODED_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("cluster_id", T.StringType()),
    T.StructField("cluster_name", T.StringType()),
    T.StructField("client_type", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("session", T.StringType()),
    T.StructField("msg_count", T.LongType()),
])

TABLE_SCHEMAS = {
    "monitoring_log": LOG_SCHEMA,
    "log_archive": LOG_SCHEMA,
    "raw_frames": RAW_FRAMES_SCHEMA,
    "payload_records": PAYLOAD_SCHEMA,
    "monitor_specs": MONITOR_SPECS_SCHEMA,
    "monitor_choices": MONITOR_CHOICES_SCHEMA,
}
