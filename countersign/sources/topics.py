"""File-backed topics: read them as tables or as streams, write routed records.

A topic here is a folder (or a single file) of Parquet records.  Batch reads
see everything; stream reads go through Spark's file source, whose
checkpoint records which files were read, so a restarted job resumes where
it stopped and never reads a file twice.  A Kafka topic has the same shape
(``key``/``value`` bytes plus position columns) and can be read with
``spark.readStream.format("kafka")`` in place of :func:`stream_topic`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countersign.schema import TABLE_SCHEMAS


def table_location(folder: str, name: str) -> str:
    """A path pattern matching the table ``<folder>/<name>.parquet``.

    The pattern matches the table whether it is stored as one file or as a
    folder of files; Spark's streaming file source needs a pattern to read a
    single file.
    """
    return os.path.join(folder, f"{name}.parque[t]")


def stream_topic(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a file-backed topic as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` read as a stream with its declared schema."""
    return stream_topic(spark, table_location(folder, name), TABLE_SCHEMAS[name], max_files_per_trigger)


def as_text_topic(records: DataFrame) -> DataFrame:
    """Records with the value as text: unchanged when already a string, else
    the bytes read as UTF-8 (invalid sequences replaced)."""
    value = F.col("value")
    if isinstance(records.schema["value"].dataType, T.BinaryType):
        value = F.make_valid_utf8(value.cast("string"))
    return records.select("record_id", "ts", "topic", "key", value.alias("value"))


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str,
                       starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream with the raw-topic columns.

    ``frame_id`` packs the partition into the top bits and the offset into
    the lower 40, which keeps it unique per record.  Needs Spark's Kafka
    connector on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        (F.shiftleft(F.col("partition").cast("long"), 40) + F.col("offset")).alias("frame_id"),
        F.col("partition").alias("partition_id"), F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("ts"), "key", "value")


def kafka_append(df: DataFrame, servers: str, topic: str) -> None:
    """Append the ``key`` and ``value`` of a finished table or micro-batch to a Kafka topic."""
    (df.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def kafka_write(df: DataFrame, servers: str, topic: str | None = None):
    """A stream writer sending ``key``/``value`` (and ``topic`` per row when
    ``topic`` is None) to Kafka; the caller adds a checkpoint and starts it."""
    writer = df.select(*[c for c in ("topic", "key", "value") if c in df.columns]).writeStream.format("kafka") \
        .option("kafka.bootstrap.servers", servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    return writer
