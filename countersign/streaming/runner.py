"""Running streaming queries over finite inputs, and idempotent batch output.

``foreachBatch`` jobs here write each micro-batch to its own folder
``<table>/batch=<id>`` in overwrite mode.  A micro-batch that is replayed
after a failure has the same id and replaces its own earlier output, so the
table holds every batch exactly once however often the job restarts.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


#: Session setting that turns the live jobs into continuously running queries:
#: a processing-time trigger interval such as ``"1 minute"``.  Unset, every
#: live job processes what is available and stops (resumable from its
#: checkpoint), which is how scheduled runs and tests use them.
TRIGGER_CONF = "spark.countersign.stream.trigger"
#: With a continuous trigger, how long a run lasts before it stops (seconds).
RUN_SECONDS_CONF = "spark.countersign.stream.runSeconds"


def continuous_trigger(spark: SparkSession | None = None) -> str | None:
    """The processing-time trigger set for live jobs, or None for bounded runs."""
    spark = spark or SparkSession.getActiveSession()
    value = spark.conf.get(TRIGGER_CONF, None) if spark is not None else None
    return value or None


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None,
                  path: str | None = None, bounded: bool = False) -> StreamingQuery:
    """Run a streaming query from ``checkpoint``.

    By default it processes everything available now and stops.  With
    :data:`TRIGGER_CONF` set and unless ``bounded`` it runs on that processing-time trigger until
    :data:`RUN_SECONDS_CONF` (or ``timeout_s``) elapses, then stops; a later
    run resumes from the checkpoint.
    """
    spark = SparkSession.getActiveSession()
    interval = None if bounded else continuous_trigger(spark)
    writer = writer.option("checkpointLocation", checkpoint)
    if interval:
        writer = writer.trigger(processingTime=interval)
        run_for = spark.conf.get(RUN_SECONDS_CONF, None)
        timeout_s = float(run_for) if run_for else timeout_s
    else:
        writer = writer.trigger(availableNow=True)
    q = writer.start(path) if path else writer.start()
    finished = q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
    if finished is False:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q


def batch_folder(table: str, batch_id: int) -> str:
    """The folder holding one micro-batch's output of ``table``."""
    return os.path.join(table, f"batch={batch_id}")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replay's output."""
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def read_batches(spark: SparkSession, table: str, like: DataFrame | None = None,
                 schema=None) -> DataFrame:
    """All batches written by :func:`write_batch`, without the batch column."""
    schema = schema if schema is not None else (like.schema if like is not None else None)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.option("basePath", table).parquet(table)
    except AnalysisException as e:
        # No batch has written yet: the table is empty.
        if "PATH_NOT_FOUND" not in str(e) or schema is None:
            raise
        return spark.createDataFrame([], schema)
    cols = [f.name for f in schema.fields] if schema is not None else [c for c in df.columns if c != "batch"]
    return df.select(*cols)
