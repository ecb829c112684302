"""Dense record ids without sorting the data, and ranges of them that are given out once."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def with_dense_ids(rows: DataFrame, base: int, col: str = "msg_id") -> DataFrame:
    """Number ``rows`` ``base, base + 1, ...`` in column ``col``, without a sort or shuffle of the rows.

    Each row's position inside its partition comes from
    ``monotonically_increasing_id`` (partition index in the upper bits, row
    index in the lower 33); a first pass counts rows per partition, and the
    running total of those counts (one row per partition, so its size is
    bounded by the partition count) is broadcast as each partition's offset.
    ``rows`` is scanned twice and must partition the same way both times, as
    a read of stored files or a checkpointed frame does.
    """
    tagged = rows.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    index = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(col, F.lit(base) + F.col("_offset") + index).drop("_pid", "_mono", "_offset")


def next_free_id(rows: DataFrame, col: str) -> int:
    """One more than the largest id in ``rows``; 1 if there is none."""
    top = rows.agg(F.max(col)).first()[0]
    return (top or 0) + 1


def reserved_ids(spark: SparkSession, ledger: str, batch_id: int, count: int, least: int) -> int:
    """The first of ``count`` ids for a micro-batch: ``least`` or more, and above those of all other batches in ``ledger``.

    The ledger is a table with one row per batch.  A replayed batch finds its
    row there and gets the same ids again.
    """
    try:
        known = spark.read.schema("batch_id long, first long, end long").parquet(os.path.join(ledger, "*"))
        own, end = known.agg(F.max(F.when(F.col("batch_id") == batch_id, F.col("first"))), F.max("end")).first()
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        own = end = None
    if own is None:
        own = max(least, end or 0)
        row = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(own).cast("long").alias("first"), F.lit(own + count).cast("long").alias("end"))
        row.coalesce(1).write.mode("overwrite").parquet(os.path.join(ledger, f"reserved-{batch_id}"))
    return own
