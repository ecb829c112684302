"""Which rows of a live job come too late, and how many, however the input is cut into micro-batches.

A row is late if its time is more than the watermark behind the newest row with
a smaller id.  Spark's own watermark moves only between micro-batches and its
count is taken behind partial aggregation, so neither gives this answer.  A
small query therefore reads ids and times ahead of the job, whose input then
leaves out the late rows.  What is left never falls behind Spark's watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countersign.functions.broadcast import bounded_broadcast
from countersign.streaming.runner import read_batches, run_available, write_batch

COUNTS = T.StructType([T.StructField(c, T.LongType()) for c in ("batch_id", "rows_read", "dropped_rows", "newest")])
LATE = T.StructType([T.StructField("late_id", T.LongType())])


#: So many late ids are sent to every task; beyond that, the job's input is shuffled to meet them.
MAX_LATE_IDS = 2_000_000
#: Ids are cut into about so many ranges of equal width.
RANGES = 100_000


def newest_before(rows: DataFrame) -> DataFrame:
    """``rows`` (``id``, ``ts`` and others) with ``seen``, the newest time in microseconds among rows with a smaller id.

    Ids are cut into ranges.  Each range starts from the newest time of those
    before it, so no task sees more than its own range.
    """
    rows = rows.repartitionByRange("id").withColumn("part", F.spark_partition_id()).checkpoint()
    micros = F.unix_micros("ts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = rows.groupBy("part").agg(F.max(micros).alias("top")).select("part", F.max("top").over(before).alias("top"))
    smaller = Window.partitionBy("part").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    return rows.join(F.broadcast(starts), "part").withColumn("seen", F.greatest("top", F.max(micros).over(smaller))).drop("part", "top")


def id_ranges(rows: DataFrame, width: int, earlier: int | None) -> DataFrame:
    """Each range of ids with its number of rows, ``oldest`` and ``newest`` time, and ``start``, the newest time before it.

    ``earlier`` is the newest time before all ``rows``.  Times are in microseconds.
    """
    micros, before = F.unix_micros("ts"), Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(F.expr(f"id div {width}").alias("range")).agg(
        F.count("*").alias("n_rows"), F.min(micros).alias("oldest"), F.max(micros).alias("newest"))
    return ranges.withColumn("start", F.greatest(F.max("newest").over(before), F.lit(earlier).cast("long")))


def late_rows_of(rows: DataFrame, ranges: DataFrame, width: int, watermark: str) -> DataFrame:
    """The ``id`` of each late row.

    The times of its range settle nearly every row.  Rows are put in order only
    in ranges with a row that is late or not by its place in the range.
    """
    def late(seen: Column, ts: Column) -> Column:
        return F.coalesce(F.timestamp_micros(seen) > ts + F.expr(f"INTERVAL {watermark}"), F.lit(False))

    start, newest = F.col("start"), F.greatest("start", "newest")
    rows = rows.withColumn("range", F.expr(f"id div {width}"))
    held = ranges.where(late(newest, F.timestamp_micros("oldest"))).select("range", "start", "newest")
    found = rows.join(F.broadcast(held), "range").where(late(newest, F.col("ts"))).select(
        "id", "range", late(start, F.col("ts")).alias("settled")).checkpoint()
    unclear = held.join(found.where("NOT settled").select("range").distinct(), "range").select("range", "start")
    if unclear.isEmpty():
        return found.select("id")
    placed = newest_before(rows.join(F.broadcast(unclear), "range"))
    placed = placed.where(late(F.greatest("start", "seen"), F.col("ts")) & ~late(start, F.col("ts")))
    return found.where("settled").select("id").unionByName(placed.select("id"))


def without_late_rows(spark: SparkSession, stream: DataFrame, id_col: str, work: str, watermark: str) -> DataFrame:
    """``stream`` without its late rows, after counting them up to the present end of the input.

    ``<work>/dropped`` gets one row per micro-batch with ``rows_read`` and
    ``dropped_rows``.  A restart goes on behind the last batch, and a replayed
    batch replaces its own row.  Ids grow from batch to batch, as in a topic.
    Rows that arrive while a continuous job runs are counted when it starts again.
    """
    counts, late_rows = f"{work}/dropped", f"{work}/late-rows"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, counts, schema=COUNTS).where(F.col("batch_id") < batch_id).agg(F.max("newest")).first()[0]
        rows = batch.select(F.col(id_col).alias("id"), "ts")
        least, most = rows.agg(F.min("id"), F.max("id")).first()
        width = ((most or 0) - (least or 0)) // RANGES + 1
        ranges = id_ranges(rows, width, earlier).checkpoint()
        late = late_rows_of(rows, ranges, width, watermark).checkpoint()
        write_batch(late.select(F.col("id").alias("late_id")).distinct(), late_rows, batch_id)
        write_batch(ranges.agg(F.lit(batch_id).cast("long").alias("batch_id"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("rows_read"),
                               F.lit(late.count()).cast("long").alias("dropped_rows"),
                               F.greatest(F.max("newest"), F.lit(earlier).cast("long")).alias("newest")), counts, batch_id)

    run_available(stream.select(id_col, "ts").writeStream.foreachBatch(per_batch), f"{work}/late-checkpoint", bounded=True)
    late = bounded_broadcast(read_batches(spark, late_rows, schema=LATE), MAX_LATE_IDS)
    return stream.join(late, stream[id_col] == late["late_id"], "left_anti")


def counted_rows(spark: SparkSession, work: str) -> DataFrame:
    """``rows_read`` and ``rows_dropped`` of a job over all its runs."""
    return read_batches(spark, f"{work}/dropped", schema=COUNTS).agg(
        F.coalesce(F.sum("rows_read"), F.lit(0)).alias("rows_read"), F.coalesce(F.sum("dropped_rows"), F.lit(0)).alias("rows_dropped"))
