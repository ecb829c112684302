"""Live client discovery over a monitoring-log stream.

Both jobs process each micro-batch with set operations: the batch's first
sightings per client (a partial aggregate, so a busy client costs one row)
are anti-joined with the inventory written so far, and only new clients
are appended.  Every batch writes to its own folder, so a replayed batch
replaces its own output and a client is never emitted twice.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersign.operators import discovery as D
from countersign.streaming.runner import continuous_trigger, read_batches, run_available, write_batch

INVENTORY_SCHEMA = ("cluster_id string, client_type string, topic string, label string, "
                    "first_msg_id long, first_seen timestamp")


def _known_before(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    """Clients written by batches before ``batch_id`` (a replay ignores its own output)."""
    known = spark.read.schema(INVENTORY_SCHEMA + ", batch long").option("basePath", table)
    try:
        df = known.parquet(table)
    except Exception as e:  # no batch written yet
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], INVENTORY_SCHEMA)
    return df.where(F.col("batch") < batch_id).drop("batch")


def _new_in_batch(spark: SparkSession, batch: DataFrame, table: str, batch_id: int,
                  keep_last: bool = False) -> DataFrame:
    extra = ["last_id"] if keep_last else []
    first = D.first_sightings(batch).select(*D.KEY, "label", F.col("first_id").alias("first_msg_id"),
                                            "first_seen", *extra)
    known = _known_before(spark, table, batch_id).select(*D.KEY)
    return first.join(known, D.KEY, "left_anti")


def new_clients_stream(spark: SparkSession, log_stream: DataFrame, work: str,
                       timeout_s: float | None = None) -> DataFrame:
    """Append each client to ``<work>/inventory`` once, at its first report."""
    table = f"{work}/inventory"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(_new_in_batch(spark, batch, table, batch_id), table, batch_id)

    run_available(log_stream.writeStream.foreachBatch(per_batch), f"{work}/checkpoint", timeout_s)
    return read_batches(spark, table, schema=spark.createDataFrame([], INVENTORY_SCHEMA).schema)


def bounded_discovery_stream(spark: SparkSession, log_stream: DataFrame, work: str,
                             idle_seconds: float | None = 30, limit_seconds: float | None = 120,
                             wall_clock_s: float | None = 600) -> DataFrame:
    """Live discovery that stops itself like the interactive discovery run.

    Per micro-batch: new clients are found as in :func:`new_clients_stream`;
    the stopping row is searched with the clock carried from earlier batches
    (the start time and the last reset, kept in ``<work>/clock``); clients
    first seen after the stopping row are left out, and once a row stops
    discovery the query stops and later rows add nothing.  A continuous run
    also ends when no micro-batch finishes for ``wall_clock_s`` seconds.
    """
    table, clock_table = f"{work}/inventory", f"{work}/clock"
    clock_schema = "start_us long, reset_us long, stop_msg_id long"
    stopped = threading.Event()

    def read_clock(batch_id: int) -> dict | None:
        """The clock state written by the latest batch before ``batch_id``."""
        try:
            df = spark.read.schema(clock_schema + ", batch long").option("basePath", clock_table) \
                .parquet(clock_table)
        except Exception as e:  # no batch written yet
            if "PATH_NOT_FOUND" not in str(e):
                raise
            return None
        rows = df.where(F.col("batch") < batch_id).orderBy(F.desc("batch")).limit(1).collect()
        return rows[0].asDict() if rows else None

    def write_clock(batch_id: int, state: dict) -> None:
        row = (state["start_us"], state["reset_us"], state.get("stop_msg_id"))
        write_batch(spark.createDataFrame([row], clock_schema), clock_table, batch_id)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        state = read_clock(batch_id)
        if state is not None and state.get("stop_msg_id") is not None:
            stopped.set()
            return
        new = _new_in_batch(spark, batch, table, batch_id, keep_last=True).cache()
        first = new.select(*D.KEY, "label", F.col("first_msg_id").alias("first_id"),
                           F.lit(0).cast("long").alias("first_tiebreak"), "first_seen", "last_id")
        stop = D.bounded_stop(batch, first, idle_seconds, limit_seconds, carry=state)
        kept = new if stop is None else new.where(F.col("first_msg_id") <= F.lit(stop[0]))
        kept = kept.drop("last_id")
        write_batch(kept, table, batch_id)
        latest = kept.agg(F.unix_micros(F.max_by("first_seen", "first_msg_id")).alias("r"),
                          F.unix_micros(F.min_by("first_seen", "first_msg_id")).alias("s")).collect()[0]
        if state is None:
            state = {"start_us": latest["s"], "reset_us": latest["r"], "stop_msg_id": None}
        elif latest["r"] is not None:
            state["reset_us"] = latest["r"]
        if stop is not None:
            state["stop_msg_id"] = stop[0]
        if state["start_us"] is not None:  # the clock starts at the first report
            write_clock(batch_id, state)
        new.unpersist()
        if stop is not None:
            stopped.set()

    writer = log_stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{work}/checkpoint")
    interval = continuous_trigger(spark)
    if interval:
        # A live run: poll on the trigger until discovery stops or the wall clock runs out.
        q = writer.trigger(processingTime=interval).start()
    else:
        q = writer.trigger(availableNow=True).start()
    waited, latest_batch = 0.0, None
    while q.isActive and not stopped.is_set() and (not interval or wall_clock_s is None or waited < wall_clock_s):
        q.awaitTermination(0.5)
        batch = (q.lastProgress or {}).get("batchId") if (q.lastProgress or {}).get("numInputRows") else latest_batch
        waited, latest_batch = (waited + 0.5 if batch == latest_batch else 0.0), batch
    if q.isActive:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    found = read_batches(spark, table, schema=spark.createDataFrame([], INVENTORY_SCHEMA).schema)
    last = read_clock(1 << 62)
    stop_id = None if last is None else last.get("stop_msg_id")
    return found.withColumn("stop_msg_id", F.lit(stop_id).cast("long"))
