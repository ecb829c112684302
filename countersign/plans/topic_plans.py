"""Jobs over the binary monitoring topic: scan, decode, encode, ingest, write back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countersign.functions.broadcast import config_is_small
from countersign.functions.ids import with_dense_ids
from countersign.operators import discovery as D
from countersign.operators import regeneration as R
from countersign.operators.monitors import expand_mappings, expand_roles, safe_roles
from countersign.plans import inputs
from countersign.schema import LOG_COLUMNS, RAW_FRAMES_SCHEMA
from countersign.session import new_work_folder
from countersign.sources import codec
from countersign.sources.sinks import write_and_read, write_table
from countersign.sources.tables import read_table
from countersign.sources.topics import stream_table
from countersign.streaming.runner import batch_folder, read_batches, run_available


def frames(spark: SparkSession, folder: str) -> DataFrame:
    """The raw monitoring topic."""
    return read_table(spark, folder, "raw_frames")


def scan_topic(spark: SparkSession, folder: str, work: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw topic read as a stream from its start, undecoded, read back.

    The file sink and the source checkpoint give exactly-once output: a
    restart with the same ``work`` folder resumes after the last file read.
    """
    work = work or new_work_folder(spark, "raw-topic")
    stream = stream_table(spark, folder, "raw_frames", max_files_per_trigger)
    run_available(stream.writeStream.format("parquet"), f"{work}/checkpoint", path=f"{work}/frames")
    return spark.read.schema(RAW_FRAMES_SCHEMA).parquet(f"{work}/frames")


def decode_to_tables(frames_df: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Decode every frame once and write reports and rejects in one write.

    The decoder's output is written partitioned by whether the frame
    decoded, so ``<work>/decoded=true`` holds the typed reports and
    ``<work>/decoded=false`` the rejects with their frame id, position,
    original value and reason.  Returns ``(reports, rejects)`` read back.
    """
    spark = frames_df.sparkSession
    out = codec.decode_frames(frames_df).withColumn("decoded", F.col("error").isNull())
    write_table(out, work, partition_by=["decoded"])
    written = spark.read.schema(out.schema).parquet(work)
    return (codec.decoded_only(written.where(F.col("decoded"))),
            codec.rejected(written.where(~F.col("decoded"))))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reports of every frame that decodes; undecodable frames go to a rejects table."""
    reports, _ = decode_to_tables(frames(spark, folder), new_work_folder(spark, "decoded"))
    return reports


def decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Frames that do not decode: frame id, partition, offset, original value and the reason."""
    return codec.rejected(codec.decode_frames(frames(spark, folder)))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every report encoded back into a keyed binary record."""
    return codec.encode_messages(inputs.log(spark, folder))


def ingest_stream(spark: SparkSession, raw_stream: DataFrame, work: str) -> None:
    """Continuously decode a raw topic stream into ``<work>/frames``.

    Reports are under ``decoded=true`` and rejects under ``decoded=false`` of
    each micro-batch, written together in one pass.  A replayed batch overwrites
    its own output, so a restart from the checkpoint loses and repeats nothing.
    """
    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = codec.decode_frames(batch).withColumn("decoded", F.col("error").isNull())
        write_table(decoded, batch_folder(f"{work}/frames", batch_id), ["decoded"], mode="overwrite")

    run_available(raw_stream.writeStream.foreachBatch(ingest_batch), f"{work}/checkpoint")


def monitoring_ingest(spark: SparkSession, folder: str, work: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the raw monitoring topic into typed reports, quarantining bad records."""
    work = work or new_work_folder(spark, "ingest")
    ingest_stream(spark, stream_table(spark, folder, "raw_frames", max_files_per_trigger), work)
    schema = T.StructType([*codec.DECODE_RESULT_SCHEMA, T.StructField("decoded", T.BooleanType())])
    return codec.decoded_only(read_batches(spark, f"{work}/frames", schema=schema).where("decoded"))


def client_discovery(spark: SparkSession, folder: str, idle_seconds: float | None = 30,
                     limit_seconds: float | None = 120) -> DataFrame:
    """Discovery over the raw topic, stopping like the interactive discovery run.

    Records are decoded (undecodable ones are skipped), taken in order of the
    record time then frame id, with the record time as the clock.  The client
    inventory is written as a table and returned; every row carries the
    stopping frame id, null when the topic ended first.
    """
    decoded = codec.decoded_only(codec.decode_frames(frames(spark, folder)))
    decoded = decoded.withColumn("_order", F.unix_micros("arrival_ts"))
    found = D.bounded_discovery(decoded, idle_seconds, limit_seconds, order_col="_order",
                                time_col="arrival_ts", tiebreak_col="frame_id", first_ids=None)
    inventory = found.select(*D.KEY, "label", F.col("first_tiebreak").alias("first_frame_id"),
                             "first_seen", F.col("stop_tiebreak").alias("stop_frame_id"))
    return write_and_read(spark, inventory, "client-inventory")


def next_msg_ids(log: DataFrame, rows: DataFrame) -> DataFrame:
    """Give ``rows`` new msg_ids: consecutive, distinct and above every msg_id in ``log``."""
    top = log.agg(F.max("msg_id")).collect()[0][0]
    return with_dense_ids(rows, (top if top is not None else 0) + 1)


def append_to_log_of(spark: SparkSession, log: DataFrame, regenerated: DataFrame,
                     appended_path: str) -> DataFrame:
    """Write regenerated reports beside the log and return the log read with them.

    The originals are never rewritten: appended rows go to their own folder
    (a sibling of the log), get fresh msg_ids and the append time as
    arrival time, and a read of the log takes both folders together.
    ``regenerated`` must be read from stored files.
    """
    rows = next_msg_ids(log, R.log_columns(regenerated)).withColumn("arrival_ts", F.current_timestamp())
    write_table(rows.select(*LOG_COLUMNS), appended_path, mode="append")
    appended = spark.read.schema(log.schema).parquet(appended_path)
    return log.select(*LOG_COLUMNS).unionByName(appended.select(*LOG_COLUMNS))


def append_to_log(spark: SparkSession, folder: str) -> DataFrame:
    """Regenerated reports (loop-risk selectors left out) appended to the log."""
    log, specs = inputs.log(spark, folder), inputs.specs(spark, folder)
    regenerated = R.regenerate_all(log, safe_roles(expand_roles(specs), specs), expand_mappings(specs),
                                   small=config_is_small(specs))
    work = new_work_folder(spark, "appended")
    # Ids are given to the stored rows: two scans of files number them alike, two runs of a join may not.
    written = write_and_read(spark, regenerated, "regenerated")
    return append_to_log_of(spark, log, written, f"{work}/regenerated")




SCAN_TOPIC_SQL = "SELECT frame_id, partition_id, log_offset, ts, key, value FROM raw_frames"
