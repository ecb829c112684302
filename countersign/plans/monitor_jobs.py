"""End-to-end monitor jobs: set up, launch from the form, regenerate continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersign.functions.broadcast import config_is_small
from countersign.functions.ids import next_free_id, reserved_ids, with_dense_ids
from countersign.operators import discovery as D
from countersign.operators import monitors as M
from countersign.operators import regeneration as R
from countersign.plans import inputs
from countersign.plans.discovery_plans import ASSIGN_ROLES_SQL
from countersign.plans.sql_snippets import KEYED_LOG_CTE, MONITOR_TABLES_CTE, REGENERATED_CTE
from countersign.plans.topic_plans import append_to_log_of
from countersign.schema import LOG_COLUMNS, REGENERATED_COLUMNS
from countersign.session import new_work_folder
from countersign.sources import codec
from countersign.sources.sinks import write_table
from countersign.sources.tables import read_table
from countersign.sources.topics import kafka_append, kafka_topic_stream, stream_table
from countersign.streaming.runner import batch_folder, read_batches, run_available, write_batch

EMPTY_MAPPINGS = "monitor string, from_topic string, to_topic string"


def setup_monitors(specs: DataFrame, work: str) -> dict[str, DataFrame]:
    """Validate monitor specs and write the tables a regeneration run reads.

    Writes ``roles`` (without loop-risk selectors), ``mappings``,
    ``rejects`` (malformed entries) and ``looping`` (loop-risk selectors), and
    returns them read back together with the per-monitor ``summary``.
    """
    spark = specs.sparkSession
    roles = M.expand_roles(specs)
    looping = M.loop_risk_selectors(roles, specs)
    tables = {
        "roles": M.safe_roles(roles, specs),
        "mappings": M.expand_mappings(specs),
        "rejects": M.monitor_rejects(specs),
        "looping": looping,
    }
    out = {}
    for name, df in tables.items():
        write_table(df, f"{work}/{name}", mode="overwrite")
        out[name] = spark.read.schema(df.schema).parquet(f"{work}/{name}")
    out["summary"] = M.monitor_summary(specs, roles, out["mappings"], out["rejects"], out["looping"])
    return out


def monitor_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Per monitor: valid sources, sinks and mappings, malformed and looping entries."""
    work = new_work_folder(spark, "monitor-setup")
    return setup_monitors(inputs.specs(spark, folder), work)["summary"]


def launch_monitors(log: DataFrame, choices: DataFrame, work: str, idle_seconds: float | None = None,
                    limit_seconds: float | None = None) -> DataFrame:
    """Discover clients, apply the form's role choices and regenerate every chosen monitor.

    The regenerated reports are appended to the log (in ``<work>/appended``)
    and returned; ignored choices are written to ``<work>/ignored``.
    """
    spark = log.sparkSession
    if idle_seconds is None and limit_seconds is None:
        clients = D.distinct_clients(log)
    else:
        clients = D.bounded_discovery(log, idle_seconds, limit_seconds).select(*D.KEY)
    roles, ignored = D.assign_roles(clients, choices)
    write_table(ignored, f"{work}/ignored")
    # A monitor must not read its own or another monitor's output.
    names = choices.select(F.col("monitor").alias("name")).distinct()
    roles = roles.join(names, F.col("cluster_id") == F.col("name"), "left_anti")
    write_table(roles, f"{work}/roles")
    roles = spark.read.schema(roles.schema).parquet(f"{work}/roles")
    mappings = spark.createDataFrame([], EMPTY_MAPPINGS)
    regenerated = R.regenerate_all(log, roles, mappings)
    write_table(regenerated, f"{work}/regenerated")
    written = spark.read.schema(regenerated.schema).parquet(f"{work}/regenerated")
    append_to_log_of(spark, log, written, f"{work}/appended")
    return written.select(*REGENERATED_COLUMNS)


def monitor_launch(spark: SparkSession, folder: str) -> DataFrame:
    """The management flow: discover, choose roles on the form, launch the monitors."""
    work = new_work_folder(spark, "monitor-launch")
    return launch_monitors(inputs.log(spark, folder), read_table(spark, folder, "monitor_choices"), work)


#: Ids of continuously appended reports begin here, above any id that a broker gives to reports still to come.
APPENDED_IDS = 1 << 62


def regenerate_stream(log_stream: DataFrame, specs: DataFrame, work: str, first_id: int = APPENDED_IDS) -> None:
    """Continuously regenerate every monitor over a log stream and write the output back.

    Monitor tables are validated and written first; each micro-batch is then
    regenerated with the safe roles (loop-risk selectors removed), written to
    ``<work>/regenerated`` under its batch id and appended to the log copy in
    ``<work>/appended``.  A replayed batch overwrites its own output, so
    restarts neither lose nor repeat a report.  No report is dropped for age.
    Appended reports get ids from ``first_id`` on, which must lie above those
    that the log holds already, and keep them when a batch is replayed.
    """
    spark = specs.sparkSession
    tables = setup_monitors(specs, f"{work}/setup")
    roles, mappings = tables["roles"].cache(), tables["mappings"].cache()
    small = config_is_small(specs)

    def regenerate_batch(batch: DataFrame, batch_id: int) -> None:
        out = R.regenerate_all(batch, roles, mappings, salt=f"{work}/{batch_id}", small=small)
        write_batch(out, f"{work}/regenerated", batch_id)
        written = spark.read.parquet(f"{work}/regenerated/batch={batch_id}")
        base = reserved_ids(spark, f"{work}/reserved-ids", batch_id, written.count(), max(first_id, next_free_id(batch, "msg_id")))
        appended = with_dense_ids(R.log_columns(written), base).withColumn("arrival_ts", F.current_timestamp())
        write_batch(appended.select(*LOG_COLUMNS), f"{work}/appended", batch_id)

    run_available(log_stream.writeStream.foreachBatch(regenerate_batch), f"{work}/checkpoint")
    roles.unpersist()
    mappings.unpersist()


def monitor_regeneration(spark: SparkSession, folder: str, work: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The regenerator for every specified monitor, run as a restartable stream."""
    work = work or new_work_folder(spark, "monitor-regeneration")
    specs = inputs.specs(spark, folder)
    log_stream = stream_table(spark, folder, "monitoring_log", max_files_per_trigger)
    regenerate_stream(log_stream, specs, work, max(APPENDED_IDS, next_free_id(inputs.log(spark, folder), "msg_id")))
    no_roles = spark.createDataFrame([], M.expand_roles(specs).schema)
    like = R.regenerate_all(inputs.log(spark, folder).limit(0), no_roles,
                            spark.createDataFrame([], EMPTY_MAPPINGS), small=False)
    return read_batches(spark, f"{work}/regenerated", schema=like.schema)


ENCODED_REPORTS = "monitor string, role string, frame_id long, key binary, value binary"


def regenerate_topic(raw_stream: DataFrame, specs: DataFrame, work: str, fail_fast: bool = False,
                     servers: str | None = None, topic: str | None = None, first_id: int = APPENDED_IDS) -> None:
    """Continuously regenerate every monitor over the binary monitoring topic.

    Each micro-batch is decoded in one write (``<work>/decoded``; rejects are
    under ``decoded=false``), regenerated with the safe roles and encoded into
    ``<work>/regenerated``.  The encoded records then go back to the topic: to
    Kafka if ``servers`` and ``topic`` are given, else to ``<work>/appended``
    with the columns of a raw topic and ids from ``first_id`` on, above those in use.  Files of a replayed batch are replaced;
    Kafka may receive a replayed batch twice, since Spark writes to it at least once.
    """
    spark = specs.sparkSession
    tables = setup_monitors(specs, f"{work}/setup")
    small = config_is_small(specs)

    def regenerate_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = codec.decode_frames(batch, fail_fast).withColumn("decoded", F.col("error").isNull())
        stored = batch_folder(f"{work}/decoded", batch_id)
        write_table(decoded, stored, ["decoded"], mode="overwrite")
        reports = spark.read.schema(decoded.schema).parquet(stored).where("decoded")
        log = reports.withColumnRenamed("frame_id", "msg_id").withColumn("total_bytes", F.lit(None).cast("long"))
        rewritten = R.regenerate_all(log, tables["roles"], tables["mappings"], salt=f"{work}/{batch_id}", small=small, keep=("frame_key",))
        encoded = codec.encode_messages(rewritten, keep=("monitor", "role", "frame_key")).select(
            "monitor", "role", F.col("msg_id").alias("frame_id"), F.col("frame_key").alias("key"), "value")
        write_batch(encoded, f"{work}/regenerated", batch_id)
        written = spark.read.schema(ENCODED_REPORTS).parquet(batch_folder(f"{work}/regenerated", batch_id))
        if servers and topic:
            kafka_append(written, servers, topic)
        else:
            base = reserved_ids(spark, f"{work}/reserved-ids", batch_id, written.count(), max(first_id, next_free_id(batch, "frame_id")))
            records = with_dense_ids(written, base, "frame_id")
            write_batch(records.select("frame_id", F.lit(0).alias("partition_id"), F.col("frame_id").alias("log_offset"),
                                       F.current_timestamp().alias("ts"), "key", "value"), f"{work}/appended", batch_id)

    run_available(raw_stream.writeStream.foreachBatch(regenerate_batch), f"{work}/checkpoint")


def topic_regeneration(spark: SparkSession, folder: str, work: str | None = None, max_files_per_trigger: int | None = None,
                       fail_fast: bool = False, servers: str | None = None, topic: str | None = None) -> DataFrame:
    """The regenerator on the binary monitoring topic: one encoded record per monitor, role and matching frame.

    Reads the table ``raw_frames``, or the Kafka ``topic`` at ``servers``.  Run
    again with the same ``work`` folder, it resumes where it stopped.
    """
    work = work or new_work_folder(spark, "topic-regeneration")
    stream = (kafka_topic_stream(spark, servers, topic) if servers and topic
              else stream_table(spark, folder, "raw_frames", max_files_per_trigger))
    first_id = APPENDED_IDS if servers and topic else max(APPENDED_IDS, next_free_id(read_table(spark, folder, "raw_frames"), "frame_id"))
    regenerate_topic(stream, inputs.specs(spark, folder), work, fail_fast, servers, topic, first_id)
    return read_batches(spark, f"{work}/regenerated", schema=spark.createDataFrame([], ENCODED_REPORTS).schema)


#: Launched monitors' reports without sessions: roles from the form choices
#: over every discovered client, no topic mappings.
MONITOR_LAUNCH_WITHOUT_SESSION_SQL = f"""
WITH assigned AS ({ASSIGN_ROLES_SQL}),
roles AS (SELECT * FROM assigned a WHERE NOT EXISTS (SELECT 1 FROM monitor_choices c WHERE c.monitor = a.cluster_id)),
mappings AS (SELECT '' AS monitor, '' AS from_topic, '' AS to_topic WHERE false),
{KEYED_LOG_CTE}, {REGENERATED_CTE}
SELECT * FROM regenerated
"""

MONITOR_SETUP_SQL = f"""
WITH {MONITOR_TABLES_CTE},
looping AS (SELECT * FROM roles WHERE cluster_id IN (SELECT monitor FROM monitor_specs)),
safe AS (SELECT * FROM roles WHERE cluster_id NOT IN (SELECT monitor FROM monitor_specs)),
rejects AS (
  SELECT monitor FROM selector_parts WHERE len(parts) < 3
  UNION ALL SELECT monitor FROM mapping_parts WHERE len(parts) < 2
)
SELECT s.monitor,
       CAST((SELECT count(*) FROM safe x WHERE x.monitor = s.monitor AND x.role = 'source') AS INTEGER) AS sources,
       CAST((SELECT count(*) FROM safe x WHERE x.monitor = s.monitor AND x.role = 'sink') AS INTEGER) AS sinks,
       CAST((SELECT count(*) FROM mappings x WHERE x.monitor = s.monitor) AS INTEGER) AS mappings,
       CAST((SELECT count(*) FROM rejects x WHERE x.monitor = s.monitor) AS INTEGER) AS malformed,
       CAST((SELECT count(*) FROM looping x WHERE x.monitor = s.monitor) AS INTEGER) AS looping
FROM monitor_specs s
"""
