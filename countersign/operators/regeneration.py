"""Select, rewrite and count monitored reports.

A monitor turns the reports of its *source* clients into expected traffic
(type ``PRODUCER``) and those of its *sink* clients into actual traffic (type
``CONSUMER``), both under the monitor's name as cluster and with topic names
mapped onto the compared topic.  Counting the rewritten reports per topic and
window then shows whether everything that entered a pipeline came out.

Plan shape: the log is scanned once and joined with the broadcast roles table
on the client key, so any number of monitors costs one pass and no shuffle
of the log.  Every monitor sees every row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.functions.broadcast import broadcast_if
from countersign.functions.columns import as_text
from countersign.schema import LOG_COLUMNS, REGENERATED_COLUMNS

_ROLE_KEY = ["_r_cluster", "_r_type", "_r_topic"]


def _roles_side(roles: DataFrame, role: str | None = None, small: bool | None = None) -> DataFrame:
    r = roles if role is None else roles.where(F.col("role") == role)
    r = r.select("monitor", "role",
                 F.col("cluster_id").alias("_r_cluster"),
                 F.col("client_type").alias("_r_type"),
                 F.col("topic").alias("_r_topic"))
    return broadcast_if(r, small)


def match_roles(log: DataFrame, roles: DataFrame, role: str | None = None, small: bool | None = None) -> DataFrame:
    """Log rows joined to every (monitor, role) whose selector they match.

    Matching is exact on cluster_id, client_type and topic with nulls read as
    empty, using the topic before any mapping.  ``roles`` must be distinct
    (as :func:`~countersign.operators.monitors.expand_roles` and
    ``assign_roles`` return them), so a selector listed twice yields one row.
    ``small`` says whether the roles were proven broadcastable (see
    :func:`~countersign.functions.broadcast.broadcast_if`).
    """
    r = _roles_side(roles, role, small)
    cond = ((as_text(log["cluster_id"]) == r["_r_cluster"])
            & (as_text(log["client_type"]) == r["_r_type"])
            & (as_text(log["topic"]) == r["_r_topic"]))
    return log.join(r, cond, "inner").drop(*_ROLE_KEY)


def select_role(log: DataFrame, roles: DataFrame, role: str, small: bool | None = None) -> DataFrame:
    """Reports of each monitor's clients of ``role``, unchanged, with the monitor."""
    cols = [c for c in LOG_COLUMNS if c in log.columns]
    return match_roles(log, roles, role, small).select("monitor", *cols)


def select_sources(log: DataFrame, roles: DataFrame, small: bool | None = None) -> DataFrame:
    """Reports of each monitor's source clients, unchanged, with the monitor."""
    return select_role(log, roles, "source", small)


def select_sinks(log: DataFrame, roles: DataFrame, small: bool | None = None) -> DataFrame:
    """Reports of each monitor's sink clients, unchanged, with the monitor."""
    return select_role(log, roles, "sink", small)


def map_topic(df: DataFrame, mappings: DataFrame, small: bool | None = None) -> DataFrame:
    """Add ``mapped_topic``: the monitor's mapping of the topic, applied once."""
    m = broadcast_if(mappings.select(
        F.col("monitor").alias("_m_monitor"), F.col("from_topic").alias("_m_from"),
        F.col("to_topic").alias("_m_to")), small)
    joined = df.join(m, (df["monitor"] == m["_m_monitor"]) & (as_text(df["topic"]) == m["_m_from"]), "left")
    return joined.withColumn("mapped_topic", F.coalesce(F.col("_m_to"), as_text("topic"))).drop(
        "_m_monitor", "_m_from", "_m_to")


def fresh_session(monitor, role, row_uid, salt: str = "") -> object:
    """A session id of its own for every regenerated report.

    Built from the monitor, the role and a per-row id assigned when the log is
    read, so repeated input rows and the source and sink rows of one report
    all differ.  The ``rg-`` prefix and length keep it apart from the 32-digit
    session ids that clients report.
    """
    return F.concat(F.lit("rg-"), F.md5(F.concat_ws("\u0001", monitor, role, F.lit(salt),
                                                    row_uid.cast("string"))))


def rewrite(matched: DataFrame, salt: str = "", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rewrite matched reports: sources as expected, sinks as actual traffic.

    Sources become ``PRODUCER`` reports of cluster ``monitor``, keeping group
    and client id; sinks become ``CONSUMER`` reports with cluster, group and
    client id all set to the monitor.  Both take the mapped topic and a fresh
    session.  Expects ``monitor``, ``role``, ``mapped_topic`` and ``_uid``;
    columns named in ``keep`` follow unchanged.
    """
    sink = F.col("role") == "sink"
    monitor = F.col("monitor")
    values = {
        "cluster_id": monitor,
        "cluster_name": monitor,
        "client_type": F.when(sink, F.lit("CONSUMER")).otherwise(F.lit("PRODUCER")),
        "topic": F.col("mapped_topic"),
        "group_id": F.when(sink, monitor).otherwise(F.col("group_id")),
        "client_id": F.when(sink, monitor).otherwise(F.col("client_id")),
        "session": fresh_session(monitor, F.col("role"), F.col("_uid"), salt),
    }
    return matched.select("monitor", "role",
                          *[values[c].alias(c) if c in values else F.col(c) for c in LOG_COLUMNS], *keep)


def regenerate_all(log: DataFrame, roles: DataFrame, mappings: DataFrame, salt: str = "",
                   row_uid=None, small: bool | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Run every monitor of ``roles`` over one pass of ``log``.

    Output is the multiset union of rewritten source and sink reports over all
    monitors; a client that is both source and sink yields two rows per
    report, repeated log rows stay repeated and unmatched rows yield nothing.
    Sessions are fresh for every call, or for every ``salt`` if one is given.
    ``row_uid`` numbers the log rows for fresh sessions; by default the
    position-based ``monotonically_increasing_id`` (stable when a task is
    re-run over the same input split).  Streaming plans, which cannot use
    it, pass ``uuid()``.  Further columns of ``log`` named in ``keep`` follow unchanged.
    """
    uid = F.monotonically_increasing_id() if row_uid is None else row_uid
    with_uid = log.withColumn("_uid", uid)
    matched = map_topic(match_roles(with_uid, roles, small=small), mappings, small)
    return rewrite(matched, salt or uuid.uuid4().hex, keep).select(*REGENERATED_COLUMNS, *keep)


def as_role(log: DataFrame, roles: DataFrame, mappings: DataFrame, role: str, salt: str = "",
            small: bool | None = None) -> DataFrame:
    """Rewrite only the ``role`` side: ``source`` for as_source, ``sink`` for as_sink.

    Sessions are fresh for every call, or for every ``salt`` if one is given.
    """
    with_uid = log.withColumn("_uid", F.monotonically_increasing_id())
    matched = map_topic(match_roles(with_uid, roles, role, small), mappings, small)
    return rewrite(matched, salt or uuid.uuid4().hex).drop("role")


def log_columns(regenerated: DataFrame) -> DataFrame:
    """Regenerated rows as plain log rows (monitor and role dropped)."""
    return regenerated.select(*LOG_COLUMNS)


def match_counts(log: DataFrame, roles: DataFrame) -> DataFrame:
    """Per selector, the reports it matched and their records, zero if none.

    The log is first reduced to one row per client key with a partial
    aggregate (which also absorbs a hot client), then joined with the roles.
    """
    per_client = (log.groupBy(as_text("cluster_id").alias("_c"), as_text("client_type").alias("_t"),
                              as_text("topic").alias("_p"))
                  .agg(F.count(F.lit(1)).alias("reports"), F.sum("msg_count").alias("records")))
    r = roles.select("monitor", "role", "cluster_id", "client_type", "topic").distinct()
    joined = r.join(per_client, (r["cluster_id"] == per_client["_c"]) & (r["client_type"] == per_client["_t"])
                    & (r["topic"] == per_client["_p"]), "left")
    return joined.select("monitor", "role", "cluster_id", "client_type", "topic",
                         F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
                         F.coalesce("records", F.lit(0)).cast("long").alias("records"))
