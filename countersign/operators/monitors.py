"""Monitor definitions as tables.

A monitor is submitted as one row ``(monitor, sources, sinks, mappings)``:
``sources`` and ``sinks`` are comma-separated selectors
``cluster_id:CLIENT_TYPE:topic`` and ``mappings`` a comma-separated list of
``from_topic=to_topic``.  These operators expand the lists into a *roles*
table (one row per selected client and role) and a *mappings* table, list
malformed entries instead of failing, and report configuration risks.

Text is compared byte for byte everywhere: a selector with a stray space or
the wrong case selects nothing (see :func:`near_miss_selectors` for a report
of such mistakes).
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.functions.broadcast import bounded_broadcast
from countersign.functions.columns import as_text

ROLE_FIELDS = (("sources", "source"), ("sinks", "sink"))


def _entries(specs: DataFrame, field: str) -> DataFrame:
    """``(monitor, position, entry)`` for every comma-separated piece of ``field``.

    Positions count from 1 in written order; empty pieces keep their number.
    A null field has no entries.
    """
    return (specs
            .where(F.col(field).isNotNull())
            .select("monitor", F.posexplode(F.split(F.col(field), ",", -1)).alias("pos", "entry"))
            .select("monitor", (F.col("pos") + 1).cast("int").alias("position"), "entry"))


def _parts(entry: str, sep: str):
    """Split ``entry`` on ``sep`` after dropping trailing empty parts."""
    trimmed = F.regexp_replace(F.col(entry), f"{sep}+\\z", "")
    return F.when(trimmed == "", F.array()).otherwise(F.split(trimmed, sep, -1))


def parsed_selectors(specs: DataFrame) -> DataFrame:
    """Every selector entry with its parts and a validity flag.

    Columns: monitor, field, role, position, entry, valid, cluster_id,
    client_type, topic.  An entry is valid when at least three parts remain
    after dropping trailing empty ones; parts after the third are ignored.
    """
    frames = []
    for field, role in ROLE_FIELDS:
        e = _entries(specs, field).where(F.col("entry") != "")
        parts = _parts("entry", ":")
        frames.append(e.select(
            "monitor", F.lit(field).alias("field"), F.lit(role).alias("role"),
            "position", "entry",
            (F.size(parts) >= 3).alias("valid"),
            F.get(parts, 0).alias("cluster_id"),
            F.get(parts, 1).alias("client_type"),
            F.get(parts, 2).alias("topic")))
    return frames[0].unionByName(frames[1])


def parsed_mappings(specs: DataFrame) -> DataFrame:
    """Every mapping entry with its parts and a validity flag.

    ``a=`` and ``a`` are malformed, ``=b`` maps the empty topic to ``b`` and
    ``a=b=c`` means ``a`` to ``b``.
    """
    e = _entries(specs, "mappings").where(F.col("entry") != "")
    parts = _parts("entry", "=")
    return e.select(
        "monitor", F.lit("mappings").alias("field"), "position", "entry",
        (F.size(parts) >= 2).alias("valid"),
        F.get(parts, 0).alias("from_topic"),
        F.get(parts, 1).alias("to_topic"))


def expand_roles(specs: DataFrame) -> DataFrame:
    """One row per distinct (monitor, role, cluster_id, client_type, topic).

    A selector listed twice gives one row; a client that is both source and
    sink gives two.
    """
    return (parsed_selectors(specs).where("valid")
            .select("monitor", "role", "cluster_id", "client_type", "topic")
            .distinct())


def expand_mappings(specs: DataFrame) -> DataFrame:
    """One row per (monitor, from_topic); the entry written last wins."""
    return (parsed_mappings(specs).where("valid")
            .groupBy("monitor", "from_topic")
            .agg(F.max_by("to_topic", "position").alias("to_topic")))


def monitor_rejects(specs: DataFrame) -> DataFrame:
    """Malformed selector and mapping entries, with their field and position."""
    selectors = parsed_selectors(specs).where(~F.col("valid")).select(
        "monitor", "field", "position", "entry")
    mappings = parsed_mappings(specs).where(~F.col("valid")).select(
        "monitor", "field", "position", "entry")
    return selectors.unionByName(mappings)


def loop_risk_selectors(roles: DataFrame, specs: DataFrame) -> DataFrame:
    """Selectors whose cluster id is the name of a monitor.

    Regenerated reports carry the monitor name as cluster id, so such a
    selector picks up regenerated output once it is written back to the log.
    ``self`` is true when it names its own monitor (an endless loop).
    """
    names = bounded_broadcast(specs.select(F.col("monitor").alias("named")).distinct())
    return (roles.join(names, roles["cluster_id"] == names["named"], "inner")
            .select("monitor", "role", "cluster_id", "client_type", "topic",
                    (F.col("cluster_id") == F.col("monitor")).alias("self")))


def safe_roles(roles: DataFrame, specs: DataFrame) -> DataFrame:
    """``roles`` without the selectors :func:`loop_risk_selectors` lists."""
    names = bounded_broadcast(specs.select(F.col("monitor").alias("named")).distinct())
    return roles.join(names, roles["cluster_id"] == names["named"], "left_anti")


def topic_lineage(mappings: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Follow each monitor's mappings transitively from every from_topic.

    The walk stops at a topic with no mapping, or when the next topic was
    already visited (``cyclic``).  Implemented as an iterative join: each step
    joins the frontier of unfinished walks with the mappings, so a step costs
    one small join and the number of steps is the longest chain.  The
    mappings table is configuration, bounded by the monitor specs.
    """
    edges = mappings.select(F.col("monitor").alias("edge_monitor"), F.col("from_topic").alias("edge_from"),
                            F.col("to_topic").alias("edge_to"))
    edges = bounded_broadcast(edges)
    walks = mappings.select(
        "monitor", "from_topic",
        F.col("to_topic").alias("current"),
        F.array("from_topic").alias("visited"),
        F.lit(1).alias("hops"),
        F.lit(False).alias("done"),
        F.lit(False).alias("cyclic"))
    # A self-mapping ends at once: the next topic is the start itself.
    walks = walks.select(
        "monitor", "from_topic", "current", "visited",
        F.when(F.array_contains("visited", F.col("current")), F.col("hops") - 1)
         .otherwise(F.col("hops")).alias("hops"),
        F.array_contains("visited", F.col("current")).alias("done"),
        F.array_contains("visited", F.col("current")).alias("cyclic"))
    finished = None
    cached = []
    # Without a limit every walk still ends, since it stops at the first topic it revisits.
    for step_no in range(max_hops) if max_hops is not None else itertools.count():
        # Cut the plan every few steps so a long chain does not grow it unboundedly.
        walks = walks.checkpoint() if step_no % 8 == 7 else walks.cache()
        cached.append(walks)
        open_walks = walks.where(~F.col("done"))
        closed = walks.where(F.col("done"))
        finished = closed if finished is None else finished.unionByName(closed)
        if open_walks.limit(1).count() == 0:
            break
        step = open_walks.join(
            edges, (F.col("monitor") == F.col("edge_monitor")) & (F.col("current") == F.col("edge_from")),
            "left").drop("edge_monitor")
        revisit = F.array_contains(F.array_append("visited", "current"), F.col("edge_to"))
        walks = step.select(
            "monitor", "from_topic",
            F.when(F.col("edge_to").isNull() | revisit, F.col("current"))
             .otherwise(F.col("edge_to")).alias("current"),
            F.array_append("visited", "current").alias("visited"),
            F.when(F.col("edge_to").isNull() | revisit, F.col("hops"))
             .otherwise(F.col("hops") + 1).alias("hops"),
            (F.col("edge_to").isNull() | revisit).alias("done"),
            (F.col("edge_to").isNotNull() & revisit).alias("cyclic"))
    result = finished.select("monitor", "from_topic", F.col("current").alias("final_topic"),
                             F.col("hops").cast("int").alias("hops"), "cyclic").checkpoint()
    for df in cached:
        df.unpersist()
    return result


def map_topics_once(selectors: DataFrame, mappings: DataFrame, topic_col: str = "topic") -> DataFrame:
    """Add ``mapped_topic``: the monitor's to_topic for ``topic_col``, else the topic.

    Applied once: with ``a=b,b=c`` the topic ``a`` maps to ``b``.
    """
    m = bounded_broadcast(mappings.select(
        F.col("monitor").alias("m_monitor"), "from_topic", "to_topic"))
    joined = selectors.join(
        m, (selectors["monitor"] == m["m_monitor"]) & (as_text(selectors[topic_col]) == m["from_topic"]),
        "left")
    return joined.withColumn("mapped_topic", F.coalesce("to_topic", as_text(topic_col))).drop(
        "m_monitor", "from_topic", "to_topic")


def monitor_topic_coverage(roles: DataFrame, mappings: DataFrame) -> DataFrame:
    """Per monitor and compared topic, the distinct source and sink selectors feeding it."""
    mapped = map_topics_once(roles, mappings)
    return (mapped.groupBy("monitor", F.col("mapped_topic").alias("topic"))
            .agg(F.count(F.when(F.col("role") == "source", True)).cast("int").alias("source_selectors"),
                 F.count(F.when(F.col("role") == "sink", True)).cast("int").alias("sink_selectors")))


def shared_clients(roles: DataFrame) -> DataFrame:
    """Clients that at least two distinct monitors select, with the monitor names."""
    return (roles.select("cluster_id", "client_type", "topic", "monitor").distinct()
            .groupBy("cluster_id", "client_type", "topic")
            .agg(F.count("monitor").cast("int").alias("monitors"),
                 F.sort_array(F.collect_list("monitor")).alias("monitor_list"))
            .where(F.col("monitors") >= 2))


def _loose(c) -> object:
    """Lower-case a part after removing leading and trailing U+0020 spaces."""
    return F.lower(F.btrim(c, F.lit(" ")))


def near_miss_selectors(roles: DataFrame, clients: DataFrame) -> DataFrame:
    """Selectors with no exact client match that match one ignoring case and spaces.

    ``clients`` holds the distinct (cluster_id, client_type, topic) seen in the
    log with nulls read as empty.  Both sides are reduced to a loose key and
    equi-joined on it, so the work is one join on distinct keys.
    """
    c = clients.select(
        F.col("cluster_id").alias("seen_cluster_id"),
        F.col("client_type").alias("seen_client_type"),
        F.col("topic").alias("seen_topic"))
    exact = roles.join(
        c, (roles["cluster_id"] == c["seen_cluster_id"])
        & (roles["client_type"] == c["seen_client_type"])
        & (roles["topic"] == c["seen_topic"]), "left_semi")
    unmatched = roles.join(exact, ["monitor", "role", "cluster_id", "client_type", "topic"], "left_anti")
    lk = unmatched.select("*", _loose(F.col("cluster_id")).alias("k1"),
                          _loose(F.col("client_type")).alias("k2"), _loose(F.col("topic")).alias("k3"))
    ck = c.select("*", F.lower("seen_cluster_id").alias("k1"), F.lower("seen_client_type").alias("k2"),
                  F.lower("seen_topic").alias("k3"))
    return (lk.join(ck, ["k1", "k2", "k3"], "inner")
            .select("monitor", "role", "cluster_id", "client_type", "topic",
                    "seen_cluster_id", "seen_client_type", "seen_topic"))


def monitor_summary(specs: DataFrame, roles: DataFrame, mappings: DataFrame,
                    rejects: DataFrame, loop_risk: DataFrame) -> DataFrame:
    """One row per monitor with counts of valid, malformed and looping entries."""
    safe = roles.join(loop_risk.select("monitor", "role", "cluster_id", "client_type", "topic"),
                      ["monitor", "role", "cluster_id", "client_type", "topic"], "left_anti")
    role_counts = safe.groupBy("monitor").agg(
        F.count(F.when(F.col("role") == "source", True)).alias("sources"),
        F.count(F.when(F.col("role") == "sink", True)).alias("sinks"))
    mapping_counts = mappings.groupBy("monitor").agg(F.count("*").alias("mappings"))
    reject_counts = rejects.groupBy("monitor").agg(F.count("*").alias("malformed"))
    loop_counts = loop_risk.groupBy("monitor").agg(F.count("*").alias("looping"))
    out = specs.select("monitor")
    for part in (role_counts, mapping_counts, reject_counts, loop_counts):
        out = out.join(part, "monitor", "left")
    return out.select(
        "monitor",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)
          for c in ("sources", "sinks", "mappings", "malformed", "looping")])
