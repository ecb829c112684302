"""Client discovery: which (cluster, type, topic) clients report in the log.

A client is the triple (cluster_id, client_type, topic) with nulls read as
empty.  Discovery is an aggregate on that key; Spark's partial aggregation
reduces each partition to one row per client before the shuffle, so a
client holding a large share of the reports does not skew the job.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countersign.functions.broadcast import bounded_broadcast
from countersign.functions.columns import MICROS_PER_SECOND, as_text, client_label

KEY = ["cluster_id", "client_type", "topic"]
#: Parts in which first sightings are put in order.
_PARTS = 200


def keyed(log: DataFrame) -> DataFrame:
    """The log with its client key read null-as-empty (other columns unchanged)."""
    return log.withColumns({c: as_text(c) for c in KEY})


def labels(log: DataFrame) -> DataFrame:
    """One row per distinct msg_id with the display label of its client."""
    return (log.select("msg_id", client_label("cluster_id", "client_type", "topic").alias("label"))
            .distinct())


def distinct_clients(log: DataFrame) -> DataFrame:
    """The set of clients in the log, each with its label."""
    clients = keyed(log).select(*KEY).distinct()
    return clients.withColumn("label", client_label(*KEY))


def first_sightings(log: DataFrame, order_col: str = "msg_id", time_col: str = "arrival_ts",
                    tiebreak_col: str | None = None) -> DataFrame:
    """Per client, its first row in (``order_col``, ``tiebreak_col``) order.

    Columns: the client key, ``label``, ``first_id`` and ``first_tiebreak``
    (the first row's order values), ``first_seen`` (its ``time_col``) and
    ``last_id`` (the largest ``order_col``).  One partial aggregate.
    """
    tb = F.col(tiebreak_col) if tiebreak_col else F.lit(0).cast("long")
    first = (keyed(log).where(F.col(order_col).isNotNull()).groupBy(*KEY)
             .agg(F.min(F.struct(F.col(order_col).alias("o"), tb.alias("b"),
                                 F.col(time_col).alias("t"))).alias("_first"),
                  F.max(order_col).alias("last_id")))
    return first.select(*KEY, client_label(*KEY).alias("label"),
                        F.col("_first.o").alias("first_id"), F.col("_first.b").alias("first_tiebreak"),
                        F.col("_first.t").alias("first_seen"), "last_id")


def new_clients(log: DataFrame) -> DataFrame:
    """Each client once, with the msg_id and arrival time of its first report."""
    f = first_sightings(log)
    return f.select(*KEY, "label", F.col("first_id").alias("first_msg_id"), "first_seen")


def _with_ends(intervals: DataFrame) -> DataFrame:
    """Add where the next interval begins, ``end_id`` and ``end_tiebreak`` (null for the last).

    Quantiles of ``first_id`` cut the intervals into parts that are sorted
    apart; only the first interval of each part goes to Spark's driver.
    """
    shares = [i / _PARTS for i in range(1, _PARTS)]
    cuts = sorted(set(intervals.agg(F.percentile_approx("first_id", shares)).first()[0] or []))
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("first_id"))) if cuts else F.lit(0)
    intervals = intervals.withColumn("part", part)
    heads = sorted(intervals.groupBy("part").agg(F.min(F.struct("first_id", "first_tiebreak")).alias("head")).collect())
    following = intervals.sparkSession.createDataFrame(
        [(this["part"], *after["head"]) for this, after in zip(heads, heads[1:])], "part int, next_id long, next_tiebreak long")
    w = Window.partitionBy("part").orderBy("first_id", "first_tiebreak")
    ahead = F.lead(F.struct("first_id", "first_tiebreak")).over(w)
    return (intervals.withColumn("ahead", ahead).join(F.broadcast(following), "part", "left")
            .withColumns({"end_id": F.coalesce("ahead.first_id", "next_id"),
                          "end_tiebreak": F.when(F.col("ahead").isNull(), F.col("next_tiebreak")).otherwise(F.col("ahead.first_tiebreak"))})
            .drop("part", "ahead", "next_id", "next_tiebreak"))


def bounded_stop(log: DataFrame, first: DataFrame, idle_seconds: float | None,
                 limit_seconds: float | None, order_col: str = "msg_id",
                 time_col: str = "arrival_ts", tiebreak_col: str | None = None,
                 carry: dict | None = None) -> tuple | None:
    """The row that stops a time-bounded discovery, as ``(order, tiebreak)`` or None.

    Rows are taken in (``order_col``, ``tiebreak_col``) order and ``time_col``
    is the clock; the first row starts it.  A new client resets the idle
    clock to its first row's time.  A row stops discovery when its time is
    more than ``idle`` after the last reset or more than ``limit`` after the
    start (strictly); the stopping row itself counts.

    ``first`` holds the first sightings of the clients new in ``log``.  A
    stream passes ``carry`` (``start_us`` and ``reset_us`` from earlier
    micro-batches) so the rows before this batch's first new client use the
    clock state carried in.

    Plan: the first sightings (one row per client, small) cut the order into
    intervals in which one client is the newest.  The intervals are spread
    over equal-width buckets of the order column and broadcast; each log row
    finds its interval with an equi-join on its bucket plus a range filter,
    and one ``min`` gives the stopping row.  No window or sort runs over the
    log itself, and each bucket meets only the few intervals overlapping it.
    """
    if idle_seconds is None and limit_seconds is None:
        return None
    tb = F.col(tiebreak_col) if tiebreak_col else F.lit(0).cast("long")
    rows = log.where(F.col(order_col).isNotNull()).select(
        F.col(order_col).alias("_o"), tb.alias("_b"), F.col(time_col).alias("_t"))
    if carry is None:
        # Every row belongs to a client, so the first sightings bound the log:
        # no extra pass over it.
        span = first.agg(F.min("first_id").alias("lo"), F.max("last_id").alias("hi"),
                         F.unix_micros(F.min_by("first_seen", F.struct("first_id", "first_tiebreak")))
                         .alias("start_us")).collect()[0]
    else:
        span = rows.agg(F.min("_o").alias("lo"), F.max("_o").alias("hi"),
                        F.unix_micros(F.min_by("_t", F.struct("_o", "_b"))).alias("start_us")).collect()[0]
    if span["lo"] is None:
        return None
    lo, hi = int(span["lo"]), int(span["hi"])
    if carry is None:
        start_us = int(span["start_us"])
        intervals = first.select("first_id", "first_tiebreak", F.col("first_seen").alias("reset"))
    else:
        start_us = int(carry["start_us"])
        # The rows before the first new client run on the clock carried in.
        head = first.sparkSession.createDataFrame(
            [(lo - 1, -(1 << 62), int(carry["reset_us"]))], "first_id long, first_tiebreak long, reset_us long")
        intervals = head.select("first_id", "first_tiebreak", F.timestamp_micros("reset_us").alias("reset")).unionByName(
            first.select("first_id", "first_tiebreak", F.col("first_seen").alias("reset")))
    n_intervals = intervals.count()
    buckets = max(64, 4 * n_intervals)
    width = max(1, (hi - lo) // buckets + 1)

    def bucket_of(c):
        return F.floor((F.greatest(c, F.lit(lo)) - F.lit(lo)) / F.lit(width)).cast("long")

    intervals = (_with_ends(intervals)
                 .withColumn("bucket", F.explode(F.sequence(
                     bucket_of(F.col("first_id")),
                     bucket_of(F.least(F.coalesce(F.col("end_id"), F.lit(hi)), F.lit(hi)))))))
    # At most intervals + buckets rows: about five rows per client.
    intervals = bounded_broadcast(intervals)
    t_us = F.unix_micros("_t")
    conds = []
    if idle_seconds is not None:
        conds.append(t_us - F.unix_micros("reset") > F.lit(int(idle_seconds * MICROS_PER_SECOND)))
    if limit_seconds is not None:
        conds.append(t_us - F.lit(start_us) > F.lit(int(limit_seconds * MICROS_PER_SECOND)))
    stop_cond = conds[0] if len(conds) == 1 else (conds[0] | conds[1])
    pos = F.struct("_o", "_b")
    after_start = pos >= F.struct(F.col("first_id").alias("_o"), F.col("first_tiebreak").alias("_b"))
    before_end = F.col("end_id").isNull() | (
        pos < F.struct(F.col("end_id").alias("_o"), F.col("end_tiebreak").alias("_b")))
    located = (rows.withColumn("bucket", bucket_of(F.col("_o")))
               .join(intervals, "bucket", "inner")
               .where(after_start & before_end))
    stop = located.where(stop_cond).agg(F.min(pos).alias("stop")).collect()[0]["stop"]
    return None if stop is None else (stop["_o"], stop["_b"])


def growing_ranges(log: DataFrame, order_col: str, first_ids: int) -> Iterator[DataFrame]:
    """The log in order, in ranges of ``first_ids`` ids and then eight times as many each time."""
    low, high = log.agg(F.min(order_col), F.max(order_col)).first()
    while low is not None and low <= high:
        last = min(low + first_ids - 1, high)
        yield log.where(F.col(order_col).between(low, last))
        low, first_ids = last + 1, first_ids * 8


def bounded_discovery(log: DataFrame, idle_seconds: float | None = 30,
                      limit_seconds: float | None = 120, order_col: str = "msg_id",
                      time_col: str = "arrival_ts", tiebreak_col: str | None = None,
                      first_ids: int | None = 1 << 20) -> DataFrame:
    """Clients recorded up to and including the stopping row.

    Columns: client key, ``label``, ``first_id``, ``first_seen``, and
    ``stop_id`` / ``stop_tiebreak`` of the stopping row (null when the log
    ends first).  Clients first seen at or before the stopping row are kept.
    Repeated rows share their order values and cannot change the result.

    The log is searched in growing ranges of ``order_col``, the first of
    ``first_ids`` ids, and not beyond the one that holds the stopping row: of
    later rows only the order column is read.  Pass None to take the log as
    one range where a filter on that column cannot reach the scan.
    """
    known = first_sightings(log.limit(0), order_col, time_col, tiebreak_col)
    stop = carry = None
    for rows in growing_ranges(log, order_col, first_ids) if first_ids else [log]:
        first = first_sightings(rows, order_col, time_col, tiebreak_col)
        first = (first if carry is None else first.join(known, KEY, "left_anti").select(known.columns)).checkpoint()
        stop = bounded_stop(rows, first, idle_seconds, limit_seconds, order_col, time_col, tiebreak_col, carry)
        known = first if carry is None else known.unionByName(first)
        if stop is not None:
            break
        place = F.struct("first_id", "first_tiebreak")
        clock = first.agg(F.unix_micros(F.min_by("first_seen", place)).alias("start_us"),
                          F.unix_micros(F.max_by("first_seen", place)).alias("reset_us")).first().asDict()
        if carry is None:
            carry = clock
        elif clock["reset_us"] is not None:
            carry["reset_us"] = clock["reset_us"]
    if stop is not None:
        known = known.where(F.struct("first_id", "first_tiebreak")
                            <= F.struct(F.lit(stop[0]).alias("first_id"), F.lit(stop[1]).alias("first_tiebreak")))
    return known.select(*KEY, "label", "first_id", "first_tiebreak", "first_seen",
                        F.lit(None if stop is None else stop[0]).cast("long").alias("stop_id"),
                        F.lit(None if stop is None else stop[1]).cast("long").alias("stop_tiebreak"))


def assign_roles(clients: DataFrame, choices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roles for discovered clients from form choices, and the ignored choices.

    A choice applies to every client whose label equals its label exactly.
    Returns ``(roles, ignored)``; ``ignored`` lists choices matching no client.
    """
    inventory = clients.select(*KEY, client_label(*KEY).alias("label"))
    picked = choices.select("monitor", "role", "label")
    roles = (picked.join(inventory, "label", "inner")
             .select("monitor", "role", *KEY).distinct())
    ignored = picked.join(inventory, "label", "left_anti").select("monitor", "role", "label")
    return roles, ignored
