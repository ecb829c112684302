"""Learned traffic baselines and client-pair suggestions.

Both operators first reduce the log to hourly series (one row per client or
topic and hour, a partial aggregate), so everything after that works on
series, never on raw reports, and no group holds more than one row per hour.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.functions.columns import as_text, client_label, window_start
from countersign.operators.log_quality import distinct_records

HOUR = 3600
#: A robust z-score above this flags an hour (the usual cut for median/MAD scores).
ANOMALY_SCORE = 3.5
#: Consistency constant turning a median absolute deviation into a standard deviation.
MAD_TO_SIGMA = 1.4826
#: Percentile sketch accuracy; exact for groups of fewer rows than this.
ACCURACY = 10_000


def hourly_topic_volumes(log: DataFrame) -> DataFrame:
    """Produced and consumed records per (cluster, topic, hour), zero-filled.

    Hours with no report between a topic's first and last hour are filled
    with zeros: a topic going silent is itself a departure from the usual.
    """
    t = log.select(as_text("cluster_id").alias("cluster_id"), as_text("topic").alias("topic"),
                   as_text("client_type").alias("client_type"), "ts", "msg_count")
    per = t.groupBy("cluster_id", "topic", window_start("ts", HOUR).alias("window_start")).agg(
        F.coalesce(F.sum(F.when(F.col("client_type") == "PRODUCER", F.col("msg_count"))), F.lit(0))
        .cast("long").alias("produced"),
        F.coalesce(F.sum(F.when(F.col("client_type") == "CONSUMER", F.col("msg_count"))), F.lit(0))
        .cast("long").alias("consumed")).checkpoint()
    # The hourly table is materialized once; the span and the grid come from it, not from the log.
    span = per.groupBy("cluster_id", "topic").agg(F.min("window_start").alias("lo"),
                                                  F.max("window_start").alias("hi"))
    grid = span.select("cluster_id", "topic", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("window_start"))
    out = grid.join(per, ["cluster_id", "topic", "window_start"], "left")
    return out.select("cluster_id", "topic", "window_start",
                      F.coalesce("produced", F.lit(0)).alias("produced"),
                      F.coalesce("consumed", F.lit(0)).alias("consumed"))


def traffic_anomaly_scores(log: DataFrame, threshold: float = ANOMALY_SCORE) -> DataFrame:
    """Score each topic-hour by its distance from the topic's usual volume.

    The baseline per (cluster, topic) is the median hourly volume and the
    median absolute deviation (MAD), learned separately for produced and
    consumed records.  ``score = |x - median| / (1.4826 * MAD)`` is a robust
    z-score; a MAD of zero makes any change score as the change itself.
    An hour is ``anomalous`` when either side scores above ``threshold``.
    """
    hourly = hourly_topic_volumes(log).cache()
    key = ["cluster_id", "topic"]
    med = hourly.groupBy(*key).agg(
        F.percentile_approx("produced", 0.5, ACCURACY).alias("produced_median"),
        F.percentile_approx("consumed", 0.5, ACCURACY).alias("consumed_median"))
    dev = hourly.join(med, key).groupBy(*key).agg(
        F.percentile_approx(F.abs(F.col("produced") - F.col("produced_median")), 0.5, ACCURACY).alias("produced_mad"),
        F.percentile_approx(F.abs(F.col("consumed") - F.col("consumed_median")), 0.5, ACCURACY).alias("consumed_mad"))
    base = med.join(dev, key)

    def score(x, m, mad):
        spread = F.greatest(F.lit(MAD_TO_SIGMA) * F.col(mad), F.lit(1.0))
        return (F.abs(F.col(x) - F.col(m)) / spread).cast("double")

    scored = hourly.join(base, key).select(
        *key, "window_start", "produced", "consumed", "produced_median", "consumed_median",
        score("produced", "produced_median", "produced_mad").alias("produced_score"),
        score("consumed", "consumed_median", "consumed_mad").alias("consumed_score"))
    return scored.withColumn("score", F.greatest("produced_score", "consumed_score")).withColumn(
        "anomalous", F.col("score") > F.lit(threshold))


def seasonal_anomaly_scores(log: DataFrame) -> DataFrame:
    """Score each topic-hour against what is usual for that hour of the week.

    Usual is the median over all weeks of the same weekday and hour, missing
    reports counting as zero.  A score is the difference from it in units of the
    topic's typical difference, but of no less than the square root of the usual
    volume, the noise of a plain count.  It is positive above the usual volume,
    negative below.  Records delivered repeatedly count once.
    """
    sides = {"produced": "PRODUCER", "consumed": "CONSUMER"}
    records = distinct_records(log, ["cluster_id", "topic", "client_type", "ts", "msg_count"])
    hour = F.floor(F.unix_seconds("ts") / HOUR).alias("hour")
    found = records.groupBy(as_text("cluster_id").alias("cluster_id"), as_text("topic").alias("topic"), hour).agg(
        *[F.coalesce(F.sum(F.when(F.col("client_type") == kind, F.col("msg_count"))), F.lit(0)).alias(side)
          for side, kind in sides.items()]).checkpoint()
    low, high = found.agg(F.min("hour"), F.max("hour")).first()
    hours = F.sequence(F.lit(low).cast("long"), F.lit(high).cast("long"))
    topic = ["cluster_id", "topic"]
    grid = found.select(*topic).distinct().withColumn("hour", F.explode(hours))
    hourly = grid.join(found, [*topic, "hour"], "left").fillna(0, list(sides)).withColumn("slot", F.col("hour") % (7 * 24))
    usual = hourly.groupBy(*topic, "slot").agg(*[F.median(side).alias(f"{side}_usual") for side in sides])
    compared = hourly.join(usual, [*topic, "slot"])
    off = {side: F.col(side) - F.col(f"{side}_usual") for side in sides}
    typical = compared.groupBy(*topic).agg(*[F.percentile_approx(F.abs(off[side]), 0.5, ACCURACY).alias(f"{side}_off") for side in sides])
    return compared.join(typical, topic).select(
        *topic, F.timestamp_seconds(F.col("hour") * HOUR).alias("window_start"), *sides,
        *[(off[side] / F.greatest(MAD_TO_SIGMA * F.col(f"{side}_off"), F.sqrt(1 + F.abs(f"{side}_usual")))).alias(f"{side}_score")
          for side in sides])


# ------------------------------------------------------------------ suggestions

#: Topic-name relations between a source client and a sink client whose pairs
#: are always listed, with the source's and sink's client types.
RELATIONS = [
    # kind, source type, sink type, sink topic suffix, same cluster
    ("replica", "PRODUCER", "PRODUCER", ".replica", False),
    ("split", "CONSUMER", "PRODUCER", "-left", True),
    ("split", "CONSUMER", "PRODUCER", "-right", True),
    ("consumption", "PRODUCER", "CONSUMER", "", True),
]
#: Relations between topics of any name: kind, source type, sink type, same cluster, expected share.
FREE_RELATIONS = [("replica", "PRODUCER", "PRODUCER", False, 1.0), ("split", "CONSUMER", "PRODUCER", True, 0.5)]
CLIENT = ["cluster_id", "client_type", "topic"]
#: Parts of a series' signature; two series meet if any part is equal.
SIGNATURE_PARTS = 64
#: The chance, at least, that a part is equal for series that correlate just well enough: 0.1 % of those share none.
PART_CHANCE = 0.1


def hourly_client_series(log: DataFrame) -> DataFrame:
    """Records per (client, hour): the series whose agreement the suggestions test."""
    t = log.select(as_text("cluster_id").alias("cluster_id"), as_text("client_type").alias("client_type"),
                   as_text("topic").alias("topic"), "ts", "msg_count")
    return t.groupBy("cluster_id", "client_type", "topic", window_start("ts", HOUR).alias("window_start")).agg(
        F.sum("msg_count").cast("long").alias("records"))


@lru_cache(maxsize=20_000)
def _directions(hour: int, bits: int) -> np.ndarray:
    """The weights of one hour in each bit of a signature."""
    return np.random.default_rng(hour % (1 << 32)).standard_normal(SIGNATURE_PARTS * bits, np.float32)


def series_signatures(series: DataFrame, min_correlation: float) -> DataFrame:
    """Per client, its ``total`` and a ``signature`` of its hourly ups and downs.

    Each bit tells on which side of a random plane the series lies, measured
    from its mean over all hours of the log; the better two series correlate,
    the more bits agree.  Series that never change have no correlation and no
    signature.
    """
    agreeing = min(1 - math.acos(max(-0.9, min(1.0, min_correlation))) / math.pi, 0.92)
    bits = max(1, int(math.log(PART_CHANCE) / math.log(agreeing)))
    hourly = series.withColumn("hour", F.floor(F.unix_seconds("window_start") / HOUR))
    low, high = hourly.agg(F.min("hour"), F.max("hour")).first()
    held = hourly.where("hour IS NOT NULL").groupBy(*CLIENT).agg(
        F.sum("records").alias("total"), F.collect_list("hour").alias("hours"),
        F.collect_list(F.coalesce("records", F.lit(0))).alias("counts"),
        F.min("records").alias("_low"), F.max("records").alias("_high")).where("_low < _high AND total > 0")

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = None
        for rows in frames:
            if whole is None:
                whole = sum(_directions(h, bits).astype(float) for h in range(low, high + 1)) / (high - low + 1)
            found = []
            for hours, counts in zip(rows["hours"], rows["counts"]):
                side = sum(n * _directions(int(h), bits).astype(float) for h, n in zip(hours, counts)) - sum(counts) * whole
                found.append((side > 0).reshape(SIGNATURE_PARTS, bits) @ (1 << np.arange(bits)))
            yield rows[[*CLIENT, "total"]].assign(signature=found)

    return held.select(*CLIENT, "total", "hours", "counts").mapInPandas(
        sign, "cluster_id string, client_type string, topic string, total long, signature array<long>")


def alike_clients(series: DataFrame, min_correlation: float, tolerance: float) -> DataFrame:
    """Source and sink pairs of ``FREE_RELATIONS`` that share a part of their signatures and have about the expected volumes."""
    parts = series_signatures(series, min_correlation).select(
        *CLIENT, "total", F.posexplode("signature").alias("part", "value")).checkpoint()
    # Volumes within the tolerance are at most one step apart.
    step = max(-math.log1p(-tolerance) * 1.01, 1e-3) if tolerance < 1 else math.inf
    pairs = None
    for kind, src_type, snk_type, same_cluster, share in FREE_RELATIONS:
        volume = F.floor(F.log(F.col("total") * share) / F.lit(step))
        s = parts.where(F.col("client_type") == src_type).select(
            *[F.col(c).alias(f"source_{c}") for c in CLIENT], "part", "value",
            F.explode(F.array(volume - 1, volume, volume + 1)).alias("volume"))
        k = parts.where(F.col("client_type") == snk_type).select(
            *[F.col(c).alias(f"sink_{c}") for c in CLIENT], "part", "value",
            F.floor(F.log("total") / F.lit(step)).alias("volume"))
        same = F.col("source_cluster_id") == F.col("sink_cluster_id")
        p = s.join(k, ["part", "value", "volume"]).where(same if same_cluster else ~same).drop("part", "value", "volume")
        p = p.distinct().withColumns({"kind": F.lit(kind), "expected_share": F.lit(share)})
        pairs = p if pairs is None else pairs.unionByName(p)
    # A name that ends in .replica tells the direction.
    return pairs.where("source_topic != concat(sink_topic, '.replica')")


def monitor_suggestions(log: DataFrame, min_correlation: float = 0.9, tolerance: float = 0.1) -> DataFrame:
    """Source and sink pairs whose hourly counts track each other.

    Candidates are clients with related topic names (a topic and its replica,
    a split app's input and outputs, a topic's producers and consumers) and,
    whatever their names, clients that may be replicas or split outputs by
    their volume and the signature of their hourly counts.  Both are found by
    equi-joins, so never do all clients meet.  Counts alone do not tell a
    replica from its source, so such pairs come in both directions.
    Each candidate is then checked on the data: the
    Pearson correlation of the two hourly series over the union of their
    hours (a missing hour counts as zero), and the ratio of their totals.
    A pair is ``suggested`` when the series correlate at ``min_correlation``
    or better and the sink carries the expected share of the source's
    records (all of it; half for one output of a split) within ``tolerance``.
    Pairs with unrelated names are listed only if suggested.
    """
    series = hourly_client_series(log).cache()
    clients = series.groupBy("cluster_id", "client_type", "topic").agg(F.sum("records").alias("total"))
    pairs = None
    for kind, src_type, snk_type, suffix, same_cluster in RELATIONS:
        s = clients.where(F.col("client_type") == src_type).select(
            F.col("cluster_id").alias("source_cluster_id"), F.col("client_type").alias("source_client_type"),
            F.col("topic").alias("source_topic"), F.concat("topic", F.lit(suffix)).alias("_join_topic"))
        k = clients.where(F.col("client_type") == snk_type).select(
            F.col("cluster_id").alias("sink_cluster_id"), F.col("client_type").alias("sink_client_type"),
            F.col("topic").alias("sink_topic"))
        cond = s["_join_topic"] == k["sink_topic"]
        cond = cond & ((s["source_cluster_id"] == k["sink_cluster_id"]) if same_cluster
                       else (s["source_cluster_id"] != k["sink_cluster_id"]))
        p = s.join(k, cond).drop("_join_topic").withColumn("kind", F.lit(kind)).withColumn(
            "expected_share", F.lit(0.5 if kind == "split" else 1.0))
        pairs = p if pairs is None else pairs.unionByName(p)
    src_key = [f"source_{c}" for c in CLIENT]
    snk_key = [f"sink_{c}" for c in CLIENT]
    alike = alike_clients(series, min_correlation, tolerance).withColumn("named", F.lit(False))
    pairs = pairs.withColumn("named", F.lit(True)).unionByName(alike).groupBy(
        "kind", "expected_share", *src_key, *snk_key).agg(F.max("named").alias("named")).checkpoint()
    src = series.select(F.col("cluster_id").alias("source_cluster_id"),
                        F.col("client_type").alias("source_client_type"),
                        F.col("topic").alias("source_topic"), "window_start", F.col("records").alias("x"))
    snk = series.select(F.col("cluster_id").alias("sink_cluster_id"), F.col("client_type").alias("sink_client_type"),
                        F.col("topic").alias("sink_topic"), "window_start", F.col("records").alias("y"))
    xs = pairs.join(src, src_key).select(*src_key, *snk_key, "window_start", "x")
    ys = pairs.join(snk, snk_key).select(*src_key, *snk_key, "window_start", "y")
    both = xs.join(ys, [*src_key, *snk_key, "window_start"], "full").fillna(0, subset=["x", "y"])
    stats = both.groupBy(*src_key, *snk_key).agg(
        F.count(F.lit(1)).alias("hours"),
        # Null, not an error, if one side never changes.
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("correlation"),
        F.sum("x").alias("source_records"), F.sum("y").alias("sink_records"))
    out = pairs.join(stats, [*src_key, *snk_key]).withColumn(
        "volume_ratio", F.when(F.col("source_records") > 0,
                               F.col("sink_records").cast("double") / F.col("source_records").cast("double")))
    suggested = ((F.col("correlation") >= F.lit(min_correlation))
                 & (F.abs(F.col("volume_ratio") - F.col("expected_share"))
                    <= F.lit(tolerance) * F.col("expected_share")))
    return out.where(F.col("named") | suggested).select(
        "kind",
        client_label("source_cluster_id", "source_client_type", "source_topic").alias("source_label"),
        client_label("sink_cluster_id", "sink_client_type", "sink_topic").alias("sink_label"),
        *src_key, *snk_key, F.col("hours").cast("long").alias("hours"), "correlation",
        F.col("source_records").cast("long").alias("source_records"),
        F.col("sink_records").cast("long").alias("sink_records"), "volume_ratio",
        F.coalesce(suggested, F.lit(False)).alias("suggested"))


