"""Approximate aggregates for very large logs.

They use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for percentiles), which combine partial results
per task and ship only fixed-size sketches through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.functions.columns import as_text, utc_day
from countersign.operators.log_quality import distinct_records

#: Relative standard deviation asked of HyperLogLog++: estimates within 5% are
#: then more than four standard deviations wide.
DISTINCT_RSD = 0.01

#: Percentile accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_clients(log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null client ids per cluster and UTC day."""
    return (log.groupBy(as_text("cluster_id").alias("cluster_id"), utc_day("ts").alias("day"))
            .agg(F.approx_count_distinct("client_id", rsd).alias("est_clients")))


def approx_count_percentiles(log: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of msg_count per topic."""
    q = F.percentile_approx("msg_count", [0.5, 0.9, 0.99], accuracy)
    per = (distinct_records(log, ["topic", "msg_count"]).groupBy(as_text("topic").alias("topic")).agg(q.alias("_q")))
    return per.select("topic", *[F.col("_q")[i].cast("long").alias(n)
                                 for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_topics(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Topics carrying at least ``share`` of all records, with their totals.

    One pass: a partial aggregate per topic (the totals are exact, well
    inside the allowed error).  The grand total is summed from the
    per-topic table, which is checkpointed so the log is read once, and
    reaches the driver as a single number.
    """
    per = (log.groupBy(as_text("topic").alias("topic"))
           .agg(F.sum("msg_count").cast("long").alias("est_total")).checkpoint())
    total = per.agg(F.sum("est_total")).collect()[0][0] or 0
    return per.where(F.col("est_total") >= F.lit(float(total) * share)).select("topic", "est_total")
