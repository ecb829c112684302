"""Finding apps that split one topic into two, from counts alone.

What a consumer group reads from the topic comes out on two other topics, so
their hourly volumes add up to the input's.  Any three series could fit, but
they can do so only if their sums over every block of hours fit as well.  The
search therefore meets series by a few coarse sums, in equijoins, and compares
hours only for what is left.  No fit is lost on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countersign.functions.columns import as_text
from countersign.operators.log_quality import distinct_records

#: Hours are dealt into so many blocks; the first half of them gives one coarse sum, the second half the other.
BLOCKS = 16
#: Candidates are compared by so many sums each before their hours are.
FINE_BLOCKS = 256
SERIES = ["cluster_id", "group_id", "topic"]


def hourly_flows(log: DataFrame) -> DataFrame:
    """Records per hour of each consumer group on a topic, and of all producers of a topic under an empty ``group_id``.

    Records delivered repeatedly count once.  Consumers without a group are left out.
    """
    kind, group = as_text("client_type"), as_text("group_id")
    records = distinct_records(log, ["cluster_id", "client_type", "group_id", "topic", "ts", "msg_count"])
    records = records.where((kind == "PRODUCER") | ((kind == "CONSUMER") & (group != "")))
    return records.groupBy(as_text("cluster_id").alias("cluster_id"), F.when(kind == "PRODUCER", "").otherwise(group).alias("group_id"),
                           as_text("topic").alias("topic"), F.floor(F.unix_seconds("ts") / 3600).alias("hour")).agg(
        F.coalesce(F.sum("msg_count"), F.lit(0)).alias("records"))


def _volumes(flows: DataFrame) -> DataFrame:
    """Each series with its ``total``, its sums by block and the number of binary digits of its total."""
    block = F.pmod(F.xxhash64("hour"), F.lit(BLOCKS))
    blocks = F.array(*(F.coalesce(F.sum(F.when(block == b, F.col("records"))), F.lit(0)) for b in range(BLOCKS)))
    found = flows.groupBy(*SERIES).agg(F.sum("records").alias("total"), blocks.alias("blocks")).where("total > 0")
    return found.withColumn("digits", F.length(F.bin("total")))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)


def _cell(values: Column, half: int, digits: str) -> Column:
    """The coarse sum of half the blocks; a step is at least a tenth of every total with so many digits."""
    return F.floor(_sum(F.slice(values, 1 + half * BLOCKS // 2, BLOCKS // 2)) / (F.pow(F.lit(2.0), F.col(digits)) / 10))


def split_candidates(flows: DataFrame) -> DataFrame:
    """Inputs with two output topics whose sums over all blocks of hours may add up to the input's.

    Returns ``cluster_id``, ``group_id``, ``topic``, ``total`` and the topics
    ``larger`` and ``smaller``.  Volumes may differ by a tenth of the input's
    and each output is smaller than nine tenths of it, so the larger output has
    45 % at least.
    """
    volumes = _volumes(flows).checkpoint()
    inputs, outputs = volumes.where("group_id != ''"), volumes.where("group_id = ''").drop("group_id")

    # The input has as many binary digits as the larger output, or up to two more.
    larger = outputs.select("cluster_id", F.col("topic").alias("larger"), F.col("total").alias("larger_total"), F.col("blocks").alias("larger_blocks"),
                            F.explode(F.array(*(F.col("digits") + k for k in range(3)))).alias("digits"))
    excess = _sum(F.zip_with("larger_blocks", "blocks", lambda out, held: F.greatest(out - held, F.lit(0))))
    pairs = inputs.join(larger, ["cluster_id", "digits"]).where(
        (F.col("larger") != F.col("topic")) & (20 * F.col("larger_total") >= 9 * F.col("total"))
        & (10 * F.col("larger_total") < 9 * F.col("total")) & (10 * excess <= F.col("total")))

    # What the larger output leaves must come out of the smaller one: their coarse sums are at most one step apart.
    left = F.zip_with("blocks", "larger_blocks", lambda held, out: held - out)
    pairs = pairs.withColumn("left", left).drop("blocks", "larger_blocks")
    for half in range(2):
        cell = _cell(F.col("left"), half, "digits")
        pairs = pairs.withColumn(f"cell{half}", F.explode(F.array(cell - 1, cell, cell + 1)))
    scales = inputs.select("cluster_id", F.col("digits").alias("scale")).distinct()
    smaller = outputs.join(scales, "cluster_id").where("digits <= scale").select(
        "cluster_id", F.col("scale").alias("digits"), F.col("topic").alias("smaller"), F.col("total").alias("smaller_total"),
        F.col("blocks").alias("smaller_blocks"), *(_cell(F.col("blocks"), half, "scale").alias(f"cell{half}") for half in range(2)))
    off = _sum(F.zip_with("left", "smaller_blocks", lambda a, b: F.abs(a - b)))
    ordered = F.struct("smaller_total", "smaller") < F.struct("larger_total", "larger")
    return pairs.join(smaller, ["cluster_id", "digits", "cell0", "cell1"]).where(
        (F.col("smaller") != F.col("topic")) & ordered & (10 * off <= F.col("total"))).select(*SERIES, "total", "larger", "smaller")


def closer_candidates(candidates: DataFrame, flows: DataFrame) -> DataFrame:
    """The candidates that still fit when every 256th hour makes a block.

    Steady topics often fit by a few sums and fail by the hour.  One row for
    each of them is compared here, where comparing hours takes hundreds.
    """
    sums = flows.groupBy(*SERIES, F.pmod("hour", F.lit(FINE_BLOCKS)).cast("int").alias("block")).agg(F.sum("records").alias("records"))
    held = sums.groupBy(*SERIES).agg(F.map_from_entries(F.collect_list(F.struct("block", "records"))).alias("held"))
    blocks = F.transform(F.sequence(F.lit(0), F.lit(FINE_BLOCKS - 1)), lambda b: F.coalesce(F.try_element_at("held", b), F.lit(0)))
    series = held.select(*SERIES, blocks.alias("blocks")).checkpoint()
    outputs = series.where("group_id = ''").drop("group_id")
    left = candidates.join(series, SERIES).withColumnRenamed("blocks", "left")
    for side in ("larger", "smaller"):
        left = left.join(outputs.withColumnRenamed("topic", side), ["cluster_id", side]).withColumn(
            "left", F.zip_with("left", "blocks", lambda a, b: a - b)).drop("blocks")
    return left.where(10 * _sum(F.transform("left", F.abs)) <= F.col("total")).select(*candidates.columns)


def split_suggestions(log: DataFrame) -> DataFrame:
    """One ready monitor for each consumer group on a topic and pair of topics that may be its split.

    The outputs' summed volume differs from the input's by no more than a tenth
    of the input's total, summed over the differences of all hours, and neither
    output alone comes that close.  Topic names play no part.
    """
    flows = hourly_flows(log).checkpoint()
    found = closer_candidates(split_candidates(flows), flows).checkpoint()
    sides = F.array(*(F.struct(group.alias("group_id"), F.col(topic).alias("topic"), F.lit(sign).alias("sign"))
                      for group, topic, sign in ((F.col("group_id"), "topic", 1), (F.lit(""), "larger", -1), (F.lit(""), "smaller", -1))))
    triple = [F.col(c).alias(f"of_{c}") for c in ("group_id", "topic")]
    hours = found.select("cluster_id", *triple, "larger", "smaller", "total", F.explode(sides).alias("side")).select(
        "*", "side.*").drop("side").join(flows, SERIES)
    key = ["cluster_id", "of_group_id", "of_topic", "larger", "smaller", "total"]
    off = hours.groupBy(*key, "hour").agg(F.sum(F.col("sign") * F.col("records")).alias("off"))
    fits = off.groupBy(*key).agg(F.sum(F.abs("off")).alias("off")).where("10 * off <= total")

    def selector(kind: str, topic: Column) -> Column:  # keeps the colon of an empty cluster id, unlike a label
        return F.concat(F.col("cluster_id"), F.lit(f":{kind}:"), topic)

    topic, first, second = F.col("of_topic"), F.least("larger", "smaller"), F.greatest("larger", "smaller")
    return fits.select(
        "cluster_id", F.col("of_group_id").alias("group_id"), topic.alias("input_topic"), first.alias("first_output"), second.alias("second_output"),
        selector("CONSUMER", topic).alias("sources"),
        F.concat_ws(",", *(selector("PRODUCER", out) for out in (first, second))).alias("sinks"),
        F.concat_ws(",", *(F.concat(out, F.lit("="), topic) for out in (first, second))).alias("mappings"))
