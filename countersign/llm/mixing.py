"""Mixing sources to target weights, block by block.

Documents fall into blocks of one source each.  A source's target says how many
of its blocks the mix draws; sources with more target than text go round again.
A tree of multivariate hypergeometric draws splits these exact quotas among the
output shards, and each shard takes the next blocks of every source's random
order.  Documents are shuffled only within their shard.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from countersign.llm.tables import stored, text_or_empty

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks and shards of the whole corpus at most (besides one block for each
#: source); they grow with it, so the plan stays this small.
BLOCKS = SHARDS = 1 << 14


class MixPlan(NamedTuple):
    """``sources``: name, size, target. ``blocks``: what each block gives.

    A block has a number ``passes`` of full turns, a ``part`` (what is still
    wanted of it in the last turn, in words) and the shards it goes to.
    """

    sources: pd.DataFrame
    blocks: pd.DataFrame


def targets(sizes: np.ndarray, weights: np.ndarray, most: float) -> np.ndarray:
    """Share the total size by weight; what exceeds ``most`` times a source's size is shared again among the others."""
    out, open_, left = np.zeros(len(sizes)), sizes > 0, float(sizes.sum())
    while open_.any():
        share = np.where(open_, left * weights / weights[open_].sum(), 0)
        full = open_ & (share > most * sizes)
        if not full.any():
            return out + share
        out[full] = most * sizes[full]
        left -= out[full].sum()
        open_ &= ~full
    return out


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Split block quotas (one per source) among shards, exactly: one row per shard.

    Each half of the shards gets a multivariate hypergeometric draw, as if all
    blocks had been shuffled together and dealt out.
    """
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def last_turn(words: np.ndarray, wanted: float) -> np.ndarray:
    """Words wanted of each block so that they add up to ``wanted``.

    Blocks are taken whole in turn until one doesn't fit, then the largest
    that fit, and at last a part of one.
    """
    first = int(np.searchsorted(np.cumsum(words), wanted, "right"))
    out = np.where(np.arange(len(words)) < first, words, 0).astype(float)
    wanted -= out.sum()
    for i in first + np.argsort(-words[first:], kind="stable"):
        if words[i] <= wanted:
            out[i] = words[i]
            wanted -= words[i]
    larger = np.flatnonzero((out == 0) & (words > wanted))
    if wanted > 0 and len(larger):
        out[larger[words[larger].argmin()]] = wanted
    return out


def plan_mix(blocks: pd.DataFrame, weights: tuple[float, ...], most: float, shard_words: int, seed: int) -> MixPlan:
    """Plan the mix from the words of each ``source`` and ``block``."""
    rng = np.random.default_rng(seed)
    blocks = blocks.sort_values(["source", "block"], na_position="last", ignore_index=True)
    sizes = blocks.groupby("source", dropna=False, sort=False)["words"].sum()
    wanted = targets(sizes.to_numpy(float), np.resize(weights, len(sizes)).astype(float), most)
    sources = pd.DataFrame({"source": sizes.index, "source_size": sizes.to_numpy(), "target": wanted})
    parts, quotas = [], []
    for (_, own), size, target in zip(blocks.groupby("source", dropna=False, sort=False), sizes, wanted):
        own = own.iloc[rng.permutation(len(own))].reset_index(drop=True)
        turns, rest = divmod(target, size) if size else (0, 0.0)
        part = last_turn(own["words"].to_numpy(), rest)
        own = own.assign(passes=int(turns), part=part, last_place=np.cumsum(part > 0) - 1)
        quotas.append(int(turns) * len(own) + int((part > 0).sum()))
        parts.append(own)
    shards = min(max(1, round(wanted.sum() / shard_words)), SHARDS)
    ends = np.cumsum(split_quotas(np.array(quotas, np.int64), shards, rng), axis=0) if quotas else None
    for k, own in enumerate(parts):
        turns = own["passes"].iloc[0]
        place = np.column_stack([np.arange(len(own))[:, None] + len(own) * np.arange(turns), len(own) * turns + own["last_place"]])
        own["shards"] = np.minimum(np.searchsorted(ends[:, k], place, "right"), shards - 1).tolist()
    return MixPlan(sources, pd.concat(parts, ignore_index=True) if parts else blocks)


def _turn() -> Column:
    """Order in which the last block of a source gives its documents."""
    return F.xxhash64("size", "doc_id")


def _words() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")


def _in_blocks(rows: DataFrame, folds: DataFrame) -> DataFrame:
    """``rows`` with ``doc_id``, ``source`` and ``size``, and the ``block`` that each lies in."""
    cell = F.pmod(F.xxhash64("doc_id", "size"), F.col("folds"))
    return rows.join(F.broadcast(folds), F.col("source").eqNullSafe(F.col("named"))).withColumn("block", cell.cast("int")).drop("named", "folds")


def _table(spark: SparkSession, rows: list[tuple], **types: pa.DataType) -> DataFrame:
    """A small table from Arrow columns, which executors read without starting Python."""
    columns = list(zip(*rows)) or [()] * len(types)
    return spark.createDataFrame(pa.table([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types)))


def _planned(sized: DataFrame, weights: tuple[float, ...], most: float, shard_words: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The number of blocks of each source, and the plan of each block."""
    spark, name = sized.sparkSession, lambda s: s if isinstance(s, str) else None
    own = sized.groupBy("source").agg(F.sum("size").alias("words")).toPandas()
    share = BLOCKS / max(1, own["words"].sum())
    folds = _table(spark, [(name(s), max(1, int(w * share))) for s, w in zip(own["source"], own["words"])], named=pa.string(), folds=pa.int32())
    sized = _in_blocks(sized, folds)
    plan = plan_mix(sized.groupBy("source", "block").agg(F.sum("size").alias("words")).toPandas(), weights, most, shard_words, seed)
    figures = {name(s): (int(size), float(target)) for s, size, target in plan.sources.itertuples(index=False)}
    rows = [(name(b.source), int(b.block), int(b.passes), float(b.part), int(b.words), b.shards, *figures[name(b.source)])
            for b in plan.blocks.itertuples(index=False)]
    blocks = _table(spark, rows, from_source=pa.string(), from_block=pa.int32(), passes=pa.int32(), part=pa.float64(), words=pa.int64(),
                    shards=pa.list_(pa.int32()), source_size=pa.int64(), target=pa.float64())
    split = blocks.where("part > 0 AND part < words").select("from_source", "from_block", "part")
    running = F.sum("size").over(Window.partitionBy("source", "block").orderBy(_turn()))
    last = (sized.join(F.broadcast(split), _same_block()).withColumn("turn", _turn()).withColumn("running", running)
            .where("running - size / 2 <= part").groupBy("from_source", "from_block").agg(F.max("turn").alias("last")).collect())
    ends = _table(spark, [tuple(r) for r in last], s=pa.string(), b=pa.int32(), last=pa.int64())
    whole = F.when(F.col("part") >= F.col("words"), F.lit((1 << 63) - 1)).otherwise(F.col("last"))
    return folds, (blocks.join(F.broadcast(ends), F.col("from_source").eqNullSafe(F.col("s")) & (F.col("from_block") == F.col("b")), "left")
                   .withColumn("last", F.when(F.col("part") > 0, whole)).drop("s", "b", "part", "words"))


def _same_block() -> Column:
    return F.col("source").eqNullSafe(F.col("from_source")) & (F.col("block") == F.col("from_block"))


def _drawn(rows: DataFrame, folds: DataFrame, blocks: DataFrame) -> DataFrame:
    """``rows`` with the plan of their block; ``shards`` has an entry for each time the document is taken."""
    again = F.coalesce(_turn() <= F.col("last"), F.lit(False)).cast("int")
    times = F.when(F.col("size") > 0, F.col("passes") + again).otherwise(0)
    return _in_blocks(rows, folds).join(F.broadcast(blocks), _same_block()).withColumn("shards", F.slice("shards", F.lit(1), times))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0, shard_words: int = 4_000_000,
        seed: int = 11) -> DataFrame:
    """How often the mix takes each document, and into which shards.

    Sources in code point order, null last, get ``weights`` in turn; no target
    exceeds ``most`` times the source's size.  Returns ``doc_id``, ``size``
    (words of the text, 0 for null), ``source_size``, ``target``, ``taken``
    (words, repeats counted) and ``shards``.  The last block of a source is
    taken document by document, so a source misses its target by half a
    document at most.  Documents without words are never taken; repeated rows
    are taken alike.  The same rows give the same mix, whatever their order.
    """
    sized = stored(docs.select("doc_id", "source", _words().alias("size")), "document-sizes")
    drawn = _drawn(sized, *_planned(sized, weights, most, shard_words, seed))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0, shard_words: int = 4_000_000,
                    seed: int = 11) -> DataFrame:
    """The mix itself: each document with all its columns as often as it is taken, shuffled within its shard."""
    sized = stored(docs.select("doc_id", "source", _words().alias("size")), "document-sizes")
    plan = _planned(sized, weights, most, shard_words, seed)
    whole = docs.select("doc_id", "source", _words().alias("size"), F.struct("*").alias("document"))
    turns = _drawn(whole, *plan).select("document", _turn().alias("turn"), F.explode("shards").alias("shard"))
    return turns.repartition("shard").sortWithinPartitions("shard", F.xxhash64("shard", "turn")).select("document.*")
