"""Passages of a fixed length that occur more than once in a corpus.

Texts are sequences of units (bytes or words).  A window is a run of ``length``
units.  Comparing every window with every other is left to index structures
that work on small parts of the corpus; this module finds those parts and deals
them out:

1. Every window is assigned to its anchor, the short gram in it with the
   smallest hash.  Equal windows have equal anchors, so a window whose anchor
   occurs once is unique.  The windows of one anchor form a region of the text.
2. If all regions of an anchor are equal, all their windows are repeated.
3. What remains goes, once for each distinct region, to shards by anchor; a
   ``find`` function marks the repeated windows of a shard.  Regions of anchors
   too frequent for one shard are spread over several, and the shards' sorted
   window digests are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.llm.hashing import mixed, prefix_sums, run_hashes, span_hashes
from countersign.llm.tables import slices, stored

#: Bytes of distinct regions that one shard holds, about.
SHARD_BYTES = 2 << 20


class Units(NamedTuple):
    """``units`` of a batch of texts, a 64-bit code for each, and each text's first unit (one more entry than texts)."""

    units: np.ndarray
    codes: np.ndarray
    first: np.ndarray


class Regions(NamedTuple):
    """Regions of a batch: text, first window (a place in the batch), number of windows, hash of the anchor and of all units."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


class Search(NamedTuple):
    """What counts as a repeat: how texts split into units, the window and anchor lengths, and how a shard is searched.

    ``find(units, first, counts)`` gets the units of a shard's regions one after
    another, where each region begins, and how many windows it has; it returns
    a flag for every window, region by region.
    """

    split: Callable[[pa.Array], Units]
    length: int
    gram: int
    unit: type
    code: Callable[[np.ndarray], np.ndarray]
    find: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` values in a row, from running minima within blocks of that width."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1: width - 1 + n])


def find_regions(text: Units, length: int, gram: int) -> Regions:
    """The regions of all windows within single texts."""
    n = len(text.codes) - length + 1
    sizes = np.diff(text.first)
    if n <= 0 or sizes.max() < length:
        return Regions(*(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64)))
    grams = run_hashes(text.codes, gram)
    # Half hash, half place: of equal grams in a window the first is the anchor.
    ranked = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    chosen = (sliding_min(ranked, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    start = np.flatnonzero(row[:n] == row[length - 1:])
    edge = np.ones(len(start), bool)
    edge[1:] = (chosen[start[1:]] != chosen[start[:-1]]) | (start[1:] != start[:-1] + 1)
    count = np.diff(np.append(np.flatnonzero(edge), len(start)))
    start = start[edge]
    return Regions(row[start], start, count, grams[chosen[start]],
                   span_hashes(prefix_sums(text.codes), start, start + count + length - 1))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _keyed(docs: DataFrame) -> DataFrame:
    """``key`` and ``text``; rows that repeat id and text share a key, and so their repeats."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "text")


def _anchors(docs: DataFrame, search: Search) -> DataFrame:
    """One row for each region: ``key``, ``anchor``, ``digest``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                found = find_regions(search.split(rows.column("text")), search.length, search.gram)
                yield pa.RecordBatch.from_arrays([rows.column("key").take(pa.array(found.row)), _signed(found.anchor), _signed(found.digest)],
                                                 names=["key", "anchor", "digest"])

    return _keyed(docs).mapInArrow(run, "key long, anchor long, digest long")


def _shared_regions(docs: DataFrame, search: Search) -> DataFrame:
    """Regions whose anchor recurs: ``key``, ``start`` (in the text), ``count``, ``anchor``, ``digest`` and, unless all regions of the anchor are equal, ``units``."""
    anchors = stored(_anchors(docs, search), "anchors")
    shared = stored(anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
                    .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("varied")), "shared-anchors")
    wanted = (anchors.select("key", "anchor").join(shared, "anchor")
              .groupBy(F.col("key").alias("of")).agg(F.collect_set(F.when(F.col("varied"), F.col("anchor"))).alias("varied"),
                                                     F.collect_set(F.when(~F.col("varied"), F.col("anchor"))).alias("uniform")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                text = search.split(rows.column("text"))
                found = find_regions(text, search.length, search.gram)
                anchor = found.anchor.view(np.int64)
                varied, uniform = (np.isin(anchor, rows.column(c).flatten().to_numpy()) for c in ("varied", "uniform"))
                kept = np.flatnonzero(varied | uniform)
                found = Regions(*(part[kept] for part in found))
                units = [text.units[a: a + n + search.length - 1].tobytes() if v else None
                         for a, n, v in zip(found.start, found.count, varied[kept])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(pa.array(found.row)), pa.array(found.start - text.first[found.row]), pa.array(found.count),
                     _signed(found.anchor), _signed(found.digest), pa.array(units, pa.binary())], names=names)

    names = ["key", "start", "count", "anchor", "digest", "units"]
    joined = _keyed(docs).join(wanted.hint("shuffle_hash"), F.col("key") == F.col("of")).drop("of")
    return joined.mapInArrow(run, "key long, start long, count long, anchor long, digest long, units binary")


def _search_shards(regions: DataFrame, search: Search, shard_bytes: int) -> DataFrame:
    """For each distinct region (``anchor``, ``digest``) the ``repeated`` windows, packed into bits."""
    distinct = stored(regions.where("units IS NOT NULL").groupBy("anchor", "digest")
                      .agg(F.first("units").alias("units"), F.first("count").alias("count"), F.count("*").alias("copies")), "distinct-regions")
    total = distinct.agg(F.sum(F.octet_length("units"))).first()[0] or 0
    shards = int(total // shard_bytes) + 1
    frequent = stored(distinct.groupBy("anchor").agg(F.sum(F.octet_length("units")).alias("bytes"))
                      .where(F.col("bytes") > shard_bytes).select("anchor", F.lit(True).alias("frequent")), "frequent-anchors")
    dealt = distinct.join(frequent, "anchor", "left").withColumn(
        "shard", F.pmod(F.when(F.col("frequent"), F.xxhash64("digest")).otherwise(F.xxhash64("anchor")), F.lit(shards)))

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        units = [np.frombuffer(u, search.unit) for u in rows["units"]]
        first = np.cumsum([0, *map(len, units)])
        flags = search.find(np.concatenate(units), first, rows["count"].to_numpy())
        flags |= np.repeat(rows["copies"].to_numpy() > 1, rows["count"])
        return rows.assign(repeated=_packed(flags, rows["count"]))[["anchor", "digest", "repeated"]]

    found = dealt.groupBy("shard").applyInPandas(find, "anchor long, digest long, repeated binary")
    if frequent.isEmpty():
        return found
    spread = distinct.join(frequent, "anchor", "left_semi")
    return (found.unionByName(_merge_shards(spread, search, shards))
            .groupBy("anchor", "digest").agg(F.collect_list("repeated").alias("all"))
            .select("anchor", "digest", F.explode("all").alias("repeated")))


def _packed(flags: np.ndarray, counts: pd.Series) -> list[bytes]:
    return [np.packbits(part).tobytes() for part in np.split(flags, np.cumsum(counts)[:-1])]


def _merge_shards(regions: DataFrame, search: Search, ranges: int) -> DataFrame:
    """Windows of spread-out regions that occur in more than one of them, one row for each region and digest range."""
    width = 2**64 // ranges + 1

    def sort(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hashes = [run_hashes(search.code(np.frombuffer(u, search.unit)), search.length) for u in frame["units"]]
            sizes = np.array([len(h) for h in hashes])
            row, place = np.repeat(np.arange(len(frame)), sizes), np.concatenate([np.arange(n) for n in sizes])
            values = np.concatenate(hashes)
            order = np.argsort(values)
            cuts = np.searchsorted(values[order], np.array([r * width for r in range(1, ranges)], np.uint64))
            keys = frame[["anchor", "digest"]].to_numpy()
            for part, run in enumerate(np.split(order, cuts)):
                if len(run):
                    yield pd.DataFrame({"part": [part], "values": [values[run].tobytes()], "places": [place[run].astype(np.int32).tobytes()],
                                        "regions": [keys[row[run]].tobytes()]})

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        values = [np.frombuffer(v, np.uint64) for v in runs["values"]]
        merged = np.sort(np.concatenate(values))
        hits = [np.searchsorted(merged, v, "right") - np.searchsorted(merged, v, "left") > 1 for v in values]
        found = pd.DataFrame(np.concatenate([np.frombuffer(r, np.int64).reshape(-1, 2)[h] for r, h in zip(runs["regions"], hits)]), columns=["anchor", "digest"])
        found["place"] = np.concatenate([np.frombuffer(p, np.int32)[h] for p, h in zip(runs["places"], hits)])
        rows = []
        for (anchor, digest), places in found.groupby(["anchor", "digest"])["place"]:
            flags = np.zeros(places.max() + 1, bool)
            flags[places] = True
            rows.append((anchor, digest, np.packbits(flags).tobytes()))
        return pd.DataFrame(rows, columns=["anchor", "digest", "repeated"])

    runs = regions.select("anchor", "digest", "units").mapInPandas(sort, "part int, values binary, places binary, regions binary")
    return runs.groupBy("part").applyInPandas(merge, "anchor long, digest long, repeated binary")


def repeated_windows(docs: DataFrame, search: Search, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """All windows that occur elsewhere too: ``key`` and a list ``runs`` of ``start``, ``count`` and packed flags (null: all of them)."""
    regions = stored(_shared_regions(docs, search), "shared-regions")
    uniform = regions.where("units IS NULL").select("key", "start", "count", F.lit(None).cast("binary").alias("repeated"))
    found = stored(_search_shards(regions, search, shard_bytes), "repeated-windows")
    varied = regions.where("units IS NOT NULL").select("key", "start", "count", "anchor", "digest").join(found, ["anchor", "digest"])
    return uniform.unionByName(varied.select(uniform.columns)).groupBy("key").agg(F.collect_list(F.struct("start", "count", "repeated")).alias("runs"))


def covered_units(size: int, runs: list[dict], length: int) -> np.ndarray:
    """A flag for each of a text's ``size`` units: whether a repeated window covers it."""
    edges = np.zeros(size + 1, np.int64)
    for run in runs:
        start, count = run["start"], run["count"]
        if run["repeated"] is None:
            edges[start] += 1
            edges[start + count - 1 + length] -= 1
        else:
            starts = start + np.flatnonzero(np.unpackbits(np.frombuffer(run["repeated"], np.uint8))[:count])
            edges[starts] += 1
            edges[starts + length] -= 1
    return np.cumsum(edges)[:-1] > 0


def with_runs(docs: DataFrame, search: Search, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id``, ``text`` and ``runs`` (null if nothing repeats)."""
    found = repeated_windows(docs, search, shard_bytes).withColumnRenamed("key", "of")
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    return keyed.join(found.hint("shuffle_hash"), F.col("key") == F.col("of"), "left").select("doc_id", "text", "runs")
