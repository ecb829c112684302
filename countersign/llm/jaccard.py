"""Near-duplicate documents: an exact Jaccard join on word shingles, by grouped prefixes.

Shingles have one global order: rare before frequent, then by hash.  Two sets
similar enough share a shingle among the first of both, their index prefixes.
Documents whose sets have equal sizes and agree in all but the last shingles are
certainly similar; they form a group and are indexed once.  Groups that share
index shingles are filtered by size and by how many they can share; what passes
is expanded to its members and verified on their texts.

Of the groups that share a shingle, each is first compared with a few chosen
ones only, in several turns.  Then those still in different components are
compared with each other, so that every link between components is found without
all pairs inside them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from countersign.llm.components import connected_components
from countersign.llm.hashing import find_words, prefix_sums, run_hashes, span_hashes, word_hashes
from countersign.llm.tables import few, slices, small_batches, stored, text_bytes

#: Shingles that the global order puts last, at most; any choice gives the same result.
FREQUENT = 1 << 20
#: Text bytes whose shingles are found at once; each takes some 50 bytes meanwhile.
TEXT_BYTES = 1 << 18
#: Shingles that a task gathers before it sends them on; it holds several copies.
HELD = 1 << 18
#: Shingles in the index have keys of so many bytes; equal ones by chance only add candidates.
#: Groups have whole 64-bit keys, since documents of one group link without a further check.
SHINGLE_BYTES, GROUP_BYTES = 6, 8
#: Groups of one shingle in one task beyond which its list is spread over several tasks.
LONG_LIST = 16
#: Turns in which groups are compared with chosen ones, and how many each list chooses in a turn.
TURNS, CHOSEN = 2, 4
#: Earlier shingles of a group that each of its index entries names.
EARLIER = 8


class Similarity(NamedTuple):
    """Documents link if ``percent`` of the union of their ``words``-word shingles is common to both."""

    words: int = 5
    percent: int = 75

    def prefix(self, sizes: np.ndarray) -> np.ndarray:
        """Shingles to index of a set: any similar set has one of them among its own."""
        return sizes - -(-self.percent * sizes // 100) + (sizes > 0)

    def sure(self, sizes: np.ndarray) -> np.ndarray:
        """Common shingles with which two sets of the given size are similar."""
        return -(-2 * self.percent * sizes // (100 + self.percent))


class Shingles(NamedTuple):
    """Distinct shingles of a batch in row order, and where each row's begin (one more entry than rows)."""

    row: np.ndarray
    value: np.ndarray
    first: np.ndarray


def shingles(texts: pa.Array, words: int, frequent: np.ndarray | None = None) -> Shingles:
    """Each text's shingles, ``frequent`` ones last, then by hash.  A shorter text is one shingle; A-Z count as a-z."""
    data, offsets = text_bytes(texts)
    found = find_words(data, offsets)
    hashes = word_hashes(data, found, lower=True)
    runs = run_hashes(hashes, words)
    inside = found.row[: len(runs)] == found.row[words - 1:]
    sizes = np.diff(found.first)
    short = np.flatnonzero((sizes > 0) & (sizes < words))
    row = np.concatenate([found.row[: len(runs)][inside], short])
    value = np.concatenate([runs[inside], span_hashes(prefix_sums(hashes), found.first[short], found.first[short + 1])])
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    row, value = row[new], value[new]
    if frequent is not None and len(frequent):
        often = frequent[np.minimum(np.searchsorted(frequent, value), len(frequent) - 1)] == value
        value = value[np.lexsort((often, row))]  # stable: by hash within rare and frequent
    return Shingles(row, value, np.searchsorted(row, np.arange(len(texts) + 1)))


def frequent_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """The most frequent shingles in order of their hash, counted where a task sees them in several documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def often() -> pa.RecordBatch:
            values, times = np.unique(np.concatenate(held), return_counts=True)
            seen = times > 1
            return pa.RecordBatch.from_arrays([pa.array(values[seen].view(np.int64)), pa.array(times[seen])], names=["shingle", "n"])

        for batch in batches:
            for part in slices(batch, most=TEXT_BYTES):
                held.append(shingles(part.column("text"), words).value)
                if sum(map(len, held)) > HELD:
                    yield often()
                    held = []
        if held:
            yield often()

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    with small_batches(docs.sparkSession):
        top = counted.orderBy(F.desc("n"), "shingle").limit(FREQUENT).select("shingle").toArrow()
    return np.sort(top["shingle"].to_numpy().view(np.uint64))


def _short(keys: np.ndarray) -> np.ndarray:
    return keys & np.uint64((1 << 8 * SHINGLE_BYTES) - 1)


def _groups(found: Shingles, similarity: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """For each row, a key of its whole set and one of its group."""
    sums, start, sizes = prefix_sums(found.value), found.first[:-1], np.diff(found.first)
    whole = span_hashes(sums, start, start + sizes)
    agreed = span_hashes(sums, start, start + similarity.sure(sizes)) * np.uint64(3) + sizes.astype(np.uint64)
    return whole, agreed ^ (agreed >> np.uint64(29))


def _sets(docs: DataFrame, similarity: Similarity, frequent: Broadcast) -> DataFrame:
    """``doc_id``, ``key`` (of the row), ``size``, ``whole`` (key of the set) and ``group``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, most=TEXT_BYTES):
                found = shingles(rows.column("text"), similarity.words, frequent.value)
                whole, group = _groups(found, similarity)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("key"), pa.array(np.diff(found.first)),
                                                  pa.array(whole.view(np.int64)), pa.array(group.view(np.int64))], names=names)

    names = ["doc_id", "key", "size", "whole", "group"]
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key long, size long, whole long, group long")


def _pack(keys: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _unpack(held: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(held) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(held, np.uint8).reshape(-1, width)
    return out.view("<i8").ravel()


def _postings(docs: DataFrame, similarity: Similarity, frequent: Broadcast, parts: int) -> DataFrame:
    """``shingle``, ``group`` and ``place`` (the shingle's, in the group's order) for all index shingles that more than one group has.

    Tasks send their entries packed, by parts of the shingles' range.  Long
    lists are shared for certain; their entries are spread by group instead.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            entries = np.concatenate(held, axis=1)
            entries = entries[:, np.lexsort(entries[1::-1])]
            new = np.ones(entries.shape[1], bool)
            new[1:] = (entries[:2, 1:] != entries[:2, :-1]).any(axis=0)
            shingle, group, place = entries[:, new]
            _, first, times = np.unique(shingle, return_index=True, return_counts=True)
            long = np.repeat(times > LONG_LIST, times)
            home = ~long
            home[first] = True
            part = np.concatenate([shingle[home] % np.uint64(parts), np.uint64(parts) + group[long] % np.uint64(parts)]).astype(np.int64)
            shingle, group, place = (np.concatenate([x[home], x[long]]) for x in (shingle, group, place))
            order = np.argsort(part, kind="stable")
            numbers, starts = np.unique(part[order], return_index=True)
            runs = np.split(order, starts[1:])
            return pa.RecordBatch.from_arrays([pa.array(numbers), *(pa.array([_pack(x[r], width) for r in runs], pa.binary()) for x, width in ((shingle, SHINGLE_BYTES), (group, GROUP_BYTES))),
                                               pa.array([place[r].astype(np.uint32).tobytes() for r in runs], pa.binary())], names=["part", "shingles", "groups", "places"])

        for batch in batches:
            for rows in slices(batch, most=TEXT_BYTES):
                found = shingles(rows.column("text"), similarity.words, frequent.value)
                sizes = np.diff(found.first)
                place = np.arange(len(found.row)) - found.first[found.row]
                indexed = place < similarity.prefix(sizes)[found.row]
                held.append(np.stack([_short(found.value[indexed]), _groups(found, similarity)[1][found.row[indexed]], place[indexed].astype(np.uint64)]))
                if sum(h.shape[1] for h in held) > HELD:
                    yield packed()
                    held = []
        if sum(h.shape[1] for h in held):
            yield packed()

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        shingle, group = (np.concatenate([_unpack(x, width) for x in runs[c]]) for c, width in (("shingles", SHINGLE_BYTES), ("groups", GROUP_BYTES)))
        place = np.concatenate([np.frombuffer(x, np.uint32) for x in runs["places"]])
        if runs["part"].iloc[0] < parts:
            order = np.lexsort((group, shingle))
            shingle, group, place = shingle[order], group[order], place[order]
            more = np.zeros(len(shingle), bool)
            more[1:] = (shingle[1:] == shingle[:-1]) & (group[1:] != group[:-1])
            _, starts, times = np.unique(shingle, return_index=True, return_counts=True)
            shared = np.repeat(np.add.reduceat(more, starts) > 0, times) if len(starts) else more
            new = more | np.isin(np.arange(len(shingle)), starts)
            shingle, group, place = (x[shared & new] for x in (shingle, group, place))
        return pd.DataFrame({"shingle": shingle, "group": group, "place": place.astype(np.int64)})

    packed = docs.select("text").mapInArrow(build, "part long, shingles binary, groups binary, places binary")
    return packed.groupBy("part").applyInPandas(merge, "shingle long, group long, place long").dropDuplicates(["shingle", "group"])


def _may_link(one: Column | dict[str, Column], other: Column, percent: int) -> Column:
    """Whether two groups can be similar if this shingle is the first that they share.

    Sizes must be close, and from the shingle's place on, both need enough
    shingles left and enough index shingles that other groups have too: similar
    sets of equal sizes have a tenth of their shingles in both indexes, others
    fewer.  Every similar pair passes at its first common shingle.
    """
    small, large = F.least(one["size"], other["size"]), F.greatest(one["size"], other["size"])
    left = F.least(one["size"] - one["place"], other["size"] - other["place"])
    shared = F.least(one["shared"], other["shared"])
    return ((100 * small >= percent * large) & ((100 + percent) * left >= percent * (small + large))
            # One in a hundred may be missing, since a set's shingles with equal keys have one entry.
            & (101 * (100 + percent) * shared >= percent * (100 * small - percent * large)))


def _verified(pairs: DataFrame, members: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Pairs of groups with members (``group``, ``key``) that are similar, by all their shingles."""
    for side in "ab":
        pairs = pairs.join(members.select(F.col("group").alias(side), F.col("key").alias(f"key_{side}")), side)
    pairs = stored(pairs, "candidate-pairs")
    wanted = stored(pairs.select(F.explode(F.array("key_a", "key_b")).alias("wanted")).distinct(), "candidate-texts")
    found = stored(texts.join(few(wanted), F.col("key") == F.col("wanted")).select("key", "text").dropDuplicates(["key"]), "candidate-texts")
    for side in "ab":
        pairs = pairs.join(found.select(F.col("key").alias(f"key_{side}"), F.col("text").alias(f"text_{side}")), f"key_{side}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text_a", TEXT_BYTES):
                one, other = (shingles(rows.column(c), similarity.words) for c in ("text_a", "text_b"))
                row, value = np.concatenate([one.row, other.row]), np.concatenate([one.value, other.value])
                order = np.lexsort((value, row))
                row, value = row[order], value[order]
                common = np.bincount(row[1:][(row[1:] == row[:-1]) & (value[1:] == value[:-1])], minlength=rows.num_rows)
                union = np.diff(one.first) + np.diff(other.first) - common
                yield rows.select(["a", "b"]).filter(pa.array((100 * common >= similarity.percent * union) & (common > 0)))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long").distinct()


def _in_components(postings: DataFrame, components: DataFrame | None) -> DataFrame:
    """The index with the ``component`` of each group, without lists that lie in one component.

    Each entry also tells how many entries its group has from there on
    (``shared``), and the shingles of the last few before it (``earlier``).
    """
    backwards = Window.partitionBy("group").orderBy(F.desc("place"), "shingle")
    context = {"shared": F.row_number().over(backwards).cast("long"), "earlier": F.collect_list("shingle").over(backwards.rowsBetween(1, EARLIER))}
    if components is None:
        return stored(postings.withColumn("component", F.col("group")).withColumns(context), "open-entries")
    known = postings.drop("component", *context).join(components.withColumnRenamed("node", "group"), "group", "left")
    known = stored(known.withColumn("component", F.coalesce("component", "group")), "list-components")
    several = known.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return stored(known.join(stored(several.select("shingle"), "open-lists"), "shingle").withColumns(context), "open-entries")


def _with_chosen(entries: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each group with the groups that its lists choose, if they are in other components.

    A list prefers groups that have the shingle early: few of their shingles are
    rare, so they resemble the most others.
    """
    group = F.struct("group", "component", "size", "place", "shared")
    least = [F.min_by(group, F.struct(F.col("place") * (512 + F.pmod(F.xxhash64("group", F.lit(CHOSEN * turn + k)), F.lit(512))), "group")) for k in range(CHOSEN)]
    chosen = stored(entries.groupBy("shingle").agg(F.array_distinct(F.array(*least)).alias("chosen")), "chosen-groups")
    own = {c: F.col(c) for c in ("size", "place", "shared")}
    others = F.filter("chosen", lambda c: (c["component"] != F.col("component")) & _may_link(own, c, percent))
    pairs = entries.join(chosen, "shingle").withColumn("other", F.explode(others))
    return pairs.select(F.greatest("group", "other.group").alias("a"), F.least("group", "other.group").alias("b")).distinct()


def _between_components(entries: DataFrame, percent: int) -> DataFrame:
    """All pairs of groups in one list but in different components.

    One group of each pair lies outside the component that holds most of the list.
    Where both name a common shingle before this one, its list has the pair already.
    """
    most = (entries.groupBy("shingle", "component").count().groupBy("shingle")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    entries = entries.join(stored(most, "main-components"), "shingle")
    one, other = (F.struct("group", "component", "size", "place", "shared", "earlier").alias(side) for side in ("one", "other"))
    outside, inside = entries.where("component <> main").select("shingle", one), entries.select("shingle", "main", other)
    once = (F.col("other.component") == F.col("main")) | (F.col("one.group") > F.col("other.group"))
    first = ~F.arrays_overlap("one.earlier", "other.earlier")
    pairs = outside.join(inside, "shingle").where((F.col("one.component") != F.col("other.component")) & once & _may_link(F.col("one"), F.col("other"), percent) & first)
    return pairs.select(F.greatest("one.group", "other.group").alias("a"), F.least("one.group", "other.group").alias("b")).distinct()


def _components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """``doc_id``, ``key``, ``size`` and ``component`` (null without shingles) of every document."""
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, similarity.words))
    sets = stored(_sets(docs, similarity, frequent), "shingle-sets")
    filled = sets.where("size > 0")
    members = stored(filled.groupBy("group", "whole", "size").agg(F.min("key").alias("key")), "groups")
    leaders = members.groupBy("group").agg(F.min("key").alias("key"), F.max("size").alias("size"))
    parts = 64 + (filled.agg(F.sum("size")).first()[0] or 0) // (1 << 22)
    postings = stored(_postings(docs, similarity, frequent, parts).join(leaders.drop("key"), "group"), "postings")
    links, components, entries = None, None, postings
    for turn in range(TURNS):
        entries = _in_components(entries, components)
        found = _verified(_with_chosen(entries, turn, similarity.percent), leaders, docs, similarity)
        links = stored(found if links is None else links.unionByName(found), "similar-groups")
        components = stored(connected_components(links), "components")
    left = _between_components(_in_components(entries, components), similarity.percent)
    links = links.unionByName(_verified(left, members, docs, similarity))
    components = stored(connected_components(links).withColumnRenamed("node", "group"), "components")
    own = F.when(F.col("size") > 0, F.coalesce("component", "group"))
    return stored(sets.join(components, "group", "left").select("doc_id", "key", "size", own.alias("component")), "document-components")


def similar_documents(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """The near-duplicate component of every document.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable by links, itself included.  Texts without words have no
    shingles and no links.  Repeated rows and equal texts share a component; in
    a component with other documents, rows without ``doc_id`` get its smallest id.
    """
    known = _components(docs, similarity)
    least = stored(known.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id")), "component-ids")
    return known.join(least, "component", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """One document of each near-duplicate component, with all its columns.

    The one with the smallest ``doc_id`` stays, and every document without
    words.  Rows that repeat both id and text are one document.
    """
    known = _components(docs, similarity).where("component IS NOT NULL")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    kept = stored(known.groupBy("component").agg(F.min(first)["key"].alias("kept")), "kept-documents")
    dropped = stored(known.join(kept, "component").where("key <> kept").select(F.col("key").alias("dropped_key")).distinct(), "dropped-documents")
    return docs.join(few(dropped), F.xxhash64(docs["doc_id"], docs["text"]) == dropped["dropped_key"], "left_anti")
