"""Removing long passages of words that occur more than once, with suffix trees.

Prefixes of varying length split the suffixes of a shard into groups that fit
into memory; rare prefixes share a group.  Each group becomes a subtree: its
sorted suffixes are the leaves, and the prefixes that neighbours share are the
inner nodes.  A deep inner node whose leaves follow different words is a maximal
repeat: a passage found in several places that no further word extends in all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from countersign.llm.hashing import find_words, word_hashes
from countersign.llm.repeats import SHARD_BYTES, Search, Units, covered_units, with_runs
from countersign.llm.tables import text_bytes

#: Suffixes of a subtree, at most.
SUBTREE = 1 << 15


class Nodes(NamedTuple):
    """Inner nodes of a subtree: the number of words each spells, and its first and last leaf."""

    depth: np.ndarray
    first: np.ndarray
    last: np.ndarray


def prefix_groups(words: np.ndarray, starts: np.ndarray, most: int, depth: int) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of at most ``most`` suffixes with the length of the prefix each shares; only a prefix of ``depth`` may hold more.

    Suffixes that share ``depth`` words are always in one group.
    """
    waiting = [(starts, 0)]
    while waiting:
        group, shared = waiting.pop()
        if len(group) <= most or shared == depth:
            yield group, shared
            continue
        heads = words[group + shared]
        order = np.argsort(heads, kind="stable")
        group, cuts = group[order], np.flatnonzero(np.diff(heads[order])) + 1
        edges = [0, *cuts.tolist(), len(group)]
        begun = 0  # of the rare prefixes that wait for a common group
        for start, end in zip(edges, edges[1:]):
            if end - begun > most:
                if start > begun:
                    yield group[begun:start], shared
                begun = start
            if end - start > most:
                waiting.append((group[start:end], shared + 1))
                begun = end
        if begun < len(group):
            yield group[begun:], shared


def sorted_leaves(words: np.ndarray, group: np.ndarray, shared: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a group in order, and how many words each but the first shares with the one before.

    No two suffixes may agree in ``longest`` words.
    """
    tails = words[group[:, None] + np.arange(shared, longest)]
    order = np.argsort(tails.astype(">u4").view(f"S{4 * tails.shape[1]}").ravel())
    tails = tails[order]
    return group[order], shared + (tails[1:] != tails[:-1]).argmax(axis=1)


def inner_nodes(common: np.ndarray, least: int) -> Nodes:
    """The inner nodes that spell ``least`` words or more, from the prefixes that neighbouring leaves share."""
    found = [Nodes(*(np.zeros(0, np.int64) for _ in Nodes._fields))]
    for depth in np.unique(common[common >= least]):
        first, last = np.flatnonzero(np.diff(common >= depth, prepend=False, append=False)).reshape(-1, 2).T
        exact = np.cumsum(np.append(0, common == depth))
        branches = exact[last] > exact[first]  # the others spell more words and are nodes of a greater depth
        found.append(Nodes(np.full(branches.sum(), depth), first[branches], last[branches]))
    return Nodes(*map(np.concatenate, zip(*found)))


def maximal_repeats(words: np.ndarray, leaves: np.ndarray, nodes: Nodes) -> Nodes:
    """Nodes whose leaves follow different words; behind the others a longer passage repeats in the same places."""
    before = words[leaves - 1]
    changes = np.cumsum(np.append(0, before[1:] != before[:-1]))
    kept = changes[nodes.last] > changes[nodes.first]
    return Nodes(*(part[kept] for part in nodes))


def _places(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` places in a row from each of ``first``."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _find(length: int, units: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Flags of the windows that occur twice in a shard's regions."""
    known, words = np.unique(units, return_inverse=True)
    # A word of its own ends each region, so that no passage runs on into the next.
    regions, longest = len(counts), int(np.diff(first).max()) + 1
    words = np.insert(words, first[1:], len(known) + np.arange(regions))
    words = np.append(words, np.full(longest, len(known) + regions)).astype(np.int32)
    starts = _places(first[:-1] + np.arange(regions), counts)
    edges = np.zeros(len(words), np.int64)
    for group, shared in prefix_groups(words, starts, SUBTREE, length):
        leaves, common = sorted_leaves(words, group, shared, longest)
        found = maximal_repeats(words, leaves, inner_nodes(common, length))
        sizes = found.last - found.first + 1
        at = leaves[_places(found.first, sizes)]
        np.add.at(edges, at, 1)
        np.add.at(edges, at + np.repeat(found.depth, sizes) - length + 1, -1)
    return np.cumsum(edges)[starts] > 0


def _split(texts: pa.Array) -> Units:
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets)
    hashes = word_hashes(data, words)
    return Units(hashes, hashes, words.first)


def _same(units: np.ndarray) -> np.ndarray:
    return units


def drop_repeated_passages(docs: DataFrame, length: int = 35, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts elsewhere in the corpus.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the other
    words joined by single spaces.  Words are runs of anything but ASCII white
    space and count as equal only if unchanged.  Windows are judged on the texts
    as given; they may overlap and may lie in one document, but never cross
    documents.  Null texts have no words.  Repeated rows repeat each other.
    """
    search = Search(_split, length, max(1, length // 4), np.uint64, _same, partial(_find, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                words = [w for w in (text.as_py() or "").encode("utf-8", "surrogatepass").split()]
                gone = covered_units(len(words), runs.as_py() or [], length)
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(words, gone) if not g) if removed[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return with_runs(docs, search, shard_bytes).mapInArrow(cut, f"doc_id {doc_type}, n_words long, n_removed long, kept_text string")
