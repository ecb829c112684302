"""Removing long byte strings that occur more than once, with suffix arrays.

Each shard of candidate text is sorted by Larsson and Sadakane's refinement:
suffixes ranked by their first bytes are ranked again by pairs of ranks, twice as
deep each time, and only where ties remain.  Kasai's common prefixes then tell
how long neighbours agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from countersign.llm.hashing import byte_codes
from countersign.llm.repeats import SHARD_BYTES, Search, Units, covered_units, with_runs
from countersign.llm.tables import text_bytes

_WORD = 8


def _packed_words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, zeros after the end."""
    padded = np.concatenate([text, np.zeros(_WORD, np.uint8)])
    out = np.zeros(len(text), np.uint64)
    for i in range(_WORD):
        out = (out << np.uint64(8)) | padded[i: i + len(text)]
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` in order; a suffix precedes its extensions, unless they add only zero bytes."""
    n = len(text)
    words = _packed_words(text)
    order = np.argsort(words, kind="stable")
    new = np.ones(n, bool)
    new[1:] = words[order[1:]] != words[order[:-1]]
    rank = np.zeros(n + 1, np.int64)  # from 1; the empty suffix comes first
    group = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[order] = group + 1
    depth = _WORD
    while depth < n:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))  # places in order that share a rank
        if not len(tied):
            break
        suffix = order[tied]
        ahead = rank[np.minimum(suffix + depth, n)]
        again = np.lexsort((ahead, group[tied]))
        order[tied], ahead = suffix[again], ahead[again]
        new[tied[1:]] |= ahead[1:] != ahead[:-1]
        group = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank[order[tied]] = group[tied] + 1
        depth *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in a suffix array but the first, the length of the prefix shared with the place before.

    Kasai: in text order the shared length falls by one at most from suffix to
    suffix.  It falls by exactly one where both suffixes follow the same byte,
    so only the others are compared, eight bytes at a time.
    """
    n = len(text)
    before = np.full(n, n)
    before[order[1:]] = order[:-1]
    words = np.append(_packed_words(text), np.zeros(1, np.uint64))
    at = np.arange(n)
    compared = (before == n) | (at == 0) | (before == 0) | (text[at - 1] != text[np.minimum(before, n) - 1])
    heads = np.flatnonzero(compared)
    shared = np.zeros(len(heads), np.int64)
    left = np.flatnonzero(before[heads] < n)
    while len(left):
        a, b = heads[left] + shared[left], before[heads[left]] + shared[left]
        differ = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
        shared[left] += _WORD
        ended = (differ != 0) | (np.maximum(a, b) + _WORD > n)
        stop = left[ended]
        alike = np.zeros(len(stop), np.int64)
        for i in range(1, _WORD + 1):
            alike += (differ[ended] >> np.uint64(64 - 8 * i)) == 0
        room = n - np.maximum(a, b)[ended]
        shared[stop] += np.minimum(alike, room) - _WORD
        left = left[~ended]
    head = np.maximum.accumulate(np.where(compared, np.cumsum(compared) - 1, 0))
    lengths = shared[head] - (at - heads[head])
    return lengths[order[1:]]


def _find(length: int, units: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Flags of the windows that occur twice in a shard's regions."""
    spaced = np.insert(units, first[1:], 0xFF)  # UTF-8 has no such byte, so no window runs on into the next region
    order = suffix_array(spaced)
    long = common_prefixes(spaced, order) >= length
    repeated = np.zeros(len(spaced), bool)
    repeated[order[1:][long]] = repeated[order[:-1][long]] = True
    starts = np.repeat(first[:-1] + np.arange(len(counts)) - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return repeated[starts]


def _split(texts: pa.Array) -> Units:
    data, offsets = text_bytes(texts)
    return Units(data, byte_codes(data), offsets)


def drop_repeated_bytes(docs: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (removed runs: ``start``,
    ``end``) and ``kept``, the remaining bytes in a row, which need not be valid
    UTF-8.  Strings are judged on the texts as given; they may overlap and may
    lie in one document, but never cross documents.  Null texts are empty.
    Repeated rows repeat each other.
    """
    search = Search(_split, length, max(1, length // 10), np.uint8, byte_codes, partial(_find, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data = np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)
                gone = covered_units(len(data), runs.as_py() or [], length)
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                sizes.append(len(data))
                spans.append([{"start": int(a), "end": int(b)} for a, b in edges])
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return with_runs(docs, search, shard_bytes).mapInArrow(
        cut, f"doc_id {doc_type}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
