"""Document fingerprints that follow the edit distance: Order MinHash.

A text is its k-mers, runs of ``LETTERS`` characters, numbered where they
repeat.  Their hashes fall into ``TUPLES`` equal ranges.  Of each range the
least k-mers are selected, put back into the order in which the text has them,
and hashed together.  Texts that share most of their wording in the same order
agree in most of these tuples; the same wording in another order does not.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countersign.llm.hashing import mixed
from countersign.llm.tables import free_name, with_text_values

LETTERS, TUPLES, SELECTED = 12, 64, 2
#: Hex digits of one tuple in a fingerprint; all zero if the text has no k-mer in its range.
DIGITS = 4
#: Characters and rows that are handled at once, so that they fit into a core's cache.
CHARS, ROWS = 1 << 15, 1 << 12
#: K-mers of a very long text that are held at once.
KMERS = 1 << 22
#: Entries are sorted with their index in the last 24 bits.
_INDEX_BITS = np.uint64(24)
_INDEX = np.uint64((1 << 24) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def kmer_hashes(chars: np.ndarray) -> np.ndarray:
    """A hash of the ``LETTERS`` characters from each position on, built from those of halves."""
    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        out = left[: len(right)] * _ODD
        out += right
        out ^= out >> np.uint64(29)
        return out

    parts, width = {1: (chars.astype(np.uint64) + np.uint64(1)) * _ODD}, 1
    while 2 * width <= LETTERS:
        parts[2 * width] = joined(parts[width], parts[width][width:])
        width *= 2
    whole, done = parts[width], width
    for width in sorted(parts, reverse=True)[1:]:
        if done + width <= LETTERS:
            whole, done = joined(whole, parts[width][done:]), done + width
    return whole


def _least(keys: np.ndarray) -> np.ndarray:
    """Where the least keys of each text and range stand in sorted ``keys``."""
    group = keys >> np.uint64(46)
    first = np.concatenate([np.full(SELECTED, 1 << 63, np.uint64), group])
    return np.flatnonzero(group != first[: len(group)])


def _selected(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number equal k-mers of a text by their order in it, and select the least of each range: keys, hashes and indexes.

    A key is the text's row (12 bits), the first 28 bits of the numbered k-mer's
    hash, which begin with its range, and the place among k-mers by hash.
    """
    index = np.arange(len(hashes), dtype=np.uint64)
    by_hash = np.sort((hashes & ~_INDEX) | index)
    where, hashes = (by_hash & _INDEX).astype(np.int64), by_hash >> _INDEX_BITS
    row = row[where]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    number = index - np.maximum.accumulate(np.where(new, index, np.uint64(0)))
    numbered = mixed(hashes + number * _ODD) >> np.uint64(12)
    keys = np.sort((row.astype(np.uint64) << np.uint64(52)) | (numbered & ~_INDEX) | index)
    keys = keys[_least(keys)]
    found = (keys & _INDEX).astype(np.int64)
    return keys, hashes[found], where[found]


def _tuples(texts: list[str]) -> np.ndarray:
    """The tuples of a few texts, one row each."""
    pad = LETTERS - 1
    chars = np.frombuffer(("\0" * pad).join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(t) for t in texts], np.int64)
    row = np.repeat(np.arange(len(texts), dtype=np.int16), sizes + pad)
    inside = np.ones(len(chars), bool)
    inside[(np.cumsum(sizes + pad)[:, None] - 1 - np.arange(pad)).ravel()] = False
    parts, found = len(chars) // KMERS + 1, []
    for part in range(parts):  # of the hashes, so that those of a very long text are not held all at once
        held = []
        for at in range(0, len(chars) - pad, KMERS):
            hashes = kmer_hashes(chars[at: at + KMERS + pad])
            wanted = inside[at: at + len(hashes)]
            if parts > 1:
                wanted = wanted & (mixed(hashes) % np.uint64(parts) == part)
            wanted = np.flatnonzero(wanted)
            held.append((hashes[wanted], row[at + wanted], at + wanted))
        if held:
            hashes, rows, place = map(np.concatenate, zip(*held))
            keys, hashes, where = _selected(hashes, rows)
            found.append((keys, hashes, place[where]))
    out = np.zeros((len(texts), TUPLES), ">u2")
    if found:
        keys, hashes, place = map(np.concatenate, zip(*found))
        order = np.argsort(keys)
        order = order[_least(keys[order])]
        group, hashes, place = (keys[order] >> np.uint64(46)).astype(np.int64), hashes[order], place[order]
        order = np.lexsort((place, group))
        group, hashes = group[order], hashes[order]
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        value = hashes[starts]
        for k in range(1, SELECTED):
            more = np.flatnonzero(starts + k < np.append(starts[1:], len(group)))
            value[more] = mixed(value[more] * _ODD + hashes[starts[more] + k])
        out[group[starts] // TUPLES, group[starts] % TUPLES] = 1 + mixed(value) % np.uint64(0xFFFF)
    return out


def fingerprints(texts: list[str | None]) -> list[str]:
    """The fingerprint of each text.  Characters behind a text's end count as NUL."""
    texts, found, at = [t or "" for t in texts], [], 0
    ends = np.cumsum([len(t) + LETTERS for t in texts])
    while at < len(texts):
        to = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHARS, "right"))
        to = min(max(to, at + 1), at + ROWS)
        found += [row.tobytes().hex() for row in _tuples(texts[at:to])]
        at = to
    return found


def with_fingerprint(docs: DataFrame, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text in a new last column, renamed if ``docs`` has one of that name.

    Equal texts have equal fingerprints.  Null and empty texts have no k-mers
    and get zeros.  Repeated rows and other columns stay as they are.
    """
    return with_text_values(docs, free_name(docs, name), "string", lambda texts: pa.array(fingerprints(texts.to_pylist()), pa.string()))


def likeness(one: Column | str, other: Column | str) -> Column:
    """The share of tuples that two fingerprints have in common, of those that either has.

    It is 1 for two empty texts.
    """
    def filled(part: Column) -> Column:
        return part != "0" * DIGITS

    def parts(fingerprint: Column | str) -> Column:
        return F.regexp_extract_all(fingerprint, F.lit(f"(.{{{DIGITS}}})"), 1)

    both = F.arrays_zip(parts(one).alias("one"), parts(other).alias("other"))
    either = F.size(F.filter(both, lambda p: filled(p["one"]) | filled(p["other"])))
    common = F.size(F.filter(both, lambda p: filled(p["one"]) & (p["one"] == p["other"])))
    return F.when(either == 0, F.lit(1.0)).otherwise(common / F.greatest(either, F.lit(1)))
