"""Words and rolling hashes of whole batches of text, in numpy.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``.
Its hash weighs each byte by a random number for its place in the word.  Hashes
of spans of words or bytes are polynomials modulo 2**64, so that of any span
follows from two prefix sums.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

SPACES = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_BYTE_CODE = np.random.default_rng(7).integers(1, 2**63, 256, np.int64).astype(np.uint64)
_WORD_CODE = np.where(_IS_WORD, _BYTE_CODE, np.uint64(0))
_LOWER_CODE = _WORD_CODE.copy()
_LOWER_CODE[ord("A"): ord("Z") + 1] = _WORD_CODE[ord("a"): ord("z") + 1]
#: Bytes whose words are hashed at once.
_PART = 1 << 20
#: Powers of the base that a process keeps for the next texts; longer tables are made anew.
_KEPT = 1 << 21


class Words(NamedTuple):
    """Words of a batch: byte positions, the row each lies in, and each row's first word (one more entry than rows)."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray


def _new_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    def of(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return of(_BASE), of(pow(_BASE, -1, 2**64))


_kept_powers = cache(_new_powers)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _kept_powers(1 << max(16, int(n).bit_length())) if n < _KEPT else _new_powers(n + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0][: len(codes)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the codes from ``start`` up to ``end``, the same wherever they stand."""
    return mixed((sums[end] - sums[start]) * powers(len(sums))[1][start] + (end - start).astype(np.uint64))


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` codes, by its first position."""
    if len(codes) < length:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(codes)
    return mixed((sums[length:] - sums[:-length]) * powers(len(sums))[1][: len(codes) - length + 1])


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODE[data]


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = _IS_WORD[data]
    full = offsets[1:] > offsets[:-1]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][full]] = False
    after[offsets[1:][full] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(start, offsets)
    return Words(start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


_PLACE_WEIGHT = mixed(np.arange(1, 1 << 12, dtype=np.uint64))


def _place_weights(place: np.ndarray) -> np.ndarray:
    return _PLACE_WEIGHT[place] if place.max() < len(_PLACE_WEIGHT) else mixed(place.astype(np.uint64) + np.uint64(1))


def word_hashes(data: np.ndarray, words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash for each word; ``lower`` takes A-Z as a-z."""
    codes, out = _LOWER_CODE if lower else _WORD_CODE, (words.end - words.start).astype(np.uint64)
    for at in range(0, len(data), _PART):
        to = min(at + _PART, len(data))
        held = slice(np.searchsorted(words.end, at, "right"), np.searchsorted(words.start, to))
        start = words.start[held]
        if len(start):
            cuts = np.maximum(start, at)  # a word may reach over several parts
            place = np.arange(cuts[0], to) - np.repeat(start, np.diff(cuts, append=to))
            out[held] += np.add.reduceat(codes[data[cuts[0]: to]] * _place_weights(place), cuts - cuts[0])
    return mixed(out)
