"""Repetition inside documents: all stretches of words that repeat a period several times.

The search builds a dictionary of basic factors.  Level by level, factors of
1, 2, 4, ... words get names, each from the names of its halves.  Where the next
occurrence of a factor begins within the factor or right behind it, both lie
within twice its length, and their distance is the smallest period there.
Successive positions with the same distance make one arithmetic progression,
which shows how far the period reaches.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from countersign.llm.tables import free_name, with_text_results

#: A run has as many words as this at least, and holds its period so many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Bytes of a text that are split into words at once.
_PART = 1 << 20


def word_numbers(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Words of all texts as numbers, with a number of its own behind each text; where each text begins; the words by number."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    found, first = [], [0]
    for text in texts:
        data, at, count = (text or "").encode("utf-8", "surrogatepass"), 0, 0
        while at < len(data):
            space = _SPACE.search(data, at + _PART)
            to = space.start() if space else len(data)
            words = data[at:to].split()  # splits at exactly the six ASCII white spaces
            found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            at, count = to + bool(space), count + len(words)
        found.append(np.array([-1], np.int32))
        first.append(first[-1] + count + 1)
    units, first = np.concatenate(found), np.array(first)
    units[first[1:] - 1] = len(numbers) + np.arange(len(texts))
    return units, first, list(numbers)


def find_runs(units: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Start, end and period of all runs, by start and period; texts begin at ``first`` and end with a unit found nowhere else."""
    longest = np.repeat((np.diff(first) - 1) // LEAST_TIMES, np.diff(first)).astype(np.int32)
    at, names, length, found = np.flatnonzero(longest), units[longest > 0].astype(np.int64), 1, []
    while len(at):
        order = np.argsort(names, kind="stable")
        place, name = at[order], names[order]
        equal, distance = name[1:] == name[:-1], np.diff(place)
        near = equal & (distance <= longest[place[:-1]])

        step = np.zeros(len(units), np.int32)
        overlaps = near & (distance <= length)
        step[place[:-1][overlaps]] = distance[overlaps]
        held = np.flatnonzero(step)
        if len(held):
            new = np.flatnonzero((np.diff(held, prepend=-2) != 1) | (np.diff(step[held], prepend=0) != 0))
            start, last, period = held[new], held[np.append(new[1:], len(held)) - 1], step[held[new]].astype(np.int64)
            found.append(np.stack([start, last + period + length, period], axis=1))

        # A factor of a run returns within the longest period to look for; others can't be part of longer ones.
        returns = np.zeros(len(at), bool)
        returns[order[:-1][near]] = returns[order[1:][near]] = True
        if length >= longest.max():
            break
        label = np.full(len(units) + length, -1, np.int64)
        label[place] = np.cumsum(np.concatenate([[0], ~equal]))
        label[at[~returns]] = -1
        at = at[returns]
        at = at[label[at + length] >= 0]
        names = label[at] * (len(units) + 1) + label[at + length]
        length *= 2
    if not found:
        return np.zeros((0, 3), np.int64)
    runs = np.unique(np.concatenate(found)[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]
    return runs[runs[:, 1] - runs[:, 0] >= np.maximum(LEAST_WORDS, LEAST_TIMES * runs[:, 2])]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but the text, with its ``runs`` and the ``collapsed`` text.

    ``runs`` lists ``start``, ``length`` and ``period`` in words, by start and
    then period.  A run is a stretch with that smallest period which no
    neighbouring word continues.  Of each run only the first period stays;
    ``collapsed`` has all words that stay, with single spaces.  Words are
    separated by ASCII white space.  Null and empty texts have no runs and an
    empty ``collapsed``.  Repeated rows stay repeated.
    """
    runs_name, collapsed_name = free_name(docs, "runs"), free_name(docs, "collapsed")

    def search(texts: pa.Array) -> list[pa.Array]:
        units, first, words = word_numbers(texts.to_pylist())
        runs = find_runs(units, first)
        row = np.searchsorted(first, runs[:, 0], "right") - 1
        change = np.zeros(len(units) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        stays = np.cumsum(change[:-1]) == 0
        kept = [b" ".join([words[i] for i in units[at:to][stays[at:to]].tolist()]) for at, to in zip(first[:-1], first[1:] - 1)]
        spans = pa.StructArray.from_arrays([pa.array(x) for x in (runs[:, 0] - first[row], runs[:, 1] - runs[:, 0], runs[:, 2])], names=["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()), spans)
        return [lists, pa.array(kept, pa.binary()).cast(pa.string())]

    return with_text_results(docs, f"`{runs_name}` array<struct<start:bigint,length:bigint,period:bigint>>, `{collapsed_name}` string", search)
