"""Reading the fields of many protocol-buffer messages at once, in numpy.

All messages of a batch advance together, by one field a step, so the number of
steps is that of the fields in the longest message and not that of the records.
Only plain messages are read here: known fields with their own wire type, each
string at most once.  The others are named, for a parser that takes them singly.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Fields(NamedTuple):
    """Strings and unsigned 64-bit integers by field number, and which messages are not plain (their values mean nothing)."""

    strings: dict[int, pa.StringArray]
    ints: dict[int, np.ndarray]
    odd: np.ndarray


def read_varints(data: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The varint at each of ``at`` and its length, 0 if it does not end before ``end`` or within ten bytes."""
    value, size = np.zeros(len(at), np.uint64), np.zeros(len(at), np.int64)
    unread = np.arange(len(at))
    for i in range(10):
        unread = unread[at[unread] + i < end[unread]]
        if not len(unread):
            break
        byte = data[at[unread] + i]
        value[unread] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * i)
        last = byte < 0x80
        size[unread[last]] = i + 1
        unread = unread[~last]
    return value, size


def _strings(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """The strings of ``size`` bytes at ``at``; those of a column that is not all UTF-8 are empty and flagged unless ASCII."""
    offsets = np.append(0, np.cumsum(size))
    held = data[np.repeat(at - offsets[:-1], size) + np.arange(offsets[-1])]
    flagged = np.zeros(len(at), bool)
    if len(held) and held.max() >= 0x80:
        first = held[offsets[:-1][size > 0]]
        try:
            held.tobytes().decode("utf-8")
            valid = not ((first >= 0x80) & (first < 0xC0)).any()  # else a character reaches over two strings
        except UnicodeDecodeError:
            valid = False
        if not valid:
            above = np.append(0, np.cumsum(held >= 0x80))
            flagged = above[offsets[1:]] > above[offsets[:-1]]
            return _strings(data, at, np.where(flagged, 0, size))[0], flagged
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(held)]
    return pa.StringArray.from_buffers(len(at), *buffers[1:]), flagged


def read_fields(messages: pa.BinaryArray, string_fields: Iterable[int], int_fields: Iterable[int]) -> Fields:
    """Read the given fields (numbers below 16) of each message; absent ones are empty or 0, and null messages are odd."""
    n = len(messages)
    _, offsets, data = messages.buffers()
    offsets = np.frombuffer(offsets, np.int32, n + 1, 4 * messages.offset).astype(np.int64) if n else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    at, end = offsets[:-1].copy(), offsets[1:]
    odd = messages.is_null().to_numpy(zero_copy_only=False).copy()
    is_string, is_int = np.zeros(256, bool), np.zeros(256, bool)
    is_string[[f << 3 | 2 for f in string_fields]] = True
    is_int[[f << 3 for f in int_fields]] = True
    start, size = np.full((16, n), -1), np.zeros((16, n), np.int64)
    ints = np.zeros((16, n), np.uint64)
    rows = np.flatnonzero(~odd & (at < end))
    while len(rows):
        tag = data[at[rows]]
        value, width = read_varints(data, at[rows] + 1, end[rows])
        begin, field, text = at[rows] + 1 + width, tag >> 3 & 15, is_string[tag]
        plain = (width > 0) & np.where(text, (value <= (end[rows] - begin).astype(np.uint64)) & (start[field, rows] < 0), is_int[tag])
        odd[rows[~plain]] = True
        rows, value, begin, field, text = (part[plain] for part in (rows, value, begin, field, text))
        length = np.where(text, value, 0).astype(np.int64)
        start[field[text], rows[text]], size[field[text], rows[text]] = begin[text], length[text]
        ints[field[~text], rows[~text]] = value[~text]
        at[rows] = begin + length
        rows = rows[at[rows] < end[rows]]
    strings = {}
    for field in string_fields:
        strings[field], flagged = _strings(data, start[field], size[field])
        odd |= flagged
    return Fields(strings, {field: ints[field] for field in int_fields}, odd)
