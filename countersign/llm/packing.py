"""Packing token sequences without waste, by exact complements.

Only how many pieces there are of each length matters for a packing, so it is
planned on a histogram with one entry per length, whatever the corpus size.
Pieces then find their place by their rank among those of their length.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer, pre_tokenizers

from countersign.llm.tables import slices, stored

#: Pieces of one length are ranked in this many parts, so that no length has to fit into one task.
PARTS = 256
#: Words, and as many parts of words, whose tokens a worker remembers, about; they take some 150 bytes each.
KNOWN_WORDS = 1 << 18
#: Length and rank in one number: there are fewer pieces of one length than this.
_LENGTH = 1 << 48
#: Words given to the tokenizer at once; its results take some 1000 bytes each.
AT_ONCE = 1 << 11
#: How tokenizers prepare text that compose and lower-case it, then cut it into short endings, runs of letters, digits and the rest.
_LOWER = ["NFC", "Replace", "Lowercase"]
_CUT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words that are cut alike here: ASCII and Latin-1 letters, without the "<" that special tokens begin with.
_PLAIN = "^[!-;=-~À-ÖØ-öø-ÿ]+$"


class Lengths:
    """How many pieces of each length are left, and an index of their sums.

    Bit ``n`` of ``held`` is set while length ``n`` is available, and bit
    ``size - n`` of ``mirrored``.  Shifted against each other, they show every
    pair with a given sum at once.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.size, self.counts = len(counts) - 1, [0] * len(counts)
        self.held = self.mirrored = 0
        for length in np.flatnonzero(counts).tolist():
            self.add(length, int(counts[length]))

    def add(self, length: int, pieces: int) -> None:
        """Put back ``pieces`` of a length, or take them if negative."""
        before = self.counts[length]
        self.counts[length] += pieces
        if (before > 0) != (self.counts[length] > 0):
            self.held ^= 1 << length
            self.mirrored ^= 1 << (self.size - length)

    def pair(self, total: int) -> tuple[int, int] | None:
        """Two available lengths with this sum, the most unequal ones."""
        fits = self.held & (self.mirrored >> (self.size - total))
        if total % 2 == 0 and self.counts[total // 2] == 1:
            fits &= ~(1 << total // 2)
        low = (fits & -fits).bit_length() - 1
        return (total - low, low) if fits else None

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that add up to ``gap``, or None."""
        if self.counts[gap]:
            return (gap,)
        if found := self.pair(gap):
            return found
        firsts = self.held & ((1 << max(gap - 1, 0)) - 1)
        while firsts:
            first = firsts.bit_length() - 1
            if 3 * first < gap:  # the longest of three is a third at least
                return None
            self.add(first, -1)
            found = self.pair(gap - first)
            self.add(first, 1)
            if found:
                return first, *found
            firsts ^= 1 << first
        return None


def plan_packing(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, each with the number of sequences that follow it.

    From the longest length down, gaps are filled exactly while complements
    last.  What finds none goes, longest first, into the fullest sequence with
    room for it.
    """
    left, patterns, rest = Lengths(counts), [], [0] * (size + 1)
    for length in range(size, 0, -1):
        while left.counts[length]:
            left.add(length, -1)
            found = () if length == size else left.complement(size - length)
            left.add(length, 1)
            if found is None:
                rest[length] = left.counts[length]
                left.add(length, -rest[length])
                break
            times = Counter((length, *found))
            turns = min(left.counts[n] // k for n, k in times.items())
            for n, k in times.items():
                left.add(n, -turns * k)
            patterns.append(((length, *found), turns))
    open_: dict[int, list[list]] = {}  # by room left: [pattern, number of sequences]
    for length in range(size, 0, -1):
        while rest[length]:
            room = min((r for r in open_ if r >= length), default=size)
            pattern, turns = open_[room].pop() if room in open_ else ((), rest[length])
            if room in open_ and not open_[room]:
                del open_[room]
            used = min(turns, rest[length])
            if not pattern:  # new sequences take as many of this length as they hold
                each = min(size // length, used)
                used = rest[length] // each
                pattern, length_used = (length,) * each, used * each
            else:
                pattern, length_used = (*pattern, length), used
                if turns > used:
                    open_.setdefault(room, []).append([pattern[:-1], turns - used])
            rest[length] -= length_used
            open_.setdefault(size - sum(pattern), []).append([pattern, used])
    return patterns + [(pattern, turns) for held in open_.values() for pattern, turns in held]


def places(patterns: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each length, the ranks from ``first`` up to ``last`` (exclusive) and where they go: ``sequence`` of ``first``, ``offset``."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, turns in patterns:
        offset = 0
        for length in pattern:
            first = taken.get(length, 0)
            rows.append((length, first, first + turns, sequence, offset))
            taken[length] = first + turns
            offset += length
        sequence += turns
    return pd.DataFrame(rows, columns=["length", "first", "last", "sequence", "offset"])


class Known(NamedTuple):
    """A tokenizer and the ids of words that this process has met; the same for parts of words, if they can be tokenized alone."""

    tokenizer: Tokenizer
    words: dict[str, bytes]
    part_tokenizer: Tokenizer | None
    parts: dict[str, bytes]


@cache
def _known(path: str) -> Known:
    """Each task has one core, so the tokenizer starts no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer, parts = Tokenizer.from_file(path), None
    if _cuts_parts(path):
        parts = Tokenizer(tokenizer.model)
        parts.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return Known(tokenizer, {}, parts, {})


def _cuts_parts(path: str) -> bool:
    """Whether a tokenizer lower-cases words, cuts them by :data:`_CUT` and tokenizes each part by itself."""
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    lower, cut = held["normalizer"] or {}, (held["pre_tokenizer"] or {}).get("pretokenizers", [])
    return ([n["type"] for n in lower.get("normalizers", [])] == _LOWER and [c["type"] for c in cut] == ["Split", "ByteLevel"]
            and cut[0]["pattern"] == {"Regex": _CUT} and cut[0]["behavior"] == "Removed" and cut[0]["invert"]
            and not cut[1]["add_prefix_space"] and not cut[1]["use_regex"] and not held["post_processor"]
            and all(t["content"].startswith("<") for t in held["added_tokens"]))


def _looked_up(words: pa.Array, tokenizer: Tokenizer, known: dict[str, bytes]) -> pa.ListArray:
    """The ids of each word; new ones are tokenized."""
    held = words.to_pylist()
    if len(known) > KNOWN_WORDS:
        known.clear()
    new = [w for w in held if w not in known]
    for at in range(0, len(new), AT_ONCE):
        some = new[at: at + AT_ONCE]
        for word, found in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)):
            known[word] = array("I", found.ids).tobytes()
    ids = [known[w] for w in held]
    first = np.cumsum([0, *map(len, ids)]) // 4
    return pa.LargeListArray.from_arrays(first, np.frombuffer(b"".join(ids), np.uint32))


def _joined(places: tuple[np.ndarray, np.ndarray], ids: pa.LargeListArray) -> pa.LargeListArray:
    """The ids of each text, given those of the distinct words and the ``places`` from :func:`_distinct`."""
    at, first = places
    sizes = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy()[at]))
    return pa.LargeListArray.from_arrays(sizes[first], ids.take(pa.array(at)).flatten())


def _distinct(texts: pa.Array) -> tuple[pa.Array, tuple[np.ndarray, np.ndarray]]:
    """The distinct words of some texts; for all words their places among those, and where each text's begin."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    return words.dictionary, (words.indices.to_numpy(), np.append(0, np.cumsum(pc.list_value_length(split).to_numpy())))


def tokenized(texts: pa.Array, path: str) -> list[np.ndarray]:
    """Token ids of each text, for tokenizers whose tokens never span or hold white space.

    Each distinct word, with whatever is attached to it, is looked up once.
    Many new words consist of known parts, such as a word with other punctuation
    or capitals; where the tokenizer allows it, only new parts are tokenized.
    """
    known = _known(path)
    words, places = _distinct(texts.fill_null("").cast(pa.large_string()))
    plain = pc.match_substring_regex(words, _PLAIN) if known.part_tokenizer else pa.array(np.zeros(len(words), bool))
    parts, part_places = _distinct(pc.replace_substring_regex(pc.utf8_lower(words.filter(plain)), _CUT, r"\0 "))
    by_parts = _joined(part_places, _looked_up(parts, known.part_tokenizer or known.tokenizer, known.parts))
    others = _looked_up(words.filter(pc.invert(plain)), known.tokenizer, known.words)
    whole = ~plain.to_numpy(zero_copy_only=False)
    order = np.where(whole, len(by_parts) + np.cumsum(whole), np.cumsum(~whole)) - 1
    found = _joined(places, pa.concat_arrays([by_parts, others]).take(pa.array(order)))
    return np.split(found.values.to_numpy(), found.offsets.to_numpy()[1:-1])


def cut_pieces(docs: DataFrame, tokenizer_path: str, size: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``size`` tokens of each text and its end token.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if
    wanted, ``ids`` (little-endian unsigned 32-bit).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                found = []
                for doc, ids in zip(rows.column("doc_id").to_pylist(), tokenized(rows.column("text"), tokenizer_path)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for k, at in enumerate(range(0, len(ids), size)):
                        part = ids[at: at + size].tobytes()
                        found.append((doc, k, at, len(part) // 4, zlib.crc32(part), part if keep_ids else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    types = [None, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    pieces = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_type}, piece int, start long, length long, ids_crc32 long, ids binary")
    return pieces if keep_ids else pieces.drop("ids")


def pack(docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Each text is tokenized whole and followed by ``end_id``; only longer ones
    are cut.  Adds to the columns of :func:`cut_pieces` the piece's
    ``sequence_id`` and its ``offset`` there; sequences have no gaps.  Null and
    empty texts are the end token alone.  Repeated rows are packed as often as
    they occur.
    """
    pieces = stored(cut_pieces(docs, tokenizer_path, size, end_id, keep_ids), "token-pieces")
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(PARTS)).cast("int")
    pieces = pieces.withColumn("part", part)
    found = pieces.groupBy("length", "part").count().toArrow().to_pandas().sort_values(["length", "part"], ignore_index=True)
    found["before"] = found.groupby("length")["count"].cumsum() - found["count"]
    before = np.zeros((size + 1, PARTS), np.int64)
    before[found["length"], found["part"]] = found["before"]
    counts = np.bincount(found["length"], weights=found["count"], minlength=size + 1).astype(np.int64)
    planned = places(plan_packing(counts, size)).sort_values(["length", "first"], ignore_index=True)
    starts = docs.sparkSession.sparkContext.broadcast((before, planned))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, planned = starts.value
        key, first, sequence, offset = (x.to_numpy(np.int64) for x in (planned["length"] * _LENGTH + planned["first"], planned["first"], planned["sequence"], planned["offset"]))
        for rows in frames:
            rank = rows["rank"].to_numpy() - 1 + before[rows["length"], rows["part"]]
            k = np.searchsorted(key, rows["length"].to_numpy() * _LENGTH + rank, "right") - 1
            yield rows.assign(sequence_id=sequence[k] + rank - first[k], offset=offset[k]).drop(columns=["part", "rank"])

    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")).cast("long"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.drop("part").schema)
    return ranked.mapInPandas(place, f"{fields}, sequence_id long, offset long")
