"""Exact deduplication with counting quotient filters.

Every partition packs the fingerprints of its texts into counting quotient
filters, one for each block of the fingerprint range.  Filters of a block merge
without loss.  Only texts whose fingerprint counts two or more are compared by
their bytes' length and SHA-256.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.llm.tables import few, free_name, stored, text_or_empty

REMAINDER_BITS = 32
#: Documents that one block of the fingerprint range may hold on average.
BLOCK_DOCUMENTS = 1 << 20


class CountingQuotientFilter(NamedTuple):
    """Fingerprints as runs: ``quotients`` with ``lengths`` many sorted ``remainders`` each, and a count for every remainder."""

    quotients: np.ndarray
    lengths: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> CountingQuotientFilter:
        found, where = np.unique(fingerprints.astype(np.uint64), return_inverse=True)
        summed = np.bincount(where, weights=counts, minlength=len(found)).astype(np.int64)
        quotients, lengths = np.unique((found >> np.uint64(REMAINDER_BITS)).astype(np.uint32), return_counts=True)
        return cls(quotients, lengths.astype(np.uint32), found.astype(np.uint32), summed)

    def fingerprints(self) -> np.ndarray:
        high = np.repeat(self.quotients, self.lengths).astype(np.uint64) << np.uint64(REMAINDER_BITS)
        return high | self.remainders.astype(np.uint64)

    @classmethod
    def merged(cls, filters: list[CountingQuotientFilter]) -> CountingQuotientFilter:
        return cls.of(np.concatenate([f.fingerprints() for f in filters]), np.concatenate([f.counts for f in filters]))

    def packed(self) -> tuple[bytes, ...]:
        return tuple(part.tobytes() for part in self)

    @classmethod
    def unpacked(cls, parts: tuple[bytes, ...]) -> CountingQuotientFilter:
        return cls(*(np.frombuffer(p, t) for p, t in zip(parts, (np.uint32, np.uint32, np.uint32, np.int64))))


def repeated_fingerprints(fingerprints: DataFrame, blocks: int) -> DataFrame:
    """The values of the ``fingerprint`` column that occur more than once."""
    width = (1 << 64) // blocks + 1

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [f["fingerprint"].to_numpy(np.int64).astype(np.uint64) for f in frames]
        values = np.sort(np.concatenate(held)) if held else np.zeros(0, np.uint64)
        cuts = np.searchsorted(values, np.array([b * width for b in range(blocks)] , np.uint64))
        rows = [(b, *CountingQuotientFilter.of(part).packed()) for b, part in enumerate(np.split(values, cuts[1:])) if len(part)]
        yield pd.DataFrame(rows, columns=["block", *CountingQuotientFilter._fields])

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        total = CountingQuotientFilter.merged(
            [CountingQuotientFilter.unpacked(row) for row in filters[list(CountingQuotientFilter._fields)].itertuples(index=False)])
        return pd.DataFrame({"fingerprint": total.fingerprints()[total.counts > 1].astype(np.int64)})

    packed = fingerprints.select("fingerprint").mapInPandas(
        build, "block int, quotients binary, lengths binary, remainders binary, counts binary")
    return packed.groupBy("block").applyInPandas(merge, "fingerprint long")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For each document the one that stays of its equal texts.

    Returns ``doc_id``, ``keep_id`` (the largest ``doc_id`` with the same
    text), ``group_size`` (rows with that text), ``kept`` and ``text_sha256``.
    Null texts count as empty.  Rows that repeat both text and ``doc_id`` are
    one document and share one verdict.  A row without ``doc_id`` stays only if
    none of its group has one.
    """
    text = text_or_empty()
    digests = stored(docs.select("doc_id", F.xxhash64(text).alias("fingerprint"), F.octet_length(text).alias("n_bytes"),
                                 F.unhex(F.sha2(text, 256)).alias("digest")), "text-digests")
    blocks = max(256, digests.count() // BLOCK_DOCUMENTS)
    same = ["fingerprint", "n_bytes", "digest"]
    repeated = few(stored(repeated_fingerprints(digests, blocks), "repeated-fingerprints"))
    # Stored, so that the rows of a large group are counted where they lie and not in one task behind the join.
    compared = stored(digests.join(repeated, "fingerprint", "left_semi"), "compared-digests")
    groups = compared.groupBy(same).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(stored(groups, "equal-texts"), same, "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns.

    Of rows that repeat text and ``doc_id``, one stays.
    """
    groups = stored(duplicate_groups(docs).where("group_size > 1"), "duplicates")
    gone_id, gone_text = free_name(docs, "gone_id"), free_name(docs, "gone_text")
    dropped = few(groups.where("NOT kept").select(F.col("doc_id").alias(gone_id), F.xxhash64("text_sha256").alias(gone_text)))
    text = F.xxhash64(F.sha2(text_or_empty(), 256))
    rest = docs.join(dropped, F.col("doc_id").eqNullSafe(F.col(gone_id)) & (text == F.col(gone_text)), "left_anti")
    repeated = groups.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1")
    return rest if repeated.isEmpty() else rest.dropDuplicates(["doc_id", "text"])
