"""Line deduplication: lines that recur across documents stay in one of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.llm.hashing import SPACES
from countersign.llm.tables import stored


def line_keys(text: str | None, least_chars: int) -> list[bytes | None]:
    """For each line its 16-byte key, taken after trimming ASCII white space and lower-casing A-Z; None for shorter lines."""
    keys = []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        line = line.strip(SPACES).lower()
        long = len(line) >= least_chars and (len(line) >= 4 * least_chars or len(line.decode("utf-8", "replace")) >= least_chars)
        keys.append(xxhash.xxh3_128_digest(line) if long else None)
    return keys


def _explode_keys(docs: DataFrame, least_chars: int) -> DataFrame:
    """One row for each document and key in it: ``doc_id``, ``high``, ``low``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({k for k in line_keys(t.as_py(), least_chars) if k}) for t in batch.column("text")]
            keys = np.frombuffer(b"".join(k for ks in found for k in ks), np.int64).reshape(-1, 2)
            ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), [len(ks) for ks in found])))
            yield pa.RecordBatch.from_arrays([ids, pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy())], names=["doc_id", "high", "low"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, high long, low long")


def drop_repeated_lines(docs: DataFrame, least_chars: int = 20, least_documents: int = 3) -> DataFrame:
    """Texts without the lines that at least ``least_documents`` documents share.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text``.  Lines
    compare by their keys (see :func:`line_keys`); those under ``least_chars``
    code points always stay.  A shared line stays, with all its repeats, in
    the document of the largest ``doc_id`` that holds it.  Null and empty texts
    are one empty line.  Each row counts as a document; rows with the same
    ``doc_id`` are treated alike, and null ids count as the smallest.
    """
    held = stored(_explode_keys(docs, least_chars), "line-keys")
    shared = stored(held.groupBy("high", "low").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keep_id"))
                    .where(F.col("documents") >= least_documents).drop("documents"), "shared-lines")
    gone = (held.join(shared, ["high", "low"]).where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .groupBy(F.col("doc_id").alias("gone_id")).agg(F.collect_set(F.struct("high", "low")).alias("gone")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, kept_texts = [], []
            for text, gone in zip(batch.column("text"), batch.column("gone")):
                text = text.as_py() or ""
                lines = text.split("\n")
                if gone.is_valid:
                    dropped = {np.array([k["high"], k["low"]], np.int64).tobytes() for k in gone.as_py()}
                    kept = [line for line, key in zip(lines, line_keys(text, least_chars)) if key not in dropped]
                    text = "\n".join(kept)
                else:
                    kept = lines
                counts.append((len(lines), len(lines) - len(kept)))
                kept_texts.append(text)
            n = np.array(counts, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n[:, 0].copy()), pa.array(n[:, 1].copy()), pa.array(kept_texts, pa.string())],
                                             names=["doc_id", "n_lines", "n_dropped", "kept_text"])

    joined = docs.select("doc_id", "text").join(gone.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("gone_id")), "left")
    return joined.select("doc_id", "text", "gone").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_lines long, n_dropped long, kept_text string")
