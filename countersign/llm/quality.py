"""A quality classifier that learns by compressing.

Two zstandard dictionaries are built, from good and from bad labelled text.
Text that a dictionary's kind resembles compresses better with it, so the
normalised difference between both compressed sizes, calibrated by a logistic
curve, scores a text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.llm.tables import stored, with_text_results

#: Texts are compressed in pieces of so many bytes: a dictionary helps most
#: before a piece has text of its own to refer to.
PIECE_BYTES = 512
LEVEL = 6


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    offset: float


def size_difference(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """(bad size - good size) / (bad size + good size) of each text, compressed with both dictionaries; 0 for empty texts."""
    def compressor(held: bytes) -> zstandard.ZstdCompressor:
        ready = zstandard.ZstdCompressionDict(held)
        ready.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=ready, write_content_size=False, write_dict_id=False)

    packers = compressor(good), compressor(bad)
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        pieces = [data[at: at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
        if pieces:
            a, b = (sum(len(p.compress(x)) for x in pieces) for p in packers)
            out[i] = (b - a) / (a + b)
    return out


def logistic(differences: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of P(label 1) by Newton's method with a slight pull towards a flat curve."""
    x, w = np.column_stack([differences * 100, np.ones(len(differences))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (labels - p) - 1e-2 * w
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-2 * np.eye(2), slope)
    return float(w[0] * 100), float(w[1])


def train(docs: DataFrame, labels: DataFrame, rows_per_label: int = 2000, dictionary_bytes: int = 1 << 16) -> QualityModel:
    """Fit the model on the ``text`` of documents and their ``quality`` in ``labels`` (1 good, 0 bad), matched by ``doc_id``.

    Copies of a text with the same label count once.  At most about
    ``rows_per_label`` texts of each label are read, chosen by a hash.  Half of them builds the dictionaries; the other half,
    unseen by those, calibrates the score.  Null texts and labels are left out.
    Without both labels, every score is the share of good texts, or 0.5.
    """
    # Hashes stand for the texts until the sample is chosen.  Both sides are narrow but grow, so neither is broadcast.
    known = docs.where("length(text) > 0").select("doc_id", F.xxhash64("text").alias("hash"))
    labels = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    labelled = stored(known.join(labels.hint("shuffle_merge"), "doc_id").groupBy("hash", "quality").agg(F.min("doc_id").alias("doc_id")), "labelled-texts")
    sizes = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return QualityModel(b"", b"", 0.0, 30.0 if 1 in sizes else -30.0 if 0 in sizes else 0.0)
    share = F.when(F.col("quality") == 1, rows_per_label / sizes[1]).otherwise(rows_per_label / sizes[0])
    chosen = labelled.where(F.pmod("hash", F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("hash")).join(F.broadcast(chosen), ["doc_id", "hash"])
    sample = texts.select("text", "quality", F.xxhash64("text", F.lit(1)).alias("order")).distinct().toPandas().sort_values(["order", "text", "quality"])
    built, fitted = sample.iloc[::2], sample.iloc[1::2]
    dictionaries = []
    for label in (1, 0):
        data = "\n".join(built.loc[built["quality"] == label, "text"]).encode("utf-8", "surrogatepass")
        pieces = [data[at: at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
        step = max(1, len(pieces) * PIECE_BYTES // dictionary_bytes)
        dictionaries.append(b"".join(pieces[::step])[:dictionary_bytes])
    labels = fitted["quality"].to_numpy(float)
    slope, offset = logistic(size_difference(list(fitted["text"]), *dictionaries), labels)
    # The sample holds both labels alike; the offset returns to their true shares.
    shown = max(1, (labels == 1).sum()) / max(1, (labels == 0).sum())
    return QualityModel(*dictionaries, slope, offset + float(np.log(sizes[1] / sizes[0] / shown)))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The columns of ``docs`` but the text, with ``score`` from 0 (bad) to 1 (good).

    Whole texts are compressed.  Null and empty texts get the score of a text
    that both dictionaries serve alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts) -> list[np.ndarray]:
        m = shared.value
        found = size_difference(texts.to_pylist(), m.good, m.bad) if m.slope else np.zeros(len(texts))
        return [1 / (1 + np.exp(-np.clip(m.slope * found + m.offset, -30, 30)))]

    return with_text_results(docs, "score double", run)
