"""Quality rules for documents and for the hosts they come from.

A document fails by its own text if it is too short or repeats itself.  Each
host's failure rate is shrunk towards the rate of all hosts with a beta prior
fitted to them, and documents of hosts that mostly fail go as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.llm.hashing import SPACES, find_words, mixed, run_hashes, word_hashes
from countersign.llm.tables import stored, text_bytes, with_text_results

WINDOW = 8
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_SPACE = np.zeros(256, bool)
_SPACE[list(SPACES)] = True


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """For each text: words, code points in words, symbols, repeated lines and words in windows found twice or more."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets)

    def by_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])

    windows = run_hashes(word_hashes(data, words), WINDOW)
    inside = words.row[: len(windows)] == words.row[WINDOW - 1:]
    windows = mixed(windows + words.row[: len(windows)].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))[inside]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = np.flatnonzero(inside)[twice]
    edges = np.bincount(at, minlength=len(words.start) + 1) - np.bincount(at + WINDOW, minlength=len(words.start) + 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges)[:-1] > 0)])
    return [np.diff(words.first), by_text(~_SPACE[data] & ((data & 0xC0) != 0x80)), by_text(_SYMBOL[data]),
            np.array([repeated_lines(t) for t in texts.to_pylist()], np.int64), np.diff(covered[words.first])]


def judge(docs: DataFrame, host: str = "source", least_words: int = 20, most_repeated: float = 30.0,
          most_failing: float = 0.5) -> DataFrame:
    """Counts and verdicts for each document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under ``least_words``
    words, or more than ``most_repeated`` percent of them in repeated windows of
    eight), ``host_rate`` (the host's shrunk failure rate) and ``kept``: false
    for failed documents and for all documents of a host whose rate is above
    ``most_failing``.  Null texts have no words; documents without a host are
    judged as one host.
    """
    counted = with_text_results(docs.select("doc_id", F.col(host).alias("host"), "text"),
                                "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long", text_counts)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = stored(counted.withColumn("base_failed", failed), "document-rules")
    hosts = judged.groupBy("host").agg(F.sum(F.col("base_failed").cast("int")).alias("failures"), F.count("*").alias("documents"))
    rates = stored(shrunk_rates(hosts), "host-rates").withColumnRenamed("host", "judged_host")
    return judged.join(rates, F.col("host").eqNullSafe(F.col("judged_host")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "host_rate",
        (~F.col("base_failed") & (F.col("host_rate") <= most_failing)).alias("kept"))


def shrunk_rates(hosts: DataFrame) -> DataFrame:
    """``host`` and ``host_rate``: (failures + a) / (documents + a + b) with a beta prior (a, b).

    The prior's mean and variance are those of the hosts' own rates, less the
    variance that chance gives them.  If nothing is left, all hosts get the
    overall rate.
    """
    rate = F.col("failures") / F.col("documents")
    seen = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("documents")).alias("chance")).first()
    mean = seen["mean"] or 0.0
    spread = (seen["spread"] or 0.0) - mean * (1 - mean) * (seen["chance"] or 0.0)
    weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e9) if spread > 0 else 1e9
    return hosts.select("host", ((F.col("failures") + mean * weight) / (F.col("documents") + weight)).alias("host_rate"))
