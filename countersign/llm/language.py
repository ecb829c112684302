"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.llm.tables import free_name, slices, small_batches, with_text_values

BUCKETS = 1 << 16
ORDERS = (2, 3)
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Learned languages in code point order, their log priors, and log probabilities by language and bucket.

    The last bucket stands for n-grams across two texts and weighs nothing.
    """

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


def ngram_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the lower-cased texts' n-grams, one row per order and one column per character, and the texts' first columns."""
    padded = [f" {(t or '').lower()} " for t in texts]
    first = np.cumsum([0, *map(len, padded)])
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.full((len(ORDERS), len(chars)), BUCKETS, np.int64)
    for k, order in enumerate(ORDERS):
        code = np.full(len(chars) - order + 1, order, np.uint32)
        for i in range(order):
            code = (code ^ chars[i: len(chars) - order + 1 + i]) * np.uint32(0x9E3779B1)
            code ^= code >> np.uint32(15)
        out[k, : len(code)] = code & np.uint32(BUCKETS - 1)
        for i in range(1, order):
            out[k, first[1:] - i] = BUCKETS
    return out, first[:-1]


def train(labelled: DataFrame, rows_per_language: int = 5000) -> LanguageModel:
    """Fit the model on ``text`` and non-null ``lang``.

    At most about ``rows_per_language`` rows of each language are read, chosen
    by a hash of their text, so reruns agree.  Without any labelled row the
    model knows no language and predicts ``und``.
    """
    labelled = labelled.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, BUCKETS + 1)))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, rows_per_language / sizes[lang]))))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows in slices(batch):
                langs = np.array(rows.column("lang").to_pylist(), object)
                texts = np.array(rows.column("text").to_pylist(), object)
                for lang in set(langs):
                    found = np.bincount(ngram_buckets(texts[langs == lang])[0].ravel(), minlength=BUCKETS + 1)
                    totals[lang] = totals.get(lang, 0) + found[:BUCKETS]
        for lang, found in totals.items():
            held = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(held)), pa.array(held), pa.array(found[held])],
                                             names=["lang", "bucket", "n"])

    with small_batches(labelled.sparkSession):
        counted = (sample.mapInArrow(count, "lang string, bucket long, n long")
                   .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((len(languages), BUCKETS))
    counts[counted["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), counted["bucket"].to_numpy(int)] = counted["n"]
    smoothed = counts + 0.5
    weights = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    rows = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, np.log(rows / rows.sum()), np.hstack([weights, np.zeros((len(languages), 1))]))


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    if not model.languages or not len(texts):
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    grams, first = ngram_buckets(texts)
    logs = np.array([p + sum(np.add.reduceat(w[row], first) for row in grams) for p, w in zip(model.prior, model.weights)])
    best = logs.argmax(axis=0)
    return [model.languages[i] for i in best], 1 / np.exp(logs - logs.max(axis=0)).sum(axis=0)


def with_language(docs: DataFrame, model: LanguageModel, language: str, score: str) -> DataFrame:
    """All columns of ``docs`` with a predicted language and its probability under the given names.

    Texts that are null or hold no letter get ``und`` with probability 0.  Other
    columns, repeated rows included, pass through unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    guess = free_name(docs, "guess")

    def run(texts: pa.Array) -> pa.Array:
        languages, sure = predict(shared.value, texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(sure)], names=["language", "score"])

    out = with_text_values(docs, guess, "language string, score double", run)
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return out.select(*(F.col(f"`{c}`") for c in docs.columns),
                      F.when(known, F.col(f"{guess}.language")).otherwise(UNKNOWN).alias(language),
                      F.when(known, F.col(f"{guess}.score")).otherwise(0.0).alias(score))


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The documents whose language the model tells with a probability of ``least`` or more."""
    language, score = free_name(docs, "language"), free_name(docs, "language_score")
    found = with_language(docs, model, language, score)
    return found.where((F.col(language) != UNKNOWN) & (F.col(score) >= least)).select(*(f"`{c}`" for c in docs.columns))
