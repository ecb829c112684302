"""One job for each operator, over the whole ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersign.llm import byte_repeats, exact, hosts, jaccard, language, lines, mixing, packing, passages, quality
from countersign.llm.tables import documents


def _remainder(parts: int) -> F.Column:
    """A document's part for holding out, by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def _default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document; a quarter of the labels is held out from training."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(_remainder(4) != 2).select("doc_id", "quality")
    model = quality.train(docs, labels)
    scored = quality.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix of all sources takes of each document."""
    return mixing.mix(documents(spark, folder))


def host_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdicts for each document, its source taken as its host."""
    return hosts.judge(documents(spark, folder))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each document's text."""
    return exact.duplicate_groups(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack(documents(spark, folder), _default_tokenizer())


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; a fifth of the documents is held out from training."""
    docs = documents(spark, folder)
    model = language.train(docs.where(_remainder(5) != 0))
    found = language.with_language(docs.select("doc_id", "text"), model, "lang_pred", "score")
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines, how many of them recur in other documents, and a digest of the rest."""
    found = lines.drop_repeated_lines(documents(spark, folder))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the 400-byte strings that occur elsewhere too."""
    found = byte_repeats.drop_repeated_bytes(documents(spark, folder))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the 35-word passages that occur elsewhere too."""
    found = passages.drop_repeated_passages(documents(spark, folder))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of each document."""
    return jaccard.similar_documents(documents(spark, folder))
