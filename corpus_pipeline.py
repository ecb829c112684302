"""From a raw ``documents`` table to packed training sequences, in five stages.

Each stage works on all documents that the one before kept.  Its result is
written and read again, so that a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from countersign.llm import exact, jaccard, language, mixing, packing
from countersign.llm.tables import documents, stored


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that can be told; the model learns from the labelled ones."""
    return language.keep_identified(docs, language.train(docs))


def drop_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.drop_duplicates(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents, some of them repeatedly, until each source has its share."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences; each piece comes with its token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("language", identify_languages),
    ("equal documents", drop_equal),
    ("near duplicates", drop_similar),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; returns the packed pieces."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
