"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept, and is written as
Parquet before the next one starts, so a failed run repeats one stage at most.
All stages but the last return the columns of ``documents``.  NULL or empty
texts, repeated rows and an empty table pass through as each stage's operator
defines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chargestream.llm import jaccard, language, mixing, packing, quality
from chargestream.scratch import stored
from chargestream.sources import read_table

LEAST_QUALITY = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted on ``labels``, finds likelier bad than good."""
    net = quality.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(net, "text") >= LEAST_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language or in one that the corpus does not cover."""
    return language.in_known_language(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return jaccard.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its target; a document may be taken twice."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the mix, placed in sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("near-copy removal", drop_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
