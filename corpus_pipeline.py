"""From raw documents to packed training sequences.

Poor texts go first, then exact and near copies; the rest is mixed to the sources' target weights
and packed. Every stage but the last returns documents with the columns it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashcast.llm.corpus import table
from cashcast.llm.exact_dedup import drop_exact_duplicates
from cashcast.llm.mixing import mixed_corpus
from cashcast.llm.near_dedup import drop_near_duplicates
from cashcast.llm.packing import pack_documents
from cashcast.llm.subword_quality import drop_poor
from cashcast.llm.tables import in_written_order, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the folder's labels, does not reject."""
    return drop_poor(docs, table(spark, folder, "labels"))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, which share 80% of their shingles or more."""
    return drop_near_duplicates(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, repeated or left out so that sources reach their weights."""
    return mixed_corpus(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents, with token ids, in full training sequences and steps.

    Steps keep the order in which the documents were written, but for those that are packed together.
    """
    return pack_documents(in_written_order(docs))


STAGES = [
    ("quality", keep_good_texts),
    ("exact_dedup", keep_one_of_equal),
    ("near_dedup", keep_one_of_similar),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written before the next stage reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
