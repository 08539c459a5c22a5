"""Corpus queries: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm.context_tree import score_texts
from cashcast.llm.exact_dedup import exact_duplicates
from cashcast.llm.graph_search import nearest
from cashcast.llm.language_profiles import learn_profiles, predict_languages
from cashcast.llm.mixing import mixing_plan
from cashcast.llm.near_dedup import near_duplicates
from cashcast.llm.packing import pack_documents
from cashcast.llm.subword_quality import fit_quality, score_quality
from cashcast.llm.toxicity import fit_toxicity, score_toxicity
from cashcast.llm.vector_duplicates import similar_vectors
from cashcast.llm.whitening import fit_whitening, whiten


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    plan = mixing_plan(table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "due")


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    found = exact_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near-duplicates and whether it stays."""
    return near_duplicates(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    packed = pack_documents(table(spark, folder, "documents"))
    columns = ["doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step"]
    return packed.select(*columns)


def held_out(part: int, parts: int) -> Column:
    """Whether a document is kept from training: a fixed share of them, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out(1, 3))
    profiles = learn_profiles(docs.where("not held_out"), F.col("lang"), F.col("text"))
    return predict_languages(docs, profiles, keep=("doc_id", "held_out"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out(0, 5))
    model = fit_quality(docs, table(spark, folder, "labels").where(~held_out(0, 5)))
    scored = score_quality(docs, model, keep=("doc_id", "held_out"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out(0, 5))
    model = fit_toxicity(docs, table(spark, folder, "labels").where(~held_out(0, 5)))
    scored = score_toxicity(docs, model, keep=("doc_id", "held_out"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model of six sevenths of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out(2, 7))
    return score_texts(docs, ~F.col("held_out"), keep=("doc_id", "held_out"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The leading uncorrelated components of every embedding, one row for each."""
    rows = table(spark, folder, "embeddings")
    model = fit_whitening(rows)
    if model is None:
        nothing = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {nothing}")
    parts = whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return parts.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained), F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links to others of its label and its group of near-duplicates."""
    return similar_vectors(table(spark, folder, "embeddings"))
