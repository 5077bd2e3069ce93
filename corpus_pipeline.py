"""Turns a table of documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a frame, which is written and read again before the next one.
All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm import line_dedup, mixing, near_duplicates, packing, text_quality
from flightmart.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects; it learns from the folder's labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return docs.where(text_quality.fit_quality(docs, labels).score(F.col("text")) >= text_quality.PASSING)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that many sites share, except where they come first, and documents that have no words left."""
    cleaned = line_dedup.without_spread_lines(docs).where(F.col("text").rlike("[^\\x20\\x09-\\x0D]"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    dropped = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("dropped_id")).hint("merge")
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and drops documents so that every source has its share."""
    return mixing.repeat_by_epochs(docs, mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, packed into sequences."""
    return packing.pack_pieces(packing.token_pieces(docs))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", remove_boilerplate),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of the folder; each stage's result is stored in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus_pipeline")
    return docs
