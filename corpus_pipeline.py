"""A training corpus from raw documents, stage by stage.

``run(spark, folder)`` takes the tables ``documents`` and ``labels`` of a
folder through ``STAGES``. Each stage gets the documents that the one before it
kept, and its result is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesatlas.llm import jobs, quality_network, sampled_encoding, simhash_dedup, source_mixing, substring_dedup
from salesatlas.llm.shared import written


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality network accepts."""
    return quality_network.accepted(docs, quality_network.train(docs, jobs.table(spark, folder, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash_dedup.without_near_copies(docs, shingle=4, radius=4).select(docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages that others hold already; those of which nothing is left go."""
    found = substring_dedup.without_repeated_passages(docs)
    left = found.where((F.col("removed_bytes") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with all sources at equal shares."""
    return source_mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sampled encoding of every document; the copies that mixing made get different ones."""
    return sampled_encoding.copies_encoded(docs, jobs.tokenizer())


STAGES = [
    ("quality classifier", good_documents),
    ("near-copies", one_of_each),
    ("repeated passages", new_passages),
    ("source mixing", mixed),
    ("sampled encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded corpus made of the table ``documents`` in ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder))
    return docs
