"""The corpus operators as ready jobs on the tables of a folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesatlas.llm import (
    embedding_dedup,
    fill_in_middle,
    filter_audit,
    quality_network,
    quality_rules,
    sampled_encoding,
    sharding,
    simhash_dedup,
    source_mixing,
    substring_dedup,
    token_counts,
    url_templates,
    web_archives,
)
from salesatlas.llm.pieces import unigram_model

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SHARDS = [f"shard-{i:03d}" for i in range(128)]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(path: str | None = None) -> bytes:
    """The unigram model made of the merge-based model ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return unigram_model(file.read())


def sampled_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled encodings of every document."""
    return sampled_encoding.sample_encodings(table(spark, folder, "documents"), tokenizer(), k=2)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all page urls. A page is good if the document that its url names by number is."""
    pages = table(spark, folder, "pages")
    number = F.regexp_extract(url_templates.path_of(F.col("url")), r"/([0-9]{1,18})(?:\.\w+)?/?$", 1)
    known = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("good"))
    labels = pages.select(F.col("page_id").alias("id"), number.try_cast("long").alias("doc_id"))
    return url_templates.judge_urls(pages, URL_RULES, labels.join(known, "doc_id").select("id", "good"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with all sources at equal shares."""
    return source_mixing.mix(table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents on 128 shards."""
    return sharding.sharded(table(spark, folder, "documents"), SHARDS)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer())


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal embeddings."""
    return embedding_dedup.similar_vectors(table(spark, folder, "embeddings"))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages that others hold already."""
    return substring_dedup.without_repeated_passages(table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    docs = table(spark, folder, "documents")
    return quality_rules.judge(docs, quality_rules.train(docs, table(spark, folder, "labels")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document. A third of the labels is held out to measure it."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = quality_network.train(docs, labels.where(~held_out))
    scores = quality_network.score(docs, network)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-copies of every document."""
    return simhash_dedup.near_copies(table(spark, folder, "documents"), shingle=4, radius=4)


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged to fill in its middle, with digests of the result and of the text rebuilt from it."""
    found = fill_in_middle.fill_in_middle(table(spark, folder, "documents"))
    original = fill_in_middle.restored(F.col("output"), F.col("form"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(original, 256).alias("restored_sha256"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record as read back from the archives that hold all pages."""
    archives = web_archives.write_archives(table(spark, folder, "pages"))
    return web_archives.archived_pages(web_archives.read_archives(archives))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove at each step of every order, for each source."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))
