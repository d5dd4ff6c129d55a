"""Named corpus jobs: each takes (spark, data_dir), applies one operator to a whole table and returns
a digest per row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_workspace
from . import (compression, contamination, impact_search, mixing, near_duplicates, pages, preference, sharding, templates,
               tokens)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of all sources takes, with sources weighted 1, 2, 3 in turn."""
    documents, _ = mixing.mix(_table(spark, data_dir, "documents"))
    return documents.select("doc_id", "source", "size", "source_size", "target", "taken")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard (of 40 with nearly equal bytes) and slot of each document."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"), shards=40)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def compression_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts of each document and whether its length's compression limits let it pass."""
    return compression.compression_quality(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, with the items found."""
    marked = contamination.mark_contamination(
        _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"), "found")
    return marked.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), "found.contaminated")


def preference_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from preference pairs of labelled documents.

    A fifth of the documents, by a checksum of their id, is held out from learning.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = preference.train(docs, _table(spark, data_dir, "labels").where(~held_out))
    return preference.score_documents(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= model.accept).cast("int").alias("predicted"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return what the files hold for each."""
    folder = new_workspace(spark, "token-files")
    tokens.write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer_path())
    return tokens.read_token_files(spark, folder)


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles, linked in chains."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), width=4, percent=80)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page and its length in code points."""
    return pages.extract_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without lines that follow a template of many documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return templates.drop_templates(docs)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors, by inner product in whole numbers, of every fiftieth embedding."""
    return impact_search.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
