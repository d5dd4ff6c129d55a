"""Prepare a corpus for training: score, de-duplicate, decontaminate, mix and encode.

STAGES names the steps in order. Each takes (spark, docs, data_dir) and returns a DataFrame; all but the
last return the columns they were given. `run` applies them to the documents table of a folder and writes
each step's result as Parquet, from which the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import contamination, mixing, near_duplicates, preference, tokens
from fleetlens.llm.jobs import tokenizer_path
from fleetlens.llm.text import unused
from fleetlens.session import Scratch, new_workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the preference model learned from the labels table accepts."""
    model = preference.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    score = unused(docs, "score")
    return preference.score_documents(docs, model, score).where(F.col(score) >= model.accept).drop(score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a noticeable share of benchmark passages."""
    found = unused(docs, "found")
    marked = contamination.mark_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), found)
    return marked.where(~F.col(f"{found}.contaminated")).drop(found)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of all documents, described per document."""
    folder = new_workspace(spark, "token-files")
    tokens.write_token_files(docs, folder, tokenizer_path())
    return tokens.read_token_files(spark, folder)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
