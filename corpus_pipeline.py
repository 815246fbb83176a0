"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  Its result is written as
Parquet and read again as the next one's ``docs``, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climagrid.llm import exact_dedup, language_id, mixing, packing, simhash_dedup
from climagrid.llm.queries import tokenizer
from climagrid.session import run_dir


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a clear language; those without text or letters go."""
    return language_id.keep_identified(docs, *language_id.train_with_least_score(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash_dedup.drop_near_duplicates(docs, shingle=4, max_distance=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, those of small sources up to four times."""
    return mixing.mix_sources(docs).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), 2048)


STAGES = [
    ("language", identified),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_fingerprints),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
