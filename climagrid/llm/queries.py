"""The corpus operators over the tables of a folder, with production settings.

Every function takes (spark, tables_dir) and covers all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climagrid.llm import (exact_dedup, fertility, language_id, mixing, packing, personal_data,
                           repeat_index, secret_scan, simhash_dedup, substring_dedup, url_filter)

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 13-word passages of earlier documents."""
    cut = substring_dedup.remove_repeated_passages(_documents(spark, tables_dir), window=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a quarter of the labels is held out of training."""
    docs = _documents(spark, tables_dir)
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    network = language_id.train_network(docs.filter(~held_out))
    return language_id.identify_language(docs, network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mixture in which small sources are seen up to four times."""
    return mixing.mix_sources(_documents(spark, tables_dir)).select(
        "row.doc_id", "row.source", "tokens", "epoch", "position")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without byte strings of 200 that occur twice."""
    cut = repeat_index.remove_repeated_bytes(_documents(spark, tables_dir), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048."""
    return packing.pack_documents(_documents(spark, tables_dir), tokenizer("word_bpe_49k.json"), 2048)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return url_filter.filter_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), URL_RULES)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of identical texts of each document, and which row of it stays."""
    return exact_dedup.exact_duplicates(_documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and tokeniser fertility of each document, and whether it is kept."""
    vocabularies = [tokenizer("piece_bpe_32k.model"), tokenizer("byte_bpe_multi_50k.tiktoken")]
    judged = fertility.quality_rules(_documents(spark, tables_dir), vocabularies)
    return judged.select("doc_id", *fertility.COUNTS, "base_failed", "kept",
                         *fertility.measures_of(len(vocabularies)))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash group of each document."""
    groups = simhash_dedup.simhash_groups(_documents(spark, tables_dir), shingle=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def _of_kind(kind: str) -> Column:
    """How many spans are of this kind."""
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document: counts of the fixed patterns, and all spans."""
    docs = _documents(spark, tables_dir)
    model = secret_scan.train(secret_scan.labelled_strings(secret_scan.sample_words(docs)))
    found = secret_scan.secrets(docs, model)
    count = [_of_kind(kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS]
    basic = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select("doc_id", *count, F.sha2(personal_data.span_text(basic), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in each document: counts of the basic kinds, and all spans."""
    found = personal_data.personal_data(_documents(spark, tables_dir))
    count = [_of_kind(kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    basic = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select("doc_id", *count, F.sha2(personal_data.span_text(basic), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))
