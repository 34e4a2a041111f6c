"""Whole jobs over the tables of a data folder; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.llm import toxicity
from flightlens.llm.contamination import find_contamination
from flightlens.llm.html_text import extract_text
from flightlens.llm.near_duplicates import near_duplicate_groups
from flightlens.llm.packing import pack_pieces, token_pieces
from flightlens.llm.quality_ledger import SPACES, passes, quality_ledger
from flightlens.llm.repeated_passages import remove_repeated_passages
from flightlens.llm.source_mix import mix_sources
from flightlens.llm.url_rules import judge_urls
from flightlens.llm.whitening import whiten_embeddings
from flightlens.plans.common import table

#: Hosts and paths that the crawl blocks or allows; the longest fitting rule decides.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

#: Documents that score this much or more count as toxic.
TOXIC_FROM = 0.3


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, the rule that decides about it, and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, its failed rules and the verdict of the current policy."""
    ledger = quality_ledger(table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~passes("v1")).alias("base_failed"),
        passes("v2").alias("kept"), "failed_rules",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies by two-word shingles, and whether it is the one to keep."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), words=2)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    cleaned = remove_repeated_passages(table(spark, data_dir, "documents"))
    words = F.filter(F.split(F.coalesce("text", F.lit("")), SPACES), lambda word: word != "")
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def vocabulary_file() -> str:
    """The byte-level BPE ranks in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences of 2,048 tokens."""
    return pack_pieces(token_pieces(table(spark, data_dir, "documents"), vocabulary_file()))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    return find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(table(spark, data_dir, "pages"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and verdict, learned from three quarters of the labels."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = toxicity.learn(documents, labels.where(~toxicity.is_held_out(F.col("doc_id"))))
    return toxicity.score_documents(documents, model).select(
        "doc_id",
        toxicity.is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix takes each document, with sources weighing 1, 2, 3, 1 and so on in the order of their names."""
    documents = table(spark, data_dir, "documents")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # over one row per source
    weights = documents.select("source").distinct().withColumn("weight", (number - 1) % 3 + 1)
    return mix_sources(documents, weights)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whiten_embeddings(table(spark, data_dir, "embeddings"))
