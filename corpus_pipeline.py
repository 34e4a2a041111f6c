"""Prepares a corpus for training: five stages, each on all that the one before it kept.

A data folder holds the Parquet tables ``documents`` (doc_id, text and others), ``labels`` and
``benchmark``. The stages before the last return documents with the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import toxicity
from flightlens.llm.contamination import find_contamination
from flightlens.llm.jobs import TOXIC_FROM, vocabulary_file
from flightlens.llm.near_duplicates import near_duplicate_groups
from flightlens.llm.packing import pack_pieces, token_pieces
from flightlens.llm.repeated_passages import remove_repeated_passages
from flightlens.llm.storage import stored
from flightlens.plans.common import table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from all labels doesn't take for toxic."""
    scores = toxicity.score_documents(docs, toxicity.learn(docs, table(spark, sf_dir, "labels")))
    return docs.join(stored(scores.where(F.col("score") >= TOXIC_FROM).select("doc_id"), "toxic"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    copies = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(stored(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words and more that an earlier document holds."""
    cleaned = remove_repeated_passages(docs).where("n_removed > 0").select("doc_id", F.col("text").alias("_cleaned"))
    columns = {"text": F.coalesce("_cleaned", "text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.coalesce(F.length("_cleaned").cast(docs.schema["n_chars"].dataType), "n_chars")
    return docs.join(stored(cleaned, "cleaned"), "doc_id", "left").withColumns(columns).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_contamination(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces with their places in training sequences."""
    return pack_pieces(token_pieces(docs, vocabulary_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
