"""Prepares a document table for training: filter, deduplicate, decontaminate and pack.

``run(spark, folder)`` applies the stages to ``<folder>/documents.parquet``.
Each stage's result is written to the shared checkpoint folder and read back
as the next one's input. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancekit.llm.decontamination import drop_leaks
from stancekit.llm.line_dedup import drop_shared_lines
from stancekit.llm.near_dedup import keep_one_of_each
from stancekit.llm.packing import pack_documents
from stancekit.llm.quality_rules import keep_good_documents
from stancekit.llm.storage import stored
from stancekit.llm.token_ids import tokenizer_path


def filter_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good_documents(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents share from all texts."""
    return drop_shared_lines(docs, counts=False).select(*[F.col(f"`{c}`") for c in docs.columns])


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the evaluation set."""
    return drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", filter_by_rules),
    ("line dedup", remove_shared_lines),
    ("near dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the document table of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
