"""Corpus preparation from raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import benchmark_matches
from tidemark.llm.host_rules import judge_documents
from tidemark.llm.jobs import read_corpus
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.packing import pack_documents
from tidemark.llm.store import stored
from tidemark.llm.substring_dedup import remove_repeated_passages


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a host that mostly does.

    Documents without an id are dropped too, as the stages follow each document by its id.
    """
    return docs.join(judge_documents(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return docs.join(near_duplicate_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go.

    Repeated rows of one document stay as many as they are.
    """
    kept = remove_repeated_passages(docs).where("n_removed < n_words").select("doc_id", "text").dropDuplicates(["doc_id"])
    return (docs.drop("text", "n_chars").join(kept, "doc_id").withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    leaks = stored(benchmark_matches(docs, read_corpus(spark, root, "benchmark")).select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti")


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the packed pieces."""
    docs = read_corpus(spark, root)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
