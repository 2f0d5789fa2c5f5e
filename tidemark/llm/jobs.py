"""Corpus jobs over a folder of tables: each reads its table whole and returns one row per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .centroids import cluster_vectors
from .conversation_trie import conversation_paths, conversation_trie, conversation_turns
from .decontamination import benchmark_matches
from .fitting import held_out
from .host_rules import judge_documents
from .language_model import score_texts
from .line_quality import score_quality
from .near_duplicates import near_duplicate_groups
from .packing import pack_documents
from .page_templates import extract_main_text
from .substring_dedup import remove_repeated_passages
from .store import stored
from .token_files import read_token_files, with_token_starts, write_token_files
from .toxicity import score_toxicity
from .url_filters import judge_urls, url_host

#: Sections of the web that are always or never taken, whatever their reputation.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def read_corpus(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier one has, the kept text as a digest."""
    kept = remove_repeated_passages(read_corpus(spark, root))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in its training sequence, its token ids as a checksum."""
    return pack_documents(read_corpus(spark, root)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents as compact files, read them back and return their checksums."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_corpus(spark, root), path)
    found = read_token_files(spark, path).select("part", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return with_token_starts(stored(found)).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near-duplicates; the smallest id of a group is kept."""
    return near_duplicate_groups(read_corpus(spark, root))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page url, by rule or by the reputation of its host."""
    return judge_urls(read_corpus(spark, root, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    return judge_documents(read_corpus(spark, root))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain items of the benchmark table, with the items they contain."""
    return benchmark_matches(read_corpus(spark, root), read_corpus(spark, root, "benchmark"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of good quality for every document, learned from two thirds of the labelled ones."""
    docs, fold = read_corpus(spark, root), held_out(F.col("doc_id"), 3, 1)
    scores = score_quality(docs, docs, read_corpus(spark, root, "labels").where(~fold))
    return scores.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of toxic content for every document, learned from three quarters of the labelled ones."""
    docs, fold = read_corpus(spark, root), held_out(F.col("doc_id"), 4, 2)
    scores = score_toxicity(docs, docs, read_corpus(spark, root, "labels").where(~fold))
    return scores.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log10-probability of every document under a language model of nine tenths of them."""
    return score_texts(read_corpus(spark, root), held_out(F.col("doc_id"), 10, 0))


def shared_beginnings(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct beginning of the conversations, with how many share it and what sharing it saves.

    Conversations come in families of five by id. Each starts with up to eight turns of its family's first.
    """
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9
    turns = conversation_turns(read_corpus(spark, root, "conversations"))
    return conversation_trie(conversation_paths(turns, F.col("conv_id") - F.col("conv_id") % 5, taken))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_corpus(spark, root, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages.withColumn("host", url_host(F.col("url"))))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its cluster and its distance to the centroid."""
    return cluster_vectors(read_corpus(spark, root, "embeddings"))
