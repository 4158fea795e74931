"""The corpus operators applied to the tables of one folder.

Each function takes the session and the folder that holds ``documents``,
``labels``, ``benchmark`` and so on as Parquet, and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.config import work_dir
from courtline.llm import (decontamination, exact_dedup, jaccard_join, language, line_dedup, packing, ranked_search, secrets,
                           sharding, token_files, toxicity)
from courtline.llm.tables import read
from courtline.llm.tokens import tokenizer_file


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without passages that an earlier one holds."""
    return line_dedup.remove_repeated_passages(read(spark, root, "documents")).select("doc_id", "text", "removed_words")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, each of at most 32 MB of text."""
    return sharding.with_shards(read(spark, root, "documents")).select(
        "doc_id", "n_bytes", "shard", "shard_bytes", "shard_docs")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies, letter case aside, and which copy stays."""
    return exact_dedup.exact_duplicates(read(spark, root, "documents"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files, read them back and list every document."""
    path = f"{work_dir(spark, 'token-files')}/ids"
    token_files.write_token_files(read(spark, root, "documents"), tokenizer_file(), path)
    return token_files.read_token_files(spark, path)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return jaccard_join.near_duplicates(read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, root, "documents"), tokenizer_file())


def secret_counts(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, by kind and place."""
    return secrets.secret_counts(read(spark, root, "documents"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, and which."""
    return decontamination.benchmark_matches(read(spark, root, "documents"), read(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = toxicity.toxicity(read(spark, root, "documents"), read(spark, root, "labels").where(~held_out))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out from training."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.identify(docs, docs.where(~held_out))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, with their scores."""
    return ranked_search.search(read(spark, root, "documents"), read(spark, root, "benchmark"))
