"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before kept, is written as
Parquet and read again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import decontamination, jaccard_join, line_dedup, packing, toxicity
from courtline.llm.tables import may_be_in, read, stored
from courtline.llm.tokens import tokenizer_file


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__row``, which names a row by its place in its Parquet file.

    It is the same each time the rows are read. Rows that don't come straight
    from such a file are stored first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        return docs.select("*", F.xxhash64(place["file_path"], place["row_index"]).alias("__row"))
    except AnalysisException:
        return _numbered(stored(docs, "numbered"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score doesn't reject."""
    return docs.where(toxicity.scorer(docs, read(spark, sf_dir, "labels"))(F.col("text")) < 0.5)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of earlier documents; full copies, left empty, go."""
    cleaned = line_dedup.remove_repeated_passages(docs)
    return cleaned.where("removed_words = 0 or trim(text) != ''").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the least doc_id, of each near-duplicate group.

    Rows are told apart by their place, so of rows that repeat a doc_id and
    text one stays, and rows without doc_id are compared like all others.
    """
    rows = _numbered(docs)
    near = stored(jaccard_join.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("__row"), "component_id"), "near-duplicates", release=True)
    large = near.where("__row != component_id").select("component_id").distinct()
    members = near.join(large, "component_id").join(rows.select("__row", "doc_id"), "__row")
    kept = members.groupBy("component_id").agg(F.min_by("__row", F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("kept"))
    gone = stored(members.join(kept, "component_id").where("__row != kept").select("__row"), "near-copies", release=True)
    rows = may_be_in(rows, "__row", gone)
    return rows.where("not __maybe").union(rows.where("__maybe").join(gone, "__row", "left_anti").select(*rows.columns)).select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    for search in decontamination.searchers(docs, read(spark, sf_dir, "benchmark")):
        docs = docs.where(F.size(search(F.col("text"))) == 0)
    return docs


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
