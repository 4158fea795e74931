"""Shards of bounded size by extendible hashing.

A document's key is a 64-bit hash, and a shard holds the documents whose keys
start with the same bits. Only a shard that is over its byte limit splits on
another bit, so shards have prefixes of different lengths, and the directory
maps each key to its shard.

The directory is built from byte counts by key prefix, twelve bits a pass; a
further pass looks only at what is still too large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import stored

LIMIT = 32 << 20
STEP = 12
DEPTH = 60


def _key() -> Column:
    """60 bits as text: of the doc_id first, then of the text, for rows that repeat a doc_id."""
    bits = lambda column, n: F.lpad(F.bin(F.shiftrightunsigned(F.xxhash64(column), 64 - n)), n, "0")
    return F.concat(bits("doc_id", 36), bits("text", 24))


def directory(sized: DataFrame, limit: int = LIMIT) -> DataFrame:
    """(cell, cell_bits, shard, shard_bytes, shard_docs) from rows of (key, n_bytes).

    Each cell is a key prefix that belongs to one shard; ``shard`` is the
    shard's own, equally long or shorter prefix.
    """
    rows, found = sized, []
    for bits in range(STEP, DEPTH + 1, STEP):
        cells = stored(rows.groupBy(F.substring("key", 1, bits).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("docs")), "cells")
        prefixes = cells.select("cell", "n_bytes", "docs", F.explode(F.sequence(
            F.lit(bits - STEP + (bits > STEP)), F.lit(bits))).alias("length")).withColumn(
            "shard", F.expr("substring(cell, 1, length)"))
        fits = prefixes.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs"))
        if bits < DEPTH:
            fits = fits.where((F.col("shard_bytes") <= limit) | (F.col("shard_docs") == 1))
        best = prefixes.join(fits, "shard").groupBy("cell").agg(
            F.min_by(F.struct("shard", "shard_bytes", "shard_docs"),
                     F.when(F.col("shard_bytes") <= limit, F.col("length")).otherwise(DEPTH + F.col("length"))).alias("to"))
        placed = stored(cells.select("cell").join(best, "cell", "left"), "directory")
        found.append(placed.where("to is not null").select("cell", F.lit(bits).alias("cell_bits"), "to.*"))
        left = placed.where("to is null").select("cell")
        if left.isEmpty():
            break
        rows = rows.join(left, F.substring("key", 1, bits) == F.col("cell"), "left_semi")
    return reduce(DataFrame.union, found)


def with_shards(docs: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Add n_bytes, shard, shard_bytes and shard_docs to every row of ``docs``.

    ``shard`` is the bit prefix that names the shard; the texts of a shard have
    at most ``limit`` bytes together. A text that is larger by itself has a
    shard of its own, and rows that are equal in doc_id and text stay together.
    Null texts have no bytes. Columns of ``docs`` with one of the added names
    are replaced.
    """
    added = ["n_bytes", "shard", "shard_bytes", "shard_docs"]
    rows = docs.drop(*added).withColumn("__key", _key()).withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    cells = directory(stored(rows.select(F.col("__key").alias("key"), "n_bytes"), "keys"), limit).withColumnsRenamed(
        {"cell": "__cell", "cell_bits": "__bits"})
    depths = [row[0] for row in cells.select("__bits").distinct().collect()]
    parts = [rows.join(cells.where(F.col("__bits") == bits).drop("__bits"), F.substring("__key", 1, bits) == F.col("__cell"))
             for bits in sorted(depths)]
    return reduce(DataFrame.union, parts).drop("__key", "__cell") if parts else rows.drop("__key").selectExpr(
        "*", "'' as shard", "0L as shard_bytes", "0L as shard_docs")


def write_shards(docs: DataFrame, path: str, limit: int = LIMIT) -> None:
    """Write every row of ``docs`` to one folder per shard."""
    with_shards(docs, limit).repartition("shard").write.partitionBy("shard").parquet(path)
