"""Reading the corpus tables and storing intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.config import checkpoint_root

_BITS, _MAP_BITS = 27, 15
_BATCH, _DEFAULT_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", f"{64 << 20}b"
_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of 4 MB, not Spark's 64 MB, unless the session has its own size.

    A task holds a batch several times over, in the JVM and in Python.
    """
    if spark.conf.get(_BATCH) == _DEFAULT_BATCH:
        spark.conf.set(_BATCH, "4m")


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``, by any path that Spark can read."""
    bound_batches(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, release: bool = False) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and a table
    that is used several times is computed once. With ``release`` Spark drops
    the shuffle files of the write when it ends, not when memory runs short.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    conf = df.sparkSession.conf
    before = conf.get(_RELEASE)
    conf.set(_RELEASE, str(release or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        conf.set(_RELEASE, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def may_be_in(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Add ``__maybe``: false only where the row's ``column`` is none of ``keys``, a table of one column.

    The keys set bits in a map of 2**27 bits, which has 16 MB whatever their
    number, so most other rows are told apart without a shuffle.
    """
    def bit(key):
        return F.shiftrightunsigned(F.xxhash64(key), 64 - _BITS)

    place = lambda key: bit(key).bitwiseAND((1 << _MAP_BITS) - 1)
    key = F.col(keys.columns[0])
    maps = keys.select(F.shiftright(bit(key), _MAP_BITS).alias("__map"), place(key).alias("__place")).groupBy("__map").agg(
        F.bitmap_construct_agg("__place").alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", F.shiftright(place(F.col(column)), 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    taken = F.pmod(F.floor(byte / F.pow(F.lit(2), place(F.col(column)).bitwiseAND(7))), F.lit(2)) == 1
    return rows.withColumn("__map", F.shiftright(bit(F.col(column)), _MAP_BITS)).join(F.broadcast(maps), "__map", "left").withColumn(
        "__maybe", F.coalesce(taken, F.lit(False))).drop("__map", "__bits")


def with_matches(rows: DataFrame, key: str, more: DataFrame) -> DataFrame:
    """``rows`` with the other columns of ``more``, which has a row for some keys; null for the rest.

    Only rows that may have a match are shuffled.
    """
    others = [field for field in more.schema if field.name != key]
    marked = may_be_in(rows, key, more.select(key))
    alone = marked.where("not __maybe").select(*rows.columns, *(F.lit(None).cast(f.dataType).alias(f.name) for f in others))
    return alone.union(marked.where("__maybe").join(more, key, "left").select(*rows.columns, *(f.name for f in others)))


def texts(docs: DataFrame) -> DataFrame:
    """(doc_id long, text string) of every row; a null text becomes empty."""
    bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
