"""Scans of the raw tables under a root folder.

A table ``name`` lives at ``{root}/{name}.parquet``: a single file or a folder
of part files (possibly partitioned). It is read with its fixed schema so the
scan needs no inference and column pruning and filter pushdown reach Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.sources.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def scan_dataset(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read every Parquet file under a prefix as one table."""
    reader = spark.read.option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class Tables:
    """Lazy access to the raw tables of one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def scan_snapshot(spark: SparkSession, path: str, run_date, schema=None) -> DataFrame:
    """One dated snapshot of a table written with ``sinks.write_snapshot``.

    The filter on the ``run_date`` partition column prunes every other
    date's folder, so only that snapshot's files are read.
    """
    from pyspark.sql import functions as F
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).where(F.col("run_date") == F.lit(run_date).cast("date"))
