"""Writers: whole tables, season-partitioned tables and dated snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a whole Parquet table, optionally partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table written by this package with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_snapshot(df: DataFrame, path: str, run_date_col: str = "run_date", run_date=None) -> None:
    """Write rows under their run date; a rerun replaces only the dates it contains.

    Uses dynamic partition overwrite, so partitions absent from ``df`` are left alone.
    With ``run_date``, all rows are of that date, and its folder is replaced
    also when there are none.
    """
    if run_date is not None:
        df.drop(run_date_col).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{path}/{run_date_col}={run_date}")
        return
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(run_date_col)
     .parquet(path))


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
