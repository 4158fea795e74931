"""Structured Streaming jobs over landed scoreboard and box-score files.

A batch replayed after a failure (Spark re-runs the last uncommitted batch
from the checkpoint) leaves the table as a single run would: completed games
are known from the stream's state and committed by the file sink, box scores
are written to a folder per batch. Both run with
``availableNow``: each start processes what has landed and stops, which is
how a scheduled job consumes a landing folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from courtline.config import ensure_checkpoint_dir
from courtline.functions.box import game_date
from courtline.operators.boxscores import dedupe_by_key

GAME_COLUMNS = ["game_id", "game_date", "season_id", "home_team_id", "visitor_team_id",
                "live_period", "fetched_at"]


def _first_completed(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """A game's completed row with the earliest fetch (ties: greatest live period), once."""
    if state.exists:
        return
    state.update((True,))
    best = None
    for own in rows:
        best = own if best is None else pd.concat([best, own])
        if len(best) > 1:  # Most games have one completed row.
            best = best.sort_values(["fetched_at", "live_period"], ascending=[True, False]).head(1)
    yield best[GAME_COLUMNS]


def store_completed_games(spark: SparkSession, source: str, schema: StructType, table: str,
                          checkpoint: str, files_per_batch: int = 1) -> None:
    """Store each completed game once from scoreboard files landing in ``source``.

    Files are read oldest first. A game's first completed row is appended to
    ``table``; rows of games in progress are dropped before, so they never hide
    a later final row. Which games are stored is known from the stream's own
    state, partitioned by game, so a batch reads nothing of the table. The
    state keeps one flag per game for good, as a game may be fetched again
    years later, and however late a file lands, its games count. A replayed
    batch is committed to the table once.
    """
    ensure_checkpoint_dir(spark)
    done = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
            .where("live_period >= 4")
            .select("game_id", game_date("game_date_est").alias("game_date"), F.col("season").try_cast("int").alias("season_id"),
                    "home_team_id", "visitor_team_id", "live_period", "fetched_at"))
    first = done.groupBy("game_id").applyInPandasWithState(_first_completed, done.schema, "stored boolean", "append",
                                                           GroupStateTimeout.NoTimeout)
    query = (first.writeStream.format("parquet").option("path", table)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def upsert_box_scores(spark: SparkSession, source: str, schema: StructType, table: str,
                      checkpoint: str, keys: list[str], files_per_batch: int = 1) -> None:
    """Add box-score files landing in ``source`` to ``table``, of which :func:`current_box_scores` reads one row per key.

    Each batch is written to a folder of its own, named by its number, so what
    it writes doesn't grow with the table and no stored row is ever replaced.
    A batch that was stopped or is replayed writes its own folder anew.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        dedupe_by_key(batch.select(*schema.fieldNames()), keys).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    query = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source).writeStream.foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_box_scores(spark: SparkSession, table: str, schema: StructType, keys: list[str]) -> DataFrame:
    """One row per key over all batches: the copy with most values present, then greatest values.

    The choice doesn't depend on the order in which copies arrived.
    """
    return dedupe_by_key(spark.read.schema(schema).parquet(table).select(*schema.fieldNames()), keys)


def compact_box_scores(spark: SparkSession, table: str, to: str, schema: StructType, keys: list[str]) -> None:
    """Merge all batches by key into the new table ``to``, which later batches can go on from.

    The merged rows come before every batch number, so a replayed batch never
    replaces them.
    """
    current_box_scores(spark, table, schema, keys).write.parquet(f"{to}/batch=-1")
