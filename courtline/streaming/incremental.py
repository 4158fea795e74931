"""Incremental load of newly completed games.

A run looks back five days from the latest stored game date (late final
scores arrive days after the game) up to the run date, keeps completed games
not stored yet, writes their box scores first and their headers last: a
header is the marker that a game is loaded, so a run that fails in between
retries the game next time instead of losing its box scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.config import ensure_checkpoint_dir
from courtline.functions.box import game_date
from courtline.sources.sinks import append_table

LOOKBACK_DAYS = 5


def new_completed_games(stored: DataFrame, incoming: DataFrame, run_date: dt.date | str,
                        lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Completed incoming games in the look-back window that are not stored yet.

    One row per game from its completed incoming row with the greatest
    live period, then the latest fetch. With nothing stored, every completed
    game up to the run date counts. The latest stored date is a one-row
    aggregate joined back with a broadcast.
    """
    latest = stored.agg(F.max(game_date("game_date_est")).alias("_latest"))
    rows = (incoming.where(F.col("live_period") >= 4)
            .withColumn("game_date", game_date("game_date_est"))
            .withColumn("_one", F.lit(1))
            .join(F.broadcast(latest.withColumn("_one", F.lit(1))), "_one").drop("_one"))
    window_start = F.coalesce(F.date_sub("_latest", lookback_days), F.col("game_date"))
    in_window = rows.where((F.col("game_date") >= window_start)
                           & (F.col("game_date") <= F.lit(run_date).cast("date")))
    # Every stored id counts (copies of a game can disagree on its date); only
    # the game_id column of the stored headers is read.
    unseen = in_window.join(stored.select("game_id").distinct(), "game_id", "left_anti")
    best = unseen.groupBy("game_id").agg(F.max(F.struct(
        "live_period", "fetched_at", "game_date", "season", "home_team_id", "visitor_team_id",
        "game_date_est", "game_sequence", "game_status_text", "home_team_wins",
        "home_team_losses")).alias("b"))
    return best.select("game_id", "b.*")


def load_increment(stored: DataFrame, incoming: DataFrame, incoming_box: DataFrame | None,
                   run_date, header_path: str, box_path: str | None = None,
                   lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Append box scores of newly completed games, then their headers; return the new games.

    Returns (game_id, game_date, season_id, home_team_id, visitor_team_id,
    live_period). The new games are checkpointed before anything is appended:
    ``stored`` may read the very table being appended to, and the result must
    not change once the headers are written.
    """
    ensure_checkpoint_dir(stored.sparkSession)
    games = new_completed_games(stored, incoming, run_date, lookback_days).checkpoint()
    if incoming_box is not None and box_path is not None:
        append_table(incoming_box.join(games.select("game_id"), "game_id", "left_semi"), box_path)
    header_cols = [c for c in stored.columns]
    append_table(games.select(*header_cols), header_path)
    return games.select("game_id", "game_date", F.col("season").try_cast("int").alias("season_id"),
                        "home_team_id", "visitor_team_id", "live_period")
