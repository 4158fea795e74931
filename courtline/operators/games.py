"""Game-level operators: one header per game, sides, seasons and calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.box import counts_for_modelling, game_date, game_type

GAME_COLUMNS = ["game_id", "game_date", "season_id", "home_team_id", "visitor_team_id",
                "game_type", "live_period", "completed"]


def latest_fetch_per_game(headers: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One header row per game: greatest live_period, then latest fetched_at.

    Written as a grouped ``max`` over a struct that leads with the ordering
    fields, so it runs as a hash aggregate with a map-side partial step and
    breaks remaining ties on the other fields, deterministically.
    """
    carried = ["game_date_est", "season", "home_team_id", "visitor_team_id"] + (extra or [])
    carried = [c for c in dict.fromkeys(carried) if c not in ("live_period", "fetched_at")]
    best = F.max(F.struct("live_period", "fetched_at", *carried)).alias("best")
    return (headers.groupBy("game_id").agg(best)
            .select("game_id", "best.live_period", "best.fetched_at",
                    *[F.col(f"best.{c}").alias(c) for c in carried]))


def game_dimension(headers: DataFrame) -> DataFrame:
    """Typed, classified, deduplicated games with eight columns."""
    g = latest_fetch_per_game(headers)
    return g.select(
        "game_id",
        game_date("game_date_est").alias("game_date"),
        F.col("season").try_cast("int").alias("season_id"),
        "home_team_id", "visitor_team_id",
        game_type("game_id").alias("game_type"),
        "live_period",
        (F.col("live_period") >= 4).alias("completed"),
    )


def exclude_game_types(df: DataFrame, type_col: str = "game_type") -> DataFrame:
    """Drop pre-season and all-star games; unknown and null types stay."""
    return df.where(counts_for_modelling(type_col))


def home_away_sides(games: DataFrame) -> DataFrame:
    """Each game as a home row and an away row with the opponent's id."""
    sides = games.select(
        "game_id", "game_date",
        F.explode(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.lit("home").alias("home_away"),
                     F.col("visitor_team_id").alias("opponent_team_id")),
            F.struct(F.col("visitor_team_id").alias("team_id"), F.lit("away").alias("home_away"),
                     F.col("home_team_id").alias("opponent_team_id")),
        )).alias("side"))
    return sides.select("game_id", "game_date", "side.team_id", "side.home_away",
                        "side.opponent_team_id")


def latest_season(df: DataFrame, season_col: str = "season_id") -> DataFrame:
    """Rows of the greatest season; the scalar subquery is planned as a broadcast of one value."""
    top = df.agg(F.max(season_col).alias("_top_season"))
    return df.join(F.broadcast(top), F.col(season_col) == F.col("_top_season"), "left_semi")


def high_water_mark(headers: DataFrame, lookback_days: int = 5) -> DataFrame:
    """Latest stored game date, the look-back start and the stored game count."""
    return headers.agg(
        F.max(game_date("game_date_est")).alias("latest_game_date"),
        F.count_distinct("game_id").alias("n_stored_games"),
    ).select("latest_game_date",
             F.date_sub("latest_game_date", lookback_days).alias("lookback_start"),
             "n_stored_games")


def date_spine(start: dt.date | str, end: dt.date | str, spark) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"),
                                                      F.lit(end).cast("date"))).alias("day"))


def game_date_spine(headers: DataFrame) -> DataFrame:
    """Every day between the first and last game date, with its distinct game count.

    The bounds come from a global aggregate (one row), the days from
    ``explode(sequence())`` and the counts from a grouped aggregate; the final
    join is on the day key, so no step holds all games in one task.
    """
    dated = headers.select("game_id", game_date("game_date_est").alias("day"))
    bounds = dated.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    counts = dated.groupBy("day").agg(F.count_distinct("game_id").alias("n_games"))
    return (days.join(counts, "day", "left")
            .select("day", F.coalesce("n_games", F.lit(0)).cast("bigint").alias("n_games")))
