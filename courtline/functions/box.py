"""Box-score column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring weights of the contest: points, made threes, rebounds, assists,
# steals, blocks and turnovers. No bonuses.
FANTASY_WEIGHTS = [("pts", 1.0), ("fg3m", 0.5), ("reb", 1.25), ("ast", 1.5),
                   ("stl", 2.0), ("blk", 2.0), ("tov", -0.5)]

# Game type by the first three characters of the game id.
GAME_TYPES = [("001", "Pre-Season"), ("002", "Regular Season"), ("003", "All Star"),
              ("004", "Post Season"), ("005", "Play-In Tournament")]
UNKNOWN_GAME_TYPE = "unknown"

# Game types left out of modelling: pre-season and all-star games.
EXCLUDED_GAME_TYPES = ["Pre-Season", "All Star"]

_CLOCK = r"^([0-9]+)(\.000000)?:([0-9]{2})\z"
_WHOLE_MINUTES = r"^[0-9]+\z"


def fantasy_points(prefix: str = "") -> Column:
    """pts + 0.5 fg3m + 1.25 reb + 1.5 ast + 2 stl + 2 blk - 0.5 tov; null if any input is null."""
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    return (c("pts") + c("fg3m") * 0.5 + c("reb") * 1.25 + c("ast") * 1.5
            + c("stl") * 2.0 + c("blk") * 2.0 - c("tov") * 0.5)


def seconds_played(minutes: Column | str) -> Column:
    """Minutes text to seconds.

    ``m:ss`` and ``m.000000:ss`` give 60m + ss, digits only give 60m, null gives 0 (the
    player did not play) and any other text, or more seconds than an int
    holds, gives null.
    """
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    clock_min = F.regexp_extract(m, _CLOCK, 1).try_cast("int")
    clock_sec = F.regexp_extract(m, _CLOCK, 3).try_cast("int")
    return (F.when(m.isNull(), F.lit(0))
            .when(m.rlike(_CLOCK), F.try_add(F.try_multiply(clock_min, F.lit(60)), clock_sec))
            .when(m.rlike(_WHOLE_MINUTES), F.try_multiply(m.try_cast("int"), F.lit(60)))
            .otherwise(F.lit(None).cast("int")))


def minutes_format_ok(minutes: Column | str) -> Column:
    """True when non-null minutes text has one of the accepted forms."""
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    return m.rlike(_CLOCK) | m.rlike(_WHOLE_MINUTES)


def game_type(game_id: Column | str) -> Column:
    gid = F.col(game_id) if isinstance(game_id, str) else game_id
    prefix = F.substring(gid, 1, 3)
    expr = F
    for code, label in GAME_TYPES:
        expr = expr.when(prefix == code, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_GAME_TYPE))


def counts_for_modelling(game_type_col: Column | str) -> Column:
    """True unless the game type is excluded; unknown and null types are kept."""
    gt = F.col(game_type_col) if isinstance(game_type_col, str) else game_type_col
    return ~F.coalesce(gt.isin(EXCLUDED_GAME_TYPES), F.lit(False))


def game_date(date_text: Column | str = "game_date_est") -> Column:
    """Date part of the scoreboard's ``YYYY-MM-DDT00:00:00`` text."""
    t = F.col(date_text) if isinstance(date_text, str) else date_text
    return F.to_date(F.substring(t, 1, 10))


def is_starter(start_position: Column | str = "start_position") -> Column:
    """A starter has a non-empty start position."""
    sp = F.col(start_position) if isinstance(start_position, str) else start_position
    return F.when(sp == "", F.lit(False)).otherwise(F.lit(True))
