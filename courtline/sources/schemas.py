"""Fixed schemas of the raw tables, so scans never infer types."""

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

# Traditional box-score counting stats, in the order the stats service sends them.
TRAD_STATS = ["fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm", "fta", "ft_pct", "oreb",
              "dreb", "reb", "ast", "stl", "blk", "tov", "pf", "pts", "plus_minus"]

# Advanced box-score ratings, in the order the stats service sends them.
ADV_STATS = ["e_off_rating", "off_rating", "e_def_rating", "def_rating", "e_net_rating",
             "net_rating", "ast_pct", "ast_tov", "ast_ratio", "oreb_pct", "dreb_pct", "reb_pct",
             "tm_tov_pct", "efg_pct", "ts_pct", "usg_pct", "e_usg_pct", "e_pace", "pace",
             "pace_per40", "poss", "pie"]


def _fields(*pairs):
    return StructType([StructField(name, kind, True) for name, kind in pairs])


def _doubles(names):
    return [(n, DoubleType()) for n in names]


TEAMS = _fields(("id", LongType()), ("abbreviation", StringType()), ("nickname", StringType()),
                ("city", StringType()), ("full_name", StringType()), ("year_founded", IntegerType()))

GAME_HEADER = _fields(
    ("game_id", StringType()), ("game_date_est", StringType()), ("game_sequence", IntegerType()),
    ("game_status_text", StringType()), ("season", StringType()), ("home_team_id", LongType()),
    ("visitor_team_id", LongType()), ("live_period", IntegerType()),
    ("home_team_wins", IntegerType()), ("home_team_losses", IntegerType()),
    ("fetched_at", TimestampType()))

SERIES_STANDINGS = _fields(
    ("game_id", StringType()), ("home_team_id", LongType()), ("visitor_team_id", LongType()),
    ("game_date_est", StringType()), ("home_team_wins", IntegerType()),
    ("home_team_losses", IntegerType()), ("series_leader", StringType()), ("fetched_at", TimestampType()))

# Points by period: four quarters and up to ten overtimes.
PERIODS = [f"pts_qtr{i}" for i in range(1, 5)] + [f"pts_ot{i}" for i in range(1, 11)]

LINE_SCORE = _fields(
    ("game_id", StringType()), ("team_id", LongType()), ("game_date_est", StringType()),
    ("team_abbreviation", StringType()), ("team_city_name", StringType()), ("team_name", StringType()),
    *[(name, IntegerType()) for name in PERIODS], ("pts", IntegerType()), ("fetched_at", TimestampType()))

PLAYER_BOX_TRAD = _fields(
    ("game_id", StringType()), ("team_id", LongType()), ("team_abbreviation", StringType()),
    ("player_id", LongType()), ("player_name", StringType()), ("start_position", StringType()),
    ("comment", StringType()), ("min", StringType()), *_doubles(TRAD_STATS))

PLAYER_BOX_ADV = _fields(
    ("game_id", StringType()), ("team_id", LongType()), ("player_id", LongType()),
    ("player_name", StringType()), ("min", StringType()), *_doubles(ADV_STATS))

TEAM_BOX_TRAD = _fields(
    ("game_id", StringType()), ("team_id", LongType()), ("team_abbreviation", StringType()),
    ("team_city", StringType()), ("min", StringType()), *_doubles(TRAD_STATS))

TEAM_BOX_ADV = _fields(
    ("game_id", StringType()), ("team_id", LongType()), ("team_name", StringType()),
    *_doubles(ADV_STATS))

PLAYER_INFO = _fields(
    ("person_id", LongType()), ("display_first_last", StringType()), ("birthdate", DateType()),
    ("height", StringType()), ("weight", IntegerType()), ("position", StringType()),
    ("country", StringType()), ("from_year", IntegerType()), ("to_year", IntegerType()))

ROSTER = _fields(("slate_date", DateType()), ("team_id", LongType()), ("player_id", LongType()),
                 ("player", StringType()), ("num", StringType()), ("position", StringType()))

SALARIES = _fields(("id", LongType()), ("slate_date", DateType()),
                   ("roster_position", StringType()), ("name", StringType()),
                   ("salary", IntegerType()), ("avg_points_per_game", DoubleType()),
                   ("game_info", StringType()))

LINEUP_PAGES = _fields(("page_id", LongType()), ("slate_date", DateType()),
                       ("fetched_at", TimestampType()), ("html", StringType()))

EXCLUSIONS = _fields(("slate_date", DateType()), ("scenario_id", LongType()),
                     ("player_name", StringType()))

RAW_TABLES = {
    "teams": TEAMS,
    "game_header": GAME_HEADER,
    "series_standings": SERIES_STANDINGS,
    "line_score": LINE_SCORE,
    "player_box_trad": PLAYER_BOX_TRAD,
    "player_box_adv": PLAYER_BOX_ADV,
    "team_box_trad": TEAM_BOX_TRAD,
    "team_box_adv": TEAM_BOX_ADV,
    "player_info": PLAYER_INFO,
    "roster": ROSTER,
    "salaries": SALARIES,
    "lineup_pages": LINEUP_PAGES,
    "exclusions": EXCLUSIONS,
}

__all__ = ["RAW_TABLES", "TRAD_STATS", "ADV_STATS", "BooleanType"]
