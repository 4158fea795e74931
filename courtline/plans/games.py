"""Jobs over the scoreboard: the game table, sides, seasons, calendars and load state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.config import work_dir
from courtline.functions.box import game_date, game_type
from courtline.functions.calendar import date_parts
from courtline.operators import games as ops
from courtline.operators.boxscores import orphan_box_scores as orphan_rows
from courtline.plans.sql_parts import GAME_TYPE, ONE_HEADER
from courtline.sources.sinks import read_back, write_snapshot, write_table
from courtline.sources.tables import read_table


def game_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The game table, written partitioned by season and read back.

    Writing the table cuts the lineage for the jobs that read it and lets
    later scans prune whole seasons.
    """
    games = ops.game_dimension(read_table(spark, root, "game_header"))
    path = f"{work_dir(spark, 'games')}/game_dimension"
    write_table(games, path, partition_by=["season_id"])
    return read_back(spark, path, games)


GAME_DIMENSION_SQL = f"""with {ONE_HEADER}
select game_id, cast(substr(game_date_est, 1, 10) as date) as game_date,
       cast(season as int) as season_id, home_team_id, visitor_team_id,
       {GAME_TYPE} as game_type, live_period, live_period >= 4 as completed
from one_header"""


def exclude_game_types(spark: SparkSession, root: str) -> DataFrame:
    """Games whose type counts for modelling: pre-season and all-star dropped."""
    ids = read_table(spark, root, "game_header").select("game_id").distinct()
    typed = ids.withColumn("game_type", game_type("game_id"))
    return ops.exclude_game_types(typed)


EXCLUDE_GAME_TYPES_SQL = f"""select distinct game_id, {GAME_TYPE} as game_type
from game_header where substr(game_id, 1, 3) not in ('001', '003')"""


def home_away_sides(spark: SparkSession, root: str) -> DataFrame:
    """Each game as one home and one away team row."""
    games = ops.game_dimension(read_table(spark, root, "game_header"))
    return ops.home_away_sides(games)


HOME_AWAY_SIDES_SQL = f"""with {ONE_HEADER}
select game_id, cast(substr(game_date_est, 1, 10) as date) as game_date, home_team_id as team_id,
       'home' as home_away, visitor_team_id as opponent_team_id from one_header
union all
select game_id, cast(substr(game_date_est, 1, 10) as date), visitor_team_id, 'away', home_team_id
from one_header"""


def latest_season_games(spark: SparkSession, root: str) -> DataFrame:
    """Games of the greatest season present."""
    h = read_table(spark, root, "game_header").select(
        "game_id", F.col("season").try_cast("int").alias("season_id"),
        game_date("game_date_est").alias("game_date"))
    current = ops.latest_season(h, "season_id")
    return current.groupBy("game_id").agg(F.max("season_id").alias("season_id"),
                                          F.max("game_date").alias("game_date"))


LATEST_SEASON_GAMES_SQL = """select game_id, max(cast(season as int)) as season_id,
       max(cast(substr(game_date_est, 1, 10) as date)) as game_date
from game_header
where cast(season as int) = (select max(cast(season as int)) from game_header)
group by game_id"""


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored game date, look-back start and stored game count."""
    return ops.high_water_mark(read_table(spark, root, "game_header"))


HIGH_WATER_MARK_SQL = """select max(cast(substr(game_date_est, 1, 10) as date)) as latest_game_date,
       cast(max(cast(substr(game_date_est, 1, 10) as date)) - interval 5 day as date) as lookback_start,
       count(distinct game_id) as n_stored_games
from game_header"""


def game_date_spine(spark: SparkSession, root: str) -> DataFrame:
    """One work item per calendar day between the first and last game date."""
    return ops.game_date_spine(read_table(spark, root, "game_header"))


GAME_DATE_SPINE_SQL = """with d as (select game_id, cast(substr(game_date_est, 1, 10) as date) as day
           from game_header),
days as (select cast(unnest(generate_series(min(day), max(day), interval 1 day)) as date) as day
         from d)
select days.day, count(distinct d.game_id) as n_games
from days left join d using (day) group by days.day"""


def date_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of every distinct game date."""
    days = (read_table(spark, root, "game_header")
            .select(game_date("game_date_est").alias("game_date")).distinct())
    return days.select("game_date", *[c.alias(n) for n, c in date_parts("game_date").items()])


DATE_FEATURES_SQL = """with d as (select distinct cast(substr(game_date_est, 1, 10) as date) as game_date
           from game_header)
select game_date, isodow(game_date) - 1 as weekday, dayofyear(game_date) as day_of_year,
       (year(game_date) % 4 = 0 and year(game_date) % 100 <> 0) or year(game_date) % 400 = 0
         as leap_year,
       quarter(game_date) as quarter, weekofyear(game_date) as iso_week, year(game_date) as year
from d"""


def orphan_box_scores(spark: SparkSession, root: str) -> DataFrame:
    """Box-score games with no scoreboard header."""
    return orphan_rows(read_table(spark, root, "player_box_trad"),
                       read_table(spark, root, "team_box_trad"),
                       read_table(spark, root, "game_header"))


ORPHAN_BOX_SCORES_SQL = """with p as (select game_id, count(*) as player_rows from player_box_trad group by 1),
t as (select game_id, count(*) as team_rows from team_box_trad group by 1)
select game_id, coalesce(player_rows, 0) as player_rows, coalesce(team_rows, 0) as team_rows
from p full join t using (game_id)
where game_id not in (select game_id from game_header)"""


def dated_snapshot_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the games of each date under its run date, rerun every date, and read back.

    Each run overwrites only its own ``run_date`` partition (dynamic partition
    overwrite), so reruns neither double rows nor touch other dates. All dates
    of one pass go out in a single write job, which is what a backfill of many
    run dates does; the second pass replays them.
    """
    games = ops.game_dimension(read_table(spark, root, "game_header"))
    snap = games.select(F.col("game_date").alias("run_date"), "game_id", "home_team_id",
                        "visitor_team_id", "live_period")
    path = f"{work_dir(spark, 'snapshots')}/games"
    write_snapshot(snap, path)
    write_snapshot(snap, path)
    latest = snap.agg(F.max("run_date").alias("run_date"))
    write_snapshot(snap.join(latest, "run_date", "left_semi"), path)
    return read_back(spark, path, snap)


DATED_SNAPSHOT_WRITE_SQL = f"""with {ONE_HEADER}
select cast(substr(game_date_est, 1, 10) as date) as run_date, game_id, home_team_id,
       visitor_team_id, live_period
from one_header"""

__all__ = ["game_dimension", "exclude_game_types", "home_away_sides", "latest_season_games",
           "high_water_mark", "game_date_spine", "date_features", "orphan_box_scores",
           "dated_snapshot_write", "write_table"]
