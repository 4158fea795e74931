"""Box-score assembly: deduplicated, typed and classified player and team games.

Repeated copies are collapsed by an aggregate whose partial step runs before
the shuffle, so even a key with a great many copies sends one row per task
across the network. The join to the game dimension is by ``game_id``: Spark
broadcasts the dimension when it is small and sort-merge joins it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.config import ensure_checkpoint_dir
from courtline.functions.box import (counts_for_modelling, fantasy_points, game_type,
                                     is_starter, minutes_format_ok, seconds_played)
from courtline.operators.games import game_dimension, home_away_sides
from courtline.operators.windows import ORDER, TEAM_SERIES, bounded_windows
from courtline.sources.schemas import ADV_STATS, PERIODS, TRAD_STATS


def dedupe_by_key(df: DataFrame, keys: list[str], choice: list[str] | None = None) -> DataFrame:
    """One row per key, the same on every run.

    Exact repeats collapse. When copies of a key differ, the copy with the
    most non-null ``choice`` values wins (all columns when ``choice`` is not
    given), then the greatest values of those columns and then of the rest,
    in column order. A fetch that lost its minutes never hides a complete one,
    and reruns and retries give the same table.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(keys)
    first = [c for c in others if choice is None or c in choice]
    rest = [c for c in others if c not in first]
    filled = sum((F.col(c).isNotNull().cast("int") for c in first), F.lit(0))
    best = F.max(F.struct(filled.alias("_filled"), *[F.col(c) for c in first + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])


def exclude_records(df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Drop rows listed in a corrections table, matched on all of its columns."""
    return df.join(corrections, corrections.columns, "left_anti")


# Columns that decide which copy of a repeated player box-score row is kept:
# the minutes and the counting stats of the fantasy score. Choosing by these
# alone lets each job read only the columns it uses.
CHOICE_COLUMNS = ["min", "pts", "fg3m", "reb", "ast", "stl", "blk", "tov"]
PLAYER_KEYS = ["game_id", "player_id"]


def player_rows(trad: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct (game_id, player_id) rows of the traditional player box score.

    With ``columns`` only those (plus the keys and the copy-choice columns)
    are read, so the scan is pruned to what the job uses.
    """
    if columns is not None:
        wanted = set(PLAYER_KEYS) | set(CHOICE_COLUMNS) | set(columns)
        trad = trad.select(*[c for c in trad.columns if c in wanted])
    return dedupe_by_key(trad, PLAYER_KEYS, CHOICE_COLUMNS)


def with_header(rows: DataFrame, games: DataFrame, how: str = "inner") -> DataFrame:
    """Attach game date, season, sides and type from the game dimension."""
    g = games.select("game_id", "game_date", "season_id", "game_type", "home_team_id",
                     "visitor_team_id")
    return rows.join(g, "game_id", how)


def current_season_rows(box: DataFrame, headers: DataFrame, played: bool = True,
                        modelling_only: bool = True) -> DataFrame:
    """Box-score rows of the greatest season that has any, before they are deduplicated or joined.

    The season is found from the columns game_id and min alone; the wide scan
    then keeps only that season's games. With ``played`` a season counts from
    its first row with playing time.
    """
    games = game_dimension(headers)
    if modelling_only:
        games = games.where(counts_for_modelling("game_type"))
    games = games.select("game_id", "season_id")
    held = box.select("game_id", "min") if played else box.select("game_id")
    held = held.where(seconds_played("min") > 0) if played else held
    top = games.join(held.select("game_id"), "game_id", "left_semi").agg(F.max("season_id").alias("season_id"))
    return box.join(games.join(F.broadcast(top), "season_id", "left_semi"), "game_id", "left_semi")


def player_games(trad: DataFrame, headers: DataFrame, stats: list[str] | None = None,
                 extra: list[str] | None = None, modelling_only: bool = True) -> DataFrame:
    """Distinct player games with a header, played or not.

    With ``modelling_only`` pre-season and all-star games are dropped. Carries
    ``seconds_played``, ``fp``, ``is_starter``, the requested raw stats and any
    ``extra`` raw columns.
    """
    needed = {"pts", "fg3m", "reb", "ast", "stl", "blk", "tov"} | set(stats or [])
    cols = ["game_id", "team_id", "player_id", "player_name", "start_position", "min"]
    cols += [c for c in (extra or []) if c not in cols]
    base = player_rows(trad, [*cols, *sorted(needed - set(cols))]).select(
        *cols, *sorted(needed - set(cols)))
    rows = with_header(base, game_dimension(headers))
    if modelling_only:
        rows = rows.where(counts_for_modelling("game_type"))
    return (rows.withColumn("seconds_played", seconds_played("min"))
            .withColumn("fp", fantasy_points())
            .withColumn("is_starter", is_starter("start_position")))


def played_player_games(trad: DataFrame, headers: DataFrame, min_seconds: int = 0,
                        stats: list[str] | None = None, extra: list[str] | None = None,
                        modelling_only: bool = True) -> DataFrame:
    """Played player games: distinct keys with a header, seconds > min_seconds.

    With ``modelling_only`` (the default) only game types that count for
    modelling are kept.
    """
    rows = player_games(trad, headers, stats, extra, modelling_only)
    return rows.where(F.col("seconds_played") > min_seconds)


def team_games(trad: DataFrame, headers: DataFrame, adv: DataFrame | None = None,
               stats: list[str] | None = None) -> DataFrame:
    """Distinct team games with a header and a modelling game type, with team fp."""
    needed = {"pts", "fg3m", "reb", "ast", "stl", "blk", "tov"} | set(stats or [])
    base = dedupe_by_key(trad, ["game_id", "team_id"]).select(
        "game_id", "team_id", "min", *sorted(needed & set(TRAD_STATS)))
    rows = with_header(base, game_dimension(headers)).where(counts_for_modelling("game_type"))
    if adv is not None:
        adv_cols = sorted(needed & set(ADV_STATS))
        adv_one = dedupe_by_key(adv, ["game_id", "team_id"]).select("game_id", "team_id", *adv_cols)
        rows = rows.join(adv_one, ["game_id", "team_id"], "left")
    return (rows.withColumn("seconds_played", seconds_played("min"))
            .withColumn("fp", fantasy_points()))


def player_game_box(trad: DataFrame, adv: DataFrame, info: DataFrame,
                    headers: DataFrame) -> DataFrame:
    """Full player box score per game, with profile and game attributes.

    Rows whose game has no header are kept with null date and season; pre-season
    and all-star games are dropped.
    """
    base = player_rows(trad)
    adv_one = dedupe_by_key(adv, ["game_id", "player_id", "team_id"]).select(
        "game_id", "player_id", "team_id", F.col("min").alias("min_adv"), *ADV_STATS)
    prof = (info.select(F.col("person_id").alias("player_id"), "height", "position")
            .dropDuplicates(["player_id"]))
    games = game_dimension(headers)
    rows = (with_header(base, games, "left")
            .join(adv_one, ["game_id", "player_id", "team_id"], "left")
            .join(prof, "player_id", "left"))
    rows = rows.withColumn("game_type", game_type("game_id"))
    return (rows.where(counts_for_modelling("game_type"))
            .select("game_id", "game_date", "season_id", "game_type", "team_id",
                    F.when(F.col("team_id") == F.col("home_team_id"), F.lit("home"))
                    .otherwise(F.lit("away")).alias("home_away"),
                    "player_id", "player_name", "position", "height",
                    is_starter("start_position").alias("is_starter"),
                    seconds_played("min").alias("seconds_played"),
                    "start_position", "min", *TRAD_STATS,
                    fantasy_points().alias("fp"), *ADV_STATS))


def team_game_box(trad: DataFrame, adv: DataFrame, headers: DataFrame) -> DataFrame:
    """Full team box score per game with ratings, side, type and season."""
    base = dedupe_by_key(trad, ["game_id", "team_id"])
    adv_one = dedupe_by_key(adv, ["game_id", "team_id"]).select("game_id", "team_id", *ADV_STATS)
    games = game_dimension(headers)
    rows = (with_header(base, games, "left")
            .join(adv_one, ["game_id", "team_id"], "left")
            .withColumn("game_type", game_type("game_id")))
    return (rows.where(counts_for_modelling("game_type"))
            .select("game_id", "game_date", "season_id", "game_type", "team_id",
                    F.when(F.col("home_team_id").isNull(), F.lit(None).cast("string"))
                    .when(F.col("team_id") == F.col("home_team_id"), F.lit("home"))
                    .otherwise(F.lit("away")).alias("home_away"),
                    seconds_played("min").alias("seconds_played"),
                    *TRAD_STATS, fantasy_points().alias("fp"), *ADV_STATS))


def team_games_with_opponent(team_rows: DataFrame, cols: list[str]) -> DataFrame:
    """Pair each team game with the other team's row of the same game.

    An inner self-join on ``game_id`` with ``team_id <>`` as a residual
    condition; a game with one team row yields nothing. Opponent columns get
    the ``_opposing`` suffix.
    """
    other = team_rows.select("game_id", F.col("team_id").alias("team_id_opposing"),
                             *[F.col(c).alias(f"{c}_opposing") for c in cols])
    return team_rows.join(other, (team_rows["game_id"] == other["game_id"])
                          & (team_rows["team_id"] != other["team_id_opposing"]), "inner"
                          ).drop(other["game_id"])


def orphan_box_scores(player_trad: DataFrame, team_trad: DataFrame,
                      headers: DataFrame) -> DataFrame:
    """Box-score games with no scoreboard header, with their raw row counts."""
    p = player_trad.groupBy("game_id").agg(F.count(F.lit(1)).alias("player_rows"))
    t = team_trad.groupBy("game_id").agg(F.count(F.lit(1)).alias("team_rows"))
    ids = headers.select("game_id").distinct()
    both = p.join(t, "game_id", "full")
    return (both.join(ids, "game_id", "left_anti")
            .select("game_id", F.coalesce("player_rows", F.lit(0)).cast("bigint").alias("player_rows"),
                    F.coalesce("team_rows", F.lit(0)).cast("bigint").alias("team_rows")))


def quality_summary(df: DataFrame, table_name: str, keys: list[str],
                    header_ids: DataFrame) -> DataFrame:
    """Rows, repeated keys, null and unparseable minutes, and headerless rows of one table.

    One global aggregate: the distinct key count is planned as an expand plus
    two hash aggregates, so no task sees all rows of the table.
    """
    flagged = df.select(*keys, "min").join(
        header_ids.select("game_id").distinct().withColumn("_has_header", F.lit(True)),
        "game_id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(*keys).alias("n_keys"),
        F.sum(F.col("min").isNull().cast("long")).alias("n_null_min"),
        F.sum((F.col("min").isNotNull() & ~minutes_format_ok("min")).cast("long")).alias("n_bad_min"),
        F.sum(F.col("_has_header").isNull().cast("long")).alias("n_orphans"),
    ).select(
        F.lit(table_name).alias("table_name"), "n_rows",
        (F.col("n_rows") - F.col("n_keys")).alias("n_repeat_keys"),
        F.coalesce("n_null_min", F.lit(0)).cast("bigint").alias("n_null_min"),
        F.coalesce("n_bad_min", F.lit(0)).cast("bigint").alias("n_bad_min"),
        F.coalesce("n_orphans", F.lit(0)).cast("bigint").alias("n_orphans"))


def unparseable_minutes(df: DataFrame) -> DataFrame:
    """Rows whose minutes text is present but has no accepted form (the quarantine)."""
    return df.where(F.col("min").isNotNull() & ~minutes_format_ok("min"))


def reconciled_scores(headers: DataFrame, lines: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Team points of every completed game by line score, its periods, team box score and player box scores.

    ``status`` is 'missing' if a source has no points, 'equal' if all four
    agree and 'different' otherwise.
    """
    keys = ["game_id", "team_id"]
    sides = game_dimension(headers).where("completed").select(
        "game_id", F.explode(F.array_distinct(F.array("home_team_id", "visitor_team_id"))).alias("team_id"))
    line = lines.groupBy(*keys).agg(F.max(F.struct("fetched_at", "pts", *PERIODS)).alias("last"))
    periods = F.filter(F.array(*[F.col(f"last.{p}") for p in PERIODS]), lambda p: p.isNotNull())
    line = line.select(*keys, F.col("last.pts").cast("long").alias("line_pts"), F.when(
        F.size(periods) > 0, F.aggregate(periods, F.lit(0).cast("long"), lambda total, p: total + p)).alias("period_pts"))
    team = teams.groupBy(*keys).agg(F.max("pts").alias("box_pts"))
    player = players.groupBy(*keys, "player_id").agg(F.max("pts").alias("pts")).groupBy(*keys).agg(
        F.sum("pts").alias("player_pts"))
    rows = sides.join(line, keys, "left").join(team, keys, "left").join(player, keys, "left")
    points = ["line_pts", "period_pts", "box_pts", "player_pts"]
    missing = F.greatest(*[F.col(p).isNull() for p in points])
    equal = F.least(*points) == F.greatest(*points)
    return rows.select(*keys, *points, F.when(missing, "missing").when(equal, "equal").otherwise("different").alias("status"))


POSITIONS = ["Guard", "Forward", "Center"]


def allowed_by_position(played: DataFrame, info: DataFrame, games: DataFrame, n: int = 20) -> DataFrame:
    """Fantasy points that each team allowed to each position, and their mean over its ``n`` games before.

    ``played`` are played player games with fp; a player counts for every
    position that the profile names. Means stay within a season.
    """
    ensure_checkpoint_dir(played.sparkSession)
    fp = F.coalesce("fp", F.lit(0.0))
    scored = played.join(info.select(F.col("person_id").alias("player_id"), "position").dropDuplicates(["player_id"]),
                         "player_id", "left").groupBy("game_id", F.col("team_id").alias("opponent_team_id")).agg(
        *[F.sum(F.when(F.col("position").contains(p), fp).otherwise(0.0)).alias(p) for p in POSITIONS]).checkpoint()
    sides = home_away_sides(games.where("home_team_id != visitor_team_id")).join(
        games.select("game_id", "season_id"), "game_id").join(scored.select("game_id"), "game_id", "left_semi")
    rows = sides.join(scored, ["game_id", "opponent_team_id"], "left").na.fill(0.0, POSITIONS)
    rows = bounded_windows(rows, TEAM_SERIES, ORDER, n, lambda w: {
        f"{p}_mean": F.avg(p).over(w.rowsBetween(-n, -1)) for p in POSITIONS})
    return rows.select("game_id", "game_date", "season_id", "team_id", "opponent_team_id", F.explode(F.array(*[
        F.struct(F.lit(p).alias("position"), F.col(p).alias("fp_allowed"), F.col(f"{p}_mean").alias("allowed_mean20"))
        for p in POSITIONS])).alias("own")).select(
        "game_id", "game_date", "season_id", "team_id", "opponent_team_id", "own.*")
