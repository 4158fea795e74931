import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtline.operators import windows as win


def _series(spark, values, season=None):
    rows = [(1, "a", season[i] if season else 1, dt.date(2020, 1, 1) + dt.timedelta(days=i),
             f"g{i:02d}", float(v) if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "player_id long, player_name string, season_id int, "
                                       "game_date date, game_id string, x double")


def test_rolling_stats_small_case(spark):
    df = win.with_rolling_stats(_series(spark, [10, 20, 30, 40]), ["x"], win.PLAYER_SERIES)
    rows = df.orderBy("game_id").collect()
    assert rows[0]["x_lagged"] is None and rows[0]["x_mean"] is None
    assert rows[1]["x_std"] is None
    r = rows[3]
    assert (r.x_lagged, r.x_min, r.x_max, r.x_mean, r.x_std, r.x_sum) == (30, 10, 30, 20, 10, 60)


def test_rolling_stats_frame_is_twenty_rows(spark):
    df = win.with_rolling_stats(_series(spark, range(1, 23)), ["x"], win.PLAYER_SERIES)
    last = df.orderBy("game_id").collect()[-1]
    assert (last.x_min, last.x_max, last.x_sum) == (2, 21, 230)


def test_strict_trailing_mean(spark):
    df = _series(spark, [600, 1200, 1800, 2400])
    got = [r[0] for r in df.orderBy("game_id").select(
        win.strict_trailing_mean("x", win.PLAYER_SERIES, 3)).collect()]
    assert got == [None, None, None, 1200]


def test_calendar_carries_forward(spark):
    rows = [(1, "a", 1, dt.date(2020, 1, 1), "g1", 5.0), (1, "a", 1, dt.date(2020, 1, 4), "g2", 9.0)]
    df = spark.createDataFrame(rows, "player_id long, player_name string, season_id int, "
                                     "game_date date, game_id string, form double")
    cal = win.daily_calendar(df, win.PLAYER_SERIES, ["form"]).orderBy("calendar_date").collect()
    assert [r.form for r in cal] == [5, 5, 5, 9]
    assert cal[-1].calendar_date == dt.date(2020, 1, 4)


def test_average_rank_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([9.0, 7.0, 7.0, 1.0, None])],
                               "id long, form double").withColumn("day", win.F.lit(1))
    got = {r.id: r["rank"] for r in win.average_rank(df, ["day"], "form").collect()}
    assert got == {0: 1.0, 1: 2.5, 2: 2.5, 3: 4.0}


def test_calendar_of_a_series_with_many_games_a_day(spark):
    df = spark.range(400).select(
        (F.col("id") % 2).alias("team_id"), F.when(F.col("id") % 4 > 1, 1).alias("season_id"),
        F.date_add(F.lit("2020-01-01"), (F.col("id") / 30).cast("int") * 2).alias("game_date"),
        F.format_string("%03d", "id").alias("game_id"),
        F.when((F.col("id") % 7 == 0) | F.col("id").between(100, 180), None).otherwise(F.col("id") * 1.5).alias("a"))
    rows = df.toPandas()
    for end_with in (None, "season_id"):
        got = {tuple(r) for r in win.daily_calendar(df, win.TEAM_SERIES, ["a"], end_with=end_with).collect()}
        expected = set()
        for (team, season), own in rows.groupby(["team_id", "season_id"], dropna=False):
            season = None if season != season else int(season)
            last = rows.game_date.max() if end_with else own.game_date.max()
            day = own.game_date.min()
            while day <= last:
                before = own[(own.game_date <= day) & own.a.notna()].sort_values(["game_date", "game_id"])
                expected.add((team, season, day, before.a.iloc[-1] if len(before) else None))
                day += dt.timedelta(days=1)
        assert got == expected
