import pytest
from pyspark.sql import functions as F

from courtline.functions.box import fantasy_points, seconds_played


def test_seconds_played_forms(spark):
    texts = ["34:12", "34.000000:12", "34", "240:00", None, "34.5", "nan", "", " 34:12",
             "PT34M12.00S"]
    df = spark.createDataFrame([(t,) for t in texts], "min string")
    got = [r[0] for r in df.select(seconds_played("min")).collect()]
    assert got == [2052, 2052, 2040, 14400, 0, None, None, None, None, None]


def test_fantasy_points_weights(spark):
    df = spark.createDataFrame([(25.0, 3.0, 10.0, 7.0, 2.0, 1.0, 4.0),
                                (0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0),
                                (None, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0)],
                               "pts double, fg3m double, reb double, ast double, stl double, "
                               "blk double, tov double")
    got = [r[0] for r in df.select(fantasy_points()).collect()]
    assert got == [53.5, -0.5, None]


def test_repeated_keys_keep_the_fullest_copy_every_time(spark):
    from courtline.operators.boxscores import dedupe_by_key
    # Made-up rows for the test: one key fetched three times, one fetch lost its minutes.
    rows = [("g1", 1, None, 10.0), ("g1", 1, "30:00", 12.0), ("g1", 1, "30:00", 12.0),
            ("g1", 2, "12:00", 3.0), ("g2", 1, "20:00", 5.0), ("g2", 1, "20:00", 7.0)]
    df = spark.createDataFrame(rows, "game_id string, player_id long, min string, pts double")
    for parts in (1, 3):
        got = {(r.game_id, r.player_id): (r.min, r.pts)
               for r in dedupe_by_key(df.repartition(parts), ["game_id", "player_id"]).collect()}
        assert got == {("g1", 1): ("30:00", 12.0), ("g1", 2): ("12:00", 3.0), ("g2", 1): ("20:00", 7.0)}


def test_listed_corrections_are_excluded(spark):
    from courtline.operators.boxscores import exclude_records
    # Made-up rows for the test; the first is the listed bad row.
    df = spark.createDataFrame([("a", 1890, 1.0), ("a", 7, 2.0), ("1", 1890, 3.0)], "game_id string, player_id long, pts double")
    corrections = spark.createDataFrame([("a", 1890)], "game_id string, player_id long")
    kept = {(r.game_id, r.player_id) for r in exclude_records(df, corrections).collect()}
    assert kept == {("a", 7), ("1", 1890)}
