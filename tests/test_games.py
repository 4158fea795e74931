import pytest

from courtline.plans import games
from tests.oracle import assert_matches

CASES = [
    (games.game_dimension, games.GAME_DIMENSION_SQL),
    (games.exclude_game_types, games.EXCLUDE_GAME_TYPES_SQL),
    (games.home_away_sides, games.HOME_AWAY_SIDES_SQL),
    (games.latest_season_games, games.LATEST_SEASON_GAMES_SQL),
    (games.high_water_mark, games.HIGH_WATER_MARK_SQL),
    (games.game_date_spine, games.GAME_DATE_SPINE_SQL),
    (games.date_features, games.DATE_FEATURES_SQL),
    (games.orphan_box_scores, games.ORPHAN_BOX_SCORES_SQL),
    (games.dated_snapshot_write, games.DATED_SNAPSHOT_WRITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_game_jobs_match_reference_sql(spark, mid_root, job, sql):
    assert_matches(job(spark, mid_root), mid_root, sql)


def test_date_parts_new_year(spark):
    from pyspark.sql import functions as F

    from courtline.functions.calendar import date_parts
    df = spark.range(1).select(F.to_date(F.lit("2021-01-01")).alias("d"))
    row = df.select(*[c.alias(n) for n, c in date_parts("d").items()]).first()
    assert tuple(row) == (4, 1, False, 1, 53, 2021)
