import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtline.operators import windows as win
from courtline.operators.boxscores import dedupe_by_key

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.lists(st.integers(0, 6), min_size=1, max_size=12), min_size=1, max_size=4))
def test_daily_ranks_sum_to_n_n_plus_1_over_2(spark, days):
    rows = [(d, i, float(v)) for d, values in enumerate(days) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "day int, id int, form double")
    sums = {r.day: (r.total, r.n) for r in win.average_rank(df, ["day"], "form")
            .groupBy("day").agg(F.sum("rank").alias("total"), F.count("*").alias("n")).collect()}
    for day, (total, n) in sums.items():
        assert total == n * (n + 1) / 2


def test_partition_count_changes_nothing(spark, small_root):
    from courtline.sources.tables import read_table
    trad = read_table(spark, small_root, "player_box_trad")
    results = []
    for parts in (1, 7):
        rows = dedupe_by_key(trad.repartition(parts), ["game_id", "player_id"])
        rows = rows.withColumn("game_date", F.lit(dt.date(2020, 1, 1))).withColumn("season_id", F.lit(1))
        out = win.with_rolling_stats(rows, ["pts"], win.PLAYER_SERIES)
        results.append(sorted(tuple(r) for r in out.select("game_id", "player_id", "pts_mean",
                                                            "pts_std").collect()))
    assert results[0] == results[1]
