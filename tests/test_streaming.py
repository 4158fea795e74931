import datetime as dt
import os

import pytest

from courtline.streaming import games as streams


def test_upserts_survive_a_stop_and_a_replay(spark, tmp_path, monkeypatch):
    source, table, checkpoint = (str(tmp_path / n) for n in ("in", "table", "checkpoint"))
    first = spark.createDataFrame([("a", 1, None), ("b", 1, 2.0)], "game_id string, player_id long, pts double")
    second = spark.createDataFrame([("a", 1, 5.0), ("c", 1, 3.0)], first.schema)
    for rows in (first, second):
        rows.coalesce(1).write.mode("append").parquet(source)
    keys, write, calls = ["game_id", "player_id"], streams.dedupe_by_key, []

    def stopped(rows, by):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return write(rows, by)

    monkeypatch.setattr(streams, "dedupe_by_key", stopped)
    with pytest.raises(Exception):
        streams.upsert_box_scores(spark, source, first.schema, table, checkpoint, keys)
    monkeypatch.setattr(streams, "dedupe_by_key", write)
    streams.upsert_box_scores(spark, source, first.schema, table, checkpoint, keys)
    for name in ("1", ".1.crc"):  # The last batch was written, but the stop came before its commit.
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    streams.upsert_box_scores(spark, source, first.schema, table, checkpoint, keys)
    streams.compact_box_scores(spark, table, f"{table}-merged", first.schema, keys)
    for path in (table, f"{table}-merged"):
        rows = streams.current_box_scores(spark, path, first.schema, keys).collect()
        assert sorted(map(tuple, rows)) == [("a", 1, 5.0), ("b", 1, 2.0), ("c", 1, 3.0)]


def test_completed_games_are_stored_once_across_restarts(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("in", "table", "checkpoint"))
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    row = lambda game, period, fetched: (game, "2024-01-01T00:00:00", "2023", 1, 2, period, day(fetched))
    # Made-up fetches: games in progress, repeated and corrected final rows, and late ones.
    files = [[row("a", 2, 0), row("b", 4, 1), row("b", 5, 1), row("b", 4, 0)], [row("a", 4, 2), row("b", 4, 3), row("c", 3, 3)],
             [row("c", 4, 9), row("a", 4, 9)], [row("d", 4, 4), row("c", 4, 8), row("b", 4, 40)], [row("b", 4, 900), row("e", 4, 900)]]
    schema = "game_id string, game_date_est string, season string, home_team_id long, visitor_team_id long, live_period int, fetched_at timestamp"
    for rows in files:
        frame = spark.createDataFrame(rows, schema)
        frame.coalesce(1).write.mode("append").parquet(source)
        streams.store_completed_games(spark, source, frame.schema, table, checkpoint)
    got = {(r["game_id"], r["live_period"], r["fetched_at"]) for r in spark.read.parquet(table).collect()}
    assert got == {("b", 4, day(0)), ("a", 4, day(2)), ("c", 4, day(9)), ("d", 4, day(4)), ("e", 4, day(900))}
    assert spark.read.parquet(table).count() == 5
    # A stop between the write and the commit of the last batch repeats that batch.
    last = max(int(name) for name in os.listdir(f"{checkpoint}/commits") if name.isdigit())
    os.remove(f"{checkpoint}/commits/{last}")
    os.remove(f"{checkpoint}/commits/.{last}.crc")
    streams.store_completed_games(spark, source, frame.schema, table, checkpoint)
    assert spark.read.parquet(table).count() == 5
