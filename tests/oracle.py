"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["teams", "game_header", "series_standings", "line_score", "player_box_trad",
          "player_box_adv", "team_box_trad", "team_box_adv", "player_info", "roster", "salaries", "lineup_pages", "exclusions"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(records, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in records), key=repr)


def assert_matches(df, root: str, sql: str, places: int = 6):
    con = duck(root)
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.execute(sql).description]
    assert [n.lower() for n in names] == [c.lower() for c in df.columns], (names, df.columns)
    got = [tuple(r) for r in df.collect()]
    exp_rows, got_rows = rows_of(expected, places), rows_of(got, places)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    mismatches = [(a, b) for a, b in zip(got_rows, exp_rows) if a != b]
    assert not mismatches, mismatches[:5]
