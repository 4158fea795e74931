import datetime as dt

import pytest

from courtline.operators import slate as ops


# A made-up lineup page for the test: two games, one starter beyond the listed teams.
PAGE = ('<div class="lineup__abbr">AAA</div><div class="lineup__abbr">BBB</div><ul>'
        + "".join(f'<li class="lineup__player is-pct-play-100"><div class="lineup__pos">G</div>'
                  f'<a title="P{i} O&#39;Neil &amp; Co" href="#">x</a></li>' for i in range(11))
        + '<li class="lineup__player is-pct-play-0"><div class="lineup__pos">C</div>'
          '<a title="Hurt Guy">h</a></li>'
          '<li class="lineup__player is-pct-play-50"><div class="lineup__pos">F</div>'
          '<a title="Maybe Guy">m</a></li></ul>')


def test_page_parsing(spark):
    pages = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 10), PAGE),
         (2, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 9), "<li class=\"is-pct-play-0\"></li>")],
        "page_id long, slate_date date, fetched_at timestamp, html string")
    rows = {(r.player_name, r.status): (r.team_abbreviation, r.position)
            for r in ops.lineup_statuses(pages).collect()}
    assert rows[("P0 O'Neil & Co", "starter")] == ("AAA", "G")
    assert rows[("P9 O'Neil & Co", "starter")] == ("BBB", "G")
    assert ("P10 O'Neil & Co", "starter") not in rows
    assert rows[("Hurt Guy", "out")] == (None, "C")
    assert len(rows) == 11


def test_as_of_is_strictly_before(spark):
    probes = spark.createDataFrame([(1, dt.date(2024, 1, 5)), (2, dt.date(2024, 1, 5))],
                                   "player_id long, slate_date date")
    events = spark.createDataFrame(
        [(1, dt.date(2024, 1, 3), "g1", 1.0), (1, dt.date(2024, 1, 5), "g2", 2.0),
         (1, dt.date(2024, 1, 3), "g0", 3.0)],
        "player_id long, d date, gid string, v double")
    got = {r.player_id: (r.gid, r.v) for r in
           ops.latest_before(probes, events, "player_id", "slate_date", "d", ["gid"],
                             ["gid", "v"]).collect()}
    assert got == {1: ("g1", 1.0), 2: (None, None)}


def test_as_of_from_each_dates_last_event_equals_plain(spark):
    from pyspark.sql import functions as F
    events = spark.range(300).select((F.col("id") % 2).alias("team_id"),
                                     F.date_add(F.lit("2024-01-01"), (F.col("id") / 4).cast("int")).alias("d"),
                                     F.col("id").cast("string").alias("gid"), (F.col("id") * 1.0).alias("v"))
    probes = spark.range(80).select((F.col("id") % 2).alias("team_id"),
                                    F.date_add(F.lit("2023-12-30"), F.col("id").cast("int")).alias("slate_date"))
    args = (probes, events, "team_id", "slate_date", "d", ["gid"], ["gid", "v"])
    plain = sorted(map(repr, map(tuple, ops.latest_before(*args).collect())))
    hot = sorted(map(repr, map(tuple, ops.latest_before(*args, many_a_day=True).collect())))
    assert plain == hot


def test_names_resolve_exactly_then_folded(spark):
    # Made-up names.
    roster = spark.createDataFrame([("d", "Yavon Bellé III", 1), ("d", "Ro Briow", 2), ("d", "Al Straße", 3), ("d", "AL STRASSE", 4),
                                    ("d", "Two Men", 5), ("d", "Two Men", 6), ("e", "Other Day", 7)],
                                   "slate_date string, player string, player_id long")
    salaries = spark.createDataFrame([("d", n) for n in ("YAVON  BELLE III ", "Ro Briow Jr.", "Al Straße", "al strasse", "Two Men",
                                                         "Other Day", "Ro Briow", "Ro Briow", "")], "slate_date string, name string")
    pages = spark.createDataFrame([("d", "Ro\u00a0Briow")], "slate_date string, player_name string")
    got = {(r.source, r.name): (r.match, r.player_id) for r in ops.resolved_names(salaries, pages, roster).collect()}
    assert got == {("salaries", "YAVON  BELLE III "): ("folded", 1), ("salaries", "Ro Briow Jr."): ("none", None),
                   ("salaries", "Al Straße"): ("exact", 3), ("salaries", "al strasse"): ("ambiguous", None),
                   ("salaries", "Two Men"): ("ambiguous", None), ("salaries", "Other Day"): ("none", None),
                   ("salaries", "Ro Briow"): ("exact", 2), ("salaries", ""): ("none", None), ("lineup_page", "Ro\u00a0Briow"): ("folded", 2)}


def test_character_references_that_name_no_character_stay(spark):
    texts = {"Don&ccaron;i&cacute;": "Dončić", "O&#39;N&#xe9;al &amp;amp;": "O'Néal &amp;", "a&#9999999;b": "a&#9999999;b", "&#xD83D;&#xDE00;": "&#xD83D;&#xDE00;",
             "&nosuch; & &;": "&nosuch; & &;", "&#0;&NotEqualTilde;": "&#0;≂̸"}
    frame = spark.createDataFrame([*texts.items()], "text string, expected string")
    assert [tuple(r) for r in frame.select(ops.decode_entities(frame.text), "expected").where(ops.decode_entities(frame.text) != frame.expected).collect()] == []
