"""Slate operators: lineup pages, rosters, schedules, as-of state and the candidate pool.

A slate is one day's contest. Salaries, lineup pages and exclusions identify
players by name, so every join here is an exact name match (case, accents and
spaces matter); ``unmatched_names`` reports the names that such joins lose.
"""

from __future__ import annotations

import json
import unicodedata
from html.entities import html5

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from courtline.functions.text import position_flags
from courtline.operators.boxscores import dedupe_by_key

# Named HTML character references and their characters, from the standard table.
HTML_ENTITIES = json.dumps({name[:-1]: chars for name, chars in html5.items() if name.endswith(";")})

STARTER_CLASS = "is-pct-play-100"
OUT_CLASS = "is-pct-play-0"
_LI = r"(?s)(<li\b[^>]*>.*?</li>)"
_ABBR = r'<div class="lineup__abbr">([^<]*)</div>'
_LI_CLASS = r'^<li\b[^>]*?\bclass="([^"]*)"'
_FIRST_A = r"(?s)(<a\b[^>]*>)"
_TITLE = r'\btitle="([^"]*)"'
_FIRST_DIV_TEXT = r"(?s)<div\b[^>]*>([^<]*)</div>"


def decode_entities(text: Column) -> Column:
    """Decode named, decimal and hexadecimal character references, each once.

    What names no character, such as a number beyond Unicode, stays as text.
    """
    names = F.from_json(F.lit(HTML_ENTITIES), "map<string,string>")

    def decoded(piece: Column) -> Column:
        number = F.when(piece.rlike(r"^&#[0-9]{1,7};$"), F.regexp_extract(piece, "[0-9]+", 0)).when(
            piece.rlike(r"^&#[xX][0-9a-fA-F]{1,6};$"), F.conv(F.regexp_extract(piece, "[xX]([0-9a-fA-F]+)", 1), 16, 10))
        code = number.cast("bigint")
        code = F.when(code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF), code)
        char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        return F.coalesce(char, F.try_element_at(names, F.regexp_extract(piece, "^&([a-zA-Z0-9]+);$", 1)), piece)

    return F.array_join(F.transform(F.split(text, "(?=&)|(?<=;)"), decoded), "")


def latest_page(pages: DataFrame) -> DataFrame:
    """The latest fetch of each slate's page (ties: greatest page id), as a grouped max."""
    best = F.max(F.struct("fetched_at", "page_id", "html")).alias("p")
    return pages.groupBy("slate_date").agg(best).select("slate_date", "p.page_id", "p.html")


def _has_class(item: Column, name: str) -> Column:
    classes = F.split(F.regexp_extract(item, _LI_CLASS, 1), r"\s+")
    return F.array_contains(classes, name)


def _item_fields(item: Column) -> tuple[Column, Column]:
    first_a = F.regexp_extract(item, _FIRST_A, 1)
    name = decode_entities(F.regexp_extract(first_a, _TITLE, 1))
    position = F.regexp_extract(item, _FIRST_DIV_TEXT, 1)
    return name, position


def lineup_statuses(pages: DataFrame) -> DataFrame:
    """Confirmed starters (with team and position) and ruled-out players of each slate.

    Parsing stays in the JVM: the page's list items and team abbreviations are
    pulled out with regular expressions into arrays, and starter ``i`` (page
    order, from 0) belongs to abbreviation ``i div 5``. Each page is one row,
    so the work is spread over pages.
    """
    page = latest_page(pages)
    items = F.regexp_extract_all("html", F.lit(_LI), 1)
    parsed = page.select(
        "slate_date",
        F.regexp_extract_all("html", F.lit(_ABBR), 1).alias("abbrs"),
        F.filter(items, lambda x: _has_class(x, STARTER_CLASS)).alias("starters"),
        F.filter(items, lambda x: _has_class(x, OUT_CLASS)).alias("outs"))
    starters = parsed.select("slate_date", "abbrs", F.posexplode("starters").alias("i", "item"))
    s_name, s_pos = _item_fields(F.col("item"))
    s = starters.select("slate_date", s_name.alias("player_name"), F.lit("starter").alias("status"),
                        F.get("abbrs", F.floor(F.col("i") / 5).cast("int")).alias("team_abbreviation"),
                        s_pos.alias("position")).where(F.col("team_abbreviation").isNotNull())
    outs = parsed.select("slate_date", F.explode("outs").alias("item"))
    o_name, o_pos = _item_fields(F.col("item"))
    o = outs.select("slate_date", o_name.alias("player_name"), F.lit("out").alias("status"),
                    F.lit(None).cast("string").alias("team_abbreviation"), o_pos.alias("position"))
    both = s.unionByName(o)
    one = both.groupBy("slate_date", "player_name", "status").agg(
        F.min(F.struct("team_abbreviation", "position")).alias("v"))
    return one.select("slate_date", "player_name", "status", "v.team_abbreviation", "v.position")


def active_roster(roster: DataFrame, statuses: DataFrame) -> DataFrame:
    """Distinct roster rows without ruled-out players, with a starter flag from the page."""
    rows = dedupe_by_key(roster.select("slate_date", "team_id", "player_id", "player"),
                         ["slate_date", "team_id", "player_id"])
    out = statuses.where(F.col("status") == "out").select("slate_date", F.col("player_name").alias("player"))
    starters = (statuses.where(F.col("status") == "starter")
                .select("slate_date", F.col("player_name").alias("player")).distinct()
                .withColumn("_starter", F.lit(True)))
    kept = rows.join(out, ["slate_date", "player"], "left_anti")
    return kept.join(starters, ["slate_date", "player"], "left").select(
        "slate_date", "team_id", "player_id", "player",
        F.coalesce("_starter", F.lit(False)).alias("starter"))


@F.pandas_udf(StringType())
def case_folded(names: pd.Series) -> pd.Series:
    """Names by full Unicode case folding, without outer white space."""
    return names.map(lambda name: name.strip().casefold(), na_action="ignore")


@F.pandas_udf(StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Names without accents, letter case and surplus white space; suffixes and punctuation stay."""
    def fold(name: str) -> str:
        plain = "".join(c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c) != "Mn")
        return " ".join(plain.casefold().split())
    return names.map(fold, na_action="ignore")


def _slate_names(salaries: DataFrame, statuses: DataFrame) -> DataFrame:
    """Distinct (slate_date, source, name) of the salary files and lineup pages."""
    return salaries.select("slate_date", F.lit("salaries").alias("source"), "name").unionByName(
        statuses.select("slate_date", F.lit("lineup_page").alias("source"), F.col("player_name").alias("name"))).distinct()


def resolved_names(salaries: DataFrame, statuses: DataFrame, roster: DataFrame) -> DataFrame:
    """(slate_date, source, name, match, player_id) of every name on a slate.

    A name is matched with the slate's roster exactly, or else by its folded
    form. ``match`` says how: 'exact', 'folded', 'ambiguous' if several
    players have the matching name, or 'none'.
    """
    players = roster.select("slate_date", "player", "player_id").distinct().withColumn("folded", folded_name("player"))

    def found(by: str, prefix: str) -> DataFrame:
        return players.groupBy("slate_date", by).agg(F.min("player_id").alias(f"{prefix}_id"),
                                                     F.max("player_id").alias(f"{prefix}_last"))

    rows = (_slate_names(salaries, statuses).withColumn("folded", folded_name("name"))
            .join(found("player", "exact").withColumnRenamed("player", "name"), ["slate_date", "name"], "left")
            .join(found("folded", "folded"), ["slate_date", "folded"], "left"))
    first, last = F.coalesce("exact_id", "folded_id"), F.when(
        F.col("exact_id").isNull(), F.col("folded_last")).otherwise(F.col("exact_last"))
    return rows.select(
        "slate_date", "source", "name",
        F.when(first.isNull(), "none").when(first != last, "ambiguous").when(F.col("exact_id").isNull(), "folded")
        .otherwise("exact").alias("match"), F.when(first == last, first).alias("player_id"))


def unmatched_names(salaries: DataFrame, statuses: DataFrame, roster: DataFrame) -> DataFrame:
    """Salary and lineup-page names with no exact roster name on their slate."""
    names = _slate_names(salaries, statuses)
    exact = roster.select("slate_date", F.col("player").alias("name")).distinct()
    folded = (roster.select("slate_date", case_folded("player").alias("_fold")).distinct()
              .withColumn("casefold_match", F.lit(True)))
    missing = names.join(exact, ["slate_date", "name"], "left_anti")
    return (missing.withColumn("_fold", case_folded("name"))
            .join(folded, ["slate_date", "_fold"], "left")
            .select("slate_date", "source", "name",
                    F.coalesce("casefold_match", F.lit(False)).alias("casefold_match")))


def slate_schedule(slate_dates: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Home and away team rows of every game played on a slate date, with team names.

    ``teams`` is the fixed 30-row team dimension and is broadcast.
    """
    on_slate = games.join(slate_dates.select(F.col("slate_date").alias("game_date")).distinct(),
                          "game_date", "left_semi")
    sides = on_slate.select(
        F.col("game_date").alias("slate_date"), "game_id",
        F.explode(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.lit("home").alias("home_away"),
                     F.col("visitor_team_id").alias("opponent_team_id")),
            F.struct(F.col("visitor_team_id").alias("team_id"), F.lit("away").alias("home_away"),
                     F.col("home_team_id").alias("opponent_team_id")))).alias("s"))
    t = F.broadcast(teams.select(F.col("id").alias("team_id"), "abbreviation", "full_name"))
    return (sides.select("slate_date", "game_id", "s.team_id", "s.home_away", "s.opponent_team_id")
            .join(t, "team_id", "left")
            .select("slate_date", "game_id", "team_id", "home_away", "opponent_team_id",
                    "abbreviation", "full_name"))


def latest_before(probes: DataFrame, events: DataFrame, key: str, probe_date: str,
                  event_date: str, event_order: list[str], carried: list[str],
                  many_a_day: bool = False) -> DataFrame:
    """As-of lookup: for each probe row, the latest event of its key dated strictly before it.

    Probes and events are unioned and sorted once per key by date, with a
    probe placed before the events of its own date; ``last(..., ignorenulls)``
    over the running frame then carries the latest earlier event to the
    probe. One shuffle by ``key``, no range join and no pairs of rows.
    Probe columns are kept; ``carried`` event columns are null when there is
    no earlier event. With ``many_a_day``, for keys such as teams that can
    hold a large share of the events, only each date's last event is carried
    into the sort.
    """
    if many_a_day:
        events = events.groupBy(key, event_date).agg(F.max_by(F.struct(*events.columns), F.struct(*event_order)).alias(
            "_last")).select("_last.*")
    probe_cols = list(probes.columns)
    probe_type = probes.select(F.struct(*probe_cols).alias("s")).schema["s"].dataType
    event_type = events.select(F.struct(*carried).alias("s")).schema["s"].dataType
    p = probes.select(F.col(key).alias("_k"), F.col(probe_date).alias("_t"), F.lit(0).alias("_kind"),
                      *[F.lit(None).cast(events.schema[c].dataType).alias(f"_o_{c}")
                        for c in event_order],
                      F.struct(*probe_cols).alias("_probe"),
                      F.lit(None).cast(event_type).alias("_ev"))
    e = events.select(F.col(key).alias("_k"), F.col(event_date).alias("_t"), F.lit(1).alias("_kind"),
                      *[F.col(c).alias(f"_o_{c}") for c in event_order],
                      F.lit(None).cast(probe_type).alias("_probe"),
                      F.struct(*carried).alias("_ev"))
    order = ["_t", "_kind", *[f"_o_{c}" for c in event_order]]
    w = Window.partitionBy("_k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    both = p.unionByName(e).withColumn("_last", F.last("_ev", ignorenulls=True).over(w))
    return both.where(F.col("_kind") == 0).select(
        *[F.col(f"_probe.{c}").alias(c) for c in probe_cols],
        *[F.col(f"_last.{c}").alias(c) for c in carried])


def season_means(played: DataFrame, probes: DataFrame) -> DataFrame:
    """``probes`` with the player's newest name, mean fp and games of the season before the slate.

    ``played`` holds one season's played games (player_id, player_name,
    game_date, game_id, fp); ``probes`` has slate_date and player_id. A player
    without games before the slate has nulls.
    """
    ordered = Window.partitionBy("player_id").orderBy("game_date", "game_id").rowsBetween(
        Window.unboundedPreceding, 0)
    running = played.select("player_id", "player_name", "game_date", "game_id",
                            F.avg("fp").over(ordered).alias("predicted_fp"),
                            F.count(F.lit(1)).over(ordered).alias("n_games"))
    return latest_before(probes, running, "player_id", "slate_date", "game_date", ["game_id"],
                         ["player_name", "predicted_fp", "n_games"])


def season_mean_before(played: DataFrame, slate_names: DataFrame) -> DataFrame:
    """Baseline prediction: a player's mean fp over the season's games before the slate.

    ``slate_names`` has the (slate_date, name) pairs to price. Candidates are
    the player ids that ever carried the name; each keeps the slate only if
    the name of its latest game before the slate is that name. Returns
    (slate_date, player_id, player_name, predicted_fp, n_games).
    """
    names = played.select("player_id", F.col("player_name").alias("name")).distinct()
    candidates = slate_names.select("slate_date", "name").distinct().join(names, "name")
    state = season_means(played, candidates.select("slate_date", "player_id", "name"))
    return state.where(F.col("player_name") == F.col("name")).select(
        "slate_date", "player_id", "player_name", "predicted_fp", "n_games")


def salary_rows(salaries: DataFrame) -> DataFrame:
    """One row per salary id (rows equal in id are copies)."""
    return salaries.dropDuplicates(["id"])


def candidate_pool(predictions: DataFrame, salaries: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Priced, predicted, not excluded players of every slate scenario, with position flags.

    The pool of a slate is built once and then joined to that slate's
    scenarios; excluded names are removed with an anti join on
    (slate, scenario, name).
    """
    priced = salary_rows(salaries).join(
        predictions.select("slate_date", F.col("player_name").alias("name"), "player_id",
                           "predicted_fp"), ["slate_date", "name"])
    scenarios = exclusions.select("slate_date", "scenario_id").distinct()
    excluded = (exclusions.where(F.col("player_name").isNotNull())
                .select("slate_date", "scenario_id", F.col("player_name").alias("name")).distinct())
    pool = (scenarios.join(priced, "slate_date")
            .join(excluded, ["slate_date", "scenario_id", "name"], "left_anti"))
    flags = position_flags("roster_position")
    return pool.select("slate_date", "scenario_id", F.col("id").alias("salary_id"), "player_id",
                       F.col("name").alias("player_name"), "salary", "predicted_fp",
                       *[c.alias(n) for n, c in flags.items()])
