"""SQL fragments shared by the reference queries that state what the jobs return.

The reference queries are plain SQL over views named like the raw tables and
serve as independent statements of each job's result in the tests.
"""

# One scoreboard row per game: greatest live period, then latest fetch.
ONE_HEADER = """one_header as (
  select * exclude (rn) from (
    select *, row_number() over (partition by game_id
                                 order by live_period desc, fetched_at desc) as rn
    from game_header) where rn = 1)"""

GAME_TYPE = """case substr(game_id, 1, 3)
  when '001' then 'Pre-Season' when '002' then 'Regular Season' when '003' then 'All Star'
  when '004' then 'Post Season' when '005' then 'Play-In Tournament' else 'unknown' end"""

SECONDS = """case when min is null then 0
  when regexp_full_match(min, '[0-9]+(\\.000000)?:[0-9]{2}')
    then try_cast(regexp_extract(min, '^([0-9]+)', 1) as int) * 60
       + try_cast(regexp_extract(min, ':([0-9]{2})$', 1) as int)
  when regexp_full_match(min, '[0-9]+') then try_cast(min as int) * 60
  else null end"""

FP = "(pts + 0.5 * fg3m + 1.25 * reb + 1.5 * ast + 2 * stl + 2 * blk - 0.5 * tov)"



def one_copy(table: str, keys: list[str], choice: list[str] | None = None) -> str:
    """One row per key: most non-null ``choice`` values, then greatest choice values, then the rest.

    Written out from the table's declared columns, independently of the Spark
    aggregate that does the same.
    """
    from courtline.sources.schemas import RAW_TABLES
    others = [c for c in RAW_TABLES[table].fieldNames() if c not in keys]
    first = [c for c in others if choice is None or c in choice]
    rest = [c for c in others if c not in first]
    filled = " + ".join(f"(case when {c} is not null then 1 else 0 end)" for c in first) or "0"
    order = ", ".join([f"({filled}) desc"] + [f"{c} desc nulls last" for c in first + rest])
    return (f"(select * exclude (rn_c) from (select *, row_number() over (partition by "
            f"{', '.join(keys)} order by {order}) as rn_c from {table}) where rn_c = 1)")


# Distinct (game_id, player_id) of the player box score, one chosen copy: the
# minutes and fantasy counting stats decide, as in the Spark jobs.
CHOICE = ["min", "pts", "fg3m", "reb", "ast", "stl", "blk", "tov"]
PLAYER_ROWS = f"""pbt as {one_copy('player_box_trad', ['game_id', 'player_id'], CHOICE)}"""

# Played player games: key-distinct rows with a header, modelling types, seconds > 0.
PLAYED = f"""{PLAYER_ROWS},
{ONE_HEADER},
played as (
  select p.*, cast(substr(h.game_date_est, 1, 10) as date) as game_date,
         cast(h.season as int) as season_id, {SECONDS.replace('min', 'p.min')} as seconds_played,
         {FP.replace('pts', 'p.pts')} as fp
  from pbt p join one_header h using (game_id)
  where substr(game_id, 1, 3) not in ('001', '003')
    and ({SECONDS.replace('min', 'p.min')}) > 0)"""

# Played player games of any game type: key-distinct rows with a header, seconds > 0.
PLAYED_ANY = f"""{PLAYER_ROWS},
{ONE_HEADER},
played_any as (
  select p.*, cast(substr(h.game_date_est, 1, 10) as date) as game_date,
         cast(h.season as int) as season_id, {FP.replace('pts', 'p.pts')} as fp
  from pbt p join one_header h using (game_id)
  where ({SECONDS.replace('min', 'p.min')}) > 0)"""

# Position eligibility flags of a salary row.
FLAGS = """contains(roster_position, 'G') as is_g, contains(roster_position, 'F') as is_f,
  contains(roster_position, 'PG') as is_pg, contains(roster_position, 'SG') as is_sg,
  contains(roster_position, 'SF') as is_sf, contains(roster_position, 'PF') as is_pf,
  contains(roster_position, 'C') as is_c"""


def sql_file(name: str) -> str:
    """A SQL fragment stored beside this module in ``sql/``."""
    import os
    with open(os.path.join(os.path.dirname(__file__), "sql", f"{name}.sql")) as f:
        return f.read().strip()


# Starters and ruled-out players of each slate's latest lineup page (CTE ``statuses``).
LINEUP_STATUS = sql_file("lineup_status")
