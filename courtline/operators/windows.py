"""Per-entity time-series windows: lags, trailing frames, calendars and daily ranks.

Every window is partitioned by an entity key (player or team, usually with the
season) and ordered by ``(game_date, game_id)``, so rows of one entity are
sorted once per window spec and all columns sharing that spec are computed in
one Window operator. Frames count rows, not days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.config import ensure_checkpoint_dir

ORDER = ["game_date", "game_id"]
PLAYER_SERIES = ["player_id", "player_name", "season_id"]
TEAM_SERIES = ["team_id", "season_id"]
# Team rows paired with an opponent are unique by (game, team, opponent); the
# opponent breaks ties when a game carries more than two team rows.
TEAM_ORDER = ["game_date", "game_id", "team_id_opposing"]


def series_window(keys: list[str], order: list[str] | None = None):
    return Window.partitionBy(*keys).orderBy(*(order or ORDER))


def games_to_date(keys: list[str], cap: int = 100) -> Column:
    """Position of the row in its series from 1, capped."""
    return F.least(F.row_number().over(series_window(keys)), F.lit(cap))


def lag_value(col: str, keys: list[str]) -> Column:
    return F.lag(col).over(series_window(keys))


def with_trailing_means(df: DataFrame, cols: dict[str, str], keys: list[str], n: int,
                        include_current: bool = True, order: list[str] | None = None) -> DataFrame:
    """Add ``{name: mean of col}`` over the current row (optional) and earlier rows, bucketed.

    For series that can be huge (teams): runs through :func:`bounded_windows`.
    """
    lo, hi = (-(n - 1), 0) if include_current else (-n, -1)

    def build(w):
        frame = w.rowsBetween(lo, hi)
        return {name: F.avg(col).over(frame) for name, col in cols.items()}
    return bounded_windows(df, keys, order or ORDER, -lo, build)


def trailing_mean(col: str, keys: list[str], n: int, include_current: bool = True,
                  order: list[str] | None = None) -> Column:
    """Mean of non-null values over the current row (optional) and up to n-1 (or n) earlier rows."""
    w = series_window(keys, order)
    frame = w.rowsBetween(-(n - 1), 0) if include_current else w.rowsBetween(-n, -1)
    return F.avg(col).over(frame)


def strict_trailing_mean(col: str, keys: list[str], n: int) -> Column:
    """Mean over exactly the n preceding rows; null until n earlier values exist."""
    frame = series_window(keys).rowsBetween(-n, -1)
    return F.when(F.count(col).over(frame) == n, F.avg(col).over(frame))


ROLLING_SUFFIXES = ["lagged", "min", "max", "mean", "std", "sum"]


def rolling_stats(col: str, keys: list[str], n: int = 20, window=None) -> dict[str, Column]:
    """Lag and min, max, mean, sample std and sum of the n preceding rows, nulls ignored."""
    w = window if window is not None else series_window(keys)
    frame = w.rowsBetween(-n, -1)
    return {
        "lagged": F.lag(col).over(w),
        "min": F.min(col).over(frame),
        "max": F.max(col).over(frame),
        "mean": F.avg(col).over(frame),
        "std": F.stddev_samp(col).over(frame),
        "sum": F.sum(col).over(frame),
    }


def with_rolling_stats(df: DataFrame, cols: list[str], keys: list[str], n: int = 20,
                       name=lambda c, s: f"{c}_{s}", hot_series: bool = False) -> DataFrame:
    """Add all rolling columns in one projection so they share a single sort and Window.

    With ``hot_series`` the series are cut into bounded buckets first (see
    :func:`bounded_windows`).
    """
    def build(w):
        return {name(c, s): expr for c in cols for s, expr in rolling_stats(c, keys, n, w).items()}
    if hot_series:
        return bounded_windows(df, keys, ORDER, n, build)
    return df.select("*", *[expr.alias(n_) for n_, expr in build(series_window(keys)).items()])


def with_merged_stats(df: DataFrame, cols: list[str], keys: list[str], n: int, order: list[str],
                      name=lambda c, s: f"{c}_{s}") -> DataFrame:
    """Add the columns of :func:`rolling_stats` for many ``cols``, at a cost that does not grow with ``n``.

    A frame that slides over n rows aggregates n rows anew for every row. Here
    each series is cut into blocks of n rows. The n rows before a row are the
    end of one block and the start of the next, so two running aggregates, one
    from either end of each block, are merged.
    """
    w, block = series_window(keys, order), [*keys, "_block"]

    def running(by: Column) -> Column:
        frame = Window.partitionBy(*block).orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
        return F.struct(*[f(c).over(frame).alias(f"{c}_{s}") for c in cols for s, f in (
            ("min", F.min), ("max", F.max), ("sum", F.sum), ("count", F.count), ("var", F.var_pop))])
    rows = df.withColumn("_row", F.row_number().over(w) - 1).withColumn("_block", F.floor(F.col("_row") / n))
    rows = rows.withColumn("_to_end", running(F.desc("_row"))).withColumn("_from_start", running(F.asc("_row")))
    w = series_window(keys, ["_block", "_row"])
    # At the start of a block, the rows before are one whole block.
    rows = rows.select(*df.columns, F.lag(F.struct(*cols)).over(w).alias("_last"), F.lag("_from_start").over(w).alias("_new"),
                       F.when(F.col("_row") % n != 0, F.lag("_to_end", n).over(w)).alias("_old"))
    return rows.select(*df.columns, *[expr.alias(name(c, s)) for c in cols for s, expr in _merged(c).items()])


def _merged(col: str) -> dict[str, Column]:
    """The statistics of two runs of rows, ``_old`` and ``_new``, from those of each."""
    old, new = ({s: F.col(f"{part}.{col}_{s}") for s in ("min", "max", "sum", "count", "var")} for part in ("_old", "_new"))
    n_old, n_new = F.coalesce(old["count"], F.lit(0)), F.coalesce(new["count"], F.lit(0))
    n = n_old + n_new
    total = F.coalesce(old["sum"] + new["sum"], old["sum"], new["sum"])
    least, greatest = F.least(old["min"], new["min"]), F.greatest(old["max"], new["max"])
    apart = old["sum"] / n_old - new["sum"] / n_new
    squares = (F.coalesce(old["var"] * n_old, F.lit(0.0)) + F.coalesce(new["var"] * n_new, F.lit(0.0))
               + F.coalesce(apart * apart * n_old * n_new / n, F.lit(0.0)))
    return {
        "lagged": F.col(f"_last.{col}"),
        "min": least,
        "max": greatest,
        "mean": F.when(n > 0, total / n),
        "std": F.when(n > 1, F.when(least == greatest, 0.0).otherwise(F.sqrt(squares / (n - 1)))),
        "sum": total,
    }


def daily_calendar(df: DataFrame, keys: list[str], value_cols: list[str],
                   date_col: str = "game_date", order: list[str] | None = None,
                   end_with: str | None = None) -> DataFrame:
    """A row per day from each series' first to last game, values carried forward.

    The value on a day is the last non-null value of the rows on or before it.
    Rows are first reduced to each date's last non-null values, so the window
    that carries them on sees a series' dates, which are few however many
    games a team has. ``explode(sequence())`` then emits the days.
    ``end_with`` names a column of few values, such as the season: a series
    then goes on to the last date of all rows that share its value, so what a
    day holds never depends on whether the series has later games.
    """
    by = F.struct(*(order or ORDER))
    days = df.groupBy(*keys, date_col).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), by)).alias(c) for c in value_cols])
    w = series_window(keys, [date_col])
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    marked = days.select(*keys, date_col, *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in value_cols],
                         F.date_sub(F.lead(date_col).over(w), 1).alias("_until"))
    end = F.col(date_col)
    if end_with:
        ends = df.groupBy(F.col(end_with).alias("_with")).agg(F.max(date_col).alias("_end"))
        marked = marked.join(F.broadcast(ends), F.col(end_with).eqNullSafe(F.col("_with")))
        end = F.col("_end")
    return marked.select(*keys, F.explode(F.sequence(F.col(date_col), F.coalesce("_until", end))).alias("calendar_date"),
                         *value_cols)


def average_rank(df: DataFrame, by: list[str], value: str, descending: bool = True,
                 name: str = "rank") -> DataFrame:
    """Rank non-null ``value`` within ``by``; ties share the average of their positions.

    The rows are first counted per distinct (group, value), so the ordered
    window only sees distinct values; the running count then gives each tie
    group its first and last positions. Rows with a null value are dropped.
    """
    present = df.where(F.col(value).isNotNull())
    counts = present.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(*by, value, (F.sum("_n").over(w) - (F.col("_n") - 1) / 2.0)
                           .cast("double").alias(name))
    return present.join(ranked, [*by, value], "inner")


def positions(df: DataFrame, order: list[str], partitions: int | None = None,
              name: str = "position") -> DataFrame:
    """Number rows 0..n-1 by ``order`` (unique) into column ``name``, without a single-partition window.

    The rows are range-partitioned and sorted, so even one key holding a third
    of all rows is spread over many tasks. Each row takes its index within its
    partition from ``monotonically_increasing_id``, and the per-partition
    counts (one row per partition) give the offsets, joined back with a
    broadcast. The sorted frame is checkpointed so the counts and the indices
    come from one execution.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.select("*", F.shiftright("_mid", 33).alias("_part"),
                           F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)).alias("_idx")).checkpoint()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select("_part", (F.sum("_cnt").over(Window.orderBy("_part")) - F.col("_cnt"))
                            .alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_idx")).cast("bigint"))
            .drop("_mid", "_part", "_idx", "_offset"))


BUCKET_ROWS = 4096
#: A row's place in its series, from 0.
PLACE = "_place"


def with_places(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Number the rows of every series from 0 into ``_place``, without sorting a whole series in one task.

    ``order`` leads with a date. Rows are counted per series and date, and the
    running count over a series' dates, which are few however many rows it
    has, gives the place where each date starts. Rows are then numbered within
    their date. Null keys are series like any other. The result is
    checkpointed, so that steps which share it see the same numbers.
    """
    ensure_checkpoint_dir(df.sparkSession)
    day = order[0]
    rows = df.withColumn("_day", F.to_json(F.struct(*keys, day))).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_day", *dict.fromkeys([*keys, day])).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_day", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_day").orderBy(*order)) - 1
    return rows.join(starts, "_day").withColumn(PLACE, F.col("_start") + within).drop("_day", "_start").checkpoint()


def bounded_windows(df: DataFrame, keys: list[str], order: list[str], lookback: int, build,
                    bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Window columns whose frames reach at most ``lookback`` rows back, safe for huge series.

    A plain window puts a whole series (say one team that plays a fifth of
    all games) in one task. Here a series is cut into buckets of
    ``bucket_rows`` rows, and the last ``lookback`` rows of each bucket are
    copied into the next one as a halo. Windows run per (series, bucket), and
    halo rows are dropped. ``build(window)`` returns a dict of named columns
    over the given window spec; frames must not reach further back than
    ``lookback`` rows nor look ahead. Rows that :func:`with_places` numbered
    already keep their numbers, so several steps can share them.
    """
    numbered = PLACE in df.columns
    rows = df if numbered else with_places(df, keys, order)
    size = max(bucket_rows, lookback + 1)
    bucket = F.floor(F.col(PLACE) / size)
    own, halo = F.struct(bucket.alias("bucket"), F.lit(False).alias("halo")), F.struct(
        (bucket + 1).alias("bucket"), F.lit(True).alias("halo"))
    dealt = rows.withColumn("_in", F.explode(
        F.when(F.col(PLACE) % size >= size - lookback, F.array(own, halo)).otherwise(F.array(own))))
    dealt = dealt.select(*rows.columns, F.col("_in.bucket").alias("_bucket"), F.col("_in.halo").alias("_halo"))
    columns = build(Window.partitionBy(*keys, "_bucket").orderBy(PLACE))
    out = dealt.select("*", *[c.alias(n) for n, c in columns.items()]).where(~F.col("_halo")).drop("_bucket", "_halo")
    return out if numbered else out.drop(PLACE)
