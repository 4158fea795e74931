"""Inputs at the edge of what the jobs accept. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from courtline.functions.box import seconds_played
from courtline.operators import windows
from courtline.operators.slate import decode_entities
from courtline.sources.sinks import write_snapshot


def test_minutes_text_with_a_line_end_or_too_large_is_null(spark):
    rows = [("34:12\n", None), ("34:12", 2052), ("99999999:00", None), ("34\n", None), ("34", 2040), (None, 0)]
    frame = spark.createDataFrame(rows, "min string, expected int")
    assert frame.where(~seconds_played("min").eqNullSafe(F.col("expected"))).count() == 0


def test_character_references_are_decoded_once(spark):
    rows = [("Jos&eacute; &#233;&#xe9; O&#39;Neal", "José éé O'Neal"), ("A&nbsp;B", "A B"), ("&amp;lt; &unknown; & ;", "&lt; &unknown; & ;"),
            ("&#128512;", "😀"), ("", ""), (None, None)]
    frame = spark.createDataFrame(rows, "written string, expected string")
    assert [r[0] for r in frame.select(decode_entities(F.col("written"))).collect()] == [e for _, e in rows]


def test_a_snapshot_rerun_without_rows_empties_its_date_only(spark, tmp_path):
    rows = spark.createDataFrame([(1,)], "id int").withColumn("run_date", F.lit("2024-01-01").cast("date"))
    for date in ("2024-01-01", "2024-01-02"):
        write_snapshot(rows, str(tmp_path / "s"), run_date=date)
    write_snapshot(rows.limit(0), str(tmp_path / "s"), run_date="2024-01-02")
    assert [str(r["run_date"]) for r in spark.read.parquet(str(tmp_path / "s")).collect()] == ["2024-01-01"]


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame([(1, None if i % 10 == 0 else 2020, i, float(i) if i % 3 else None) for i in range(200)],
                                 "team int, season int, day int, value double")


def test_small_buckets_keep_series_with_a_null_key(series):
    build = lambda w: {"before": F.lag("value").over(w), "mean": F.avg("value").over(w.rowsBetween(-4, 0))}
    keys = ["team", "season"]
    own, plain = (sorted(map(str, windows.bounded_windows(series, keys, ["day"], 5, build, bucket_rows=n).select(
        *series.columns, "before", "mean").collect())) for n in (16, 4096))
    assert len(own) == 200 and own == plain
