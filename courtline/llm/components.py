"""Connected components of links between numbers, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import stored


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links``; component is its least id.

    ``links`` has two long columns a and b; order, repeats, self-links and
    nulls don't matter. Each round hangs the neighbours of an id on the least
    of them, first the larger ones, then the smaller ones, until nothing
    moves; the number of rounds grows with the logarithm of the longest chain.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("high"),
                                                F.least("a", "b").alias("low")).distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        both = links.select(F.col("high").alias("id"), F.col("low").alias("near")).union(
            links.select(F.col("low").alias("id"), F.col("high").alias("near")))
        least = both.groupBy("id").agg(F.least(F.min("near"), F.first("id")).alias("least"))
        links = both.join(least, "id").where("near > id").select(
            F.col("near").alias("high"), F.col("least").alias("low")).distinct()
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        links = stored(links.join(least, "high").select(F.explode(F.array(
            F.struct("high", F.col("least").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link"))
            .select("link.*").where("high != low").distinct(), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
