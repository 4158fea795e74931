"""Exact duplicates by distributed MSD radix partitioning.

Documents are split by their leading bytes, and groups of several documents by
the bytes that follow, until a group has one document or its texts have ended.
Members of a group that ended are equal byte for byte; no digest is compared.
The length is the first digit, so all texts of a group end together. Each pass
takes sixteen times as many bytes as the one before, so even very long texts
need few passes, and only texts that are still in a group are carried on. A
bitmap of fixed size tells which texts may be in one before rows are shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import stored, texts

FIRST_BYTES = 64
#: The bitmap of groups has 2 ** 27 bits, 16 MB, in maps of 2 ** 15 bits.
BITS, MAP_BITS = 27, 15


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _without_lone_texts(rows: DataFrame, groups: DataFrame, digits: list[str]) -> DataFrame:
    """Set the text to null where the bitmap shows that no group has the row's digits.

    Rows that share a bit with a group by chance keep their text, which only
    costs its way through the shuffle.
    """
    bit = F.shiftrightunsigned(F.xxhash64("group", *digits), 64 - BITS)
    place = bit.bitwiseAND((1 << MAP_BITS) - 1)
    maps = groups.select(F.shiftright(bit, MAP_BITS).alias("map"), place.alias("place")).repartition("map").groupBy(
        "map").agg(F.bitmap_construct_agg("place").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    taken = F.pmod(F.floor(byte / F.pow(F.lit(2), place.bitwiseAND(7))), F.lit(2)) == 1
    return rows.withColumn("map", F.shiftright(bit, MAP_BITS)).join(F.broadcast(maps), "map", "left").withColumn(
        "text", F.when(taken, F.col("text"))).drop("map", "bits")


def _split(rows: DataFrame, digits: list[str]) -> DataFrame:
    """Replace each row's group by that of its digits; null if it is alone there."""
    groups = stored(rows.where("group is not null").groupBy("group", *digits).count().where("count > 1").select(
        "group", *digits, F.monotonically_increasing_id().alias("next")), "groups")
    return _without_lone_texts(rows, groups, digits).join(groups, ["group", *digits], "left").drop(
        "group", *digits).withColumnRenamed("next", "group")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when identical after lower-casing A-Z. Of equal texts, the
    row with the largest doc_id stays; of rows that repeat that doc_id too,
    all are marked as kept. Null and empty texts are equal. Rows without
    doc_id are kept only where no row of the group has one.
    """
    text = lower_ascii(F.col("text")).cast("binary")
    rows = texts(docs).select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.sha2("text", 256).alias("text_sha256"), F.length("text").alias("size"),
        F.lit(0).cast("long").alias("group"), F.substring("text", 1, FIRST_BYTES).alias("head"))
    done, at, width, digits = None, 0, FIRST_BYTES, ["size", "head"]
    rows = rows.withColumn("length", F.col("size"))
    while True:
        at += width
        width *= 16
        open_group = F.col("group").isNotNull() & (F.col("length") > at)
        rows = stored(_split(rows, digits).select(
            "doc_id", "text_sha256", "length", "group", open_group.alias("open"), F.when(open_group, F.col("text")).alias("text")), "radix")
        ended = rows.where("not open").select("doc_id", "text_sha256", "group", F.lit(at).alias("pass"))
        done = ended if done is None else done.union(ended)
        rows = rows.where("open").drop("open").withColumn("head", F.substring("text", at + 1, width))
        digits = ["head"]
        if rows.isEmpty():
            break
    groups = done.where("group is not null").groupBy("pass", "group").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return done.join(groups, ["pass", "group"], "left").select(
        "doc_id", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")
