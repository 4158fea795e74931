"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least ``percent`` / 100. If every set is sorted by one common
order, linked sets share a shingle among their first few (the prefix), so only
documents that meet in a prefix shingle are compared.

- The order is rarest first. Frequent shingles are found by a count over all
  documents; the order changes the cost, never the result.
- Documents with identical sets, and so with identical prefixes and size, form
  a group that is compared once.
- Groups that share a prefix shingle are compared with the list's head first:
  the group in which that shingle comes earliest, usually the original of a
  family of copies. What that leaves apart is compared in a second step, which
  skips pairs that are connected already. So a list of many near copies costs
  pairs in proportion to its length.

Null and empty texts, and those without words, have no shingles and link with
nothing. Rows that repeat a document are a group of identical sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.components import components
from courtline.llm.tables import may_be_in, stored, texts
from courtline.llm.text import mix, shingle_sets

#: Frequent shingles that are sent to every task, at most: 12 bytes each.
FREQUENT = 500_000
_CHUNK = 1 << 20
_FLAGS = 1 << 24


def _repeated_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shingle, holders) of shingles that several documents nearby hold."""
    def counted(sets):
        shingles, holders = np.unique(np.concatenate(sets), return_counts=True)
        several = holders > 1
        return pa.RecordBatch.from_arrays([pa.array(shingles[several].view(np.int64)),
                                           pa.array(holders[several])], ["shingle", "holders"])
    sets, size = [], 0
    for batch in batches:
        for _, shingles in shingle_sets(batch.column("text")):
            sets.append(shingles)
            size += len(shingles)
            if size >= _CHUNK:
                yield counted(sets)
                sets, size = [], 0
    if sets:
        yield counted(sets)


def frequent_shingles(docs: DataFrame, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, at most ``most``: sorted hashes and counts."""
    counts = stored(texts(docs).select("text").mapInArrow(_repeated_shingles, "shingle long, holders long")
                    .groupBy("shingle").agg(F.sum("holders").alias("holders"))
                    .withColumn("level", F.floor(4 * F.log2("holders")).cast("int")), "frequent", release=True)
    left, level = most, None
    for row in counts.groupBy("level").count().orderBy(F.desc("level")).collect():
        left -= row["count"]
        if left < 0:
            break
        level = row["level"]
    if level is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    table = counts.where(F.col("level") >= level).select("shingle", "holders").toArrow()
    shingles = table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], table["holders"].to_numpy()[order]


def _prefixes(frequent, percent: int):
    """Per document: its set's size and hash, and the prefix in the common order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        flags = np.zeros(_FLAGS, bool)
        flags[known & np.uint64(_FLAGS - 1)] = True
        seen: set[int] = set()
        for batch in batches:
            sizes, groups, prefixes = [], [], []
            for _, shingles in shingle_sets(batch.column("text")):
                size = len(shingles)
                group = int(mix(np.array([mix(shingles + np.uint64(size)).sum()], np.uint64)).view(np.int64)[0])
                sizes.append(size)
                groups.append(group)
                if not size or group in seen:
                    prefixes.append(np.zeros(0, np.int64))
                    continue
                seen.add(group)
                count = np.zeros(size, np.int64)
                maybe = np.flatnonzero(flags[shingles & np.uint64(_FLAGS - 1)])
                place = np.minimum(np.searchsorted(known, shingles[maybe]), max(len(known) - 1, 0))
                found = known[place] == shingles[maybe] if len(maybe) else place.astype(bool)
                count[maybe[found]] = counts[place[found]]
                order = np.argsort(count, kind="stable")[: size + 1 + -size * percent // 100]
                prefixes.append(shingles[order].view(np.int64))
            first = np.r_[0, np.cumsum([len(p) for p in prefixes])].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int32()), pa.array(groups, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(first), pa.array(np.concatenate([*prefixes, np.zeros(0, np.int64)])))],
                ["doc_id", "size", "group", "prefix"])
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [shingles.tobytes() for _, shingles in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("group"), pa.array(rows, pa.binary())], ["group", "shingles"])


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                place = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int((y[place] == x).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _near_in_prefix(percent: int):
    """Keep pairs whose prefixes share enough; where one ends, its set has only so many shingles left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                sizes, prefixes = [x["size"].as_py(), y["size"].as_py()], [x["prefix"].values.to_numpy(), y["prefix"].values.to_numpy()]
                left = max(size - len(prefix) for size, prefix in zip(sizes, prefixes))
                both = len(np.intersect1d(*prefixes, assume_unique=True)) + left
                keep.append((100 + percent) * both >= percent * sum(sizes))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _joined(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """(a, b, x, y): the pairs with the values (group, value) of both groups.

    The head ``a`` may have very many pairs. It comes last, so that the rows
    already have their weight when Spark splits what is too much for a task.
    """
    return pairs.join(values.toDF("b", "y"), "b").join(values.toDF("a", "x"), "a").select("a", "b", "x", "y")


def _verified(pairs: DataFrame, docs: DataFrame, index: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The pairs of groups (a, b) whose whole shingle sets are similar enough.

    Most pairs meet in a few shingles only and are ruled out by their prefixes;
    only the others need their texts again.
    """
    members = lambda pairs: pairs.select(F.explode(F.array("a", "b")).alias("group")).distinct()
    pairs = stored(pairs.distinct(), "pairs", release=True)
    prefixes = may_be_in(index.where(F.size("prefix") > 0), "group", members(pairs)).where("__maybe").select(
        "group", F.struct("size", "prefix").alias("value")).dropDuplicates(["group"])
    pairs = stored(_joined(pairs, prefixes).mapInArrow(_near_in_prefix(percent), "a long, b long"), "near-pairs", release=True)
    wanted = stored(groups.join(members(pairs), "group").select("group", F.col("first_id").alias("doc_id")), "wanted", release=True)
    sets = stored(may_be_in(texts(docs), "doc_id", wanted.select("doc_id")).where("__maybe").join(wanted, "doc_id").select("group", "text")
                  .mapInArrow(_sets, "group long, shingles binary").dropDuplicates(["group"]), "sets", release=True)
    return stored(_joined(pairs, sets).mapInArrow(_similar(percent), "a long, b long"), "similar", release=True)


def near_duplicates(docs: DataFrame, percent: int = 80, frequent: int = FREQUENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_checked_links) for every row of ``docs``.

    component_id is the least doc_id that links reach, the document itself
    included. n_checked_links counts the links that were checked to find it:
    of a family of near copies each has a link to its head, not to all others.
    ``docs`` needs doc_id and text; other columns are not read.
    """
    known = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, frequent))
    index = stored(texts(docs).mapInArrow(
        _prefixes(known, percent), "doc_id long, size int, group long, prefix array<long>"), "prefixes", release=True)
    groups = stored(index.where("size > 0").groupBy("group").agg(F.min("doc_id").alias("first_id")), "groups", release=True)

    def may_link(a: str, b: str):
        shared = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
        return ((100 * F.least(f"{a}.size", f"{b}.size") >= percent * F.greatest(f"{a}.size", f"{b}.size"))
                & ((100 + percent) * shared >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size"))))

    postings = index.select(F.posexplode("prefix").alias("place", "shingle"), "size", "group").select(
        "shingle", F.struct("place", "group", "size").alias("own")).repartition("shingle")
    heads = postings.groupBy("shingle").agg(
        F.min("own").alias("head"), F.min("own.group").alias("x"), F.max("own.group").alias("y")).where("x != y")
    lists = stored(postings.join(heads.select("shingle", "head").hint("shuffle_hash"), "shingle")
                   .where("own.group != head.group").dropDuplicates(["shingle", "own"]), "lists", release=True)
    links = _verified(lists.where(may_link("own", "head")).select(
        F.col("head.group").alias("a"), F.col("own.group").alias("b")), docs, index, groups, percent)

    found = stored(components(links), "components", release=True)
    rest = lists.join(found.withColumnRenamed("id", "group"), F.col("own.group") == F.col("group"), "left").select(
        "shingle", "own", F.coalesce("component", "own.group").alias("component"))
    parts = stored(rest.groupBy("shingle", "component").count(), "parts", release=True)
    largest = parts.groupBy("shingle").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    rest = stored(rest.join(largest.select("shingle", "largest"), "shingle"), "rest", release=True)
    # Similar sets are of one band of sizes or of two next to each other.
    band = F.floor(F.log("own.size") / (math.log(100 / percent) + 1e-9))
    apart = rest.where("component != largest").withColumn("band", F.explode(F.array(band - 1, band, band + 1))).alias("s").join(
        rest.withColumn("band", band).alias("t"),
        (F.col("s.shingle") == F.col("t.shingle")) & (F.col("s.band") == F.col("t.band")) & (F.col("s.component") != F.col("t.component"))
        & ((F.col("t.component") == F.col("t.largest")) | (F.col("s.component") < F.col("t.component")))
        & may_link("s.own", "t.own")).select(
        F.least("s.own.group", "t.own.group").alias("a"), F.greatest("s.own.group", "t.own.group").alias("b"))
    links = links.union(_verified(apart, docs, index, groups, percent))

    named = links.join(groups.withColumnRenamed("group", "a").withColumnRenamed("first_id", "from_id"), "a").join(
        groups.withColumnRenamed("group", "b").withColumnRenamed("first_id", "to_id"), "b")
    ids = components(named.select(F.col("from_id").alias("a"), F.col("to_id").alias("b")))
    degree = links.select(F.explode(F.array("a", "b")).alias("group")).groupBy("group").agg(F.count("*").alias("n_checked_links"))
    classes = groups.join(ids, F.col("first_id") == F.col("id"), "left").join(degree, "group", "left").select(
        "group", F.coalesce("component", "first_id").alias("component"), F.coalesce("n_checked_links", F.lit(0)).alias("n_checked_links"))
    return index.select("doc_id", "size", F.when(F.col("size") > 0, F.col("group")).alias("group")).join(
        classes, "group", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"), F.coalesce("n_checked_links", F.lit(0)).cast("long").alias("n_checked_links"))
