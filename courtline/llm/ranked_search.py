"""Ranked lexical search without random access: sequential reads of impact-sorted lists.

Each task turns its documents into shards. A shard has one list per query
term: the documents that hold the term, those with the greatest impact on the
score first. A query reads its lists from the top, all to the same depth, and
keeps an interval for the score of every document met: what was read so far,
and the same plus the next impact of each list in which the document wasn't
met yet. Documents that can't reach the best ones any more are dropped. Reading
ends when no document outside can get in and the intervals of all that are
left have closed, so scores and ties are exact.

The best scores of earlier shards are a floor for later ones, so most shards
are left after a few reads. Only the best documents of each task are shuffled.
Queries are taken in blocks of bounded size, each against all documents.

A term is a run of ASCII letters, digits and characters beyond ASCII; A-Z are
lower-cased. Its weight is floor(1000 ln((2N + 2) / (2df + 1))) for N documents
with terms, df of them with this one. The impact of tf occurrences in a
document of n terms is weight * (10**9 tf div (1000 tf + 20 m)), where
m = 50 + 50 n N div L for L terms in all documents; it is exact in 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.tables import texts
from courtline.llm.text import TERM, TERM_GAP, Words, byte_blocks, words_of

#: Queries in a block, about; documents of a result.
BLOCK, BEST = 1024, 50
#: Documents of a shard, and list entries of the first read. Each read goes four times as deep.
SHARD, FIRST_READ = 1 << 14, 64
_FLAGS = 1 << 20


class Queries:
    """A block of queries: their terms as numbers into a sorted vocabulary."""

    def __init__(self, ids: list[int], written: list[str]):
        terms = [np.unique(_terms(np.frombuffer(t.encode(), np.uint8)).hashes) for t in written]
        self.ids = [i for i, own in zip(ids, terms) if len(own)]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]))
        self.terms = [np.searchsorted(self.vocabulary, own) for own in terms if len(own)]
        self.flags = np.zeros(_FLAGS, bool)
        self.flags[self.vocabulary & np.uint64(_FLAGS - 1)] = True

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(term, text, tf) of every vocabulary term that a text holds."""
        maybe = np.flatnonzero(self.flags[words.hashes & np.uint64(_FLAGS - 1)])
        if not len(maybe):
            return maybe, maybe, maybe
        place = np.minimum(np.searchsorted(self.vocabulary, words.hashes[maybe]), len(self.vocabulary) - 1)
        hit = self.vocabulary[place] == words.hashes[maybe]
        text = np.searchsorted(words.first, maybe[hit], "right") - 1
        pair, tf = np.unique(text * len(self.vocabulary) + place[hit], return_counts=True)
        return pair % len(self.vocabulary), pair // len(self.vocabulary), tf


def _terms(data: np.ndarray, offsets: np.ndarray | None = None) -> Words:
    return words_of(data, np.array([0, len(data)]) if offsets is None else offsets, TERM, TERM_GAP)


def _statistics(queries):
    """(term, seen): texts that hold each term; -1 counts texts with terms, -2 their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, filled, total = np.zeros(len(queries.value.vocabulary), np.int64), 0, 0
        for batch in batches:
            for _, _, data, offsets in byte_blocks(batch.column("text")):
                words = _terms(data, offsets)
                term, _, _ = queries.value.occurrences(words)
                held += np.bincount(term, minlength=len(held))
                filled += int((np.diff(words.first) > 0).sum())
                total += len(words.hashes)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, -2, some]), pa.array(np.r_[filled, total, held[some]])], ["term", "seen"])
    return run


def _weights(documents: int, held: np.ndarray) -> np.ndarray:
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: int = BEST,
                   floor: int = 1, first_read: int = FIRST_READ) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of the ``best`` documents that score ``floor`` or more, the first one first.

    ``lists`` has for each term the documents and their impacts, greatest
    first. Documents are places in ``ids``, of which the smaller wins a tie.
    """
    low, met = np.zeros(len(ids), np.int64), np.zeros((len(ids), len(lists)), bool)
    dropped = np.zeros(len(ids), bool)
    depth, size = 0, first_read
    while True:
        following = np.zeros(len(lists), np.int64)
        for t, (docs, impact) in enumerate(lists):
            read = docs[depth: depth + size]
            low[read] += impact[depth: depth + size]
            met[read, t] = True
            if len(docs) > depth + size:
                following[t] = impact[depth + size]
        depth, size = depth + size, size * 4
        left = np.flatnonzero(met.any(axis=1) & ~dropped)
        if len(left) >= best:
            floor = max(floor, int(np.partition(low[left], len(left) - best)[len(left) - best]))
        high = low[left] + ~met[left] @ following
        dropped[left[high < floor]] = True
        left, high = left[high >= floor], high[high >= floor]
        # A document that wasn't met yet has at most the next impact of every list.
        if following.sum() < floor and (high == low[left]).all():
            order = np.lexsort((ids[left], -low[left]))[:best]
            return left[order], low[left][order]


class Results:
    """The best documents of each query so far, over all shards of a task."""

    def __init__(self, queries: Queries, documents: int, terms: int, weight: np.ndarray, best: int):
        self.queries, self.documents, self.terms, self.weight, self.best = queries, documents, terms, weight, best
        self.found = [np.zeros((2, 0), np.int64) for _ in queries.ids]

    def add(self, ids: np.ndarray, lengths: np.ndarray, term: np.ndarray, text: np.ndarray, tf: np.ndarray) -> None:
        """Search a shard: ids and numbers of terms of its documents, and its (term, text, tf)."""
        scale = 50 + 50 * lengths * self.documents // max(self.terms, 1)
        impact = self.weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * scale[text]))
        order = np.lexsort((-impact, term))
        text, impact = text[order], impact[order]
        edge = np.searchsorted(term[order], np.arange(len(self.weight) + 1))
        for query, terms in enumerate(self.queries.terms):
            lists = [(text[edge[t]: edge[t + 1]], impact[edge[t]: edge[t + 1]]) for t in terms.tolist() if edge[t] < edge[t + 1]]
            have = self.found[query]
            floor = int(have[0, -1]) if have.shape[1] == self.best else 1
            if sum(int(own[0]) for _, own in lists) < floor:
                continue
            docs, score = best_documents(lists, ids, self.best, floor)
            both = np.c_[have, np.stack([score, ids[docs]])]
            self.found[query] = both[:, np.lexsort((both[1], -both[0]))[: self.best]]


def _searched(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = Results(*model.value)
        held, size = [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for low, high, data, offsets in byte_blocks(batch.column("text")):
                words = _terms(data, offsets)
                term, text, tf = results.queries.occurrences(words)
                held.append((ids[low: high], np.diff(words.first), term, text + size, tf))
                size += high - low
                if size >= SHARD:
                    results.add(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if held:
            results.add(*map(np.concatenate, zip(*held)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(results.queries.ids, np.int64), [own.shape[1] for own in results.found])),
             *map(pa.array, np.concatenate([np.zeros((2, 0), np.int64), *results.found], axis=1))], ["item_id", "score", "doc_id"])
    return run


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``best`` documents for each query (item_id, text).

    Only scores above 0 count; equal scores are ranked by rising doc_id. Rows
    of ``queries`` that repeat an item_id are one query with the terms of all.
    Queries without item_id or without terms have no result, and neither have
    null texts or texts without terms. Documents without doc_id count in the
    statistics but are not ranked; rows that repeat a doc_id are ranked one by
    one.
    """
    spark, docs = docs.sparkSession, texts(docs)
    asked = queries.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    blocks, found = -(-asked.count() // BLOCK), []
    for block in range(blocks):
        written: dict[int, str] = {}
        for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            written[row["item_id"]] = f"{written.get(row['item_id'], '')} {row['text']}"
        shared = spark.sparkContext.broadcast(Queries([*written], [*written.values()]))
        seen = dict(docs.select("text").mapInArrow(_statistics(shared), "term long, seen long").groupBy("term").agg(
            F.sum("seen")).collect())
        documents, terms = seen.pop(-1, 0), seen.pop(-2, 0)
        held = np.zeros(len(shared.value.vocabulary), np.int64)
        held[[*seen]] = [*seen.values()]
        model = spark.sparkContext.broadcast((shared.value, documents, terms, _weights(documents, held), best))
        found.append(docs.where("doc_id is not null").mapInArrow(_searched(model), "item_id long, score long, doc_id long"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
