"""Benchmark items in documents, also reworded ones, by latent semantic retrieval.

The benchmark's items, long ones in pieces, are TF-IDF vectors, weighted by how
many documents hold each word. A randomised SVD gives the latent space of these vectors; its two
passes over the items run in Spark. Every document is then cut into short
overlapping passages, and a passage whose latent vector has a high enough
cosine with a piece's makes its whole item a candidate. A candidate counts if a long enough
common subsequence of words and enough of the item's answer, its last sentence,
stand in that place of the document.

Items are the query set: they are taken in blocks of bounded size, each against
all documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import texts
from courtline.llm.text import BARE, byte_blocks, ranges, words_of

#: Pieces of items in a block, about, and dimensions of the latent space.
BLOCK, RANK = 1024, 256
#: Words of a passage; passages start every half of it.
PASSAGE = 24
#: Most words of a piece. A passage must make up enough of a piece to be near it.
PIECE = 2 * PASSAGE
COSINE, COMMON, ANSWER = 0.4, 0.7, 0.5
#: Items of fewer words can't be told from chance.
LEAST_WORDS = 5
MATCH = "item_id:long,cosine:double,common:double,answer:double,first_word:int"
_MATCH = pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("common", pa.float64()), ("answer", pa.float64()), ("first_word", pa.int32())])


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return words_of(data, np.array([0, len(data)]), BARE).hashes


class Items:
    """A block of items: their words as numbers into a sorted vocabulary."""

    def __init__(self, ids: list, written: list[str]):
        words = [_hashes(t) for t in written]
        keep = [i for i, w in enumerate(words) if len(w) >= LEAST_WORDS]
        self.ids = [ids[i] for i in keep]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words[i] for i in keep)]))
        self.words = [np.searchsorted(self.vocabulary, words[i]) for i in keep]
        cut = [np.array_split(w, -(-len(w) // PIECE)) for w in self.words]
        self.pieces = [piece for own in cut for piece in own]
        self.owner = np.repeat(np.arange(len(cut)), [len(own) for own in cut])
        self.answers = []
        for i, own in zip(keep, self.words):
            last = len(_hashes(re.split(r"[.!?\n]+\s*", written[i].rstrip(" .!?\n"))[-1]))
            self.answers.append(set(own[-max(last, 3):].tolist()))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number in the vocabulary, or -1."""
        if not hasattr(self, "flags"):
            self.flags = np.zeros(1 << 20, bool)
            self.flags[self.vocabulary & np.uint64((1 << 20) - 1)] = True
        out = np.full(len(hashes), -1, np.int64)
        maybe = np.flatnonzero(self.flags[hashes & np.uint64((1 << 20) - 1)])
        place = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        hit = self.vocabulary[place] == hashes[maybe]
        out[maybe[hit]] = place[hit]
        return out


def _holders(items):
    """(word, docs): how many texts hold each word; -1 counts the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(items.value.vocabulary)
        held, total = np.zeros(size, np.int64), 0
        for batch in batches:
            for low, high, data, offsets in byte_blocks(batch.column("text")):
                words = words_of(data, offsets, BARE)
                number = items.value.numbers(words.hashes)
                place = np.flatnonzero(number >= 0)
                text = np.searchsorted(words.first, place, "right") - 1
                held += np.bincount(np.unique(text * size + number[place]) % size, minlength=size)
                total += high - low
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, some]), pa.array(np.r_[total, held[some]])], ["word", "docs"])
    return run


def _vectors(words: list[np.ndarray], weight: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(words, values) of TF-IDF vectors of length one."""
    for own in words:
        word = np.unique(own)
        value = weight[word]
        yield word, value / max(np.sqrt((value ** 2).sum()), 1e-12)


def latent_space(spark, items: Items, weight: np.ndarray, rank: int = RANK) -> tuple[np.ndarray, np.ndarray]:
    """(word vectors, piece vectors) by a randomised SVD of the pieces' TF-IDF vectors.

    Each task adds up its pieces' share of A'(AX) for a random X, then, with an
    orthonormal basis of that sum, each gives its pieces' coordinates.
    """
    size, width = len(weight), min(rank + 8, len(weight))
    rows = spark.createDataFrame(pa.table({"item": pa.array(range(len(items.pieces)), pa.int32()), "words": [w.tolist() for w in items.pieces]})).repartition(4)

    def product(basis, summed: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, width), np.float32)
            for batch in batches:
                own = [np.array(w) for w in batch.column("words").to_pylist()]
                values = [value @ basis.value[word] for word, value in _vectors(own, weight)]
                for (word, value), y in zip(_vectors(own, weight), values):
                    total[word] += np.outer(value, y)
                if not summed:
                    yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array([v.astype(np.float32).tobytes() for v in values])], ["item", "part"])
            if summed:
                yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([total.tobytes()])], ["item", "part"])
        return rows.mapInArrow(run, "item int, part binary").collect()

    share = spark.sparkContext.broadcast
    start = np.random.default_rng(7).standard_normal((size, width)).astype(np.float32)
    basis = np.linalg.qr(sum(np.frombuffer(r["part"], np.float32).reshape(size, width) for r in product(share(start), True)))[0]
    parts = sorted((r["item"], r["part"]) for r in product(share(basis), False))
    coordinates = np.stack([np.frombuffer(part, np.float32) for _, part in parts])
    _, _, turn = np.linalg.svd(coordinates, full_matrices=False)
    turn = turn[:rank].T
    return (basis @ turn).astype(np.float32), (coordinates @ turn).astype(np.float32)


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a bit per word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b.tolist():
        both = row & places.get(word, 0)
        row = ((row + both) | (row - both)) & full
    return len(a) - row.bit_count()


def _search(shared):
    def run(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items, weight, _, item_vectors = shared.value
        item_vectors = item_vectors / np.maximum(np.linalg.norm(item_vectors, axis=1, keepdims=True), 1e-12)
        # By the Cauchy-Schwarz inequality a piece's cosine is at most the root
        # of the share of its squared length that falls on the passage's words.
        most = np.zeros(len(weight))
        for word, value in _vectors(items.pieces, weight):
            most[word] = np.maximum(most[word], value ** 2)
        for text in column:
            found = []
            for low, _, data, offsets in byte_blocks(text):
                words = words_of(data, offsets, BARE)
                number = items.numbers(words.hashes)
                ceiling = np.r_[0, np.cumsum(np.where(number >= 0, most[number], 0))]
                count = np.diff(words.first)
                passages = np.where(count > 0, np.maximum(-(-(count - PASSAGE // 2) // (PASSAGE // 2)), 1), 0)
                owner = np.repeat(np.arange(len(count)), passages)
                start = words.first[owner] + ranges(np.zeros(len(count), np.int64), passages) * (PASSAGE // 2)
                end = np.minimum(start + PASSAGE, words.first[owner + 1])
                near = np.flatnonzero(ceiling[end] - ceiling[start] >= COSINE ** 2)
                for some in np.array_split(near, -(-len(near) // 4096) or 1):
                    if len(some):
                        found += _candidates(shared.value, item_vectors, words, number, owner[some], start[some], end[some], low)
            best: dict = {}
            for row, item, *rest in found:
                if (row, item) not in best or rest > best[row, item]:
                    best[row, item] = rest
            out: list[list] = [[] for _ in range(len(text))]
            for (row, item), rest in best.items():
                out[row].append(dict(zip(_MATCH.names, (items.ids[item], *rest))))
            yield pa.array(out, pa.list_(_MATCH))
    return run


def _candidates(model, item_vectors, words, number, text, start, end, low) -> list[tuple]:
    """Verified (row, item, cosine, common, answer, first word) among passages."""
    items, weight, word_vectors, _ = model
    place = ranges(start, end - start)
    known = number[place] >= 0
    owner = np.repeat(np.arange(len(start)), end - start)[known]
    own = number[place][known]
    vectors = np.zeros((len(start), word_vectors.shape[1]), np.float32)
    edge = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    vectors[owner[edge]] = np.add.reduceat(word_vectors[own] * weight[own, None].astype(np.float32), edge)
    cosine = vectors @ item_vectors.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    near: dict = {}
    for p, piece in np.argwhere(cosine >= COSINE):
        hit = p, items.owner[piece]
        near[hit] = max(near.get(hit, 0), float(cosine[p, piece]))
    out = []
    for (p, item), value in near.items():
        asked, row = items.words[item], text[p]
        begin = max(words.first[row], start[p] - len(asked))
        around = number[begin: min(words.first[row + 1], end[p] + len(asked))]
        common = common_words(asked, around) / len(asked)
        answer = len(items.answers[item].intersection(around.tolist())) / len(items.answers[item])
        if common >= COMMON and answer >= ANSWER:
            out.append((low + row, item, value, common, answer, int(start[p] - words.first[row])))
    return out


def searchers(docs: DataFrame, benchmark: DataFrame) -> list[Callable[[Column], Column]]:
    """Functions from a text column to the items found in each text, one for each block of ``benchmark``.

    Rows can be filtered by them as they are read, whatever their doc_id.
    Without items there is none.
    """
    spark, docs = docs.sparkSession, texts(docs)
    asked = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    pieces = asked.agg(F.sum(F.ceil(F.size(F.split("text", r"\s+")) / PIECE))).first()[0] or 0
    blocks, found = -(-pieces // BLOCK), []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = Items([r["item_id"] for r in rows], [r["text"] for r in rows])
        if not items.ids:
            continue
        held = np.zeros(len(items.vocabulary) + 1)
        shared = spark.sparkContext.broadcast(items)
        for row in docs.select("text").mapInArrow(_holders(shared), "word long, docs long").groupBy("word").agg(
                F.sum("docs").alias("docs")).collect():
            held[row["word"]] = row["docs"]
        # Squared, so that an item's rare words decide, not the common words of its language.
        weight = (np.log((held[-1] + 1) / (held[:-1] + 1)) + 1e-3) ** 2
        model = spark.sparkContext.broadcast((items, weight, *latent_space(spark, items, weight)))
        search = F.arrow_udf(_search(model), f"array<struct<{MATCH}>>")
        found.append(lambda text, search=search: search(F.coalesce(text.cast("string"), F.lit(""))))
    return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, common, answer, first_word) of items found in documents.

    ``common`` and ``answer`` are the shares of the item's words, and of its
    answer's, that stand in the place that starts near ``first_word``. Null and
    empty texts match nothing, nor do items of fewer than five words; items
    that repeat an item_id are searched one by one. Without items the result
    is empty.
    """
    found = [docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(search(F.col("text"))).alias("match")).select(
        "doc_id", "match.*") for search in searchers(docs, benchmark)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], f"doc_id:long,{MATCH}")
