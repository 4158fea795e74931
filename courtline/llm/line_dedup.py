"""Removal of passages that repeat across documents.

A passage is a run of at least ``BLOCK_WORDS`` words. A word goes if it stands in
a passage that an earlier document holds, so the first holder keeps it.

1. Alignment. Documents that share rare lines are paired: each with the
   earlier ones that held these lines first. Patience diff aligns the lines of a
   pair, and aligned blocks are deleted from the later document.
2. Word runs. Alignment doesn't see passages that start within a line, stand in
   another order, or whose lines are common. So every run of ``BLOCK_WORDS`` words
   that isn't in an aligned block is hashed, from each word on, and goes if an
   earlier document holds it.

Lines and runs travel in packed parts, by hash to find the first holders and by
document on the way back, and each part is one row for Spark. A run held by many
documents costs a place for each of them, never one for each pair.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from courtline.llm.tables import stored, texts, with_matches
from courtline.llm.text import Words, mix, powers, ranges, sentences, text_blocks

#: Words that a common passage must have to be deleted.
BLOCK_WORDS = 25
#: Documents that hold a rare line, at most; lines that a document may have to be aligned, and earlier
#: documents that it is aligned with. The word runs do what is beyond.
RARE, LONGEST, PARTNERS = 256, 4096, 16
#: Hashes of a part, about, and the bits by which one shuffle deals out parts. By document
#: only repeated runs are dealt out, and into fewer parts.
PART, LEVEL, FEWER = 1 << 20, 10, 2
_CHUNK = 1 << 19
PARTS = "part int, first_id long, steps binary, runs binary"


def run_starts(words: Words, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``least`` words, and where those of each text begin."""
    power, inverse = powers(len(words.hashes))
    total = np.r_[np.zeros(1, np.uint64), np.cumsum(words.hashes * power, dtype=np.uint64)]
    count = np.maximum(np.diff(words.first) - least + 1, 0)
    start = ranges(words.first[:-1], count)
    return mix((total[start + least] - total[start]) * inverse[start]), np.r_[0, np.cumsum(count)]


def _packed(runs: np.ndarray, ids: np.ndarray, key: np.ndarray, bits: int) -> pa.RecordBatch:
    """A row for each part, named by the first bits of ``key``: its runs by rising doc_id, and the steps from id to id."""
    part = (key >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint32)
    order = np.argsort(ids, kind="stable")
    order = order[np.argsort(part[order], kind="stable")]
    runs, ids, part = runs[order], ids[order], part[order]
    edge = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])
    steps = []
    for low, high in zip(edge, np.r_[edge[1:], len(part)]):
        step = np.diff(ids[low: high].view(np.uint64), prepend=ids[low: low + 1].view(np.uint64))
        steps.append(step.astype(np.min_scalar_type(step.max())).tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(part[edge].astype(np.int32)), pa.array(ids[edge]), pa.array(steps, pa.binary()),
         pa.array([r.tobytes() for r in np.split(runs, edge[1:])] if len(edge) else [], pa.binary())],
        ["part", "first_id", "steps", "runs"])


def _unpacked(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(runs, doc_ids) of packed rows."""
    runs, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, steps, own in zip(*(table[name] for name in ("first_id", "steps", "runs"))):
        runs.append(np.frombuffer(own.as_buffer(), np.uint64))
        step = np.frombuffer(steps.as_buffer(), f"u{len(steps.as_buffer()) // len(runs[-1])}")
        ids.append(first.as_py() + np.cumsum(step, dtype=np.uint64).view(np.int64))
    return np.concatenate(runs), np.concatenate(ids)


def _by_run(runs: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return runs


def _by_id(runs: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return mix(ids.view(np.uint64))


def _pack(pieces, key, bits: int) -> Iterator[pa.RecordBatch]:
    """Pack (runs, doc_ids) in large chunks."""
    held, size = [], 0
    for runs, ids in pieces:
        held.append((runs, ids))
        size += len(runs)
        if size >= _CHUNK:
            runs, ids = map(np.concatenate, zip(*held))
            yield _packed(runs, ids, key(runs, ids), bits)
            held, size = [], 0
    if size:
        runs, ids = map(np.concatenate, zip(*held))
        yield _packed(runs, ids, key(runs, ids), bits)


def _parts(packed: DataFrame, key, known: int, bits: int) -> GroupedData:
    """Groups of packed rows, which come with the ``known`` first bits of the key, by ``bits`` of them.

    Each further shuffle deals every part out by at most ``LEVEL`` more bits, so
    that the packed rows stay large.
    """
    while known < bits:
        known = min(known + LEVEL, bits)
        finer = lambda batches, known=known: _pack(map(_unpacked, batches), key, known)
        packed = packed.repartition("part").sortWithinPartitions("part").mapInArrow(finer, PARTS)
    return packed.groupBy("part")


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's number of words and its lines; none if it has too many of them.

    A line is a hash whose last byte is the number of words, up to 255.
    """
    for batch in batches:
        for low, high, words in text_blocks(batch.column("text")):
            first, hashes, offset = sentences(words)
            count = np.minimum(np.diff(np.r_[first, len(words.start)]), 255).astype(np.uint64)
            lines = hashes & ~np.uint64(255) | count
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(low, high - low), pa.array(np.diff(words.first)),
                 pa.array([lines[a:b].tobytes() if b - a <= LONGEST else None for a, b in zip(offset, offset[1:])], pa.binary())],
                ["doc_id", "n_words", "lines"])


def _holders(lines: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines and ids without repetition, sorted, and where each line begins."""
    order = np.lexsort((ids, lines))
    lines, ids = lines[order], ids[order]
    new = np.r_[True, (lines[1:] != lines[:-1]) | (ids[1:] != ids[:-1])][: len(lines)]
    lines, ids = lines[new], ids[new]
    return lines, ids, np.flatnonzero(np.r_[True, lines[1:] != lines[:-1]][: len(lines)])


def _line_holders(bits: int):
    """Packed lines with their documents. Of a line too common to be rare, no more than show it are kept."""
    def pieces(batches):
        held, size = [], 0
        for batch in batches:
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), batch.column("lines")):
                lines = np.frombuffer(own.as_buffer(), np.uint64)
                held.append((lines, np.full(len(lines), doc_id, np.int64)))
                size += len(lines)
            if size >= _CHUNK:
                yield map(np.concatenate, zip(*held))
                held, size = [], 0
        if size:
            yield map(np.concatenate, zip(*held))

    def some(pieces):
        for lines, ids in pieces:
            lines, ids, edge = _holders(lines, ids)
            place = np.arange(len(lines)) - np.repeat(edge, np.diff(np.r_[edge, len(lines)]))
            yield lines[place <= RARE], ids[place <= RARE]

    return lambda batches: _pack(some(pieces(batches)), _by_run, bits)


def _overlaps(table: pa.Table) -> pa.Table:
    """(doc_id, first_id, words) of each rare line that a document shares with its first holder."""
    lines, ids, edge = _holders(*_unpacked(table))
    size = np.diff(np.r_[edge, len(lines)])
    first = np.repeat(ids[edge], size)
    rare = np.repeat(size <= RARE, size) & (ids > first)
    return pa.table({"doc_id": ids[rare], "first_id": first[rare], "words": (lines[rare] & np.uint64(255)).astype(np.int64)})


def _longest_rising(values: list[int]) -> list[int]:
    """Places of a longest strictly rising subsequence."""
    tails, at, before = [], [], []
    for i, value in enumerate(values):
        k = bisect_left(tails, value)
        tails[k: k + 1] = [value]
        at[k: k + 1] = [i]
        before.append(at[k - 1] if k else -1)
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def patience_diff(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned places (in a, in b), both rising, of equal lines.

    Lines that occur once on either side are matched in the longest common
    order; matches grow over equal neighbours, and the gaps are aligned alike.
    """
    aligned, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            aligned.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            aligned.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {line: i for i, line in enumerate(a[a0:a1], a0) if in_a[line] == 1 and in_b[line] == 1}
        common = [(place[line], j) for j, line in enumerate(b[b0:b1], b0) if line in place]
        anchors = [common[i] for i in _longest_rising([i for i, _ in common])]
        if anchors:
            aligned += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(aligned)


def common_blocks(a: list[int], b: list[int], least: int) -> list[int]:
    """First line and end in b of each aligned block of at least ``least`` words, one after the other."""
    found, begin, end, words = [], (0, 0), (-1, -1), 0
    for i, j in [*patience_diff(a, b), (-2, -2)]:
        if (i, j) != end:
            if words >= least:
                found += [begin[1], end[1]]
            begin, words = (i, j), 0
        end, words = (i + 1, j + 1), words + (b[j] & 255 if j >= 0 else 0)
    return found


def _aligned(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = lambda name: (np.frombuffer(own.as_buffer(), np.uint64).tolist() for own in batch.column(name))
            blocks = [common_blocks(a, b, least) for a, b in zip(lines("first_lines"), lines("lines"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(blocks, pa.list_(pa.int32()))], ["doc_id", "blocks"])
    return run


def aligned_blocks(lines: DataFrame, bits: int = LEVEL, least: int = BLOCK_WORDS) -> DataFrame:
    """(doc_id, blocks): what each document shares with earlier ones by alignment, from (doc_id, lines)."""
    holders = lines.select("doc_id", "lines").mapInArrow(_line_holders(LEVEL), PARTS)
    shared = _parts(holders, _by_run, LEVEL, bits).applyInArrow(_overlaps, "doc_id long, first_id long, words long")
    best = F.slice(F.sort_array(F.collect_list(F.struct("words", "first_id")), False), 1, PARTNERS)
    pairs = shared.groupBy("doc_id", "first_id").agg(F.sum("words").alias("words")).where(F.col("words") >= least // 2).groupBy(
        "doc_id").agg(best.alias("best")).select("doc_id", F.explode("best.first_id").alias("first_id"))
    return pairs.join(lines.select("doc_id", "lines"), "doc_id").join(
        lines.select(F.col("doc_id").alias("first_id"), F.col("lines").alias("first_lines")), "first_id").select(
        "doc_id", "lines", "first_lines").mapInArrow(_aligned(least), "doc_id long, blocks array<int>").where(
        F.size("blocks") > 0).groupBy("doc_id").agg(F.flatten(F.collect_list("blocks")).alias("blocks"))


def _block_words(words: Words, blocks: pa.Array) -> Iterator[tuple[int, int, int]]:
    """(text, first word, end) of each aligned block."""
    some = np.flatnonzero(blocks.is_valid())
    if len(some):
        first, _, offset = sentences(words)
        edges = np.r_[first, len(words.start)]
        for i in some.tolist():
            own = edges[offset[i] + blocks[i].values.to_numpy()] - words.first[i]
            for begin, end in own.reshape(-1, 2).tolist():
                yield i, begin, end


def _runs(least: int, bits: int):
    """Packed runs of all words that aren't in one aligned block."""
    def pieces(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for low, high, words in text_blocks(batch.column("text")):
                runs, first = run_starts(words, least)
                left = np.ones(len(runs), bool)
                for i, begin, end in _block_words(words, batch.column("blocks").slice(low, high - low)):
                    left[first[i] + begin: first[i] + end - least + 1] = False
                yield runs[left], np.repeat(ids[low: high], np.diff(first))[left]
    return lambda batches: _pack(pieces(batches), _by_run, bits)


def _held_earlier(bits: int):
    def run(table: pa.Table) -> pa.Table:
        """The runs of a part that a document with a smaller doc_id holds too, dealt out by document."""
        runs, ids = _unpacked(table)
        order = np.argsort(runs)
        runs, ids = runs[order], ids[order]
        edge = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
        later = ids > np.repeat(np.minimum.reduceat(ids, edge), np.diff(np.r_[edge, len(runs)]))
        runs, ids = runs[later], ids[later]
        return pa.Table.from_batches([_packed(runs, ids, _by_id(runs, ids), bits)])
    return run


def _by_document(table: pa.Table) -> pa.Table:
    runs, ids = _unpacked(table)
    order = np.argsort(ids, kind="stable")
    runs, ids = runs[order], ids[order]
    edge = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    return pa.table({"doc_id": ids[edge], "runs": pa.array([r.tobytes() for r in np.split(runs, edge[1:])], pa.binary())})


def _without_passages(least: int):
    def cut(text: pa.Array, known: pa.Array, blocks: pa.Array) -> pa.Array:
        kept, removed = [], []
        for low, high, words in text_blocks(text):
            runs, first = run_starts(words, least)
            change = np.zeros(len(words.start) + high - low + 1, np.int64)
            at = words.first + np.arange(high - low + 1)
            for i, begin, end in _block_words(words, blocks.slice(low, high - low)):
                change[at[i] + begin] += 1
                change[at[i] + end] -= 1
            for i in range(high - low):
                begin, end = words.offsets[i], words.offsets[i + 1]
                start = np.r_[words.start[words.first[i]: words.first[i + 1]], end]
                depth = change[at[i]: at[i + 1]]
                if known[low + i].is_valid:
                    own = np.frombuffer(known[low + i].as_buffer(), np.uint64)
                    hit = np.flatnonzero(np.isin(runs[first[i]: first[i + 1]], own))
                    depth[hit] += 1
                    depth[hit + least] -= 1
                gone = np.r_[np.cumsum(depth) > 0, False]
                edges = start[np.flatnonzero(gone[1:] != gone[:-1]) + 1].tolist()
                edges = [begin, *[begin] * bool(gone[0]), *edges, end]
                kept.append(b"".join(words.data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode())
                removed.append(int(gone.sum()))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.int64())], ["text", "removed"])
    return cut


def remove_repeated_passages(docs: DataFrame, least: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with repeated passages deleted, and ``removed_words`` added.

    The earlier of two documents is the one with the smaller doc_id. A later
    full copy is left with an empty text. Null and empty texts stay as they
    are, and so do rows without doc_id; rows that repeat a doc_id are not
    compared with each other, and only by word runs with others. A column
    ``removed_words`` is replaced; all other columns are kept.
    """
    some = texts(docs).where("doc_id is not null and text != ''")
    lines = stored(some.mapInArrow(_lines, "doc_id long, n_words long, lines binary").groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"), F.when(F.count("*") == 1, F.first("lines")).alias("lines")), "lines", release=True)
    total = lines.agg(F.sum("n_words")).first()[0] or 0
    bits = max(LEVEL, (total // PART).bit_length())
    # Stored, so that Spark knows its size, and drops the shuffle files before the runs are dealt out.
    aligned = stored(aligned_blocks(lines.where("lines is not null"), bits, least), "aligned-blocks", release=True)
    left = with_matches(some, "doc_id", aligned).mapInArrow(_runs(least, LEVEL), PARTS)
    later = _parts(left, _by_run, LEVEL, bits).applyInArrow(_held_earlier(LEVEL - FEWER), PARTS)
    runs = _parts(later, _by_id, LEVEL - FEWER, bits - FEWER).applyInArrow(_by_document, "doc_id long, runs binary")
    found = stored(runs.join(aligned, "doc_id", "full").withColumnRenamed("doc_id", "__id").withColumnsRenamed(
        {"runs": "__runs", "blocks": "__blocks"}), "repeated-passages", release=True)

    cut = F.arrow_udf(_without_passages(least), "text string, removed long")
    text = F.col("text").cast("string")
    keyed = docs.drop("removed_words").withColumn("__id", F.when(text != "", F.col("doc_id").cast("long")))
    known = F.col("__runs").isNotNull() | F.col("__blocks").isNotNull()
    joined = with_matches(keyed, "__id", found).withColumn("__cut", cut(F.when(known, text), "__runs", "__blocks"))
    return joined.withColumn("text", F.when(known, F.col("__cut.text")).otherwise(F.col("text"))).withColumn(
        "removed_words", F.coalesce("__cut.removed", F.lit(0).cast("long"))).drop("__id", "__runs", "__blocks", "__cut")
