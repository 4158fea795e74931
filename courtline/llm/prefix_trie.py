"""The trie of conversation beginnings, from sorted conversations.

Every turn becomes a digest, and conversations are sorted as sequences of
digests. Then all conversations that start alike stand together, and the
longest common prefix (LCP) of neighbours tells where they part. A sparse table
answers range minima over the LCPs: each beginning finds how far it reaches to
the left and to the right by binary search, independently of all others.

Spark sorts the conversations by ranges, and each task works through its range
in blocks. A beginning whose conversations may go on in a neighbouring block is
left open: the blocks' sums for it are added up afterwards. A block has few
open beginnings, those of its first and its last conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import stored
from courtline.llm.text import ranges

#: Turns and conversations of a block, about.
BLOCK = 1 << 18
_DIGEST = 16
_NOTHING = hashlib.sha256().hexdigest()
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = ("node binary, path array<binary>, open_parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, length long, ends_sha256 string, first_end long, ends string")


class Minima:
    """A sparse table: the minima of all runs of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            half = 1 << len(self.levels) - 1
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The least of values[low:high + 1] for each pair."""
        out = np.empty(len(low), self.levels[0].dtype)
        level = np.frexp(high - low + 1)[1] - 1
        for k, own in enumerate(self.levels):
            some = np.flatnonzero(level == k)
            out[some] = np.minimum(own[low[some]], own[high[some] - (1 << k) + 1])
        return out


def left_extent(common: Minima, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """First conversation that shares ``depth`` turns with the one at ``at``."""
    at = at.copy()
    for k in reversed(range(len(common.levels))):
        start = at - (1 << k) + 1
        at -= (common.levels[k][np.maximum(start, 0)] >= depth) * (start > 0) << k
    return at


def right_extent(common: Minima, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Last conversation that shares ``depth`` turns with the one at ``at``."""
    at, last = at.copy(), len(common.levels[0]) - 1
    for k in reversed(range(len(common.levels))):
        fits = at + (1 << k) <= last
        at += (common.levels[k][np.where(fits, at + 1, 0)] >= depth) * fits << k
    return at


def common_turns(turns: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many turns each conversation shares with the one before; 0 for the first."""
    size = np.diff(first)
    out = np.zeros(len(size), np.int64)
    out[1:] = np.minimum(size[1:], size[:-1])
    differs = (turns[ranges(first[:-1], out)] != turns[ranges(np.r_[0, first[:-2]], out)]).any(axis=1)
    owner, place = np.repeat(np.arange(len(size)), out), ranges(np.zeros(len(size), np.int64), out)
    owner, place = owner[differs], place[differs]
    edge = np.r_[True, owner[1:] != owner[:-1]][: len(owner)]
    out[owner[edge]] = place[edge]
    return out


def _joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def _block(table: pa.Table) -> pa.RecordBatch:
    """All beginnings in a run of sorted conversations (conv_id, turns, lengths)."""
    ids = table["conv_id"].to_numpy()
    column = table["turns"].combine_chunks()
    keys = b"".join(column.to_pylist())
    turns = np.frombuffer(keys, np.uint64).reshape(-1, _DIGEST // 8)
    length = np.array(table["lengths"].combine_chunks().flatten().to_numpy(zero_copy_only=False), np.int64)
    size = np.array(table["size"].to_numpy(), np.int64)
    first = np.r_[0, np.cumsum(size)]
    last = len(ids) - 1
    shared = common_turns(turns, first)
    common, smallest = Minima(shared), Minima(ids)

    # Each beginning is listed where it occurs first, shorter ones first: a
    # subtree is a run of this list. The first conversation also lists the root.
    start = shared + 1
    start[0] = 0
    new = size - start + 1
    listed = np.r_[0, np.cumsum(new)]
    at, depth = np.repeat(np.arange(len(ids)), new), ranges(start, new)
    left, right = left_extent(common, at, depth), right_extent(common, at, depth)
    node = lambda conv, depth: listed[conv] + depth - start[conv]

    parent = np.arange(-1, len(at) - 1)
    branch = np.flatnonzero((depth == start[at]) & (at > 0))
    parent[branch] = node(left_extent(common, at[branch], depth[branch] - 1), depth[branch] - 1)
    is_open = (left == 0) | (right == last)
    children = np.bincount(parent[1:][~is_open[1:]], minlength=len(at))
    convs = right - left + 1
    own = np.where(depth > 0, length[np.minimum(first[at] + depth - 1, max(len(length) - 1, 0))] if len(length) else 0, 0)
    end = listed[right + 1]
    below = lambda value: (total := np.r_[0, np.cumsum(np.where(is_open, 0, value))])[end] - total[np.arange(len(at))]
    leaves, saved = below(children == 0), below((convs - 1) * own)
    conv_id = smallest.between(left, right)

    digest, first_end, ends = [_NOTHING] * len(at), [None] * len(at), [None] * len(at)
    whole = node(left_extent(common, np.arange(len(ids)), size), size)
    edge = np.flatnonzero(np.r_[True, whole[1:] != whole[:-1]])
    for low, high in zip(edge.tolist(), [*edge[1:].tolist(), len(ids)]):
        i, text = whole[low], _joined(ids[low:high])
        if is_open[i]:
            first_end[i], ends[i] = int(ids[low]), text
        else:
            digest[i] = hashlib.sha256(text.encode()).hexdigest()

    names: list[bytes | None] = [None] * len(at)
    paths: list[list[bytes] | None] = [None] * len(at)
    for i in np.flatnonzero(is_open).tolist():
        above = parent[i]
        # The name of a beginning is the digest of its turns, from the parent's name on.
        turn = keys[(first[at[i]] + depth[i] - 1) * _DIGEST: (first[at[i]] + depth[i]) * _DIGEST] if depth[i] else b""
        names[i] = hashlib.blake2b((names[above] if depth[i] else b"") + turn, digest_size=_DIGEST).digest()
        paths[i] = [*(paths[above] if depth[i] else []), names[i]]
    over = np.maximum(parent, 0)
    open_parent = [names[i] for i in over.tolist()]
    open_parent[0] = None
    known = pa.array(conv_id[over], mask=is_open[over])
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.binary()), pa.array(paths, pa.list_(pa.binary())), pa.array(open_parent, pa.binary()), pa.array(conv_id),
         pa.array(depth), known, *map(pa.array, (convs, children, leaves, saved, own)), pa.array(digest, pa.string()),
         pa.array(first_end, pa.int64()), pa.array(ends, pa.string())], [part.split()[0] for part in NODES.split(", ")])


def _blocks(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            # A batch is cut where a block is full; a conversation stays whole.
            ends = np.cumsum(batch.column("size").to_numpy() + np.int64(1))
            low = 0
            while low < batch.num_rows:
                before = ends[low - 1] if low else 0
                high = min(int(np.searchsorted(ends, before + most - size)) + 1, batch.num_rows)
                held.append(batch.slice(low, high - low))
                size += int(ends[high - 1] - before)
                low = high
                if size >= most:
                    yield _block(pa.Table.from_batches(held))
                    held, size = [], 0
        if size:
            yield _block(pa.Table.from_batches(held))
    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, ends_sha256) from the sorted parts of each node's list of conversations."""
    def row():
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    node, digest = None, None
    for batch in batches:
        for name, part in zip(batch.column("node"), batch.column("ends")):
            name = name.as_py()
            if name != node:
                if digest:
                    yield row()
                node, digest = name, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(part.as_buffer())
    if digest:
        yield row()


def prefix_trie(conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row for each distinct beginning of ``conversations`` (conv_id, turns array<struct<role, text>>).

    A beginning is a sequence of turns from the first one on; the one without
    turns is the root. Its row is named by the least conv_id that starts with
    it, and by its depth in turns.

    - parent_conv_id: conv_id of the beginning without the last turn.
    - n_convs: conversations that start with it.
    - n_children, n_leaves: beginnings one turn longer, and those in its
      subtree, itself included, that no conversation continues.
    - saved_tokens: characters that needn't be computed again when beginnings
      are kept, summed over its subtree.
    - ends_sha256: digest of the conversations that have exactly these turns, as
      their rising conv_ids, joined by commas.

    Null roles and texts count as empty, null or empty turns as a conversation
    without turns. Rows without conv_id are left out; rows that repeat one
    count one by one. No conversations give no rows. Other columns are not read.
    ``block`` bounds what a task holds at a time, never the result.
    """
    whole = lambda column: F.coalesce(column.cast("string"), F.lit(""))
    digest = lambda turn: F.md5(F.concat_ws(":", F.octet_length(whole(turn["role"])).cast("string"), whole(turn["role"]), whole(turn["text"])))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    keyed = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.size(turns).alias("size"),
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("turns"),
        F.transform(turns, lambda turn: F.char_length(whole(turn["text"]))).alias("lengths"))
    nodes = stored(keyed.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id").mapInArrow(
        _blocks(block), NODES), "beginnings", release=True)

    parts = nodes.where("node is not null")
    merged = stored(parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in COUNTS),
        *(F.first(c).alias(c) for c in ("depth", "length", "open_parent", "path"))), "open-beginnings", release=True)
    inner = merged.where("open_parent is not null").groupBy(F.col("open_parent").alias("node")).agg(F.count("*").alias("more"))
    merged = merged.join(inner, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    below = merged.select(F.explode("path").alias("node"), (F.col("n_children") == 0).cast("long").alias("leaf"),
                          ((F.col("n_convs") - 1) * F.col("length")).alias("own")).groupBy("node").agg(
        F.sum("leaf").alias("leaf"), F.sum("own").alias("own"))
    ends = parts.where("ends is not null").select("node", "first_end", "ends").repartition("node").sortWithinPartitions(
        "node", "first_end").mapInArrow(_digests, "node binary, ends_sha256 string")
    parents = merged.select(F.col("node").alias("open_parent"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    opened = merged.join(below, "node").join(ends, "node", "left").join(parents, "open_parent", "left").select(
        "conv_id", "depth", F.col("above").alias("parent_conv_id"), "n_convs", "n_children", (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("own")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256"))
    closed = nodes.where("node is null")
    return closed.where("open_parent is null").select(*columns).union(
        closed.join(parents, "open_parent").withColumn("parent_conv_id", F.col("above")).select(*columns)).union(opened)
