"""Best-fit packing of documents into training sequences under several limits.

A sequence has a capacity for tokens, for documents and for attention cost
(the sum of squared lengths). Pieces are placed from the longest to the
shortest, each into the open sequence where the weighted norm of what stays
free is least, among those with room under every limit.

Pieces are dealt at random into groups of about ``GROUP``, each packed by one
task. A group leaves a few sequences partly filled, whatever the number of
documents, so the loss is a fraction of a thousandth.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import stored, texts
from courtline.llm.tokens import document_ids, release

TOKENS = 2048
GROUP = 8192
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(size: int, most: int) -> np.ndarray:
    """Lengths of a document's pieces: all full but the first, which has the rest."""
    full, rest = divmod(size, most)
    return np.array([rest] * (rest > 0) + [most] * full)


def _pieces(tokenizer, most: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, kept = [], []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), document_ids(batch.column("text"), tokenizer.value)):
                start = 0
                for number, length in enumerate(cut(len(ids), most).tolist()):
                    own = ids[start: start + length].astype("<u4")
                    rows.append((doc, number, start, length, zlib.crc32(own)))
                    kept.append(own if keep_ids else None)
                    start += length
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.array(kept, pa.list_(pa.int64())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)
        release()
    return run


def cut_documents(docs: DataFrame, tokenizer: str, most: int = TOKENS, keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``most`` tokens of every document, the end id included.

    ``tokenizer`` is the content of a tokenizer file. Null and empty texts
    give one piece, the end id. ``keep_ids`` adds the ids themselves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return texts(docs).mapInArrow(_pieces(shared, most, keep_ids), PIECES + ", ids array<long>" * keep_ids)


def best_fit(lengths: np.ndarray, limits: tuple, weights: tuple) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; ``limits`` as in ``pack``.

    A piece that alone breaks a limit gets a sequence of its own.
    """
    limits, weights = np.array(limits, float), np.array(weights, float)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, number = np.zeros((0, 3)), np.zeros(0, np.int64)
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2]) / limits
        left = free - need
        room = np.flatnonzero(left.min(axis=1) >= -1e-12) if len(free) else ()
        if len(room):
            at = room[np.argmin((left[room] ** 2) @ weights)]
            sequence[i], offset[i] = number[at], round((1 - free[at, 0]) * limits[0])
            free[at] = left[at]
            if free[at].min() <= 1e-12:
                free, number = np.delete(free, at, 0), np.delete(number, at)
        else:
            sequence[i] = made
            if (1 - need).min() > 1e-12:
                free, number = np.vstack([free, 1 - need]), np.append(number, made)
            made += 1
    return sequence, offset


def pack(pieces: DataFrame, limits: tuple | None = None, weights: tuple = (1.0, 0.001, 0.001)) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    ``limits`` are the tokens, documents and attention cost that a sequence
    may hold; by default only the tokens bind. Sequence ids are unique, not
    consecutive; the pieces of a sequence follow each other from offset 0.
    ``pieces`` should be a stored table, whose rows keep their places when a
    task is repeated.
    """
    limits = limits or (TOKENS, TOKENS, TOKENS ** 2)
    groups = -(-pieces.count() // GROUP) or 1

    def packed(key, table):
        sequence, offset = best_fit(table["length"].to_numpy(), limits, weights)
        return table.drop(["__group"]).append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32))).append_column(
            "offset", pa.array(offset))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    # The row's place is part of the key, so that rows without doc_id or with the same one are dealt out too.
    place = F.xxhash64("doc_id", "piece", F.monotonically_increasing_id())
    return pieces.withColumn("__group", F.pmod(place, F.lit(groups))).groupBy("__group").applyInArrow(
        packed, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Cut and pack every document into sequences of at most 2048 tokens."""
    return pack(stored(cut_documents(docs, tokenizer), "pieces"))
