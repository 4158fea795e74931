"""Token files: the ids of a corpus in document order, packed with Simple-8b.

A token file is a Parquet file. Each row is a segment of consecutive
documents: their ids (``doc_id``) and sizes (``n_tokens``), the packed words
(``words``, little-endian), the first word of each block (``first_word``), and
where the segment stands: ``part`` numbers the files in document order,
``start`` counts the ids before the segment within its part. Spark commits the
files, so a lost executor leaves no half-written ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm import simple8b
from courtline.llm.tables import texts
from courtline.llm.tokens import document_ids

#: Ids of a segment, unless one document has more.
SEGMENT = 1 << 18
SCHEMA = ("part int, start long, doc_id array<long>, n_tokens array<int>, words binary, first_word array<int>")


def _segments(tokenizer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, docs, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def segment():
            words, first = simple8b.pack(np.concatenate(held))
            return pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "doc_id": docs, "n_tokens": [len(h) for h in held],
                "words": words.astype("<u8").tobytes(), "first_word": first}], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_id", pa.list_(pa.int64())),
                            ("n_tokens", pa.list_(pa.int32())), ("words", pa.binary()),
                            ("first_word", pa.list_(pa.int32()))])
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), document_ids(batch.column("text"), tokenizer.value)):
                if held and size + len(ids) > SEGMENT:
                    yield segment()
                    start, docs, held, size = start + size, [], [], 0
                docs.append(doc)
                held.append(ids)
                size += len(ids)
        if held:
            yield segment()
    return run


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending doc_id order.

    ``tokenizer`` is the content of a tokenizer file. Each document ends with
    the end id, so null and empty texts have one id. Rows without doc_id come
    first; rows that repeat one follow each other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        _segments(shared), SCHEMA).write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            sizes = np.array(row["n_tokens"])
            ids = simple8b.unpack(np.frombuffer(row["words"], "<u8"), np.array(row["first_word"]), int(sizes.sum()))
            ids, end = ids.astype("<u4"), np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(sizes), pa.int32()), pa.array(row["doc_id"], pa.int64()),
                 pa.array(row["start"] + end - sizes), pa.array(sizes, pa.int64()),
                 pa.array([zlib.crc32(ids[e - n: e]) for e, n in zip(end, sizes)], pa.int64())],
                ["part", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in token files.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the
    checksum of the ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)).alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return files.mapInArrow(_documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long").join(
        F.broadcast(parts), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
