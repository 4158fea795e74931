"""Language identification by multinomial naive Bayes over character n-grams.

Letters are lower-cased, everything between two words becomes one blank, and
every run of one to four characters is hashed to one of ``BUCKETS`` features.
Counts per language are added up in Spark; the resulting matrix of log
probabilities has a fixed size per language and is sent to every task, which
scores texts in batches from the rows of the n-grams that occur in them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import texts
from courtline.llm.text import byte_blocks

BITS = 16
BUCKETS = 1 << BITS
#: Characters of an n-gram, from one to this many.
LONGEST = 4
#: Added to every count, so that unseen n-grams don't rule a language out.
SMOOTHING = 0.5
UNKNOWN = "und"
_BLANK = 32
_PLACE = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter; a blank for all that is no letter."""
    table = np.full(0x110000, _BLANK, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            small = letter.lower()
            table[code] = ord(small) if len(small) == 1 else code
    return table


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters and single blanks of consecutive texts, and the text of each."""
    codes = _letters()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    before = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    blank = codes == _BLANK
    keep = ~blank
    keep[1:] |= blank[1:] & (~blank[:-1]) & (owner[1:] == owner[:-1])
    return codes[keep], owner[keep]


def ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bucket, text) of all n-grams of consecutive texts, one length after the other."""
    codes, owner = _characters(data, offsets)
    for length in range(1, LONGEST + 1):
        count = len(codes) - length + 1
        if count <= 0:
            return
        value = np.full(count, length, np.uint32)
        for place in range(length):
            value = (value ^ codes[place: place + count]) * _PLACE[place]
            value ^= value >> np.uint32(15)
        whole = owner[:count] == owner[length - 1:]
        yield (value[whole] * _PLACE[0]) >> np.uint32(32 - BITS), owner[:count][whole]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each bucket occurs in the texts of each language; -1 counts the texts."""
    seen: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        names, codes = langs.dictionary.to_pylist(), langs.indices.to_numpy()
        size = len(names)
        for low, high, data, offsets in byte_blocks(batch.column("text")):
            total = np.zeros(size * BUCKETS, np.int64)
            for bucket, owner in ngrams(data, offsets):
                total += np.bincount(codes[low + owner] * BUCKETS + bucket, minlength=size * BUCKETS)
            texts_of = np.bincount(codes[low: high], minlength=size)
            for name, own, docs in zip(names, total.reshape(size, BUCKETS), texts_of):
                seen[name] = seen.get(name, 0) + np.r_[own, docs]
    for name, own in seen.items():
        some = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(some), pa.string()), pa.array(np.where(some == BUCKETS, -1, some)), pa.array(own[some])],
            ["lang", "bucket", "seen"])


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(languages, log prior, log probability by bucket and language) from rows of text and lang.

    Every row counts except those without lang. Without any the list is empty.
    """
    rows = labelled.where("lang is not null").select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("lang").cast("string").alias("lang"))
    counts = rows.mapInArrow(_counts, "lang string, bucket long, seen long").groupBy("lang", "bucket").agg(
        F.sum("seen").alias("seen")).toArrow()
    langs = sorted(set(counts["lang"].to_pylist()))
    seen = np.zeros((BUCKETS + 1, len(langs)))
    column = np.searchsorted(np.array(langs, object), counts["lang"].to_numpy()) if langs else np.zeros(0, int)
    seen[counts["bucket"].to_numpy(), column] = counts["seen"].to_numpy()
    chance = seen[:-1] + SMOOTHING
    return langs, np.log(seen[-1] / max(seen[-1].sum(), 1)), np.log(chance / chance.sum(axis=0)).astype(np.float32)


def _identified(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, prior, matrix = model.value
        names = pa.array([*langs, UNKNOWN], pa.string())
        for batch in batches:
            size = batch.num_rows
            total, letters = np.zeros((size, len(langs))), np.zeros(size, bool)
            for low, _, data, offsets in byte_blocks(batch.column("text")):
                for bucket, owner in ngrams(data, offsets):
                    edge = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]][: len(owner)])
                    letters[low + owner[edge]] = True
                    if langs and len(edge):
                        total[low + owner[edge]] += np.add.reduceat(matrix[bucket], edge, dtype=np.float64)
            if langs:
                # A character stands in an n-gram of every length, but is evidence only once.
                evidence = total / LONGEST + prior
                chance = np.exp(evidence - evidence.max(axis=1, keepdims=True))
                best, score = evidence.argmax(axis=1), 1 / chance.sum(axis=1)
            else:
                best, score = np.zeros(size, int), np.zeros(size)
            known = letters & bool(langs)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), names.take(pa.array(np.where(known, best, len(langs)))), pa.array(np.where(known, score, 0.0))],
                ["doc_id", "lang_pred", "score"])
    return run


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs``, learnt from ``labelled`` (text, lang).

    Only texts decide. The score is the language's probability. Texts that are
    null or have no letter are ``und`` with score 0, and so are all texts if
    there is nothing to learn from. Repeated rows are scored one by one; other
    columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(labelled))
    return texts(docs).mapInArrow(_identified(model), "doc_id long, lang_pred string, score double")
