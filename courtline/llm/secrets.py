"""Secrets in texts, by patterns and by character Markov models.

Three patterns find values assigned to names such as ``password``, access keys
and long hexadecimal strings. Two Markov models then look for further keys: one
of random strings, one of ordinary identifiers, each giving the probability of
a character after another. A string is reported if its log-likelihood under the
first exceeds that under the second by far.

Both models are trained on the corpus itself: what the patterns find is
labelled random, and all other strings too short to be judged ordinary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import texts
from courtline.llm.text import byte_blocks, ranges

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Shortest string that the models judge, and the evidence they need, in nats.
SHORTEST, EVIDENCE = 20, 12.0
_RUN = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
#: The Markov models' alphabet; 0 stands for all other characters.
_SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODE = np.zeros(256, np.int64)
_CODE[[*_SYMBOLS]] = np.arange(1, len(_SYMBOLS) + 1)
_SIZE = len(_SYMBOLS) + 1
#: Observations that a character's overall frequency weighs as much as.
_PRIOR = 20.0
_IS_HEX = np.isin(np.arange(256), [*b"0123456789abcdef"])


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the three patterns find, in code points."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, length) of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, mask, False].astype(np.int8)))
    return edges[::2], edges[1::2] - edges[::2]


def _longest(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Length of the longest run of true values in each text."""
    start, length = _runs(mask)
    longest = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(longest, np.searchsorted(offsets, start, "right") - 1, length)
    return longest


def _scanned(column: pa.Array) -> Iterator[tuple[int, str | None, list, np.ndarray, np.ndarray]]:
    """(row, text, pattern spans, codes, offsets); the text is None where nothing can be found.

    A run over the edge of two texts only makes a text be looked at in vain.
    """
    for low, high, data, offsets in byte_blocks(column):
        codes = _CODE[data]
        runs, hexes = _longest(codes > 0, offsets), _longest(_IS_HEX[data], offsets)
        # Runs that begin in an earlier text count for that one alone.
        edge = np.minimum(offsets[1:-1], max(len(data) - 1, 0))
        joined = np.r_[False, (codes[edge] > 0) & (codes[np.maximum(edge - 1, 0)] > 0)] if len(data) else np.zeros(high - low, bool)
        whole = data.tobytes()
        for i in range(high - low):
            own = whole[offsets[i]: offsets[i + 1]]
            small = own.lower()
            if (joined[i] or runs[i] >= min(SHORTEST, 16) or hexes[i] >= 32 or any(n.encode() in small for n in _NAMES)):
                text = own.decode()
                yield low + i, text, pattern_spans(text), codes, offsets[i: i + 2]
            else:
                yield low + i, None, [], codes, offsets[i: i + 2]


def _transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each character follows another, in ordinary and in random strings."""
    counts = np.zeros((2, _SIZE * _SIZE), np.int64)
    for batch in batches:
        for _, _, data, _ in byte_blocks(batch.column("text")):
            codes = _CODE[data]
            start, length = _runs(codes > 0)
            codes[ranges(start[length >= SHORTEST], length[length >= SHORTEST])] = 0
            counts[0] += np.bincount(codes[:-1] * _SIZE + codes[1:], minlength=_SIZE * _SIZE)
        for _, text, spans, _, _ in _scanned(batch.column("text")):
            for start, kind, end in spans:
                value = _ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]
                codes = _CODE[np.frombuffer(value.encode(), np.uint8)]
                pairs = np.bincount(codes[:-1] * _SIZE + codes[1:], minlength=_SIZE * _SIZE)
                counts[1] += pairs
                if len(value) < SHORTEST:
                    counts[0] -= pairs
    model, pair = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(model), pa.array(pair), pa.array(counts[model, pair])], ["model", "pair", "seen"])


def train(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random against ordinary, of each character after another.

    Every text counts. Without any secret in the corpus random strings are
    taken as uniform.
    """
    counts = np.zeros((2, _SIZE * _SIZE))
    for row in texts(docs).select("text").mapInArrow(_transitions, "model long, pair long, seen long").groupBy(
            "model", "pair").agg(F.sum("seen").alias("seen")).collect():
        counts[row["model"], row["pair"]] = max(row["seen"], 0)
    seen = counts.reshape(2, _SIZE, _SIZE)[:, 1:, 1:]
    # A character after a rare one is as likely as anywhere.
    alone = seen.sum(axis=1, keepdims=True) + 1.0
    chance = seen + _PRIOR * alone / alone.sum(axis=2, keepdims=True)
    chance /= chance.sum(axis=2, keepdims=True)
    ratio = np.zeros((_SIZE, _SIZE))
    ratio[1:, 1:] = np.log(chance[1]) - np.log(chance[0])
    return ratio


def _found(ratio):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for _, text, found, _, _ in _scanned(batch.column("text")):
                more = []
                for m in _RUN.finditer(text or ""):
                    codes = _CODE[np.frombuffer(m[0].encode(), np.uint8)]
                    if (ratio.value[codes[:-1], codes[1:]].sum() >= EVIDENCE
                            and not any(start < m.end() and m.start() < end for start, _, end in found)):
                        more.append((m.start(), 3, m.end()))
                spans.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found + more)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "found"])
    return run


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, found) of every row: kind, start and end of each secret.

    Places are code points, the end exclusive, in order of their start. Null
    and empty texts have none. What the models add doesn't overlap what the
    patterns find.
    """
    ratio = docs.sparkSession.sparkContext.broadcast(train(docs))
    return texts(docs).mapInArrow(_found(ratio), "doc_id long, found array<struct<kind:string,start:long,end:long>>")


def secret_counts(docs: DataFrame) -> DataFrame:
    """Secrets per document: counts by pattern, a digest of their places, all spans."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS if kind != "random"),
        F.sha2(written(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"), written(F.col("found")).alias("spans"),
        count("random").alias("n_random"))
