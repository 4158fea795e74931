"""64-bit hashes of words, shingles and sentences of Arrow text columns.

The functions work on the bytes of a whole column at once, so the cost per
word is a few numpy operations. A word is a run of characters other than the
ASCII white space ``\\x20\\x09-\\x0D``; A-Z are lower-cased.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE = 5
BLOCK_BYTES = 1 << 18

#: Only some C libraries have it.
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)
_RANDOM = np.random.default_rng(20240229)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: Bytes that may end a sentence.
_MARK = np.isin(np.arange(256), [*b"\n.!?"])
#: A random value per byte; white space counts as nothing.
_VALUE = _RANDOM.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE = np.where(_SPACE, np.uint64(0), _VALUE[_LOWER])
#: The same where punctuation counts as nothing either.
BARE = np.where(np.isin(np.arange(256), [*b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]), np.uint64(0), _VALUE)
#: Only ASCII letters, digits and all characters beyond ASCII belong to terms.
TERM_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
TERM = np.where(TERM_GAP, np.uint64(0), _VALUE)
_PLACE = _RANDOM.integers(1, 1 << 63, SHINGLE + 1, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and their inverses."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES)
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            column = np.full(size, base, np.uint64)
            column[0] = 1
            both.append(np.cumprod(column))
        _powers = both[0], both[1]
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64 bits."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def run_hashes(values: np.ndarray, starts: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """Hash of each run of values; a run lasts until the next start.

    ``table`` replaces each value first.
    """
    if table is not None:
        values = table[values]
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = powers(len(values))
    return mix(np.add.reduceat(values * power, starts) * inverse[starts])


@dataclass
class Words:
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    first: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = _VALUE, gap: np.ndarray = _SPACE) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``.

    ``table`` has each byte's value and ``gap`` tells which bytes part words;
    these must have the value 0.
    """
    space = gap[data]
    begins = ~space
    begins[1:] &= space[:-1]
    edge = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edge] = ~space[edge]
    start = np.flatnonzero(begins)
    return Words(data, offsets, run_hashes(data, start, table), start,
                 np.searchsorted(start, offsets))


def give_back() -> None:
    """Return freed memory to the system; Spark keeps idle Python workers, and they would hold on to it."""
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def byte_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into row ranges of bounded size: (from, to, bytes, offsets)."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][: len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(offsets, offsets[low] + BLOCK_BYTES, "right")) - 1
        high = min(max(high, low + 1), len(column))
        yield low, high, data[offsets[low]: offsets[high]], offsets[low: high + 1] - offsets[low]
        low = high
    give_back()


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Cut a text column into row ranges of bounded size: (from, to, words)."""
    for low, high, data, offsets in byte_blocks(column):
        yield low, high, words_of(data, offsets)


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[i], start[i] + 1, ... for count[i] values, one range after the other."""
    before = np.cumsum(count) - count
    return np.arange(int(count.sum())) + np.repeat(start - before, count)


def shingle_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles, and where those of each text begin.

    A text of fewer words has its whole sequence as the one shingle; a text
    without words has none.
    """
    h, count = words.hashes, np.diff(words.first)
    full = np.zeros(max(0, len(h) - SHINGLE + 1), np.uint64)
    for place in range(SHINGLE):
        full += h[place: place + len(full)] * _PLACE[place]
    shingles = np.where(count >= SHINGLE, count - SHINGLE + 1, np.minimum(count, 1))
    first = np.r_[0, np.cumsum(shingles)]
    out = np.zeros(first[-1], np.uint64)
    long = count >= SHINGLE
    out[ranges(first[:-1][long], shingles[long])] = full[ranges(words.first[:-1][long], shingles[long])]
    for size in range(1, SHINGLE):
        few = np.flatnonzero(count == size)
        value = np.full(len(few), np.uint64(size)) * _PLACE[SHINGLE]
        for place in range(size):
            value += h[words.first[few] + place] * _PLACE[place]
        out[first[few]] = value
    return mix(out), first


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text."""
    for low, high, words in text_blocks(column):
        hashes, first = shingle_hashes(words)
        for i in range(high - low):
            yield low + i, np.unique(hashes[first[i]: first[i + 1]])


def sentences(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into lines, and lines into sentences.

    Returns for each piece its first word, its hash, and for each text where
    its pieces begin. A piece ends with its line or with ``.``, ``!`` or ``?``
    before white space. Letter case and the white space between words don't
    change a hash.
    """
    start, data = words.start, words.data
    if not len(start):
        return start, np.zeros(0, np.uint64), np.zeros(len(words.first), np.int64)
    mark = np.flatnonzero(_MARK[data])
    mark = mark[(data[mark] == 10) | _SPACE[data[np.minimum(mark + 1, len(data) - 1)]]]
    cut = np.zeros(len(start) + 1, bool)
    cut[np.searchsorted(start, mark, "right")] = True
    cut = cut[:-1]
    begins = words.first[:-1][words.first[:-1] < words.first[1:]]
    cut[begins] = True
    first = np.flatnonzero(cut)
    return first, run_hashes(words.hashes, first), np.searchsorted(first, words.first)
