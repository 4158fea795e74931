"""Simple-8b: ids packed into 64-bit words, in blocks that decode on their own.

The upper four bits of a word select how many ids it holds and how wide they
are. Ids of more than 60 bits follow an escape word as they are. Each block
holds ``BLOCK`` ids (the last one fewer) and starts with a new word, so a
reader can decode all blocks, or any of them, with array operations.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
#: Ids per word and bits per id, by selector; selector 0 is the escape.
COUNT = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_PAD = int(COUNT.max())
_SHIFT = np.uint64(60)


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For each place of each block the selector that packs most ids from there."""
    width = (ids.astype(np.float64).view(np.int64) >> 52) - 1022
    widest = {1: np.maximum(width, 0).astype(np.uint8)}
    for count, base in ((2, 1), (3, 2), (4, 2), (5, 4), (6, 4), (7, 4), (8, 4), (10, 8), (12, 8), (15, 8),
                        (20, 15), (30, 15), (60, 30)):
        wide = widest[base].copy()
        np.maximum(wide[:, : base - count], widest[base][:, count - base:], out=wide[:, : base - count])
        widest[count] = wide
    best = np.zeros(ids.shape, np.uint8)
    for selector in range(len(COUNT) - 1, 0, -1):
        best[widest[int(COUNT[selector])] <= BITS[selector]] = selector
    return best


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, first word of each block) of unsigned ids."""
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    table = np.zeros((blocks, BLOCK + _PAD), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[: len(ids)] = ids
    table[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    size = np.full(blocks, BLOCK)
    size[-1] = len(ids) - (blocks - 1) * BLOCK
    selector = _selectors(table)
    taken = np.zeros(table.shape, bool)
    row, place = np.arange(blocks), np.zeros(blocks, np.int64)
    while len(row):
        taken[row, place] = True
        place = place + COUNT[selector[row, place]]
        more = place < size[row]
        row, place = row[more], place[more]
    at = np.flatnonzero(taken)
    chosen, source = selector.ravel()[at], table.ravel()
    target = np.cumsum(1 + (chosen == 0)) - 1 - (chosen == 0)
    words = np.zeros(int(target[-1]) + 1 + int(chosen[-1] == 0), np.uint64)
    for s in np.unique(chosen):
        own, to = at[chosen == s], target[chosen == s]
        if s == 0:
            words[to + 1] = source[own]
            continue
        word = np.full(len(own), np.uint64(s) << _SHIFT)
        for i in range(COUNT[s]):
            word |= source[own + i] << np.uint64(i * BITS[s])
        words[to] = word
    first = np.searchsorted(at, np.arange(blocks) * table.shape[1])
    return words, target[first].astype(np.int32)


def unpack(words: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` ids that ``pack`` wrote."""
    if not size:
        return np.zeros(0, np.uint64)
    selector = (words >> _SHIFT).astype(np.int64)
    raw = np.zeros(len(words) + 1, bool)
    for i in np.flatnonzero(selector == 0):
        raw[i + 1] = not raw[i]
    raw = raw[:-1]
    count = np.where(raw, 0, COUNT[np.where(raw, 0, selector)])
    place = np.cumsum(count) - count
    block = np.searchsorted(first, np.arange(len(words)), "right") - 1
    place += block * (BLOCK + _PAD) - place[first][block]
    out = np.zeros(len(first) * (BLOCK + _PAD) + _PAD, np.uint64)
    selector[raw] = -1
    for s in np.unique(selector[~raw]):
        own = np.flatnonzero(selector == s)
        if s == 0:
            out[place[own]] = words[own + 1]
            continue
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for i in range(COUNT[s]):
            out[place[own] + i] = (words[own] >> np.uint64(i * BITS[s])) & mask
    return out[: len(first) * (BLOCK + _PAD)].reshape(len(first), -1)[:, :BLOCK].ravel()[:size]
