"""Token ids of whole text columns, by a tokenizer file of the tokenizers library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from courtline.llm.text import byte_blocks, give_back, ranges, run_hashes

#: Appended to every document.
END = 0
#: Pieces of text whose ids a worker remembers before it starts afresh.
REMEMBERED = 1 << 19
_JOINED = 200

_VALUE = np.random.default_rng(20240301).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_ALNUM = np.zeros(256, bool)
_ALNUM[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True


class _Table:
    """Numbers 64-bit hashes in the order in which they are added."""

    def __init__(self, most: int):
        size = 1 << (2 * most - 1).bit_length()
        self.keys, self.codes = np.zeros(size, np.uint64), np.zeros(size, np.int32)
        self.size = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        mask = np.uint64(len(self.keys) - 1)
        found, left = np.full(len(hashes), -1, np.int32), np.arange(len(hashes))
        slot = (hashes & mask).astype(np.int64)
        while len(left):
            keys = self.keys[slot]
            hit = keys == hashes[left]
            found[left[hit]] = self.codes[slot[hit]]
            more = ~hit & (keys != 0)
            left, slot = left[more], (slot[more] + 1) & int(mask)
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Number different hashes, none of them known yet."""
        mask = np.uint64(len(self.keys) - 1)
        left, slot = np.arange(len(hashes)), (hashes & mask).astype(np.int64)
        while len(left):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = hashes[left[free]]
            own = free & (self.keys[slot] == hashes[left])
            self.codes[slot[own]] = self.size + left[own]
            left, slot = left[~own], (slot[~own] + 1) & int(mask)
        self.size += len(hashes)


class Encoder:
    """Encodes texts; the ids equal those of encoding each text in one go.

    A byte-level tokenizer first splits a text into words, and its tokens never
    cross a split. So the text is cut at places where it always splits (before
    the space of a word, around white space, before its last character if a word
    follows, before the full stop or comma after a word), each different piece
    is encoded once, and its ids are looked up from then on by a 64-bit hash.
    Texts with white space beyond ASCII or separator control characters, and
    all texts under a tokenizer of another kind, are encoded whole.
    """

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        parts = json.loads(content)
        split = parts.get("pre_tokenizer") or {}
        self.by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and not parts.get("normalizer")
                         and not any(set(t["content"]) & set(" \t\n\r.,") for t in parts.get("added_tokens", [])))
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token[:1] == "Ġ"]] = True
        self.forget()

    def forget(self) -> None:
        self.table = _Table(REMEMBERED)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0
        self.start, self.count = np.zeros(1 << 18, np.int64), np.zeros(1 << 18, np.int32)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces; words with their space many at a time, in one string."""
        words = np.array([p[0] == " " and p[1:].isalpha() for p in pieces])
        order = np.r_[np.flatnonzero(words), np.flatnonzero(~words)]
        pieces = [pieces[i] for i in order]
        joined = int(words.sum())
        ids = self._whole(["".join(pieces[i: min(i + _JOINED, joined)]) for i in range(0, joined, _JOINED)])
        flat = np.concatenate([*ids, np.zeros(0, np.uint32)])
        others = self._whole(pieces[joined:])
        count = np.r_[np.diff(np.r_[np.flatnonzero(self.spaced[flat]), len(flat)]), [len(i) for i in others]].astype(np.int64)
        flat = np.concatenate([flat, *others])
        known, size = self.table.size, self.table.size + len(pieces)
        while size > len(self.start):
            self.start, self.count = np.resize(self.start, 2 * len(self.start)), np.resize(self.count, 2 * len(self.count))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.ids[self.used: self.used + len(flat)] = flat
        self.start[known: size], self.count[known: size] = self.used + np.cumsum(count) - count, count
        self.used += len(flat)
        self.table.add(hashes[order])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Ids of the texts ``data[offsets[i]:offsets[i + 1]]``, in UTF-8."""
        whole = np.ones(len(offsets) - 1, bool)
        if self.by_piece and len(data):
            if self.table.size > REMEMBERED:
                self.forget()
            whole, start = _pieces(data, offsets)
            hashes = run_hashes(data, start, _VALUE)
            code = self.table.find(hashes)
            if (code < 0).any():
                new = np.flatnonzero(code < 0)
                _, first = np.unique(hashes[new], return_index=True)
                end = np.r_[start[1:], len(data)]
                text = data.tobytes()
                first = new[first]
                self._learn(hashes[first], [text[start[i]: end[i]].decode() for i in first])
                code[new] = self.table.find(hashes[new])
            count = self.count[code].astype(np.int64)
            ids = self.ids[ranges(self.start[code], count)]
            place = np.r_[0, np.cumsum(count)][np.searchsorted(start, offsets)]
        found = [None if w else ids[place[i]: place[i + 1]] for i, w in enumerate(whole)]
        rest = np.flatnonzero(whole)
        for i, own in zip(rest, self._whole([data[offsets[i]: offsets[i + 1]].tobytes().decode() for i in rest])):
            found[i] = own
        return found


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(texts to encode whole, starts of the pieces of all texts)."""
    text_end = np.zeros(len(data) + 1, bool)
    text_end[offsets] = True
    space = _SPACE[data]
    begins = space & (~np.r_[False, space[:-1]] | text_end[:-1])
    last = space & ~np.r_[space[1:], True] & ~text_end[1:]
    unclear = (data >= 28) & (data <= 31)
    wide = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    if len(wide):  # white space beyond ASCII
        second, third = (data[np.minimum(wide + i, len(data) - 1)] for i in (1, 2))
        lead = data[wide]
        unclear[wide] = (((lead == 0xC2) & ((second == 0xA0) | (second == 0x85)))
                         | ((lead == 0xE1) & (second == 0x9A) & (third == 0x80))
                         | ((lead == 0xE2) & (second == 0x80) & ((third <= 0x8A) | np.isin(third, (0xA8, 0xA9, 0xAF))))
                         | ((lead == 0xE2) & (second == 0x81) & (third == 0x9F))
                         | ((lead == 0xE3) & (second == 0x80) & (third == 0x80)))
    whole = np.zeros(len(offsets) - 1, bool)
    whole[np.searchsorted(offsets, np.flatnonzero(unclear), "right") - 1] = True
    cut = begins | last
    cut[1:] |= (space[:-1] & (data[:-1] != 32) & ~space[1:] & (data[1:] != 32)) | (
        ((data[1:] == 44) | (data[1:] == 46)) & _ALNUM[data[:-1]])
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return whole, np.flatnonzero(cut)


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


_encoders: dict[int, Encoder] = {}


def encoder(content: str) -> Encoder:
    """This process's encoder for a tokenizer file, with what it remembers."""
    key = hash(content)
    if key not in _encoders:
        _encoders[key] = Encoder(content)
        give_back()
    return _encoders[key]


def release() -> None:
    """Give back what this process's encoders hold, when a task has no more texts."""
    _encoders.clear()
    give_back()


def document_ids(column: pa.Array, content: str) -> Iterator[np.ndarray]:
    """Ids of each text of a column, the end id included; null counts as empty."""
    own = encoder(content)
    for _, _, data, offsets in byte_blocks(column):
        for ids in own.encode(data, offsets):
            yield np.append(ids, np.uint32(END))
