"""Words and their hashes for whole Arrow batches of text, without a Python loop per word.

A word is a run of bytes other than space and ``\\t``-``\\r``; those bytes never
occur inside a multi-byte UTF-8 character, so byte offsets are safe cuts.
Hashes are 64 bits wide and depend on the bytes alone: the same word has the
same hash in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

BASE = 0x9E3779B97F4A7C15 | 1
MASK = (1 << 64) - 1


@dataclass
class Words:
    """Words of a run of texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of UTF-8 bytes as numbers, and where each text's begin."""
    first = np.flatnonzero((data & 0xC0) != 0x80)
    code = data[first].astype(np.int32)
    wide = np.flatnonzero(code >= 0xC0)
    lead, at = code[wide], first[wide]
    one, two, three = (data[np.minimum(at + i, len(data) - 1)].astype(np.int32) & 0x3F for i in (1, 2, 3))
    code[wide] = np.where(lead < 0xE0, (lead & 0x1F) << 6 | one, np.where(
        lead < 0xF0, (lead & 0x0F) << 12 | one << 6 | two, (lead & 0x07) << 18 | one << 12 | two << 6 | three))
    return code, np.searchsorted(first, offsets)


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of about ``most`` in total size; a larger row has a run of its own."""
    begin, total = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if total and total + n > most:
            yield begin, i
            begin, total = i, 0
        total += n
    if begin < len(sizes):
        yield begin, len(sizes)


def split_words(data: np.ndarray, offsets: np.ndarray, solid: np.ndarray | None = None) -> Words:
    """Find the words of each text: runs of bytes that are ``solid``, by default all but white space.

    A word never runs on into the next text.
    """
    solid = ~SPACES[data] if solid is None else solid
    cuts = np.unique(offsets)
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    begins[cuts] = solid[cuts]
    stops[cuts - 1] = solid[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & MASK, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_TABLES = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_TABLES[0]) < n:
        size = max(n, 1 << 20)
        _TABLES[:] = [_powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)]
    return _TABLES[0][:n], _TABLES[1][:n]


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every pair, in time linear in the values."""
    powers, inverse = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    length = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + length * np.uint64(0xD6E8FEB86659FD93))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return hash_runs(words.data, words.starts, words.ends)
