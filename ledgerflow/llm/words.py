"""Words and word shingles of whole texts as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  These bytes never occur inside a multi-byte UTF-8
character, so texts are cut as bytes, straight from Arrow's buffers, and no
Python string is made per word.  Memory stays a small multiple of one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

# Texts are hashed in stretches of about this many bytes.
STRETCH = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD1342543DE82EF95


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWER = _powers(_BASE, STRETCH)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), STRETCH)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> Iterator[np.ndarray | None]:
    """UTF-8 bytes of each text of an Arrow string column, without copying; None for a null."""
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    present = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield whole[ends[i] : ends[i + 1]] if present[i] else None


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return data + ((data - np.uint8(65) < 26).astype(np.uint8) << 5)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    blank = (data == 32) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if not blank[0]:
        edges = np.concatenate(([0], edges))
    if not blank[-1]:
        edges = np.append(edges, len(data))
    return edges[0::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        origin = starts[i]
        j = int(np.searchsorted(ends, origin + STRETCH, side="right"))
        if j == i:  # one word longer than a stretch
            out[i] = int.from_bytes(blake2b(data[origin : ends[i]].tobytes(), digest_size=8).digest(), "little")
            i += 1
            continue
        part = data[origin : ends[j - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWER[: len(part)], out=sums[1:])
        at = starts[i:j] - origin
        out[i:j] = (sums[ends[i:j] - origin] - sums[at]) * _INVERSE[at]
        i = j
    return mix(out)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; fewer words make one shingle, no word makes none."""
    n = len(words)
    if n == 0:
        return words
    width = min(size, n)
    out = np.full(n - width + 1, width, np.uint64)
    for i in range(width):
        out = (out + words[i : n - width + 1 + i]) * np.uint64(_STEP)
    return mix(out)


def shingle_set(data: np.ndarray | None, size: int, lower: bool = True) -> np.ndarray:
    """The sorted distinct shingle hashes of a text; empty for a null or blank text."""
    if data is None or not len(data):
        return np.empty(0, np.uint64)
    data = lower_ascii(data) if lower else data
    return np.unique(shingle_hashes(word_hashes(data, *word_spans(data)), size))
