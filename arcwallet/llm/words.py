"""Vectorised word splitting and hashing over Arrow text columns.

A *word* is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All functions work on whole batches of documents at
once: a batch is one byte buffer plus document offsets, words are positions in
that buffer, and hashes are 64-bit numbers computed with array operations, so
no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes (one text is never cut).
SLICE_BYTES = 2_000_000
LONG_WORD = 256

_MUL = np.uint64(0x9E3779B97F4A7C15)
_MUL2 = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)


class Words(NamedTuple):
    """Words of a slice of documents: byte positions, hashes and, per document, word ranges."""

    data: np.ndarray      # uint8, the texts one after another
    offsets: np.ndarray   # int64, byte range of each document
    starts: np.ndarray    # int64, first byte of each word
    ends: np.ndarray      # int64, byte after each word
    hashes: np.ndarray    # uint64
    first: np.ndarray     # int64, word range of each document


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices (from row, to row, bytes, offsets); null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offs, data = column.buffers()
    offs = np.frombuffer(offs, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offs, offs[lo] + slice_bytes, side="right")) - 1)
        yield lo, hi, data[offs[lo]:offs[hi]], offs[lo:hi + 1] - offs[lo]
        lo = hi


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MUL2
    h = (h ^ (h >> np.uint64(29))) * _MUL
    return h ^ (h >> np.uint64(32))


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Split and hash the words of a slice; ``lower`` maps A-Z to a-z first."""
    if lower:
        data = _LOWER[data]
    n = len(data)
    word = np.zeros(n + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=word[1:n + 1])
    edge = np.zeros(n + 1, dtype=bool)      # a document begins here
    edge[offsets] = True
    starts = np.flatnonzero(word[1:n + 1] & (~word[:n] | edge[:n]))
    ends = np.flatnonzero(word[1:n + 1] & (~word[2:] | edge[1:])) + 1
    first = np.searchsorted(starts, offsets)
    return Words(data, offsets, starts, ends, hash_spans(data, starts, ends), first)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, eight bytes at a time."""
    sizes = ends - starts
    h = sizes.astype(np.uint64) * _MUL
    if not len(starts):
        return h
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    todo, at, left = None, starts, sizes
    for _ in range(LONG_WORD // 8):
        part = (blocks[at] & _KEEP[np.minimum(left, 8)]) * _MUL2
        part ^= part >> np.uint64(31)
        if todo is None:
            h = (h ^ part) * _MUL
        else:
            h[todo] = (h[todo] ^ part) * _MUL
        more = np.flatnonzero(left > 8)
        if not len(more):
            return mix(h)
        todo = more if todo is None else todo[more]
        h[todo] ^= h[todo] >> np.uint64(32)
        at, left = at[more] + 8, left[more] - 8
    for i in todo:   # very long words, hashed one by one
        h[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    return mix(h)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words from each position on (shorter by size - 1)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, done, power, span = None, 0, hashes, 1
    while True:     # windows of 1, 2, 4, ... words are put together by the binary digits of size
        if size & span:
            part = power[done:done + n]
            total = part if total is None else mix(total) * _MUL + part
            done += span
        span *= 2
        if span > size:
            return mix(total + np.uint64(size))
        half = span // 2
        power = mix(mix(power[:-half]) * _MUL + power[half:])


def windows_inside(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Per document: range of its windows among those of one pass over all words.

    Returns start positions (in words) and the document of each window that lies
    within one document.
    """
    counts = np.maximum(np.diff(first) - size + 1, 0)
    docs = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts) + first[:-1][docs]
    return at, docs
