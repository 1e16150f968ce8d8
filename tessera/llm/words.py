"""Splitting Arrow text columns into words with array operations.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.  All six are single bytes in UTF-8, so words can be found
on the raw bytes of a whole Arrow batch at once.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Batches are handled in pieces of about this many bytes of text (one longer
#: document still forms one piece), which bounds the memory of the arrays.
PIECE_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Words(NamedTuple):
    """Words of some texts: byte positions in ``data`` and, per text, its first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the offsets of its texts; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array) -> Words:
    data, bounds = text_bytes(texts)
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]  # where a text that is not empty begins
    starts[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = edges[1:] - 1
    ends[last] = inside[last]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def distinct_words(words: Words) -> tuple[np.ndarray, pa.Array]:
    """Per word the index of its value, and the distinct values."""
    lengths = words.ends - words.starts
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    letters = np.ascontiguousarray(words.data[~_SPACE[words.data]])
    column = pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(letters))
    coded = column.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word."""
    codes, values = distinct_words(words)
    if not len(codes):
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)), np.uint64, len(values))
    return hashed[codes]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order looks random."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def rolling_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of the ``n`` words that start at each word (as far as there are ``n``)."""
    size = max(len(hashes) - n + 1, 0)
    # Doubling: a span of n words is put together from spans of powers of two.
    total, span, power, at = np.zeros(size, np.uint64), hashes, 1, 0
    while True:
        if n & power:
            total = mix(total * np.uint64(0x9FB21C651E98DF25) + span[at:at + size])
            at += power
        power *= 2
        if power > n:
            return total
        half = power // 2
        span = mix(span[:-half] * np.uint64(0xD6E8FEB86659FD93) + span[half:]) if len(span) > half else span[:0]


def release_memory() -> None:
    """Gives freed memory back to the system: a Python worker lives on for other tasks and stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def pieces(batches: Iterator[pa.RecordBatch], column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows] if batch.num_rows else []
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
    release_memory()
