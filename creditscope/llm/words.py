"""Vectorised hashing of words and word shingles in Arrow text columns.

Words are runs of bytes other than space, tab, newline, vertical tab, form feed
and carriage return; the letters A-Z count as a-z.  Whole texts are hashed in
bounded pieces, so memory follows the number of words and not the size of the
longest text.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PIECE = 1 << 20                        # bytes hashed at once
_BASE = np.uint64(0x9E3779B97F4A7C15)   # odd, so that it has an inverse modulo 2**64
_TABLES: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Word hashes of several texts in order; text ``i`` owns ``hashes[first[i]:first[i + 1]]``.

    ``begin`` and ``end`` are byte offsets in ``data``, which holds all the texts.
    """

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray


def _powers(base: np.uint64) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(_PIECE, base), dtype=np.uint64)])


def _tables() -> dict[str, np.ndarray]:
    if not _TABLES:
        codes = np.arange(256, dtype=np.uint8)
        space = _TABLES["space"] = np.isin(codes, [9, 10, 11, 12, 13, 32])
        letter = (codes >= 128) | np.isin(codes, np.frombuffer(string.ascii_letters.encode() + string.digits.encode(), np.uint8))
        _TABLES["word"] = (~space).astype(np.uint8)
        _TABLES["letters"] = letter.astype(np.uint8)
        _TABLES["letters or marks"] = np.where(space, 0, np.where(letter, 1, 2)).astype(np.uint8)
        _TABLES["lower"] = np.where((codes >= 65) & (codes <= 90), codes + 32, codes).astype(np.uint64) + np.uint64(1)
        _TABLES["power"] = _powers(_BASE)
        _TABLES["inverse"] = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)))
    return _TABLES


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _pieces(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of at most ``_PIECE`` that cut no word; a longer word has a range of its own."""
    space, low, size = _tables()["space"], 0, len(data)
    while low < size:
        high = low + _PIECE
        if high >= size:
            high = size
        elif (start := starts[np.searchsorted(starts, high, "right") - 1]) > low:
            high = int(start)
        elif len(gaps := np.flatnonzero(space[data[low:high]])):
            high = low + int(gaps[-1]) + 1
        else:
            after = int(starts[np.searchsorted(starts, low, "right")])
            while high < after and not space[data[high]]:
                high += 1
        yield low, high
        low = high


def words(texts: pa.Array, kind: str = "word") -> Words:
    """Hash and place of every word of a string column.

    Kind ``letters`` leaves out ASCII punctuation, which then parts words like
    white space; with ``letters or marks`` runs of it are words of their own.
    """
    t = _tables()
    data, starts = text_bytes(texts)
    hashes, begins, ends = [], [], []
    for low, high in _pieces(data, starts):
        piece = data[low:high]
        if high - low > _PIECE:
            digest = hashlib.blake2b(bytes(piece).lower(), digest_size=8).digest()
            hashes.append(np.frombuffer(digest, np.uint64))
            begins.append(np.array([low]))
            ends.append(np.array([high]))
            continue
        codes = t[kind][piece]
        changes = np.ones(len(piece) + 1, bool)
        np.not_equal(codes[1:], codes[:-1], out=changes[1:-1])
        changes[starts[np.searchsorted(starts, low):np.searchsorted(starts, high)] - low] = True
        begin = np.flatnonzero(changes[:-1] & (codes > 0))
        end = np.flatnonzero(changes[1:] & (codes > 0)) + 1
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(t["lower"][piece] * t["power"][:len(piece)], out=total[1:])
        hashes.append(mix((total[end] - total[begin]) * t["inverse"][begin]))
        begins.append(begin + low)
        ends.append(end + low)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    begin = join(begins, np.int64)
    return Words(join(hashes, np.uint64), np.searchsorted(begin, starts), begin, join(ends, np.int64), data)


def shingles(found: Words, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and the offsets of each text in them, in word order.

    A text with fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    h, first = found.hashes, found.first
    counts = np.diff(first)
    out = np.zeros(len(h), np.uint64)
    for k in range(n):
        out *= _BASE
        out[:len(h) - k] += h[k:]
    runs = np.where(counts >= n, counts - n + 1, 0)
    keep = np.repeat(first[1:] - n, counts) >= np.arange(len(h))
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        value = np.uint64(counts[i])
        for word in h[first[i]:first[i + 1]]:
            value = mix(np.array([value]) * _BASE + word)[0]
        out[first[i]], keep[first[i]], runs[i] = value, True, 1
    return mix(out[keep]), np.concatenate([[0], np.cumsum(runs)])


def distinct_shingles(found: Words, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text in ascending order, and the offsets of each text in them."""
    values, first = shingles(found, n)
    for low, high in zip(first[:-1], first[1:]):
        values[low:high].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[first[:-1][first[:-1] < len(values)]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[first]


def binary_column(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds the bytes of ``values[first[i]:first[i + 1]]``."""
    offsets = (np.asarray(first, np.int64) - first[0]) * values.itemsize
    data = np.ascontiguousarray(values[first[0]:first[-1]])
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose texts hold about ``size`` bytes, or one longer text."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    parts = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), batch.num_rows]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)
