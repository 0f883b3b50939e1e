"""Word splitting and rolling hashes over Arrow text columns.

Arrow hands a task the texts of a batch as one byte buffer with offsets.  The
functions here split and hash every word of such a buffer with array
operations, so no Python code runs per word.  All hashes are 64-bit and the
same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_MODULUS = 1 << 64
_power_tables: dict[int, np.ndarray] = {}

# Bytes that belong to a word.  All bytes of a non-ASCII character are 0x80 or
# more in UTF-8, so byte classes decide character classes exactly.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[list(SPACE_BYTES)] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
ALPHANUMERIC[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of several documents in order: 64-bit hash, first byte and end
    byte of each word, and where each document's words begin (one entry more
    than documents)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its document offsets; a null text
    counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` text bytes, so that the
    arrays made from them stay small; a single longer text is one slice."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    table = _power_tables.get(base)
    if table is None or len(table) < count:
        factors = np.full(max(count, 1 << 16), base, dtype=np.uint64)
        factors[0] = 1
        table = _power_tables[base] = np.cumprod(factors, dtype=np.uint64)
    return table[:count]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Rabin-Karp hashes of the ranges ``values[start:end]``: polynomials in
    ``base`` modulo 2**64, taken from one running sum."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, len(values)), dtype=np.uint64, out=sums[1:])
    inverse = _powers(pow(base, -1, _MODULUS), len(values) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE,
                lower: bool = False) -> Words:
    """Split documents into maximal runs of ``word_bytes``; with ``lower``,
    A-Z hash as a-z."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    bounds = offsets[:-1]
    begins[bounds] |= inside[bounds]
    starts = np.flatnonzero(begins)
    stops = ~inside
    stops[offsets] = True
    stops = np.flatnonzero(stops)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    letters = (LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)
    return Words(range_hashes(letters, starts, ends, _BYTE_BASE), starts, ends,
                 np.searchsorted(starts, offsets))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words within a document,
    with the position of its first word and its document's row."""
    counts = np.maximum(np.diff(words.first) - size + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    positions = np.arange(len(rows)) - np.repeat(before - words.first[:-1], counts)
    return range_hashes(words.hashes, positions, positions + size, _WORD_BASE), positions, rows


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingle hashes of each document, ordered by
    document and hash, and where each document's begin.  A document with fewer
    words is one shingle; one without words has none."""
    hashes, _, rows = window_hashes(words, size)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        hashes = np.concatenate([hashes, range_hashes(words.hashes, words.first[short], words.first[short + 1],
                                                      _WORD_BASE)])
        rows = np.concatenate([rows, short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(counts) + 1))
