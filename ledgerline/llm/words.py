"""Vectorised words, fingerprints and shingles of Arrow text columns.

A word is a run of ASCII letters and digits (A-Z folded to a-z) and any
characters outside ASCII, or of other characters that the caller names. All functions work on whole columns of UTF-8 bytes
with numpy, so tasks never loop over words in Python. NULL texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts handled at a time inside a task, in bytes; a longer text is handled alone. A task holds
#: about 50 bytes for each of them.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[ord("0") : ord("9") + 1] = True
_IS_WORD[ord("A") : ord("Z") + 1] = True
_IS_WORD[ord("a") : ord("z") + 1] = True
_IS_WORD[128:] = True
#: The bytes of words that only white space ends.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power_table(base: np.uint64, name: str, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        factors = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        table = np.multiply.accumulate(factors)
        if len(table) <= 2 * BLOCK_BYTES:  # tables for very long texts are not kept
            _powers[name] = table
    return table


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets into them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about `size` bytes (one row at least)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """The words of some texts, in order: fingerprints, each text's bounds in them, first and last bytes."""

    hashes: np.ndarray
    bounds: np.ndarray
    first_byte: np.ndarray
    last_byte: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(data: np.ndarray, offsets: np.ndarray, of_words: np.ndarray = _IS_WORD) -> Words:
    """Find the words of each text, runs of the bytes `of_words` is true for, and give each a 64-bit fingerprint."""
    n = len(data)
    if n == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    inside = of_words[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, "up", n)[:n], out=sums[1:])
    hashes = (sums[last + 1] - sums[first]) * _power_table(_BASE_INVERSE, "down", n)[first]
    return Words(mix(hashes), np.searchsorted(first, offsets), first, last)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each text's runs of `size` words, and each text's bounds in them.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(words.bounds)
    total = len(words.hashes)
    combined = np.zeros(total, np.uint64)
    left = np.repeat(words.bounds[1:], counts) - np.arange(total)  # words from here to the text's end
    for k in range(size):
        part = words.hashes[k:] * np.uint64(2 * (k + 1) * 0x632BE59BD9B4E019 % 2**64 + 1)
        combined[: total - k] += np.where(left[: total - k] > k, part, np.uint64(0))
    keep = left >= size
    short = (counts > 0) & (counts < size)
    keep[words.bounds[:-1][short]] = True
    sizes = np.where(short, 1, np.maximum(counts - size + 1, 0))
    return mix(combined[keep]), np.concatenate([[0], np.cumsum(sizes)])


def distinct_per_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats, with new bounds."""
    if len(values) == 0:
        return values, bounds
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(values, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(bounds)))
