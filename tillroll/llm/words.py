"""Words of Arrow text columns as numpy arrays: positions and 64-bit hashes, without a Python object per word.

A word is a run of characters other than space and the ASCII controls tab to
carriage return. All of these separators are single bytes that never occur
inside a longer UTF-8 sequence, so words are found on the raw bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; bounds the temporary arrays for texts of any length, and fits a processor's cache.
BLOCK_BYTES = 256 << 10

#: Text bytes whose words are worked on together where nothing is gained from more.
SMALL_BLOCK = 4 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of a batch of texts. Words of text i are first[i] to first[i + 1]."""

    data: np.ndarray  # UTF-8 bytes of all texts
    start: np.ndarray  # byte position of each word in data
    end: np.ndarray
    first: np.ndarray  # per text, the index of its first word; one entry more at the end
    hashes: np.ndarray  # uint64 per word

    def text_of_word(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


@cache
def _byte_codes(lower: bool) -> np.ndarray:
    codes = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
    if lower:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


@cache
def _separators(plain: bool) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    if plain:
        table[:128] = [not chr(b).isalnum() for b in range(128)]
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the byte offset of each text (one more at the end); nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, lower: bool = False, plain: bool = False) -> Words:
    """Words of every text of a column.

    lower hashes A-Z like a-z; plain also separates words at every other ASCII
    character than letters and digits.
    """
    data, offsets = text_bytes(column)
    gap = _separators(plain)[data]
    change = np.empty(len(data) + 1, dtype=bool)
    if len(data):
        change[0], change[-1] = not gap[0], not gap[-1]
        change[1:-1] = gap[1:] != gap[:-1]
    else:
        change[:] = False
    edge = np.unique(offsets[1:-1])  # a word also ends where its text ends
    edge = edge[(edge > 0) & (edge < len(data))]
    split = edge[~gap[edge - 1] & ~gap[edge]] if len(edge) else edge
    bounds = np.flatnonzero(change)
    start = np.sort(np.concatenate([bounds[0::2], split]))
    end = np.sort(np.concatenate([bounds[1::2], split]))
    first = np.searchsorted(start, offsets)
    return Words(data, start, end, first, _hash_words(data, start, end, _byte_codes(lower)))


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK_BYTES)))
        low = start[i]
        length = end[i:j] - start[i:j]
        ends = np.cumsum(length)
        place = np.arange(ends[-1]) - np.repeat(ends - length, length)
        value = codes[data[np.repeat(start[i:j], length) + place]] if j - i > 1 else codes[data[low : end[i]]]
        value = value * _powers(int(length.max()))[place]
        out[i:j] = np.add.reduceat(value, ends - length) + length.astype(np.uint64)
        i = j
    return mix(out)


_POWERS = [np.ones(1, np.uint64)]


def _powers(n: int) -> np.ndarray:
    if len(_POWERS[0]) < n:
        base = np.full(max(n, 2 * len(_POWERS[0]), 64), _MULTIPLIER)
        base[0] = 1
        _POWERS[0] = np.cumprod(base, dtype=np.uint64)
    return _POWERS[0]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of width consecutive words, by the position of its first word."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    n = len(hashes) - width + 1
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= _MULTIPLIER
        out ^= out >> np.uint64(32)
        out += hashes[k : k + n]
    return mix(out)


def windows_within_texts(first: np.ndarray, width: int) -> np.ndarray:
    """Positions of the first words of all windows that lie in a single text."""
    count = np.maximum(np.diff(first) - width + 1, 0)
    ends = np.cumsum(count)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(first[:-1] - (ends - count), count)


def blocks_of(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold most_bytes at most, or a single row."""
    sizes = np.diff(text_bytes(batch.column(column))[1])
    row = 0
    while row < batch.num_rows:
        rows = max(1, int(np.searchsorted(np.cumsum(sizes[row:]), most_bytes, side="right")))
        yield batch.slice(row, rows)
        row += rows
