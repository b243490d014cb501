"""Text columns as numpy arrays: words, their hashes, and hashes of word runs.

Everything here works on the byte buffer behind an Arrow column, so one call
covers many texts and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
SPACE = 32
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def _fold(keep, lower: bool) -> np.ndarray:
    table = np.array([b if keep(b) else SPACE for b in range(256)], np.uint8)
    if lower:
        table[65:91] = np.where(table[65:91] == SPACE, SPACE, np.arange(97, 123))
    return table


def _visible(byte: int) -> bool:
    return byte not in b" \t\n\x0b\x0c\r"


#: Byte tables that turn separators into spaces: white space only, the same with
#: A-Z lower-cased, and all ASCII but letters and digits, lower-cased.
AS_WRITTEN = _fold(_visible, lower=False)
LOWER = _fold(_visible, lower=True)
LOWER_ALNUM = _fold(lambda b: b >= 128 or chr(b).isalnum(), lower=True)


class Words(NamedTuple):
    """Words of several texts in order; text i has words first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def byte_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and each text's offset; nulls are empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, size: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer text is a range of its own."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, min(high, rows)
        low = high


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(1 << bits, np.uint64)
    up, down = ones.copy(), ones.copy()
    up[1:], down[1:] = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64))
    return np.cumprod(up), np.cumprod(down)


def span_hashes(units: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span units[start:end], the same wherever the span stands."""
    up, down = _powers(max(21, int(len(units) + 1).bit_length()))
    sums = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * up[: len(units)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def rolling(units: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` units, by its first unit."""
    n = max(0, len(units) - width + 1)
    h = np.zeros(n, np.uint64)
    for i in range(width):
        h = h * np.uint64(_BASE) + units[i : i + n]
    return mixed(h)


def _word_end(values: np.ndarray, at: int, fold: np.ndarray) -> int:
    """The first separator at or after ``at``."""
    while at < len(values):
        found = np.flatnonzero(fold[values[at : at + 4096]] == SPACE)
        if len(found):
            return at + int(found[0])
        at += 4096
    return len(values)


def words(values: np.ndarray, offsets: np.ndarray, fold: np.ndarray) -> Words:
    """Words of the texts, split and folded by a byte table, with 64-bit hashes."""
    starts, ends, hashes = [], [], []
    low = 0
    while low < len(values):
        high = min(low + BLOCK, len(values))
        if high < len(values):
            edge = offsets[np.searchsorted(offsets, high)]
            high = min(int(edge), _word_end(values, high, fold))
        block = fold[values[low:high]]
        inside = np.zeros(len(block) + 2, bool)
        inside[1:-1] = block != SPACE
        edge = np.zeros(len(block) + 1, bool)
        edge[offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high, "right")] - low] = True
        start = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
        end = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
        starts.append(start + low)
        ends.append(end + low)
        hashes.append(span_hashes(block.astype(np.uint64) + np.uint64(1), start, end))
        low = high
    if not starts:
        none = np.empty(0, np.int64)
        return Words(none, none, np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    start = np.concatenate(starts)
    return Words(start, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(start, offsets))


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Half-open spans in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out
