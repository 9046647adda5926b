"""Vectorised word hashing over Arrow text columns.

A word is a maximal run of bytes other than space and the controls 9 to 13. Words compare
equal when their bytes are equal, by default after lower-casing A-Z. All functions work on the UTF-8
bytes of a whole Arrow batch, in windows of bounded size, so a very long text only costs
memory in proportion to its number of words.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW_BYTES = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)
WHITE = np.zeros(256, bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(folded: bool) -> np.ndarray:
    """One 64-bit value per byte; ``folded``: the same for an ASCII letter in either case."""
    code = np.arange(256)
    if folded:
        code[65:91] += 32
    return mix((code + 1).astype(np.uint64) * _ODD)


_VALUES = {folded: _byte_values(folded) for folded in (False, True)}


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses."""
    base = 0xD6E8FEB86659FD93
    inverse = pow(base, -1, 1 << 64)
    steps = np.full((2, n), 1, np.uint64)
    steps[0, 1:], steps[1, 1:] = np.uint64(base), np.uint64(inverse)
    powers = np.multiply.accumulate(steps, axis=1)
    return powers[0], powers[1]


class Words(NamedTuple):
    """Words of a batch in text order; ``start`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    offsets: np.ndarray  # byte position where each text starts, and the end of the last
    doc: np.ndarray  # row of each word
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each starts. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
    size = int(at[-1] - at[0])
    body = np.frombuffer(data, np.uint8, size, int(at[0])) if size else np.zeros(0, np.uint8)
    return body, at - at[0]


def scan(column: pa.Array, folded: bool = True, breaks: np.ndarray = WHITE, cuts=None) -> Words:
    """Find and hash every word of a text column.

    ``folded`` ignores the case of A-Z, and ``breaks`` says which bytes part words. ``cuts`` gives,
    for the bytes of all texts, where else a word ends: one flag before each byte and one at the end.
    """
    data, offsets = text_bytes(column)
    n = len(data)
    new_text = np.zeros(n + 1, bool) if cuts is None else cuts(data)
    new_text[offsets] = True
    parts = []
    low = 0
    while low < n:
        high = min(n, low + WINDOW_BYTES)
        if high < n:  # end the window between two words
            span = WINDOW_BYTES
            while True:
                ends = np.flatnonzero(breaks[data[low + 1:high]] | new_text[low + 1:high])
                if len(ends):
                    high = low + 1 + int(ends[-1])
                    break
                if high == n:
                    break
                span *= 2
                high = min(n, low + span)
        parts.append(_scan_window(data[low:high], new_text[low:high + 1], low, folded, breaks))
        low = high
    start, end, hashes = (np.concatenate(x) if parts else np.zeros(0, kind) for x, kind in
                          zip(list(zip(*parts)) or [(), (), ()], (np.int64, np.int64, np.uint64)))
    doc = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, offsets, doc, start, end, hashes)


def _scan_window(data: np.ndarray, new_text: np.ndarray, at: int, folded: bool, breaks: np.ndarray):
    n = len(data)
    solid = ~breaks[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1] | new_text[1:n]
    closes[:-1] &= ~solid[1:] | new_text[1:n]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    size = WINDOW_BYTES if n <= WINDOW_BYTES else 1 << (n - 1).bit_length()
    power, inverse = _powers(size)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[folded][data] * power[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start])
    return start + at, end + at, hashes


def look_up(sorted_: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in a sorted array, and whether it is there."""
    if not len(sorted_):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_, values), len(sorted_) - 1)
    return at, sorted_[at] == values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words (runs may cross texts)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x2545F4914F6CDD1D) + hashes[k:k + n]
    return mix(total)


def shingle_sets(words: Words, width: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle, and a text
    without words has none.
    """
    n = len(words.offsets) - 1
    first = np.searchsorted(words.doc, np.arange(n + 1))
    runs = window_hashes(words.hash, width)
    out = []
    for i in range(n):
        a, b = first[i], first[i + 1]
        if b - a >= width:
            out.append(np.unique(runs[a:b - width + 1]))
        elif b > a:
            short = window_hashes(words.hash[a:b], int(b - a))
            out.append(mix(short + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def stem_hashes(words: Words, lengths: range) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length, the words that long in bytes or longer, and the hash of their first bytes."""
    out = {}
    size = words.end - words.start
    live = np.arange(len(size))
    value = np.zeros(len(size), np.uint64)
    for k in range(lengths.stop - 1):
        keep = size[live] > k
        live, value = live[keep], value[keep]
        value = value * np.uint64(0x2545F4914F6CDD1D) + _VALUES[True][words.data[words.start[live] + k]]
        if k + 1 in lengths:
            out[k + 1] = live, mix(value + np.uint64(k))
    return out


def spread_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive ``offsets``."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]
