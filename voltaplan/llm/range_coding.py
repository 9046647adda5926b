"""Static range asymmetric numeral coding of token ids with interleaved lanes.

One frequency table serves all blocks. A block deals its ids out over many lanes, each with
a coder state of its own, so every step codes one id of each lane in a few array
operations. Every ``STRIDE`` steps the block records a checkpoint: the lane states, the
position in the coded words and a checksum of the ids up to the next checkpoint. Each such
segment can be decoded and verified on its own.
"""

from __future__ import annotations

import struct
import zlib
from typing import NamedTuple

import numpy as np

SCALE_BITS = 20
LANES = 1024
STRIDE = 256
_MAGIC = b"TKR1"
_HEAD = struct.Struct("<4sIIQI")
_MARK = struct.Struct("<QI")
_LOW = np.uint64(1 << 31)
_U32, _S = np.uint64(32), np.uint64(SCALE_BITS)


class Table(NamedTuple):
    """Frequencies that sum to ``2**SCALE_BITS``, where each id's share starts, and its slots."""

    frequency: np.ndarray
    start: np.ndarray
    slots: np.ndarray


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to ``2**SCALE_BITS`` in total; every id that occurs keeps at least one."""
    size = 1 << SCALE_BITS
    counts = np.asarray(counts, np.int64)
    present = counts > 0
    if present.sum() > size:
        raise ValueError("more distinct ids than the table has slots")
    if not present.any():
        return np.zeros(len(counts), np.int64)
    share = np.where(present, np.maximum(1, counts * (size / counts.sum())), 0).astype(np.int64)
    order = np.argsort(-share, kind="stable")
    while (over := int(share.sum()) - size) > 0:
        spare = share[order] - 1
        spare[spare < 0] = 0
        cut = np.minimum(spare, -(-spare * over // max(1, int(spare.sum()))))
        cut = np.minimum(cut, np.maximum(0, over - (np.cumsum(cut) - cut)))
        share[order] -= cut
    share[order[0]] -= over
    return share


def table(frequency: np.ndarray) -> Table:
    frequency = np.asarray(frequency, np.int64)
    return Table(frequency.astype(np.uint64), (np.cumsum(frequency) - frequency).astype(np.uint64),
                 np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency))


def encode(ids: np.ndarray, t: Table) -> bytes:
    """Code one block of ids; every id must have a frequency."""
    n = len(ids)
    lanes = max(1, min(LANES, n // 32))
    steps = -(-n // lanes)
    freq, start = t.frequency[ids], t.start[ids]
    if n and not freq.all():
        raise ValueError("an id has no frequency")
    limit = freq << np.uint64(63 - SCALE_BITS)
    state = np.full(lanes, _LOW, np.uint64)
    words: list[np.ndarray] = [np.zeros(0, np.uint32)] * steps
    marks: list[np.ndarray] = []
    for k in range(steps - 1, -1, -1):
        a, b = k * lanes, min(n, (k + 1) * lanes)
        x, f = state[:b - a], freq[a:b]
        full = x >= limit[a:b]
        words[k] = x[full].astype(np.uint32)
        x = np.where(full, x >> _U32, x)
        q = x // f
        state[:b - a] = (q << _S) + (x - q * f) + start[a:b]
        if k % STRIDE == 0:
            marks.append(state.copy())
    sizes = np.cumsum([0, *map(len, words)])
    head = [_HEAD.pack(_MAGIC, lanes, STRIDE, n, len(marks))]
    for k, mark in enumerate(reversed(marks)):
        own = ids[k * STRIDE * lanes:(k + 1) * STRIDE * lanes]
        head.append(_MARK.pack(int(sizes[k * STRIDE]), zlib.crc32(own.astype("<u4").tobytes())))
        head.append(mark.astype("<u8").tobytes())
    return b"".join([*head, *(w.astype("<u4").tobytes() for w in words)])


def decode(block: bytes, t: Table, segment: int | None = None) -> np.ndarray:
    """The ids of a block, or of one of its segments; a wrong checksum is an error."""
    magic, lanes, stride, n, marks = _HEAD.unpack_from(block)
    if magic != _MAGIC:
        raise ValueError("not a block of coded token ids")
    size = _MARK.size + 8 * lanes
    words = np.frombuffer(block, "<u4", offset=_HEAD.size + marks * size)
    out = []
    for m in range(marks) if segment is None else [segment]:
        at, checksum = _MARK.unpack_from(block, _HEAD.size + m * size)
        x = np.frombuffer(block, "<u8", lanes, _HEAD.size + m * size + _MARK.size).copy()
        first, last = m * stride * lanes, min(n, (m + 1) * stride * lanes)
        ids = np.empty(last - first, np.uint32)
        mask = np.uint64((1 << SCALE_BITS) - 1)
        for a in range(0, last - first, lanes):
            b = min(last - first, a + lanes)
            y = x[:b - a]
            slot = y & mask
            got = t.slots[slot]
            ids[a:b] = got
            y = t.frequency[got] * (y >> _S) + slot - t.start[got]
            low = np.flatnonzero(y < _LOW)
            if len(low):
                y[low] = (y[low] << _U32) | words[at:at + len(low)]
                at += len(low)
            x[:b - a] = y
        if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
            raise ValueError(f"segment {m} of a block is damaged")
        out.append(ids)
    return np.concatenate(out) if out else np.zeros(0, np.uint32)
