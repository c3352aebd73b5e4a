"""Numpy views of Arrow text columns: byte buffers, word spans and word hashes.

The operators that look at every word of a corpus work on whole Arrow batches at
once.  A word is known by a 64-bit hash of its bytes; two of a billion different
words share a hash with a probability of about three in a hundred, two of a
million with one in 30 million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.RandomState(7)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = _RANDOM.randint(0, 1 << 62, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
#: Hash codes of bytes where A-Z count as a-z.
_FOLDED = _BYTE.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) <= n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(max(n + 1, 1 << 16), base)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in one array and the n + 1 row offsets; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def row_slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Cut rows into runs of about ``most`` bytes; a longer row is a run of its own."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield slice(start, stop)
        start = stop


def spans(inside: np.ndarray, offsets: np.ndarray,
          cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; no run crosses a row, nor goes on from i to i + 1 where ``cuts[i]``."""
    n = len(inside)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    if cuts is not None:
        cut[1:-1] |= cuts
    before = np.concatenate(([False], inside[:-1])) & ~cut[:-1]
    after = np.concatenate((inside[1:], [False])) & ~cut[1:]
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def running_hash(data: np.ndarray, fold: bool = False) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gets the hash of any stretch of ``data``."""
    up, _ = _power_table(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _BYTE)[data] * up[:len(data)], dtype=np.uint64, out=out[1:])
    return out


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches from ``starts`` to ``ends``; equal bytes give equal hashes."""
    _, down = _power_table(len(running))
    return mixed((running[ends] - running[starts]) * down[starts])


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all stretches of ``size`` bytes."""
    running = running_hash(data)
    _, down = _power_table(len(running))
    return mixed((running[size:] - running[:-size]) * down[:len(running) - size])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                fold: bool = True, step: int = 1 << 20) -> np.ndarray:
    """Hashes of sorted, disjoint spans, worked out in stretches that fit the CPU cache."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + step, "right")))
        running = running_hash(data[base:ends[j - 1]], fold)
        out[i:j] = span_hash(running, starts[i:j] - base, ends[i:j] - base)
        i = j
    return out


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    first = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - first, lengths)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values in order of first appearance, where each appears first, and every row's value number."""
    coded = pa.array(values).dictionary_encode()
    of = coded.indices.to_numpy().astype(np.int64)
    first = np.flatnonzero(np.diff(np.maximum.accumulate(of), prepend=-1)) if len(of) else of
    return coded.dictionary.to_numpy(), first, of
