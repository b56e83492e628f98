"""Words of whole texts as arrays of numbers, for operators that run in tasks.

A text column arrives as Arrow batches.  Its UTF-8 bytes are cut into words and
hashed with NumPy over many documents at once, without a Python object per
word.  Equal words always get equal 64-bit hashes; different ones collide with
a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Text bytes worked on at a time; a longer document is taken on its own.
SLICE_BYTES = 6_000_000

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    up = np.full(_BLOCK + 1, _BASE, np.uint64)
    down = np.full(_BLOCK + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one-to-one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _tables(separators: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    gap = np.zeros(256, bool)
    gap[list(separators)] = True
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[65:91] += 32
    return gap, fold


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every ``values[starts[i]:ends[i]]``; runs are in order and don't overlap."""
    up, down = _powers()
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(out):
        at = starts[i]
        j = int(np.searchsorted(ends, at + _BLOCK, side="right"))
        if j <= i:  # longer than a block
            out[i] = int.from_bytes(blake2b(values[at:ends[i]].tobytes(), digest_size=8).digest(), "little")
            i += 1
            continue
        part = values[at:ends[j - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:len(part)], out=sums[1:])
        a, b = starts[i:j] - at, ends[i:j] - at
        out[i:j] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64) * _STEP)
        i = j
    return out


class Words:
    """Words of some documents: hashes, byte positions and each document's range.

    ``first[i]:first[i + 1]`` are the words of document ``i``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.empty(0, np.uint8)
        offsets = offsets - offsets[0]
        gap, fold = _tables(separators, lower)
        self.data = data
        inside = ~gap[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | edge[1:-1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.hashes = hash_runs(fold[data] if lower else data, self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def documents(self) -> np.ndarray:
        """Document number of every word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start (word number) and hash of every run of ``size`` words of one document."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))
        at = np.flatnonzero(left >= size)
        return at, rolling(self.hashes, size)[at] if len(at) else np.empty(0, np.uint64)


def rolling(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` consecutive values from every position that has them.

    Hashes of runs double in length and are joined as the bits of ``size`` ask.
    """
    if len(values) < size:
        return np.empty(0, np.uint64)
    run, length = values, 1
    out, done = None, 0
    while True:
        if size & length:
            if out is None:
                out = run
            else:
                most = len(values) - done - length + 1
                out = out[:most] * np.uint64(pow(int(_STEP), length, 1 << 64)) + run[done:done + most]
            done += length
        if done == size:
            return mix(out)
        run = run[:-length] * np.uint64(pow(int(_STEP), length, 1 << 64)) + run[length:]
        length *= 2


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about SLICE_BYTES of text, or one document."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(np.nan_to_num(
            pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(float)))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0.0
            end = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, end - start)
            start = end


def whole_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` beside ``_row``, a struct of all its columns.

    Steps may then add columns of any name without touching those of ``docs``."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), *columns)


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Arrow lists ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Arrow binaries with the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    values = np.ascontiguousarray(values)
    offsets = (np.asarray(bounds, np.int64) * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])
