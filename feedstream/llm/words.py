"""Hashes of words and word sequences, a batch of texts at a time in numpy.

Words are the runs of bytes that are not ASCII white space. A hash depends on the word's
bytes alone, so equal words have equal hashes in every task of every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches where the texts of a piece reach a few megabytes, so that working memory
    follows the longest text and not the batch. Null texts come as empty ones."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= SLICE_BYTES or i + 1 == len(texts):
                yield batch.slice(start, i + 1 - start), texts[start : i + 1]
                start, size = i + 1, 0


def lower_ascii(text: bytes) -> bytes:
    return text.translate(_LOWER)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, and where each text's words begin (one more at
    the end)."""
    data = np.frombuffer(b"\n".join(texts) + b"\n" + bytes(8), np.uint8)
    space = _SPACE[data[:-8]]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    eight = np.ndarray(len(data) - 7, "<u8", data.data, strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64) + _ODD)
    at, rows = starts, slice(None)
    while len(at):
        out[rows] = mix(out[rows] ^ (eight[at] & _KEEP[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return out, np.searchsorted(starts, begins)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of `length` consecutive words, by doubling."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, power, size = None, 0, words, 1
    while True:
        if length & size:
            part = power[done : done + n]
            out = part if out is None else mix(out * _ODD + part)
            done += size
        if done == length:
            return out
        power = mix(power[:-size] * _ODD + power[size:])
        size *= 2


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every run of `length` consecutive values."""
    size = 1
    while size * 2 <= length:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = length - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values
