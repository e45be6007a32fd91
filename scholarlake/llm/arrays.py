"""Words and hashes of many texts at once, as arrays.

Helpers for the operators that read text in Arrow batches: a batch is cut into
slices of about a megabyte, each slice's texts are seen as one byte array with
offsets, and words are found and hashed without a Python loop over them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Bytes that part words: ASCII white space, or everything in ASCII but letters and digits.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
# One fixed random number per byte value; the seed is part of the hash.
_BYTE_CODES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64, endpoint=False) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64; kept between calls and grown when needed."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        factors = np.full(max(count, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        have = _powers[base] = np.multiply.accumulate(factors)
    return have[:count]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``slice_bytes`` of text, or of one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // slice_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all values one after another, and each value's offset (one more at the end).

    A null counts as an empty text.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return _FOLD[data]


class Words:
    """The words of some texts: where each starts and ends, its text's number, and its hash.

    ``first[t]`` is the number of text t's first word; words of text t are
    ``first[t]:first[t + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, breaks: bytes):
        inside = np.ones(256, dtype=bool)
        inside[list(breaks)] = False
        inside = inside[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[offsets] = True  # words end where their text ends
        edges = np.flatnonzero(edge)
        keep = np.flatnonzero(inside[edges[:-1]]) if len(data) else np.zeros(0, np.int64)
        self.starts, self.ends = edges[:-1][keep], edges[1:][keep]
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self.data = data

    @cached_property
    def hashes(self) -> np.ndarray:
        size = len(self.data)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * powers(_BASE, size), out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * powers(_INVERSE, size + 1)[self.starts])

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each text's runs of ``size`` words, and the number of each run's first word."""
        total = len(self.hashes)
        if total < size:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        runs = np.zeros(total - size + 1, dtype=np.uint64)
        for k in range(size):
            runs = runs * np.uint64(_BASE) + self.hashes[k:total - size + 1 + k]
        text_end = np.repeat(self.first[1:], self.counts)
        at = np.flatnonzero(np.arange(len(runs)) + size <= text_end[:len(runs)])
        return mix(runs[at]), at
