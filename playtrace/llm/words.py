"""Words of whole Arrow text columns as numpy arrays: positions and 64-bit hashes.

A column's UTF-8 bytes are scanned in blocks of half a megabyte with a few
vectorised passes, so no Python object is made per word.  A text longer than a
block is a block of its own; scanning takes about 60 bytes of memory per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true inside the given inclusive ranges."""
    flags = np.zeros(256, bool)
    for first, last in ranges:
        flags[first : last + 1] = True
    return flags


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, _U)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                factors = np.full(size, base, _U)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@dataclass
class Block:
    """Some consecutive rows of a text column."""

    row: int  # of the first text
    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # of each text in data, and the end of the last

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    starts: np.ndarray  # byte positions in the block
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # number of words before each text, and of all


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts, null as empty, in blocks of ``limit`` bytes or of one longer text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    every = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(at, at[i] + limit, "right")) - 1)
        yield Block(i, every[at[i] : at[j]], at[i : j + 1] - at[i])
        i = j


class SpanHasher:
    """64-bit hashes of byte spans of one array, each in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _POWERS.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, _U)
        np.cumsum((data.astype(_U) + _U(1)) * up[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(_U))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return SpanHasher(data)(starts, ends)


def words(block: Block, data: np.ndarray, in_word: np.ndarray) -> Words:
    """Maximal runs of word bytes inside each text; ``data`` may be a lower-cased copy of the block's.

    ``in_word`` may also number several kinds of bytes from 1; a run is then of one kind.
    """
    kinds = np.zeros(len(data) + 2, in_word.dtype)
    kinds[1:-1] = in_word[data]
    here, edges = kinds[1:-1], block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens, closes = (here != 0) & (here != kinds[:-2]), (here != 0) & (here != kinds[2:])
    opens[edges] = here[edges] != 0
    closes[edges - 1] = here[edges - 1] != 0
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, block.offsets))


def shingle_sets(column: pa.Array, in_word: np.ndarray, size: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct runs of ``size`` lower-cased words, as sorted 64-bit hashes.

    A text of fewer words, but not none, has its whole word sequence as the one element.
    """
    for block in blocks(column):
        data = LOWER_ASCII[block.data]
        w = words(block, data, in_word)
        n = len(w.hashes)
        runs = np.zeros(max(0, n - size + 1), _U)
        for k in range(size):
            runs = runs * _U(_BASE) + w.hashes[k : k + len(runs)]
        runs = mix(runs)
        for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
            if b - a >= size:
                s = np.sort(runs[a : b - size + 1])
                yield s[np.concatenate(([True], s[1:] != s[:-1]))]
            elif b > a:
                one = np.array([b - a], _U)
                for k in range(a, b):
                    one = one * _U(_BASE) + w.hashes[k : k + 1]
                yield mix(one)
            else:
                yield np.empty(0, _U)
