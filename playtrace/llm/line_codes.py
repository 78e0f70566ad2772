"""Lines of whole Arrow text columns as codes of their words, and the runs of words by which they are looked up.

Each word becomes a 16-bit code, so a line of codes is short to store and is
compared like a text.  Different words seldom have the same code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from playtrace.llm.words import SpanHasher, blocks, mix

_U = np.uint64
CELLS = 1 << 20
# Codes lie away from those that UTF-16 needs in pairs.
CODES, FIRST_CODE = 50_000, 256
# A run's place in the order of all runs: how common it is, then a hash.
LEVEL_BITS, HASH_BITS = 7, 43
# Scripts that put no spaces between words.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


def _single(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers of the words that are one character of a script without spaces."""
    size = ends - starts
    at = np.flatnonzero((size == 3) | (size == 4))
    at = at[data[starts[at]] >= 0xE0]
    at = at[size[at] == np.where(data[starts[at]] >= 0xF0, 4, 3)]
    point = data[starts[at]].astype(np.int64) & np.where(size[at] == 4, 7, 15)
    for k in (1, 2, 3):
        more = size[at] > k
        point[more] = point[more] << 6 | data[starts[at[more]] + k] & 63
    return at[np.logical_or.reduce([(point >= low) & (point <= high) for low, high in UNSPACED])]


def code_lines(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Rows of each line of at least ``min_words`` words.  Every line of a text ends with a line break; words lie between single spaces.

    Two characters of a script without spaces count as one word.  A parity has 64 bits, each flipped by the words
    that hash to it, for one of four parts that words are dealt over.
    """
    for batch in batches:
        for block in blocks(batch.column("text")):
            data = block.data
            ends = np.flatnonzero((data == 32) | (data == 10))
            if not len(ends):
                continue
            starts = np.concatenate(([0], ends[:-1] + 1))
            last = np.flatnonzero(data[ends] == 10)
            first = np.concatenate(([0], last[:-1] + 1))
            text = np.searchsorted(block.offsets, ends[last], "right") - 1
            pos = np.arange(len(last)) - np.searchsorted(text, text)
            filled = np.flatnonzero(ends > starts)
            if len(filled) < len(ends):  # spaces around a line are no words
                edges = np.concatenate(([-1], filled, [len(ends)]))
                first = np.maximum(first, edges[np.searchsorted(filled, first) + 1])
                last = np.minimum(last, edges[np.searchsorted(filled, last, "right")])
            singles = _single(data, starts, ends)
            of_line = np.searchsorted(singles, last, "right") - np.searchsorted(singles, first)
            long_enough = (last - first + 1 - of_line // 2 >= min_words) & (last >= first)
            first, last, text, pos = (x[long_enough] for x in (first, last, text, pos))
            if not len(first):
                continue

            spans = SpanHasher(data)
            hashes = spans(starts, ends)
            bounds = np.column_stack((first, last + 1)).ravel()
            bits = np.append(_U(1) << (hashes >> _U(58)), _U(0))
            part = np.append(hashes & _U(3), _U(0))
            parities = [np.bitwise_xor.reduceat(np.where(part == k, bits, _U(0)), bounds)[::2].view(np.int64) for k in range(4)]
            inside = np.zeros(len(ends) + 1, np.int8)
            inside[first] += 1
            inside[last + 1] -= 1
            codes = ((hashes >> _U(32)) * _U(CODES) >> _U(32)).astype(">u2") + np.array(FIRST_CODE, ">u2")
            codes = codes[np.cumsum(inside[:-1], dtype=np.int8) > 0].astype(">u2")
            n = (last - first + 1).astype(np.int32)
            offsets = np.concatenate(([0], np.cumsum(2 * n.astype(np.int64)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(text + block.row)),
                    pa.array(pos.astype(np.int32)), pa.array(spans(starts[first], ends[last]).view(np.int64)), pa.array(n), *map(pa.array, parities),
                    pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(codes)]),
                ],
                ["doc_id", "pos", "hash", "n", "p0", "p1", "p2", "p3", "codes"],
            )


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All codes of a binary column, and where each row's begin and the last one's end."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, ">u2")[at[0] // 2 : at[-1] // 2].astype(np.uint32), (at - at[0]) // 2


def _runs(codes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A hash of the run of ``size`` words from each word on; after a line's last word comes its end."""
    run = codes.astype(_U)
    for k in range(1, size):
        following = np.append(codes[k:], np.zeros(k, np.uint32))[: len(codes)]
        for back in range(1, k + 1):
            following[np.maximum(at[1:] - back, at[:-1])] = 0
        run = run << _U(16) | following
    return mix(run)


def _cells(runs: np.ndarray) -> np.ndarray:
    return (runs & _U(CELLS - 1)).astype(np.int64)


def count_runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """How many words, and runs of ``size`` words, fall into each of ``CELLS`` cells."""
    for batch in batches:
        codes, at = _codes(batch.column("codes"))
        cells, counts = np.unique(_cells(np.concatenate([_runs(codes, at, k) for k in (1, size)])), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(counts)], ["cell", "count"])


def levels(counts: pd.DataFrame) -> bytes:
    """The binary logarithm of each cell's count."""
    table = np.zeros(CELLS, np.uint8)
    table[counts["cell"].to_numpy(np.int64)] = np.log2(counts["count"].to_numpy(float))
    return table.tobytes()


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones: bytes that are alike take little room in a shuffle."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _values(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def first_runs(batches: Iterator[pa.RecordBatch], common: bytes, size: int, lacking: float, parts: int) -> Iterator[pa.RecordBatch]:
    """A line's first distinct runs of ``size`` words, one more than near-copies can lack: rare ones first, then by hash.

    ``lacking`` is that number for each word.  A run starts at every word; the last ones hold the end of the line.
    The rows have the ``keys`` and ``lines`` of many runs each, dealt over ``parts`` by the key.
    """
    table = np.frombuffer(common, np.uint8).astype(_U)
    for batch in (b.slice(k, 1 << 14) for b in batches for k in range(0, len(b), 1 << 14)):
        codes, at = _codes(batch.column("codes"))
        n = np.diff(at)
        runs = _runs(codes, at, size)
        # Rare are runs of rare words.  Those of a passage that many lines have are commoner than their words suggest.
        words = np.append(table[_cells(_runs(codes, at, 1))], np.full(size, table.max(), _U))
        level = sum(words[k : k + len(codes)] for k in range(size)) + _U(4) * table[_cells(runs)]
        for back in range(1, size):  # the end of a line is as common as the commonest words
            level[np.maximum(at[1:] - back, at[:-1])] = words[np.maximum(at[1:] - back, at[:-1])] + _U(size - 1) * table.max()
        level = np.minimum(level, _U((1 << LEVEL_BITS) - 1))
        order = np.sort(np.repeat(np.arange(len(n), dtype=_U), n) << _U(LEVEL_BITS + HASH_BITS) | level << _U(HASH_BITS) | runs >> _U(64 - HASH_BITS))
        order = order[np.concatenate(([True], order[1:] != order[:-1]))]
        row = (order >> _U(LEVEL_BITS + HASH_BITS)).astype(np.int64)
        taken = np.arange(len(row)) - np.searchsorted(row, np.arange(len(n)))[row] <= np.floor(n * lacking + 1e-9)[row]
        key, row = (order[taken] & _U((1 << HASH_BITS) - 1)).astype(np.int64), row[taken]
        by_key = np.argsort(key)
        key, line = key[by_key], batch.column("line").to_numpy()[row[by_key]]
        ends = np.searchsorted(key, [(k << HASH_BITS) // parts for k in range(parts + 1)])
        filled = np.flatnonzero(ends[1:] > ends[:-1])
        blocks_of = lambda values: pa.array([_planes(values[ends[k] : ends[k + 1]]) for k in filled], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), blocks_of(key), blocks_of(line)], ["part", "keys", "lines"])


def share_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the keys that several lines have, with the first of these and their number.  All rows of a part are in one partition."""
    parts = [(_values(k), _values(x)) for b in batches for k, x in zip(b.column("keys").to_pylist(), b.column("lines").to_pylist())]
    if not parts:
        return
    key, line = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(key)
    key, line = key[order], line[order]
    start = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    size = np.diff(np.append(start, len(key)))
    hub = np.minimum.reduceat(line, start)
    shared = np.repeat(size > 1, size)
    columns = key[shared], line[shared], np.repeat(hub, size)[shared], np.repeat(size, size)[shared]
    for k in range(0, len(columns[0]), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[k : k + 100_000]) for c in columns], ["key", "line", "hub", "sharing"])
