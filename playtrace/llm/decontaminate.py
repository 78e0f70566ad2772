"""Finding and removing passages of benchmark items in a corpus.

Suffix automata hold every run of words of every item.  A document's words
are streamed through them; after each word, the state tells the longest run of
item words that ends there.  A word is *hit* when it lies in ``window`` item
words in a row, or in a whole item that is shorter.

An automaton is built for about ``BUILD_BYTES`` of item text at a time and then
kept in flat arrays, which take about a tenth of the memory.

Only stretches of words that occur in some item can match, so numpy finds these
by hash first, and the automaton reads them as exact words.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playtrace.llm import words

WINDOW = 10
INDEX_BYTES, BUILD_BYTES = 32 << 20, 1 << 20
# Words are runs of digits, letters and characters outside ASCII.
IN_WORD = words.byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
REPORT = (
    "n_words bigint, n_hit bigint, spans array<struct<first:int,last:int>>, items array<bigint>"
)


class SuffixAutomaton:
    """All runs of words of several sequences."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, arrows: dict[int, int]) -> int:
        self.next.append(arrows)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _target(self, state: int, word: int) -> int:
        """Where ``word`` leads from ``state``, split off if that state also holds longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list[int]) -> None:
        last = 0
        for word in sequence:
            if word in self.next[last]:
                last = self._target(last, word)
                continue
            new = self._state(self.length[last] + 1, 0, {})
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = new
                last = self.link[last]
            if last >= 0:
                self.link[new] = self._target(last, word)
            last = new


def _flat(numbers: np.ndarray, code: str = "i") -> array:
    """An array whose single numbers Python reads quickly."""
    out = array(code)
    out.frombytes(numbers.astype(np.dtype(code)).tobytes())
    return out


class ItemRuns:
    """A finished automaton in flat arrays, and which items hold each window."""

    def __init__(self, sequences: list[tuple[int, list[int]]], window: int) -> None:
        built = SuffixAutomaton()
        for _, sequence in sequences:
            built.add(sequence)
        arrows = np.array([len(a) for a in built.next])
        words_, targets = (np.fromiter(chain.from_iterable(each), np.int64, arrows.sum()) for each in (built.next, (a.values() for a in built.next)))
        order = np.lexsort((words_, np.repeat(np.arange(len(arrows)), arrows)))
        self.begin = _flat(np.concatenate(([0], np.cumsum(arrows))))
        self.word, self.target = _flat(words_[order]), _flat(targets[order])
        self.link, self.length = _flat(np.array(built.link)), _flat(np.array(built.length))
        del built
        self.sizes = sorted({min(window, len(sequence)) for _, sequence in sequences} - {0})
        self.widest = window + 1
        keys, owners = array("q"), array("i")
        for owner, sequence in sequences:
            size = min(window, len(sequence))
            for state, length in self.read(sequence):
                if size and length >= size:
                    keys.append(self.ending(state, size) * self.widest + size)
                    owners.append(owner)
        held = np.unique(np.array([keys, owners], np.int64), axis=1)
        one, first = np.unique(held[0], return_index=True)
        self.windows, self.owner = _flat(one, "q"), _flat(held[1])
        self.first = _flat(np.append(first, held.shape[1]))

    def read(self, sequence: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest known run that ends there."""
        begin, words_, targets = self.begin, self.word, self.target
        state = length = 0
        for word in sequence:
            while True:
                end = begin[state + 1]
                at = bisect_left(words_, word, begin[state], end)
                if at < end and words_[at] == word:
                    state, length = targets[at], length + 1
                    break
                if not state:
                    length = 0
                    break
                state = self.link[state]
                length = self.length[state]
            yield state, length

    def ending(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a run in ``state``."""
        while state and self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def found(self, sequence: list[int]) -> Iterator[tuple[int, int, array]]:
        """Every window in ``sequence``: the number of words up to its end, its size and the items that hold it."""
        for end, (state, length) in enumerate(self.read(sequence), 1):
            for size in self.sizes:
                if size > length:
                    break
                key = self.ending(state, size) * self.widest + size
                at = bisect_left(self.windows, key)
                if at < len(self.windows) and self.windows[at] == key:
                    yield end, size, self.owner[self.first[at] : self.first[at + 1]]


class ItemIndex:
    """All windows of some items."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int, build_bytes: int = BUILD_BYTES) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.ids = [item for item, _ in items]
        self.parts: list[ItemRuns] = []
        waiting, size = [], 0
        for owner, (_, text) in enumerate(items):
            waiting.append((owner, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in self.split(text)]))
            size += len(text or "")
            if size >= build_bytes or owner == len(items) - 1:
                self.parts.append(ItemRuns(waiting, window))
                waiting, size = [], 0
        self.shortest = min((part.sizes[0] for part in self.parts if part.sizes), default=0)
        self.known = np.zeros(1 << 20, bool)
        if self.vocabulary:
            column = pa.array([b" ".join(self.vocabulary).decode()])
            for block in words.blocks(column):
                self.known[words.words(block, block.data, IN_WORD).hashes >> np.uint64(44)] = True

    @staticmethod
    def split(text: str | None) -> list[bytes]:
        return WORD.findall(bytes(words.LOWER_ASCII[np.frombuffer((text or "").encode(), np.uint8)]))

    def hits(self, block: words.Block) -> tuple[words.Words, np.ndarray, dict[int, set[int]]]:
        """The block's words, which of them are hit, and the items found in each of its texts."""
        data = words.LOWER_ASCII[block.data]
        found = words.words(block, data, IN_WORD)
        hit = np.zeros(len(found.hashes), bool)
        items: dict[int, set[int]] = {}
        if not self.shortest or not len(hit):
            return found, hit, items
        known = self.known[found.hashes >> np.uint64(44)]
        for a, b in runs(known, found.first):
            if b - a < self.shortest:
                continue
            spans = zip(found.starts[a:b].tolist(), found.ends[a:b].tolist())
            sequence = [self.vocabulary.get(data[s:e].tobytes(), -1) for s, e in spans]
            row = int(np.searchsorted(found.first, a, "right")) - 1
            for part in self.parts:
                for end, size, owners in part.found(sequence):
                    hit[a + end - size : a + end] = True
                    items.setdefault(row, set()).update(self.ids[o] for o in owners if self.ids[o] is not None)
        return found, hit, items


def runs(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Start and end of each stretch of true flags; none crosses a border."""
    wide = np.concatenate(([False], flags, [False]))
    opens, closes = flags & ~wide[:-2], flags & ~wide[2:]
    inner = borders[(borders > 0) & (borders < len(flags))]
    opens[inner], closes[inner - 1] = flags[inner], flags[inner - 1]
    return np.stack((np.flatnonzero(opens), np.flatnonzero(closes) + 1), axis=1)


def item_indexes(benchmark: DataFrame, window: int = WINDOW, part_bytes: int = INDEX_BYTES) -> Iterator[ItemIndex]:
    """Indexes of at most about ``part_bytes`` of item text each, one after the other."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    for k in range(parts):
        rows: list[Row] = benchmark.where((part == k) & F.col("text").isNotNull()).select("item_id", "text").collect()
        yield ItemIndex([tuple(r) for r in rows], window)


def find_items(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, part_bytes: int = INDEX_BYTES) -> DataFrame:
    """Per document: words, hit words, their spans (first and last word) and the items found.

    A null text has no words.  A benchmark too large for one index is searched
    in parts, and each document's spans are then merged.
    """
    docs = documents.select("doc_id", "text")
    context = documents.sparkSession.sparkContext
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(REPORT)])
    layout = T.StructType.fromDDL(REPORT)

    def search(index: ItemIndex) -> DataFrame:
        shared = context.broadcast(index)

        def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for block in words.blocks(batch.column(1)):
                    found, hit, items = shared.value.hits(block)
                    counts = np.concatenate(([0], np.cumsum(hit)))[found.first]
                    spans: dict[int, list[dict[str, int]]] = {}
                    for a, b in runs(hit, found.first):
                        row = int(np.searchsorted(found.first, a, "right")) - 1
                        spans.setdefault(row, []).append({"first": a - found.first[row], "last": b - 1 - found.first[row]})
                    rows += [
                        (n, h, spans.get(k, []), sorted(items.get(k, ())))
                        for k, (n, h) in enumerate(zip(np.diff(found.first).tolist(), np.diff(counts).tolist()))
                    ]
                arrays = [pa.array([r[k] for r in rows], t) for k, t in enumerate(_ARROW)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], schema.names)

        return docs.mapInArrow(report, schema)

    found = [search(index) for index in item_indexes(benchmark, window, part_bytes)]
    if len(found) == 1:
        return found[0]
    spans = F.array_sort(F.flatten(F.collect_list("spans")))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-1).alias("upto")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(done["upto"], s["first"] - 1))).alias("n"),
            F.greatest(done["upto"], s["last"]).alias("upto"),
        ),
    )["n"]
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), spans.alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
        .select("doc_id", "n_words", covered.alias("n_hit"), "spans", "items")
        .select(*(F.col(f.name).cast(f.dataType) for f in [schema["doc_id"], *layout]))
    )


_ARROW = (
    pa.int64(),
    pa.int64(),
    pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])),
    pa.list_(pa.int64()),
)


def remove_items(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_coverage: float = 0.5
) -> DataFrame:
    """Cuts hit spans out of the texts, and drops documents of which more than ``max_coverage`` is hit.

    Columns stay as they are; ``text`` alone changes.  Texts without a hit, null
    ones included, are kept untouched.
    """
    at = documents.columns.index("text")
    context = documents.sparkSession.sparkContext
    for index in item_indexes(benchmark, window):
        shared = context.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, keep = batch.column(at).to_pylist(), np.ones(batch.num_rows, bool)
                for block in words.blocks(batch.column(at)):
                    found, hit, _ = shared.value.hits(block)
                    cuts: dict[int, list[tuple[int, int]]] = {}
                    for a, b in runs(hit, found.first):
                        row = int(np.searchsorted(found.first, a, "right")) - 1
                        cuts.setdefault(row, []).append((int(found.starts[a]), int(found.ends[b - 1])))
                    for row, spans in cuts.items():
                        first, last = found.first[row], found.first[row + 1]
                        keep[block.row + row] = hit[first:last].mean() <= max_coverage
                        borders = [int(block.offsets[row]), *(x for s in spans for x in s), int(block.offsets[row + 1])]
                        left = (block.data[a:b].tobytes() for a, b in zip(borders[::2], borders[1::2]))
                        texts[block.row + row] = b"".join(left).decode()
                columns = batch.columns
                columns[at] = pa.array(texts, batch.schema.field(at).type)
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents
