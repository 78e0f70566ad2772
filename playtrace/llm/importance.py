"""Drawing the documents that look most like a target collection.

Texts are bags of word runs, hashed into buckets by their CRC-32.  A bucket's gain
tells how much more common it is in the target than in the corpus; a document's
weight is the sum of its gains.  Adding Gumbel noise to the weights and taking the
highest sums draws documents without replacement in proportion to their importance.

A CRC is linear over XOR: each byte's share depends on its value and its distance
from the end of its span only.  So all spans of a block are hashed together, with
one table lookup per byte and one XOR over each span.  The table reaches ``REACH``
bytes back; a longer span is hashed in blocks of that length, and these are folded
in pairs, then pairs of pairs, and so on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrace.llm import words
from playtrace.llm.tables import stored
from playtrace.operators.sequence import ordered_offsets

REACH = 64
_U = np.uint32
_ALL = _U(0xFFFFFFFF)
# Letters, digits and everything outside ASCII.
WORD = words.byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def _byte_table() -> np.ndarray:
    """What one byte makes of an empty register."""
    table = np.arange(256, dtype=_U)
    for _ in range(8):
        table = np.where(table & _U(1), table >> _U(1) ^ _U(0xEDB88320), table >> _U(1))
    return table


BYTE = _byte_table()


def _positions() -> tuple[np.ndarray, np.ndarray]:
    """Shares of each byte at 0 to ``REACH`` - 1 bytes from the end, and the register after 0 to ``REACH`` zero bytes."""
    after = lambda register: BYTE[register & _U(255)] ^ register >> _U(8)
    shares, start = [BYTE], [np.array([_ALL])]
    for _ in range(REACH - 1):
        shares.append(after(shares[-1]))
    for _ in range(REACH):
        start.append(after(start[-1]))
    return np.concatenate(shares), np.concatenate(start)


SHARE, START = _positions()


def _moved(registers: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Registers after as many zero bytes as the table ``move`` stands for."""
    return move[0, registers & _U(255)] ^ move[1, registers >> _U(8) & _U(255)] ^ move[2, registers >> _U(16) & _U(255)] ^ move[3, registers >> _U(24)]


def _block_move() -> np.ndarray:
    """Each byte of a register, moved on by ``REACH`` zero bytes."""
    register = np.arange(256, dtype=_U) << (_U(8) * np.arange(4, dtype=_U))[:, None]
    for _ in range(REACH):
        register = BYTE[register & _U(255)] ^ register >> _U(8)
    return register


MOVE = _block_move()


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every span of ``data``; none may be empty."""
    if not len(starts):
        return np.empty(0, _U)
    blocks = -(-(ends - starts) // REACH)
    span = np.repeat(np.arange(len(starts)), blocks)
    last = np.cumsum(blocks) - 1
    back = last[span] - np.arange(len(span))  # blocks between this one and the end of its span
    stop = ends[span] - back * REACH
    start = np.maximum(starts[span], stop - REACH)
    size = stop - start
    first_byte = np.cumsum(size) - size
    at = np.repeat(start - first_byte, size) + np.arange(size.sum())
    distance = np.repeat(stop - 1, size) - at
    value = np.bitwise_xor.reduceat(SHARE[distance << 8 | data[at]], first_byte)
    heads = last - blocks + 1
    value[heads] ^= START[size[heads]]
    move = MOVE
    while back.any():
        odd = np.flatnonzero(back & 1)
        value[odd] = _moved(value[odd], move)
        back >>= 1
        pair = np.flatnonzero(np.concatenate(([True], (span[1:] != span[:-1]) | (back[1:] != back[:-1]))))
        value, span, back = np.bitwise_xor.reduceat(value, pair), span[pair], back[pair]
        move = _moved(move, move)
    return value ^ _ALL


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` consecutive words, in ``buckets`` buckets."""

    longest: int = 1
    buckets: int = 10_000

    def of(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per block of texts: how many words each has, and the text and bucket of every feature."""
        for block in words.blocks(column):
            data = words.LOWER_ASCII[block.data]
            found = words.words(block, data, WORD)
            text = np.repeat(np.arange(len(block)), np.diff(found.first))
            starts, ends = found.starts, found.ends
            if self.longest > 1:  # one space between words, and nothing else
                kept = WORD[data]
                gaps = ends[(ends < len(data))]
                gaps = gaps[~kept[gaps]]
                data = data.copy()
                data[gaps] = 0x20
                kept[gaps] = True
                moved = np.concatenate(([0], np.cumsum(kept)))
                data, starts, ends = data[kept], moved[starts], moved[ends]
            owner, bucket = [], []
            for more in range(min(self.longest, len(text))):
                whole = np.flatnonzero(text[more:] == text[: len(text) - more])
                owner.append(text[whole])
                bucket.append(span_crcs(data, starts[whole], ends[whole + more]) % _U(self.buckets))
            none = np.empty(0, np.int64)
            yield np.diff(found.first), np.concatenate([none, *owner]), np.concatenate([none, *bucket]).astype(np.int64)


def bucket_counts(texts: DataFrame, features: Features) -> np.ndarray:
    """How many features of the whole column ``text`` each bucket has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for _, _, bucket in features.of(batch.column(0)):
                total += np.bincount(bucket, minlength=features.buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counts = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(features.buckets, np.int64)  # one row per bucket at most came back
    total[counts["bucket"].to_numpy(np.int64)] = counts["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    size, wanted, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    ratio = lambda s, t: (t + 1.0) * (size + buckets) / ((s + 1.0) * (wanted + buckets))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate that depends on the id alone, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def draw_by_importance(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
                       features: Features = Features()) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; ``rank`` is null if it wasn't drawn.

    ``percent`` of the documents with ``min_words`` words or more are drawn, from rank 1; equal scores
    go to the smaller id.  Null and empty texts have no feature and weight 0.  A document without an id
    has no score and comes last.  Repeated rows are drawn each by itself.
    """
    gain = gains(bucket_counts(documents, features), bucket_counts(target, features))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, counts, weights = [], [], []
            for n_words, text, bucket in features.of(batch.column(1)):
                order = np.argsort(text, kind="stable") if features.longest > 1 else slice(None)
                sums = np.concatenate(([0], np.cumsum(gain[bucket[order]])))
                ends = np.cumsum(np.bincount(text, minlength=len(n_words)))
                sizes.append(n_words)
                counts.append(np.diff(ends, prepend=0))
                weights.append(np.diff(sums[ends], prepend=0))
            columns = [np.concatenate([np.empty(0, np.int64), *c]) for c in (sizes, counts, weights)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    weighed = documents.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "scored")
    long_enough = scored.where(F.col("n_words") >= min_words)
    drawn = percent * long_enough.count() // 100
    ranked = ordered_offsets(long_enough, [F.desc_nulls_last("score"), F.asc_nulls_last("doc_id")], out="before")
    rank = F.when(F.col("before") < drawn, F.col("before") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        scored.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    )
