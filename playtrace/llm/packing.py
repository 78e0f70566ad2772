"""Packing documents into training sequences of at most ``capacity`` token ids.

Documents are encoded and end with an end id; longer ones are cut.  Pieces are
dealt into groups of about ``group_rows`` by a hash, and every group is packed
by best-fit decreasing.  Dual feasible functions give each group a lower bound
of its number of sequences: where it is reached, the group is proven optimal.
The others exchange the pieces of their unfilled sequences and pack them again,
as long as that saves sequences.

A null or empty text is one piece that holds the end id alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playtrace.llm.tables import stored
from playtrace.llm.tokens import Encoder, parse_ranks

CAPACITY = 2048
PIECE = "piece int, start bigint, length bigint, ids_crc32 bigint"
PLACE = "sequence_id bigint, offset bigint, filled bigint, gap bigint"


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(parse_ranks(ranks))


def _with(schema: T.StructType, ddl: str) -> T.StructType:
    return T.StructType([*schema, *T.StructType.fromDDL(ddl)])


def token_pieces(documents: DataFrame, ranks: bytes, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """One row per piece: the ids before it, its length and its ids' checksum.

    ``ranks`` is a rank file's content (see ``tokens``).  A long document's
    first piece is the short one.
    """
    docs = documents.select("doc_id", "text")
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for row, ids in enumerate(encoder.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
                borders = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [
                    (row, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(borders, borders[1:]))
                ]
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.mapInArrow(cut, _with(docs.select("doc_id").schema, PIECE))


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Fewest sequences that any packing needs: the best bound over a family of dual feasible functions.

    For each t up to half the capacity, a length over capacity - t counts as a
    whole sequence, one under t as nothing, and any other as its share.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    tokens = np.concatenate(([0], np.cumsum(counts * np.arange(capacity + 1))))
    pieces = np.concatenate(([0], np.cumsum(counts)))
    t = np.arange(capacity // 2 + 1)
    whole = pieces[-1] - pieces[capacity - t + 1]
    share = tokens[capacity - t + 1] - tokens[t]
    return int((whole + -(-share // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence and its offset there; every piece goes where it leaves the least room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some sequence has room for exactly r more ids
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        sequence[i], offset[i] = chosen, capacity - room
        if left := room - size:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return sequence, offset


def _pack_groups(pieces: DataFrame, step: int, capacity: int, group_rows: int) -> DataFrame:
    groups = -(-pieces.count() // group_rows) or 1
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "filled", "gap")]

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        lengths = group["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths).astype(np.int64)
        first = (step << 56) + (int(group["_group"].iloc[0]) << 32)
        return group[columns].assign(
            sequence_id=first + sequence,
            offset=offset,
            filled=filled[sequence],
            gap=len(filled) - lower_bound(lengths, capacity),
        )

    dealt = pieces.select(*columns, F.pmod(F.xxhash64("doc_id", "piece", F.lit(step)), F.lit(groups)).alias("_group"))
    packed = dealt.groupBy("_group").applyInPandas(pack, _with(pieces.select(*columns).schema, PLACE))
    return stored(packed, "packed")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_rows: int = 50_000, exchanges: int = 3) -> DataFrame:
    """Adds each piece's ``sequence_id`` and its ``offset`` there; sequences are filled from 0 without gaps."""
    loose = (F.col("gap") > 0) & (F.col("filled") < capacity)
    sequences = F.count_distinct("sequence_id")
    current, settled = _pack_groups(pieces, 0, capacity, group_rows), []
    for step in range(1, exchanges + 1):
        unfilled = current.where(loose)
        before = unfilled.agg(sequences).first()[0]
        if not before:
            break
        again = _pack_groups(unfilled, step, capacity, group_rows)
        if again.agg(sequences).first()[0] >= before:
            break
        settled.append(current.where(~loose))
        current = again
    return reduce(DataFrame.unionByName, settled, current).drop("filled", "gap")


def pack_documents(documents: DataFrame, ranks: bytes, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its place: see ``token_pieces`` and ``pack_pieces``."""
    return pack_pieces(stored(token_pieces(documents, ranks, capacity, end_id), "pieces"), capacity)
