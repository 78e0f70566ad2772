"""Exact top-k search by inner product.

Queries are taken in blocks of bounded size, and all vectors are scored against
a block.  Global histograms of the scores, refined until a bin is one score
wide, locate each query's k-th best score; one more pass keeps the scores that
reach it.  A partition counts only its own k best scores of a query, as lower
ones cannot move the k-th.  Equal scores go to the smaller id.

Components are turned into ``floor(scale * x)``.  Vectors that are null or hold
a null, infinite or not-a-number component take no part, nor do those without an
id; shorter ones count as zero where they end.  No row with a query's own id is
among its matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.llm.tables import stored

BINS = 1024
CHUNK_ROWS = 1024


def _matrix(column: pa.Array, width: int, scale: float) -> np.ndarray:
    """One row per vector, cut or padded with zeros to ``width``."""
    lengths = np.asarray(column.value_lengths())
    values = np.floor(np.asarray(column.flatten(), np.float64) * scale)
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row[at < width], at[at < width]] = values[at < width]
    return out


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    return np.partition(scores, len(scores) - k, axis=0)[-k:] if len(scores) > k else scores


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, block_rows: int = 4096) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best other vectors."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    queries = usable.where(is_query).dropDuplicates(["vec_id"])
    blocks = -(-queries.count() // block_rows) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    found = [_search(usable, queries.where(block == b), k, scale) for b in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def _search(vectors: DataFrame, queries: DataFrame, k: int, scale: float) -> DataFrame:
    """The search for one block of queries."""
    table = queries.orderBy("vec_id").toArrow()
    ids = np.asarray(table["vec_id"], np.int64)
    column = table["embedding"].combine_chunks()
    width = max([1, *column.value_lengths().to_pylist()])
    asked = _matrix(column, width, scale)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of some vectors and their scores; a query's own score is minus infinity."""
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                own = np.asarray(part.column(0), np.int64)
                scores = _matrix(part.column(1), width, scale) @ asked.T
                place = np.searchsorted(ids, own).clip(max=max(0, len(ids) - 1))
                same = np.flatnonzero(ids[place] == own) if len(ids) else []
                scores[same, place[same]] = -np.inf
                yield own, scores

    if not len(ids):
        reach = 1.0
    else:
        norm = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.pow(F.abs(x) * scale + 1, F.lit(2)))
        longest = vectors.agg(F.max(norm)).first()[0]
        reach = np.ceil(np.sqrt(longest * (asked**2).sum(axis=1).max())) + 1
    low, step = np.full(len(ids), -reach), max(1.0, np.ceil(2 * reach / BINS))
    spread = step * BINS
    above = np.zeros(len(ids))  # scores over the range that is being refined

    while True:
        high = low + spread

        def count(batches: Iterator[pa.RecordBatch], low=low, high=high, step=step) -> Iterator[pa.RecordBatch]:
            best = np.empty((0, len(ids)))
            for _, scores in scored(batches):
                best = _best(np.concatenate((best, np.where(scores < high, scores, -np.inf))), k)
            bins = np.floor((best - low) / step)
            query = np.broadcast_to(np.arange(len(ids)), best.shape)[bins >= 0]
            cells, n = np.unique(query * BINS + bins[bins >= 0].astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells // BINS), pa.array(cells % BINS), pa.array(n)], ["query", "bin", "n"])

        counts = vectors.mapInArrow(count, "query bigint, bin bigint, n bigint").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        start = F.element_at(F.lit(above.tolist()), (F.col("query") + 1).cast("int")) if len(ids) else F.lit(0.0)
        reached = counts.withColumn("upto", upto + start).where(F.col("upto") >= k)
        # One row per query of the block.
        cut = reached.groupBy("query").agg(F.max("bin").alias("bin"), F.max_by(F.col("upto") - F.col("n"), "bin").alias("over")).toPandas()
        at = cut["query"].to_numpy(np.int64)
        few = np.setdiff1d(np.arange(len(ids)), at)  # fewer than k vectors in all: keep every one
        low[at] += cut["bin"].to_numpy(float) * step
        above[at] = cut["over"].to_numpy(float)
        low[few] = -reach
        if step == 1:
            break
        spread, step = step, max(1.0, np.ceil(step / BINS))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((3, 0))
        for own, scores in scored(batches):
            row, query = np.nonzero(scores >= low)
            new = np.stack((query, -scores[row, query], own[row]))
            kept = np.concatenate((kept, new), axis=1)
            kept = kept[:, np.lexsort(kept[::-1])]
            rank = np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0])
            kept = kept[:, rank < k]
        query, score, own = kept
        arrays = [ids[query.astype(np.int64)], own.astype(np.int64), (-score).astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in arrays], ["query_id", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    kept = vectors.mapInArrow(keep, "query_id bigint, vec_id bigint, score bigint")
    return stored(kept.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"), "nearest")
