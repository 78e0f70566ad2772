"""Groups of near-copies: documents linked by the Jaccard similarity of their five-word shingles.

Sets with similarity 0.8 and sizes a and b differ in at most (a + b) / 9
shingles.  That bound drives an exact join on parity sketches:

* For each band of sizes, a set's shingles are XORed into a sketch of many
  cells by their hash.  A shingle in one set only changes one cell, so linked
  sets differ in at most (a + b) / 9 cells.
* By the pigeonhole principle, linked sets then share a cell among the first
  (a + b) / 9 + 1 filled ones, in any order that both agree on.  Cells that are
  common in a sample of the corpus go last, so a passage that many documents
  share, or a text with many distant copies, brings few pairs.  Of the others,
  cells of many shingles go first, as chance seldom makes them equal.  The sample
  decides the order only: the join is exact with any.
* A finer sketch of one bit per cell drops most chance pairs, as its Hamming
  distance is a lower bound of the difference too; the rest is verified on texts.

Equal sets are one node throughout.  Large groups would have too many pairs, so
each set is first compared with a hub: of the nodes that share its cells, the one
whose cells are the most common, such as the text that all others were copied
from.  Pairs within a component found so are settled.

Others that share a cell are compared after that, but many copies of one hub that
are not quite near enough to it still share cells with each other.  What each has
added to the hub and removed from it rules most of these pairs out unseen: unless
two copies share an addition, all additions of both are differences between them,
and so are the removals that one has more than the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.llm import words
from playtrace.llm.graph import components
from playtrace.llm.tables import hashed_sample, small_side, stored

SPACE = words.byte_set((0x09, 0x0D), (0x20, 0x20))
_U = np.uint64


SAMPLE_DOCUMENTS = 20_000
COMMON_CELLS, COMMON_FROM = 200_000, 4


@dataclass
class CommonCells:
    """Keys of cells, ascending, and the binary logarithm of how common each is."""

    keys: np.ndarray
    levels: np.ndarray

    def level(self, keys: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.levels[place], _U(0))


def _cells(shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all filled cells in the sketch of a size band, and how many shingles each has."""
    cells = _U(max(1, (2 << band) // 3))
    cell = (shingles >> _U(32)) * cells >> _U(32)  # ascending, as the shingles are
    first = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    keys = words.mix(np.bitwise_xor.reduceat(shingles, first) ^ words.mix(cell[first] + _U(band << 40)))
    return keys, np.diff(np.append(first, len(shingles)))


def _first_cells(shingles: np.ndarray, band: int, differ: int, common: CommonCells) -> list[np.ndarray]:
    """Keys of the first ``differ`` + 1 filled cells of a size band.

    A set whose shingles crowd into too few cells adds its first shingles
    themselves: if all cells of two sets differ, this holds for both.
    """
    keys, filled = _cells(shingles, band)
    ranked = common.level(keys) << _U(60) | (15 - filled.clip(max=15)).astype(_U) << _U(56) | keys >> _U(8)
    if len(keys) > differ:
        return [np.partition(ranked, differ)[: differ + 1]]
    return [ranked, np.sort(words.mix(shingles + _U(band + 1)))[: differ + 1]]


def _bands(n: int) -> list[tuple[int, int]]:
    """The size bands of a set of ``n``, and in how many cells it and a linked one there can differ."""
    if n < 4:  # linked with equal sets only
        return []
    band = n.bit_length() - 1
    below = [(band - 1, (n + (1 << band) - 1) // 9)] if 4 * n < 5 << band else []  # for a smaller partner
    return [(band, n // 4), *below]


def _keys(shingles: np.ndarray, common: CommonCells) -> np.ndarray:
    keys = [k for band, differ in _bands(len(shingles)) for k in _first_cells(shingles, band, differ, common)]
    return np.concatenate([np.empty(0, _U), *keys])


def common_cells(documents: DataFrame) -> CommonCells:
    """The most common cells, ``COMMON_CELLS`` at most, among about ``SAMPLE_DOCUMENTS`` documents."""

    def every(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = words.shingle_sets(batch.column(0), ~SPACE)
            keys = [_cells(s, band)[0] for s in sets for band, _ in _bands(len(s))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, _U), *keys]).view(np.int64))], ["key"])

    counts = hashed_sample(documents, "doc_id", SAMPLE_DOCUMENTS).select("text").mapInArrow(every, "key bigint").groupBy("key").count()
    top = counts.where(F.col("count") >= COMMON_FROM).orderBy(F.desc("count"), "key").limit(COMMON_CELLS).toPandas()
    keys = np.append(top["key"].to_numpy(np.int64).view(_U), _U(0))  # never empty
    levels = np.append(np.log2(top["count"].to_numpy(float)), 0).clip(max=15).astype(_U)
    order = np.argsort(keys)
    return CommonCells(keys[order], levels[order])


def _parity(shingles: np.ndarray) -> np.ndarray:
    """One bit per cell; the number of bits is a power of two, at least twice the shingles'."""
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & _U(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *(a.view(np.int64) for a in arrays)])))


def _sketches(documents: DataFrame) -> DataFrame:
    """Per document: its set's size and ``node`` (a hash); per node and partition, once: ``keys`` and ``parity``."""
    common = documents.sparkSession.sparkContext.broadcast(common_cells(documents))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, nodes, keys, parities, none = [], [], [], [], np.empty(0, np.int64)
            for shingles in words.shingle_sets(batch.column(1), ~SPACE):
                folded = np.array([np.bitwise_xor.reduce(shingles) if len(shingles) else 0, shingles.sum()], _U)
                node = int(words.mix(folded[:1] + words.mix(folded[1:])).view(np.int64)[0])
                new = len(shingles) > 0 and node not in seen
                seen.add(node)
                sizes.append(len(shingles))
                nodes.append(node)
                keys.append(_keys(shingles, common.value) if new else none)
                parities.append(_parity(shingles) if new else none)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), _lists(keys), _lists(parities)],
                ["doc_id", "n_shingles", "node", "keys", "parity"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    layout = f"doc_id {kind}, n_shingles bigint, node bigint, keys array<bigint>, parity array<bigint>"
    return stored(documents.select("doc_id", "text").mapInArrow(sketch, layout), "sketches")


def _distance(a: str, b: str) -> Column:
    """Hamming distance of two parity sketches; one of twice the length is folded."""

    def folded(one: str, other: str) -> Column:
        half = F.size(other)
        halves = F.zip_with(F.slice(one, F.lit(1), half), F.slice(one, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(one) > half, halves).otherwise(F.col(one))

    differing = F.zip_with(folded(a, b), folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differing, F.lit(0), lambda n, x: n + x)


def _compared(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, part: int = 9) -> DataFrame:
    """Compares the ``a``-``b`` pairs of nodes whose difference may be a ``part``-th of their shingles, or less.

    Tells if they are ``linked``, and what ``a`` has more than ``b`` (``added``, shingles) and less
    (``removed``, a count).  Linked nodes differ in a ninth of their shingles at most.  A node ``b`` is sent once to each hundred of its partners, so a node with
    many is dealt over many tasks.
    """
    sketch = lambda side: nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("parity").alias(f"parity_{side}"))
    near = stored(
        pairs.join(sketch("a"), "a").join(sketch("b"), "b")
        .where(F.greatest("n_a", "n_b") <= 2 * F.least("n_a", "n_b"))
        .where(part * F.greatest(F.abs(F.col("n_a") - F.col("n_b")), _distance("parity_a", "parity_b")) <= F.col("n_a") + F.col("n_b"))
        .select("a", "b"),
        "near",
    )
    parts = near.groupBy("b").agg(F.ceil(F.count("*") / 100).alias("parts"))
    sent = near.join(parts, "b").select("b", F.pmod(F.xxhash64("a"), "parts").alias("part"), F.col("a").alias("node")).unionByName(
        parts.select("b", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), F.col("b").alias("node"))
    )
    wanted = stored(sent.join(nodes.select("node", "doc_id"), "node"), "wanted")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = np.empty(0, _U)
        for batch in batches:
            found, added = [], []
            for b, a, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), words.shingle_sets(batch.column(2), ~SPACE)):
                if a == b:
                    centre = shingles
                    continue
                more = np.setdiff1d(shingles, centre, assume_unique=True)
                both = len(shingles) - len(more)
                found.append((a, b, 100 * both >= 80 * (len(centre) + len(more)), len(centre) - both))
                added.append(more)
            columns = [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.bool_(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*columns, _lists(added)], ["a", "b", "linked", "removed", "added"])

    texts = (
        documents.select("doc_id", "text").join(small_side(wanted), "doc_id")
        .repartition("b", "part").sortWithinPartitions("b", "part", F.col("node") != F.col("b"))
        .select("b", "node", "text")
    )
    return stored(texts.mapInArrow(compare, "a bigint, b bigint, linked boolean, removed bigint, added array<bigint>"), "compared")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest id reachable over links.

    Documents link when their sets of five-word shingles have a similarity of
    0.8 or more.  Without words, or with a null text, a document has no shingle
    and no link; one with fewer than five words has a single shingle.
    """
    sketches = _sketches(documents)
    one = sketches.where("n_shingles > 0").groupBy("node")
    nodes = one.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    parities = sketches.where(F.size("keys") + F.size("parity") > 0).select("node", F.col("n_shingles").alias("n"), "parity").dropDuplicates(["node"])
    nodes = stored(nodes.join(parities, "node"), "nodes")

    group = Window.partitionBy("key")
    shared = stored(
        sketches.select(F.explode("keys").alias("key"), "node", F.col("n_shingles").alias("n"))
        .withColumns({"low": F.min("node").over(group), "high": F.max("node").over(group), "sharing": F.count("*").over(group)})
        .where("low < high").drop("low", "high"),
        "shared",
    )
    common = shared.groupBy("node").agg(F.sum("sharing").alias("weight"))
    hub = F.max(F.struct("weight", "node")).over(group)["node"]
    votes = shared.join(common, "node").select("node", hub.alias("hub")).where("hub <> node").groupBy("node", "hub").agg(F.count("*").alias("cells"))
    votes = stored(votes, "votes")
    # Copies of one text should have one hub, so common hubs are preferred to slightly
    # nearer ones, and a hub that is a copy of a more common one gives way to that.
    copies = votes.groupBy("hub").agg(F.sqrt(F.count("*")).alias("copies"))
    best = F.max(F.struct(F.col("cells") * F.col("copies"), "copies", "hub")).alias("best")
    chosen = stored(votes.join(small_side(copies), "hub").groupBy(F.col("node").alias("a")).agg(best).select("a", "best.hub", "best.copies"), "chosen")
    upper = chosen.select(F.col("a").alias("hub"), F.struct("copies", "hub").alias("upper"))
    gives_way = (F.col("upper.copies") > F.col("copies")) & (F.col("upper.hub") != F.col("a"))
    nearest = stored(
        chosen.join(small_side(upper), "hub", "left").select("a", F.when(gives_way, F.col("upper.hub")).otherwise(F.col("hub")).alias("b")), "nearest"
    )
    copies = _compared(nearest, nodes, documents, part=3)
    links = copies.where("linked").select("a", "b")
    found = stored(components(links), "components")

    placed = shared.join(small_side(found), "node", "left").select("key", "node", "n", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.mode("component").alias("main")).where("low < high")
    open_ = stored(placed.join(mixed.select("key", "main"), "key").dropDuplicates(["key", "node"]), "open")
    open_nodes = open_.select("node", "n", "component").distinct()
    copied = stored(copies.withColumnsRenamed({"a": "node", "b": "hub"}).join(open_nodes, "node"), "copied")
    changes = copied.select("node", "hub", F.size("added").alias("added"), "removed")
    of_hubs = open_.join(small_side(changes), "node", "left")
    x, y = of_hubs.where("component <> main").alias("x"), of_hubs.alias("y")
    both = lambda c: F.col(f"x.{c}") + F.col(f"y.{c}")
    possible = (F.col("x.component") != F.col("y.component")) & (5 * F.least("x.n", "y.n") >= 4 * F.greatest("x.n", "y.n"))
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))
    apart = (F.col("x.hub") == F.col("y.hub")) & (9 * (both("added") + F.abs(F.col("x.removed") - F.col("y.removed"))) > both("n"))
    pair = [F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")]
    additions = copied.select("node", "n", "component", "hub", F.explode("added").alias("shingle"))
    shared_addition = (F.col("x.hub") == F.col("y.hub")) & (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node"))
    rest = (
        x.join(y, (F.col("x.key") == F.col("y.key")) & possible & once & ~F.coalesce(apart, F.lit(False))).select(*pair)
        .union(additions.alias("x").join(additions.alias("y"), shared_addition & possible).select(*pair))
        .distinct().join(nearest.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ["a", "b"], "left_anti")
    )
    more = _compared(stored(rest, "rest"), nodes, documents).where("linked").select("a", "b")
    if not more.isEmpty():
        found = stored(components(links.unionByName(more)), "components")

    grouped = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.sum("copies").alias("members")).where("members > 1")
    named = grouped.join(smallest, "component").select("node", "component_id")
    return sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node")).join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
