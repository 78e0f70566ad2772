"""The prefix trie of a chat log: which conversations begin alike, and what that could save.

Conversations that share their first turns share a path from the root.  A node is
found by hashing: each turn has a 128-bit hash that includes its position, and a
prefix is the XOR of its turns' hashes, so a conversation of any length can be
hashed in slices of ``SLICE`` turns by different tasks.

Ids of the conversations that end at one node may be very many.  They are sorted
over all tasks, joined to texts of ``SLICE`` ids, and only these texts pass, one
after the other, through the digest of their node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.llm.contraction import subtree_totals
from playtrace.llm.tables import stored
from playtrace.operators.sequence import ordered_offsets

SLICE = 4096
PREFIX = ["depth", "x", "y"]
NO_TEXT = hashlib.sha256().hexdigest()


def _slice(position: str) -> Column:
    return F.floor(F.col(position) / SLICE)


def numbered_turns(log: DataFrame) -> DataFrame:
    """``conv_id``, ``at`` (from 1, by turn), a hash in two halves of role and text, and the text's ``size`` in bytes.

    Null turns go first, and equal ones in the order of their hashes.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    turns = log.select(
        "conv_id", "turn", F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"), F.octet_length(said[1]).cast("bigint").alias("size")
    )
    placed = stored(ordered_offsets(turns, [F.col("conv_id"), F.asc_nulls_first("turn"), F.col("a"), F.col("b")], out="place"), "placed")
    # The start of a conversation is sent once to each slice of it, so a very long one stays dealt over many tasks.
    starts = placed.groupBy("conv_id").agg(F.min("place").alias("start"), F.max("place").alias("end"))
    starts = starts.select("conv_id", "start", F.explode(F.sequence(_slice("start"), _slice("end"))).alias("slice"))
    return placed.withColumn("slice", _slice("place")).join(starts, ["conv_id", "slice"]).select(
        "conv_id", (F.col("place") - F.col("start") + 1).alias("at"), "a", "b", "size"
    )


def grafted(turns: DataFrame, family: int, most: int) -> DataFrame:
    """Conversations that each begin like the first of their family.

    The first ``h`` turns come from conversation ``c - c % family`` and the others from ``c`` itself,
    after its own first ``h``; ``h`` is the checksum of ``c``'s id modulo ``most`` + 1.  Takes and
    returns turns as ``numbered_turns`` gives them, and a row with ``at`` 0 per conversation.
    """
    opening = turns.where(F.col("at") <= most).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "a", "b", "size"))).alias("opening"))
    known = turns.groupBy("conv_id").agg(F.max("at").alias("length"))
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)
    graft = stored(
        known.withColumn("base", F.col("conv_id") - F.col("conv_id") % family).withColumn("h", taken)
        .join(opening.withColumnRenamed("conv_id", "base"), "base", "left")
        .select("conv_id", "length", "h", F.coalesce(F.slice("opening", F.lit(1), F.col("h").cast("int")), F.array()).alias("opening")),
        "grafts",
    )
    root = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"), F.lit(0).cast("bigint").alias("size"))
    shared = graft.select("conv_id", F.inline(F.concat(F.array(root), "opening")))
    shift = graft.select("conv_id", "h", (F.size("opening") - F.col("h")).alias("shift"), F.explode(F.sequence(F.lit(0).cast("bigint"), _slice("length"))).alias("slice"))
    own = turns.withColumn("slice", _slice("at")).join(shift, ["conv_id", "slice"]).where("at > h")
    return shared.unionByName(own.select("conv_id", (F.col("at") + F.col("shift")).alias("at"), "a", "b", "size"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn: ``depth``, the hash ``x``, ``y`` of all turns up to it, that of the ones before it, and if it is the ``last``."""
    halves = {k: F.when(F.col("at") == 0, 0).otherwise(F.xxhash64(F.lit(k), "at", "a", "b")) for k in "xy"}
    turns = stored(turns.select("conv_id", F.col("at").alias("depth"), "size", *(h.cast("bigint").alias(f"own_{k}") for k, h in halves.items())).withColumn("slice", _slice("depth")), "turns")
    slices = turns.groupBy("conv_id", "slice").agg(*(F.bit_xor(f"own_{k}").alias(k) for k in "xy"), F.max("depth").alias("end"))
    before = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(
        "conv_id", "slice", *(F.coalesce(F.bit_xor(k).over(before), F.lit(0)).alias(f"carried_{k}") for k in "xy"), F.max("end").over(Window.partitionBy("conv_id")).alias("end")
    )
    upto = Window.partitionBy("conv_id", "slice").orderBy("depth")
    joined = turns.join(carried, ["conv_id", "slice"]).withColumns({k: F.bit_xor(f"own_{k}").over(upto).bitwiseXOR(F.col(f"carried_{k}")) for k in "xy"})
    above = [F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(f"above_{k}") for k in "xy"]
    return joined.select("conv_id", *PREFIX, *above, "size", (F.col("depth") == F.col("end")).alias("last"))


def _digests(ends: DataFrame) -> DataFrame:
    """Per prefix: the SHA-256 of the ``conv_id`` column, in ascending order and joined by commas."""
    placed = ordered_offsets(ends, [F.col(c) for c in [*PREFIX, "conv_id"]], out="place").withColumn("slice", _slice("place"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    texts = placed.groupBy(*PREFIX, "slice").agg(text.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, so_far = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    so_far.update(b",")
                else:
                    done.append((node, so_far.hexdigest()))
                    node, so_far = key, hashlib.sha256()
                so_far.update(ids.encode())
            yield rows(done)
        yield rows([(node, so_far.hexdigest())])

    def rows(done: list) -> pa.RecordBatch:
        done = [(*node, digest) for node, digest in done if node]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate(types)], [*PREFIX, "ends_sha256"])

    dealt = texts.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "slice").select(*PREFIX, "ids")
    return dealt.mapInArrow(digest, "depth bigint, x bigint, y bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """A row per distinct beginning of the conversations in ``turns``, the empty one included.

    A node is named by ``conv_id``, its smallest member, and ``depth``; ``parent_conv_id`` names its
    parent.  Members (``n_convs``) are the conversations that begin with it, and ``ends_sha256`` digests
    the ids of those that end there.  ``n_leaves`` and ``saved_tokens`` cover the subtree: the latter is
    what needn't be processed again if a shared turn is processed once, in bytes of text.

    ``turns`` has ``conv_id``, ``at`` from 1 without gaps, a hash in halves ``a`` and ``b``, and ``size``;
    a row with ``at`` 0 stands for the empty beginning.  An empty log has an empty trie.
    """
    prefixes = stored(_prefixes(turns), "prefixes")
    above = [F.first(f"above_{k}").alias(f"above_{k}") for k in "xy"]
    found = stored(prefixes.groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("size").alias("size"), *above), "found")
    # Adaptive execution splits the children of a very common beginning.
    parents = found.select(
        (F.col("depth") + 1).alias("depth"), F.col("x").alias("above_x"), F.col("y").alias("above_y"), F.col("conv_id").alias("parent_conv_id")
    )
    inner = found.where("depth > 0").join(parents, ["depth", "above_x", "above_y"])
    root = found.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    nodes = inner.unionByName(root).select("conv_id", "parent_conv_id", "n_convs", "size", *PREFIX)
    nodes = stored(nodes.join(_digests(prefixes.where("last").select("conv_id", *PREFIX)), PREFIX, "left").drop("x", "y"), "nodes")

    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "with_children")
    name = lambda conv_id, depth: F.struct(F.col(conv_id).alias("conv_id"), depth.alias("depth"))
    forest = nodes.select(
        name("conv_id", F.col("depth")).alias("node"),
        F.when(F.col("depth") > 0, name("parent_conv_id", F.col("depth") - 1)).alias("parent"),
        F.when(F.col("n_children") == 0, 1).otherwise(0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )
    totals = subtree_totals(forest, ["n_leaves", "saved_tokens"]).select("node.*", "n_leaves", "saved_tokens")
    return nodes.join(totals, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_TEXT)).alias("ends_sha256")
    )
