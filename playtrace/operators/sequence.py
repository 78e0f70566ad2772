"""Order-dependent operators over sessions: neighbours, gaps, audits, row ids.

A session can be arbitrarily long (one kiosk session may hold a large share of
all events), so a window keyed on the session alone would put that whole
session into one task.  Instead, each session is cut into *chunks* of
``spec.chunk_span`` consecutive index values.  Windows run per
``(session, chunk)``; the one row per chunk whose neighbour lies in another
chunk takes it from a small per-chunk summary (first and last row of every
chunk), looked up with a window over the summary.  The event rows themselves
cross the network once, hash-partitioned by ``(session, chunk)``.

The summary also carries each session's marker count, so a job can drop
invalid sessions in the same join that attaches the chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playtrace.spec import EventSpec
from playtrace.storage import checkpoint_root

CHUNK = "_chunk"
# The session, chunk and other grouping columns as one struct.  Null fields are equal
# in it, so rows are joined and then windowed by the same key, in one exchange.
SLICE = "_slice"
PREV = "_prev"
NEXT = "_next"


# Chunks of rows without an index sit below every index chunk, in time order.
_NO_INDEX_BASE = -(2**62)
# More than there are 64-bit times.
_TIMES = Decimal(10**20)
# A task that sorts so many rows of the log takes some 200 MB.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, *keys: str, events_per_row: int = 1) -> DataFrame:
    """``df`` dealt by ``keys`` into parts of about ``ROWS_PER_TASK`` events, so tasks don't grow with the table.

    A table with fewer events for each core is left as it is.
    """
    spark = df.sparkSession
    parts = -(-df.count() * events_per_row // ROWS_PER_TASK)
    if parts <= spark.sparkContext.defaultParallelism:
        return df
    # With fewer parts than other shuffles have, a join would deal the rows out again.
    return df.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def chunk_of(spec: EventSpec) -> Column:
    """Slice number of a row within its session.

    ``floor(index / chunk_span)`` for rows with an index.  Rows without one
    sort first in a session, by time, so they are sliced by time ranges of
    ``time_chunk_ms`` numbered below every index chunk: chunk order stays the
    row order, and many index-less rows still spread over many tasks.  This
    needs the session order to start with (index, time); otherwise rows
    without an index share one chunk.
    """
    by_index = F.floor(F.col(spec.index) / F.lit(spec.chunk_span))
    if tuple(spec.order[:2]) != (spec.index, spec.time):
        return by_index
    by_time = F.lit(_NO_INDEX_BASE) + F.floor(F.col(spec.time) / F.lit(spec.time_chunk_ms))
    return F.when(F.col(spec.index).isNotNull(), by_index).otherwise(by_time)


def order_struct(spec: EventSpec) -> Column:
    """The row's position as a struct; struct order is field by field, nulls first."""
    return F.struct(*[F.col(c) for c in spec.order])


def _chunk_ends(rows: DataFrame, spec: EventSpec) -> DataFrame:
    """Each slice with its ``_first`` and ``_last`` position and its number of ``_markers``.

    Extremes of structs or texts make a task sort its whole input file.  So index and time are packed into one
    number first: its extremes per slice and per value of the other order columns need only a hash table, and
    leave few rows.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    packed = tuple(spec.order[:2]) == (spec.index, spec.time) and types[spec.index] == T.IntegerType() and types[spec.time] == T.LongType()
    if not packed:
        ends = rows.groupBy(SLICE, *spec.order).agg(F.count_if(F.col(spec.event) == spec.marker).alias("_markers"))
        return ends.groupBy(SLICE).agg(F.min(order_struct(spec)).alias("_first"), F.max(order_struct(spec)).alias("_last"), F.sum("_markers").alias("_markers"))

    number = lambda value: F.lit(Decimal(value)).cast("decimal(38,0)")
    # Null comes before all values.
    place = lambda name, lowest: F.coalesce(F.col(name).cast("decimal(20,0)") + number(1 - lowest), number(0))
    position = (place(spec.index, -(2**31)) * F.lit(_TIMES) + place(spec.time, -(2**63))).cast("decimal(38,0)")
    others = spec.order[2:]
    ends = rows.groupBy(SLICE, *others).agg(
        F.min(position).alias("_low"), F.max(position).alias("_high"), F.count_if(F.col(spec.event) == spec.marker).alias("_markers")
    )

    def unpacked(end: str) -> Column:
        index, time = F.call_function("div", F.col(f"{end}._at"), F.lit(_TIMES)), F.col(f"{end}._at") % F.lit(_TIMES)
        return F.struct(
            F.when(index > 0, index - F.lit(2**31 + 1)).cast("int").alias(spec.index),
            F.when(time > 0, time - number(2**63 + 1)).cast("bigint").alias(spec.time),
            *[F.col(end).getField(c).alias(c) for c in others],
        )

    found = ends.groupBy(SLICE).agg(
        F.min(F.struct(F.col("_low").alias("_at"), *others)).alias("_first"), F.max(F.struct(F.col("_high").alias("_at"), *others)).alias("_last"), F.sum("_markers").alias("_markers")
    )
    return found.select(SLICE, unpacked("_first").alias("_first"), unpacked("_last").alias("_last"), "_markers")


def with_neighbours(
    df: DataFrame,
    spec: EventSpec,
    *,
    prev: bool = True,
    nxt: bool = False,
    within: tuple[str, ...] = (),
    require_markers: int | None = None,
) -> DataFrame:
    """Adds ``_prev`` and/or ``_next``: the order-key struct of the neighbouring row.

    Neighbours are taken within the session (and within ``within`` columns,
    e.g. the event type) under ``spec.order``; they are null on the first and
    last row.  With ``require_markers``, only sessions with exactly that many
    ``spec.marker`` rows are returned.
    """
    keys = [spec.session, *within]
    rows = df.withColumn(CHUNK, chunk_of(spec)).withColumn(SLICE, F.struct(*keys, CHUNK))
    w_rows = Window.partitionBy(SLICE).orderBy(*[F.col(c).asc_nulls_first() for c in spec.order])

    def neighbour(step: Callable[[Column | str], Column]) -> Column:
        # Plain columns go through the window, so the shuffled rows don't hold them twice.
        found = F.struct(*[step(c).over(w_rows).alias(c) for c in spec.order])
        return F.when(step(F.lit(True)).over(w_rows).isNotNull(), found)

    summary = _chunk_ends(rows, spec).select(f"{SLICE}.*", "*")
    w_chunks = Window.partitionBy(*keys).orderBy(F.col(CHUNK).asc_nulls_first())
    bounds = summary.select(
        spec.session,
        SLICE,
        *([F.lag("_last").over(w_chunks).alias("_before")] if prev else []),
        *([F.lead("_first").over(w_chunks).alias("_after")] if nxt else []),
        *(
            [F.sum("_markers").over(Window.partitionBy(*keys)).alias("_markers")]
            if require_markers is not None
            else []
        ),
    )
    if require_markers is not None:
        # Rows without a session id are not a session, whatever their marker count.
        bounds = bounds.where(
            (F.col("_markers") == require_markers) & F.col(spec.session).isNotNull()
        ).drop("_markers")

    # The rows are joined as the window leaves them, so they are sorted once.
    out = spread(rows, SLICE)
    if prev:
        out = out.withColumn(PREV, neighbour(F.lag))
    if nxt:
        out = out.withColumn(NEXT, neighbour(F.lead))
    out = out.join(bounds.drop(spec.session), SLICE)
    if prev:
        out = out.withColumn(PREV, F.coalesce(PREV, "_before"))
    if nxt:
        out = out.withColumn(NEXT, F.coalesce(NEXT, "_after"))
    return out.drop("_before", "_after", SLICE)


def keys_and(df: DataFrame, spec: EventSpec, *cols: Column) -> DataFrame:
    """The session and order columns, then ``cols``."""
    return df.select(*[F.col(c) for c in spec.order_and_key], *cols)


# ------------------------------------------------------------------ gaps


def gap_since_previous(df: DataFrame, spec: EventSpec) -> DataFrame:
    """``gap_ms``: time since the previous row of the session, 0 on its first row.

    May be negative where the clock steps back; ``gap_clamped_ms`` replaces
    negatives by 0.  A session's first gap is never measured from another session.
    """
    n = with_neighbours(df, spec, prev=True)
    t = F.col(spec.time)
    gap = F.when(F.col(PREV).isNull(), F.lit(0).cast("bigint")).otherwise(
        t - F.col(PREV).getField(spec.time)
    )
    return keys_and(
        n, spec, gap.alias("gap_ms"), F.when(gap < 0, F.lit(0)).otherwise(gap).alias("gap_clamped_ms")
    )


def gap_to_next(df: DataFrame, spec: EventSpec) -> DataFrame:
    """``gap_next_ms``: next row's time minus this one's; 0 on the session's last row."""
    n = with_neighbours(df, spec, prev=False, nxt=True)
    t = F.col(spec.time)
    gap = F.when(F.col(NEXT).isNull(), F.lit(0).cast("bigint")).otherwise(
        F.col(NEXT).getField(spec.time) - t
    )
    return keys_and(n, spec, gap.alias("gap_next_ms"))


def gap_within_run(df: DataFrame, spec: EventSpec) -> DataFrame:
    """``run_gap_ms``: an event's duration judged within runs of one event type.

    First case that applies: the session's last row gives 0; if the next row has
    the same type, the gap to it; if the previous row has the same type, the gap
    from it; otherwise the row's own elapsed time.
    """
    n = with_neighbours(df, spec, prev=True, nxt=True)
    t, ev = F.col(spec.time), F.col(spec.event)
    nxt, prv = F.col(NEXT), F.col(PREV)
    gap = (
        F.when(nxt.isNull(), F.lit(0).cast("bigint"))
        .when(nxt.getField(spec.event) == ev, nxt.getField(spec.time) - t)
        .when(prv.isNotNull() & (prv.getField(spec.event) == ev), t - prv.getField(spec.time))
        .otherwise(t)
    )
    return keys_and(n, spec, gap.alias("run_gap_ms"))


def gap_since_same_event(df: DataFrame, spec: EventSpec) -> DataFrame:
    """``same_type_gap_ms``: time since the closest earlier row of the same type.

    Null for the first row of each type in a session.
    """
    n = with_neighbours(df, spec, prev=True, within=(spec.event,))
    gap = F.col(spec.time) - F.col(PREV).getField(spec.time)
    return keys_and(n, spec, gap.alias("same_type_gap_ms"))


def clamped_gaps(df: DataFrame, spec: EventSpec, require_markers: int | None = None) -> DataFrame:
    """All columns plus ``_gap``: clamped time since the previous row of the session."""
    n = with_neighbours(df, spec, prev=True, require_markers=require_markers)
    t = F.col(spec.time)
    raw = F.when(F.col(PREV).isNull(), F.lit(0).cast("bigint")).otherwise(
        t - F.col(PREV).getField(spec.time)
    )
    return n.withColumn("_gap", F.when(raw < 0, F.lit(0)).otherwise(raw)).drop(PREV, CHUNK)


# ------------------------------------------------------------------ audits


def sequence_flags(df: DataFrame, spec: EventSpec) -> DataFrame:
    """Per row: backward clock step, index jump after a marker / elsewhere, repeated index."""
    n = with_neighbours(df, spec, prev=True)
    p = F.col(PREV)
    idx, t = F.col(spec.index), F.col(spec.time)
    jump = p.isNotNull() & (idx > p.getField(spec.index) + 1)
    after_marker = F.coalesce(p.getField(spec.event) == spec.marker, F.lit(False))
    return n.select(
        spec.session,
        F.coalesce(p.isNotNull() & (t < p.getField(spec.time)), F.lit(False)).alias("_backward"),
        F.coalesce(jump & after_marker, F.lit(False)).alias("_cp_jump"),
        F.coalesce(jump & ~after_marker, F.lit(False)).alias("_other_jump"),
        F.coalesce(p.isNotNull() & (idx == p.getField(spec.index)), F.lit(False)).alias("_repeat"),
    )


def sequence_audit(df: DataFrame, spec: EventSpec) -> DataFrame:
    """Per session: events, backward clock steps, index jumps after a marker and
    elsewhere, and repeated indexes (each row compared with the previous row)."""
    return (
        sequence_flags(df, spec)
        .groupBy(spec.session)
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if("_backward").alias("backward_steps"),
            F.count_if("_cp_jump").alias("checkpoint_jumps"),
            F.count_if("_other_jump").alias("other_jumps"),
            F.count_if("_repeat").alias("repeated_indexes"),
        )
        .where(F.col(spec.session).isNotNull())
    )


# ------------------------------------------------------------------ global order


def ordered_offsets(
    df: DataFrame,
    order: list[Column],
    weight: Column | None = None,
    out: str = "_offset",
    blocks: int | None = None,
) -> DataFrame:
    """Adds ``out``: the sum of ``weight`` over all rows before this one in ``order``.

    ``order`` must be a total order.  Rows are range-partitioned into
    ``blocks`` contiguous blocks; each block's total is a tiny table (one row
    per block) whose running sum gives the block's start, and a window inside
    each block adds the local running sum.  No step ever holds more than one
    block, so the cost does not grow in a single task as the table grows.
    The block assignment is written to the checkpoint folder so that a retried
    task sees the same blocks.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if blocks is None:
        blocks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    ranged = (
        df.withColumn("_w", w)
        .repartitionByRange(max(1, blocks), *order)
        .withColumn("_block", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_block").agg(F.sum("_w").alias("_block_total"))
    starts = totals.select(
        "_block",
        (
            F.coalesce(
                F.sum("_block_total").over(
                    Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
        ).alias("_block_start"),
    )
    w_block = Window.partitionBy("_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(w_block), F.lit(0)))
    # One row per block: a size bound of ``blocks`` rows, safe to broadcast.
    return (
        local.join(F.broadcast(starts), "_block")
        .withColumn(out, (F.col("_block_start") + F.col("_local")).cast("bigint"))
        .drop("_w", "_block", "_block_start", "_local")
    )


def add_row_id(df: DataFrame, spec: EventSpec, out: str = "row_id") -> DataFrame:
    """A gap-free, zero-based id over the whole log in (session, order) order.

    Offsets are computed on the per-(session, chunk) row counts, which are far
    fewer than the rows; each row then adds its rank inside its chunk.
    """
    rows = df.withColumn(CHUNK, chunk_of(spec)).withColumn(SLICE, F.struct(spec.session, CHUNK))
    counts = rows.groupBy(spec.session, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    offsets = ordered_offsets(
        counts,
        [F.col(spec.session).asc_nulls_first(), F.col(CHUNK).asc_nulls_first()],
        weight=F.col("_n"),
        out="_start",
    ).drop("_n")
    joined = rows.join(offsets.select(F.struct(spec.session, CHUNK).alias(SLICE), "_start"), SLICE)
    w = Window.partitionBy(SLICE).orderBy(
        *[F.col(c).asc_nulls_first() for c in spec.order]
    )
    return joined.withColumn(
        out, (F.col("_start") + F.row_number().over(w) - 1).cast("bigint")
    ).drop("_start", CHUNK, SLICE)
