"""Exploration operators: projections, filters, counts, crosstabs and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.functions.columns import row_digest
from playtrace.operators.sequence import PREV, spread, with_neighbours
from playtrace.spec import EventSpec

# Index ranges are looked up by session and block of so many index values.
INDEX_BLOCK = 256
# Every executor keeps the ranges in memory, up to so many.
BROADCAST_MARKERS = 2_000_000

# ------------------------------------------------------------------ filters


def session_head(df: DataFrame, spec: EventSpec, cols: list[str], n: int = 5) -> DataFrame:
    """Chosen columns of every row whose index is below ``n`` (null index excluded)."""
    return df.where(F.col(spec.index) < n).select(*cols)


def filter_session(df: DataFrame, session_id: int, spec: EventSpec, tag: str | None = None,
                   exclude: bool = False) -> DataFrame:
    """One session's rows, or with ``exclude`` all other rows.

    With ``tag``, returns every row with a non-null session id and adds a
    boolean column telling whether it belongs to the session.  The id is
    compared as a 64-bit integer literal.
    """
    key = F.col(spec.session)
    target = F.lit(session_id).cast("bigint")
    if tag is not None:
        return df.where(key.isNotNull()).withColumn(tag, key == target)
    return df.where(key != target) if exclude else df.where(key == target)


def filter_event_types(df: DataFrame, spec: EventSpec, *names: str) -> DataFrame:
    """Rows whose event type equals one of ``names`` exactly."""
    return df.where(F.col(spec.event).isin(*names))


def filter_where(df: DataFrame, predicate: str, cols: list[str]) -> DataFrame:
    """Applies a SQL predicate, then projects."""
    return df.where(F.expr(predicate)).select(*cols)


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows missing a value in ``column`` (an empty string is not missing)."""
    return df.where(F.col(column).isNull())


def reorder_columns(df: DataFrame, *front: str) -> DataFrame:
    """Named columns first (unknown names ignored), the rest sorted by name."""
    present = [c for c in front if c in df.columns]
    rest = sorted((c for c in df.columns if c not in present), key=lambda s: s.encode("utf-8"))
    return df.select(*present, *rest)


def _anchor_cover(df: DataFrame, spec: EventSpec, before: int, after: int) -> DataFrame:
    """(session, covered index, anchor index) for every marker row.

    Each anchor ``a`` covers the ``before + after`` index values of the
    half-open window ``[a - before, a + after)``; expanding anchors this way
    turns the band condition into an equi-join on (session, index).
    """
    anchors = (
        df.where((F.col(spec.event) == spec.marker) & F.col(spec.index).isNotNull())
        .select(spec.session, F.col(spec.index).alias("_anchor"))
        .distinct()
    )
    offsets = F.sequence(F.lit(-before), F.lit(after - 1)) if before + after > 0 else F.array()
    return anchors.select(spec.session, "_anchor", F.explode(offsets).alias("_offset")).select(
        spec.session, "_anchor", (F.col("_anchor") + F.col("_offset")).cast("int").alias("_covered")
    )


def index_neighbourhood(df: DataFrame, spec: EventSpec, before: int = 3, after: int | None = None) -> DataFrame:
    """Rows whose index lies in ``[a - before, a + after)`` of any marker ``a`` of their session.

    Markers are few, so their ranges are sent to all rows; beyond ``BROADCAST_MARKERS`` the rows are shuffled.
    """
    after = before if after is None else after
    block = lambda index: F.floor(index / F.lit(INDEX_BLOCK))
    marker = F.col(spec.index).cast("bigint")
    ranges = (
        df.where((F.col(spec.event) == spec.marker) & F.col(spec.session).isNotNull() & F.col(spec.index).isNotNull())
        .select(F.col(spec.session).alias("_session"), (marker - before).alias("_low"), (marker + after - 1).alias("_high")).distinct()
        .withColumn("_block", F.explode(F.sequence(block(F.col("_low")), block(F.col("_high")))))
    )
    if ranges.count() <= BROADCAST_MARKERS:
        ranges = F.broadcast(ranges)
    index = F.col(spec.index)
    inside = (F.col(spec.session) == F.col("_session")) & (block(index) == F.col("_block")) & index.between(F.col("_low"), F.col("_high"))
    return df.join(ranges, inside, "left_semi")


def event_context(df: DataFrame, spec: EventSpec, before: int = 1, after: int = 5) -> DataFrame:
    """Distinct (session, order keys) of rows near a marker, with how many anchors cover them."""
    cover = (
        _anchor_cover(df, spec, before, after)
        .groupBy(spec.session, F.col("_covered").alias(spec.index))
        .agg(F.count_distinct("_anchor").alias("anchors"))
    )
    keys = list(spec.order_and_key)
    return df.select(*keys).join(cover, [spec.session, spec.index]).select(*keys, "anchors").distinct()


def context_by_group(df: DataFrame, spec: EventSpec, before: int = 1, after: int = 5) -> DataFrame:
    """Distinct rows near each change of the level group, with that change.

    Rows without a group don't take part in changes, but can lie near one.  The rows before a change are
    counted back from the last row of the old group, so a jump of the index between chapters hides nothing.
    """
    known = df.where(F.col(spec.group).isNotNull() & F.col(spec.session).isNotNull())
    last, index = F.col(PREV), F.col(spec.index)
    changes = with_neighbours(known, spec).where(last.getField(spec.group) != F.col(spec.group))
    near = F.array(*(last.getField(spec.index) - k for k in range(before)), *(index + k for k in range(after)))
    covered = changes.select(
        spec.session, index.alias("boundary_index"), last.getField(spec.group).alias("from_level_group"), F.col(spec.group).alias("to_level_group"), F.explode(near).alias(spec.index)
    ).distinct()
    rows = df.select(*spec.order_and_key)
    return rows.join(covered, [spec.session, spec.index]).select("boundary_index", "from_level_group", "to_level_group", *spec.order_and_key).distinct()


# ------------------------------------------------------------------ counts


def count_sessions(df: DataFrame, key: str = "session_id") -> DataFrame:
    """One row: exact distinct non-null sessions, and stored rows."""
    return df.agg(F.count_distinct(key).alias("sessions"), F.count(F.lit(1)).alias("events"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column``; null is a group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def event_frequency(df: DataFrame, spec: EventSpec) -> DataFrame:
    """Event types from rarest to commonest, ties by name, ranked 1..n.

    The ranking window runs over one row per event type, a small table.
    """
    counts = value_counts(df, spec.event)
    w = Window.orderBy(F.col("rows").asc(), F.col(spec.event).asc_nulls_first())
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), spec.event, "rows")


def representative_text(df: DataFrame, spec: EventSpec, event: str = "observation_click",
                        keys: tuple[str, ...] = ("level_group", "fqid")) -> DataFrame:
    """Per group among one event type: the smallest non-null text, and the row count.

    ``min`` picks the same text whatever the row order, unlike ``first``.
    """
    return (
        df.where(F.col(spec.event) == event)
        .groupBy(*keys)
        .agg(F.min(spec.text).alias("text"), F.count(F.lit(1)).alias("rows"))
    )


def event_crosstab(df: DataFrame, row: str, column: str, values: list[str]) -> DataFrame:
    """Counts of ``row`` by ``column`` for a fixed value list; an absent pair is null."""
    return df.groupBy(row).pivot(column, values).agg(F.count(F.lit(1)))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys stored more than once, with how many distinct full rows they hold.

    Rows are grouped by key and row digest, so the shuffle carries the key and
    32 bytes per row rather than the whole row; identical rows collapse in a
    map-side partial aggregate first.
    """
    per_row = df.groupBy(*keys, row_digest(df).alias("_digest")).agg(
        F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def union_events(*dfs: DataFrame) -> DataFrame:
    """Merges slices by column name and removes identical rows (null equals null).

    Few rows are identical, so a long log is dealt out first: tasks next to the scan would
    keep nearly all rows of a file in memory.
    """
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    # Equal floating-point numbers, such as 0 and -0, can differ in their bits.
    return spread(out, *(c for c, kind in out.dtypes if kind in ("bigint", "int", "string"))).distinct()


def preview(df: DataFrame, order: list[Column], n: int, pos: str = "pos") -> DataFrame:
    """The first ``n`` rows under a total order, numbered 1..n (a top-n report)."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(pos), *df.columns)
