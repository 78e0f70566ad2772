"""Mend defective sessions instead of discarding them.

Missing level groups follow from the level, the clock never runs backwards,
repeated rows count once, and of replayed markers only the first of each chapter
stays.  Sessions are cut into slices (see ``sequence``); a small summary per slice
carries the latest time and the first markers, so rows cross the network once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.operators.sequence import CHUNK, SLICE, chunk_of
from playtrace.spec import CHAPTERS, EventSpec

FIRST = {chapter: f"_first_{k}" for k, chapter in enumerate(CHAPTERS)}


def known_group(spec: EventSpec, level: str = "level") -> Column:
    """The level group, taken from the level where it is missing; null if that is in no chapter."""
    ranges = {chapter: tuple(map(int, chapter.split("-"))) for chapter in CHAPTERS}
    return F.coalesce(spec.group, *(F.when(F.col(level).between(*limits), chapter) for chapter, limits in ranges.items()))


def _slices(events: DataFrame, spec: EventSpec) -> tuple[DataFrame, DataFrame]:
    """The rows with their level group and slice, and each slice's latest time and first marker index per chapter."""
    rows = events.where(F.col(spec.session).isNotNull()).withColumns({spec.group: known_group(spec), CHUNK: chunk_of(spec)})
    marker = F.col(spec.event) == spec.marker
    firsts = (F.min(F.when(marker & (F.col(spec.group) == chapter), F.col(spec.index))).alias(name) for chapter, name in FIRST.items())
    latest = F.max(F.when(F.col(spec.index).isNotNull(), F.col(spec.time))).alias("_latest")
    return rows, rows.groupBy(spec.session, CHUNK).agg(latest, *firsts)


def unmendable_sessions(events: DataFrame, spec: EventSpec) -> DataFrame:
    """Sessions that lack the marker of a chapter, with those chapters."""
    _, slices = _slices(events, spec)
    sessions = slices.groupBy(spec.session).agg(*(F.min(name).alias(name) for name in FIRST.values()))
    missing = F.array_compact(F.array(*(F.when(F.col(name).isNull(), chapter) for chapter, name in FIRST.items())))
    return sessions.select(spec.session, missing.alias("missing")).where(F.size("missing") > 0)


def repair_events(events: DataFrame, spec: EventSpec) -> DataFrame:
    """The mended rows of all sessions that have a marker in every chapter; mending them again changes nothing.

    A row's time becomes the latest one among itself and the session's rows with a smaller index.
    """
    rows, slices = _slices(events, spec)
    session = Window.partitionBy(spec.session)
    earlier = session.orderBy(F.asc_nulls_first(CHUNK)).rowsBetween(Window.unboundedPreceding, -1)
    firsts = (F.min(name).over(session).alias(name) for name in FIRST.values())
    bounds = slices.select(F.struct(spec.session, CHUNK).alias(SLICE), F.max("_latest").over(earlier).alias("_before"), *firsts).dropna(subset=list(FIRST.values()))
    joined = rows.withColumn(SLICE, F.struct(spec.session, CHUNK)).join(bounds, SLICE)

    smaller = Window.partitionBy(SLICE).orderBy(spec.index).rangeBetween(Window.unboundedPreceding, -1)
    before = F.max(F.when(F.col(spec.index).isNotNull(), F.col(spec.time))).over(smaller)
    # With the slice among the columns, repeated rows are found where they lie.
    mended = joined.withColumn(spec.time, F.greatest(spec.time, "_before", before)).select(SLICE, *FIRST.values(), *events.columns).distinct()

    marker = F.col(spec.event) == spec.marker
    whole = F.struct(*events.columns)
    first_here = F.min(F.when(marker, whole)).over(Window.partitionBy(SLICE, spec.group))
    first_index = F.coalesce(*(F.when(F.col(spec.group) == chapter, F.col(name)) for chapter, name in FIRST.items()))
    stays = ~marker | F.coalesce((F.col(spec.index) == first_index) & (whole == F.col("_first_here")), F.lit(False))
    return mended.withColumn("_first_here", first_here).where(stays).select(*events.columns)
