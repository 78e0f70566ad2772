"""What was known of a session at the end of each chapter.

A game that predicts answers while it is played knows the rows of the current
chapter and the earlier ones only.  Rows can arrive or be indexed out of order, so
leaving out later rows also changes which row comes before another.  One pass over
the log measures every row's gap for each cut-off it counts for; the log is
neither copied nor read once per chapter.

The pass works on slices of a session (see ``sequence.chunk_of``).  A slice's
summary has everything that its own rows tell; ``stitched`` adds the gaps across
slice borders.  Summaries can thus be kept, and renewed one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.operators.features import SESSION_FEATURE_COLUMNS, segment_aggregates, session_rollup
from playtrace.operators.sequence import CHUNK, chunk_of, order_struct, spread
from playtrace.spec import CHAPTERS, EventSpec

SLICE_KEY = ["session_id", CHUNK]
CUTOFF = "cutoff"
# The cut-off that all rows count for, those outside all chapters too.
WHOLE = len(CHAPTERS)
CUTOFFS = range(WHOLE + 1)
# About how many segments and cut-offs a slice's summary is unfolded into.
SEGMENTS = 100


def chapter_number(spec: EventSpec) -> Column:
    """0 for the first chapter and so on; null for rows outside all chapters."""
    number = F.lit(None).cast("int")
    for k, chapter in reversed(list(enumerate(CHAPTERS))):
        number = F.when(F.col(spec.group) == chapter, k).otherwise(number)
    return number


def _gap(before: Column, time: Column, spec: EventSpec) -> Column:
    """Time since the row ``before``, never negative; null if either time is unknown."""
    gap = time - before.getField(spec.time)
    return F.when(gap < 0, F.lit(0).cast("bigint")).otherwise(gap)


def slice_summaries(events: DataFrame, spec: EventSpec) -> DataFrame:
    """One row per session and slice, from that slice's rows alone.

    ``segments`` holds the aggregates per event type and chapter.  ``edges`` has, for each cut-off, the first row
    and the last row that count; the first one's gap is not known yet.  Rows without a session are left out.
    """
    rows = events.where(F.col(spec.session).isNotNull()).withColumns({CHUNK: chunk_of(spec), "_chapter": chapter_number(spec)})
    rows = spread(rows, *SLICE_KEY)
    before = Window.partitionBy(*SLICE_KEY).orderBy(*(F.asc_nulls_first(c) for c in spec.order)).rowsBetween(Window.unboundedPreceding, -1)
    counts = [*(F.col("_chapter") <= k for k in range(WHOLE)), F.lit(True)]
    previous = [F.last(F.when(counts[k], order_struct(spec)), ignorenulls=True).over(before) for k in CUTOFFS]
    gapped = rows.withColumns({f"_gap_{k}": F.when(counts[k], _gap(previous[k], F.col(spec.time), spec)) for k in CUTOFFS}).withColumn("_gap", F.lit(0))
    sums = F.array(*(F.struct(F.sum(f"_gap_{k}").alias("total"), F.count(f"_gap_{k}").alias("gaps")) for k in CUTOFFS)).alias("_gaps")
    edge = lambda pick, k: pick(F.when(counts[k], order_struct(spec)))
    edges = F.array(*(F.struct(edge(F.min, k).alias("first"), edge(F.max, k).alias("last")) for k in CUTOFFS)).alias("_edges")
    segments = gapped.groupBy(*SLICE_KEY, spec.event, spec.group).agg(*segment_aggregates(spec), sums, edges, F.count_if(F.col(spec.event) == spec.marker).alias("_markers"))
    ends = F.array(*(F.struct(F.min(F.col("_edges")[k]["first"]).alias("first"), F.max(F.col("_edges")[k]["last"]).alias("last")) for k in CUTOFFS))
    kept = [c for c in segments.columns if c not in (*SLICE_KEY, "_edges")]
    return segments.groupBy(*SLICE_KEY).agg(F.collect_list(F.struct(*kept)).alias("segments"), ends.alias("edges"), F.sum("_markers").alias("markers"))


def stitched(summaries: DataFrame, spec: EventSpec) -> DataFrame:
    """Segments of whole sessions: one row per session, cut-off, event type and chapter, with ``mean_gap_ms``."""
    earlier = Window.partitionBy("session_id").orderBy(F.asc_nulls_first(CHUNK)).rowsBetween(Window.unboundedPreceding, -1)
    carried = F.array(*(F.last(F.col("edges")[k]["last"], ignorenulls=True).over(earlier) for k in CUTOFFS))
    slices = spread(summaries, "session_id", events_per_row=SEGMENTS).withColumn("_carried", carried)
    parts = slices.select("session_id", "edges", "_carried", F.inline("segments")).withColumn("_chapter", chapter_number(spec))
    cut = parts.select("*", F.explode(F.sequence(F.coalesce("_chapter", F.lit(WHOLE)), F.lit(WHOLE))).alias(CUTOFF))
    # The first row of a slice belongs to one segment, and brings its gap there; a session's first gap is 0.
    first, last = F.col("edges")[F.col(CUTOFF)]["first"], F.col("_carried")[F.col(CUTOFF)]
    here = first[spec.event].eqNullSafe(F.col(spec.event)) & first[spec.group].eqNullSafe(F.col(spec.group))
    across = F.when(here, F.when(last.isNull(), F.lit(0).cast("bigint")).otherwise(_gap(last, first[spec.time], spec)))
    sums = F.col("_gaps")[F.col(CUTOFF)]
    known = cut.withColumns({"_total": F.coalesce(sums["total"], F.lit(0)) + F.coalesce(across, F.lit(0)), "_n": sums["gaps"] + F.when(across.isNotNull(), 1).otherwise(0)})
    largest = ["max_index", "_max_ms", *spec.settings, *(c for c in parts.columns if c.startswith("_says_"))]
    return known.groupBy("session_id", CUTOFF, spec.event, spec.group).agg(
        *(F.max(c).alias(c) for c in largest), *(F.sum(r.name).alias(r.name) for r in spec.counters), F.try_divide(F.sum("_total"), F.sum("_n")).alias("mean_gap_ms")
    )


def features_from(summaries: DataFrame, spec: EventSpec) -> DataFrame:
    """``session_id``, ``cutoff`` and the session features as they were at the end of that chapter, or of all rows."""
    segments = stitched(summaries, spec).withColumn("session_id", F.struct("session_id", CUTOFF))
    rolled = session_rollup(segments, spec).select(*SESSION_FEATURE_COLUMNS)
    return rolled.select("session_id.*", *SESSION_FEATURE_COLUMNS[1:])


def features_by_chapter(events: DataFrame, spec: EventSpec) -> DataFrame:
    """One feature row per session and chapter, from the rows of that chapter and earlier ones, and one from all rows.

    Rows without a chapter count for the last only.  A session whose rows all lie in later chapters has no row for an earlier one.
    """
    return features_from(slice_summaries(events, spec), spec)
