"""Behaviour features: the per-segment summary and its roll-up to sessions.

A *segment* is a session's rows of one event type in one level group.  The
first aggregate summarises segments; the second rolls segments up to one row
per session.  Both are ordinary hash aggregates with map-side partial
aggregation, so a long session only ever moves as a handful of partial rows.
The dialogue script is decided by one ``bool_or`` flag per marker line instead
of collecting every text of a session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrace.functions.columns import MS_PER_HOUR, classify_script
from playtrace.operators.sequence import clamped_gaps
from playtrace.spec import CounterRule, EventSpec

SESSION_FEATURE_COLUMNS = (
    "session_id", "max_index", "inv_hours", "inv_hours_0_4", "inv_hours_5_12",
    "optional_observations", "closed_area_attempts", "notebook_opens", "notebook_page_turns",
    "fullscreen", "hq", "music", "mean_gap_ms_cutscene", "mean_gap_ms_person",
    "mean_gap_ms_navigate", "script_type",
)

# Counters that survive the roll-up to sessions (the others are segment-only).
SESSION_COUNTERS = ("optional_observations", "closed_area_attempts", "notebook_opens",
                    "notebook_page_turns")


def rule_predicate(rule: CounterRule, spec: EventSpec) -> Column:
    """Exact, case-sensitive match of one counter rule; null never matches."""
    v = F.col(rule.column)
    match = v.isin(*rule.values) if rule.values else F.lit(False)
    if rule.contains is not None:
        match = match | v.contains(rule.contains)
    if rule.exclude:
        match = match & ~v.isin(*rule.exclude)
    return F.coalesce((F.col(spec.event) == rule.event) & match, F.lit(False))


def conditional_counts(
    df: DataFrame, keys: list[str], rules: tuple[CounterRule, ...], spec: EventSpec
) -> DataFrame:
    """Rows matching each named rule, per group of ``keys``."""
    return df.groupBy(*keys).agg(*[F.count_if(rule_predicate(r, spec)).alias(r.name) for r in rules])


def _marker_flag(text: str, spec: EventSpec) -> str:
    """Column name of the 'session says this marker line' flag."""
    return f"_says_{[t for t, _ in spec.script_markers].index(text)}"


def segment_aggregates(spec: EventSpec, with_flags: bool = True) -> list[Column]:
    """The per-segment aggregate expressions over rows carrying ``_gap``."""
    aggs = [
        F.max(spec.index).alias("max_index"),
        F.max(F.col(spec.time) / F.lit(MS_PER_HOUR)).alias("max_hours"),
        F.max(spec.time).alias("_max_ms"),
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(rule_predicate(r, spec)).alias(r.name) for r in spec.counters],
        F.avg("_gap").alias("mean_gap_ms"),
        F.avg("hover_duration").alias("mean_hover_ms"),
        *[F.max(s).alias(s) for s in spec.settings],
    ]
    if with_flags:
        aggs += [
            F.bool_or(F.coalesce(F.col(spec.text) == F.lit(text), F.lit(False))).alias(
                _marker_flag(text, spec)
            )
            for text, _ in spec.script_markers
        ]
    return aggs


def segment_table(gapped: DataFrame, spec: EventSpec, with_flags: bool = True) -> DataFrame:
    """One row per (session, event type, level group), null being a group."""
    return gapped.groupBy(spec.session, spec.event, spec.group).agg(
        *segment_aggregates(spec, with_flags)
    )


def segment_summary(
    events: DataFrame, spec: EventSpec, require_markers: int | None = None, with_texts: bool = False
) -> DataFrame:
    """The first-level summary; ``require_markers`` keeps only valid sessions.

    ``with_texts`` adds each segment's distinct texts, sorted by code point.
    """
    gapped = clamped_gaps(events, spec, require_markers=require_markers)
    texts = [F.array_sort(F.collect_set(spec.text)).alias("texts")] if with_texts else []
    seg = gapped.groupBy(spec.session, spec.event, spec.group).agg(*segment_aggregates(spec, with_flags=False), *texts)
    return seg.select(
        spec.session, spec.event, spec.group, "max_index", "max_hours",
        *[r.name for r in spec.counters], "mean_gap_ms", "mean_hover_ms", *spec.settings,
        *(["texts"] if with_texts else []),
    )


def session_rollup(segments: DataFrame, spec: EventSpec) -> DataFrame:
    """Rolls segments up to one feature row per session.

    Inverse play times are the least ``3.6e6 / m`` over segments, ``m`` being
    a segment's largest elapsed time, skipping ``m = 0``; within a level group
    the clock still runs from the session's start.  Mean gaps are the
    unweighted mean of the segment means of one click type.
    """
    inv = F.try_divide(F.lit(MS_PER_HOUR), F.col("_max_ms").cast("double"))
    grp = F.col(spec.group)
    aggs = [
        F.max("max_index").alias("max_index"),
        F.min(inv).alias("inv_hours"),
        *[F.min(F.when(grp == g, inv)).alias(f"inv_hours_{suffix}") for g, suffix in spec.timed_groups],
        *[F.sum(c).alias(c) for c in SESSION_COUNTERS if c in {r.name for r in spec.counters}],
        *[F.max(s).alias(s) for s in spec.settings],
        *[
            F.avg(F.when(F.col(spec.event) == ev, F.col("mean_gap_ms"))).alias(f"mean_gap_ms_{suffix}")
            for ev, suffix in spec.gap_events
        ],
        *[F.bool_or(_marker_flag(t, spec)).alias(_marker_flag(t, spec)) for t, _ in spec.script_markers],
    ]
    rolled = segments.groupBy(spec.session).agg(*aggs)
    flags = {t: F.col(_marker_flag(t, spec)) for t, _ in spec.script_markers}
    script = classify_script(flags, spec.script_markers, spec.script_default)
    return rolled.withColumn("script_type", script).drop(
        *[_marker_flag(t, spec) for t, _ in spec.script_markers]
    )


def session_features(
    events: DataFrame, spec: EventSpec, require_markers: int | None = None
) -> DataFrame:
    """Events to one behaviour-feature row per session.

    With ``require_markers`` (the game uses 3 checkpoints) invalid sessions are
    dropped first, in the join that also stitches the chunk boundaries.
    """
    gapped = clamped_gaps(events, spec, require_markers=require_markers)
    rolled = session_rollup(segment_table(gapped, spec), spec)
    return rolled.select(*SESSION_FEATURE_COLUMNS)


CHAPTER_FEATURE_COLUMNS = (
    "session_id", "level_group", "events", "max_index", "inv_hours", "optional_observations",
    "closed_area_attempts", "notebook_opens", "notebook_page_turns", "mean_gap_ms_cutscene",
    "mean_gap_ms_person", "mean_gap_ms_navigate",
)


def chapter_rollup(segments: DataFrame, spec: EventSpec) -> DataFrame:
    """Rolls segments up to one row per (session, level group).

    The same counters, inverse play time and mean gaps as the session roll-up,
    restricted to one chapter, so a question asked after a chapter can be
    predicted from that chapter's play alone.
    """
    inv = F.try_divide(F.lit(MS_PER_HOUR), F.col("_max_ms").cast("double"))
    return segments.groupBy(spec.session, spec.group).agg(
        F.sum("_rows").alias("events"),
        F.max("max_index").alias("max_index"),
        F.min(inv).alias("inv_hours"),
        *[F.sum(c).alias(c) for c in SESSION_COUNTERS if c in {r.name for r in spec.counters}],
        *[
            F.avg(F.when(F.col(spec.event) == ev, F.col("mean_gap_ms"))).alias(f"mean_gap_ms_{suffix}")
            for ev, suffix in spec.gap_events
        ],
    )


def chapter_features(
    events: DataFrame, spec: EventSpec, require_markers: int | None = None
) -> DataFrame:
    """Events to one behaviour-feature row per session and level group (null a group)."""
    gapped = clamped_gaps(events, spec, require_markers=require_markers)
    return chapter_rollup(segment_table(gapped, spec, with_flags=False), spec).select(
        spec.session, spec.group, *CHAPTER_FEATURE_COLUMNS[2:]
    )
