"""Data-quality reports over the log, the answers, stored scores and the template."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.functions.columns import row_digest
from playtrace.operators.labels import usable_answers
from playtrace.operators.sequence import sequence_flags
from playtrace.spec import EventSpec


def session_quality_report(events: DataFrame, answers: DataFrame, spec: EventSpec) -> DataFrame:
    """One row per session: size, repeats, markers, clock and index defects, nulls, answers.

    Three per-session tables are joined on the session id: plain counts, the
    order audit, and whether a usable answer key exists.  Repeated rows are
    found by grouping on (session, row digest): identical rows share a digest,
    so the shuffle carries 32 bytes per row instead of the whole row.  Few rows
    repeat, so they are shuffled before they are grouped: a hash table of a whole
    input file would save nothing.
    """
    per_row = (
        events.where(F.col(spec.session).isNotNull())
        .select(spec.session, spec.event, spec.group, spec.time, row_digest(events).alias("_digest"))
        .repartition(spec.session, "_digest")
        .groupBy(spec.session, "_digest")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max((F.col(spec.event) == spec.marker).cast("int")).alias("_marker"),
            F.max(F.col(spec.group).isNull().cast("int")).alias("_null_group"),
            F.max(spec.time).alias("_time"),
        )
    )
    counts = per_row.groupBy(spec.session).agg(
        F.sum("_n").alias("events"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("_marker") == 1, F.col("_n")).otherwise(0)).alias("checkpoints"),
        F.sum(F.when(F.col("_null_group") == 1, F.col("_n")).otherwise(0)).alias("null_level_groups"),
        F.max("_time").alias("max_elapsed_ms"),
    )
    audit = (
        sequence_flags(events, spec)
        .groupBy(spec.session)
        .agg(F.count_if("_backward").alias("backward_steps"),
             F.count_if("_repeat").alias("repeated_indexes"))
    )
    answered = usable_answers(answers).select("session_id").distinct() \
        .withColumn("_answered", F.lit(True))
    return (
        counts.join(audit, spec.session, "left")
        .join(answered, spec.session, "left")
        .select(
            spec.session,
            F.col("events").cast("bigint"),
            (F.col("events") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
            F.col("checkpoints").cast("bigint"),
            (F.col("checkpoints") == spec.expected_markers).alias("valid"),
            F.coalesce("backward_steps", F.lit(0)).cast("bigint").alias("backward_steps"),
            F.coalesce("repeated_indexes", F.lit(0)).cast("bigint").alias("repeated_indexes"),
            F.col("null_level_groups").cast("bigint"),
            "max_elapsed_ms",
            F.coalesce("_answered", F.lit(False)).alias("answered"),
        )
    )


def _strip_unicode(c):
    # (?U) makes \s match every Unicode white-space character, not just ASCII.
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def script_marker_audit(events: DataFrame, spec: EventSpec) -> DataFrame:
    """Per marker line: rows and sessions with the exact text, and with only a near variant.

    A near variant equals the marker after trimming white space and lower-casing.
    Only rows whose lower-cased text contains a marker (a cheap substring test
    that every exact or near match passes) reach the aggregate, so its distinct
    counts expand a small subset rather than the whole log.
    """
    text = F.col(spec.text)
    lowered = F.lower(text)
    candidate = None
    for marker, _ in spec.script_markers:
        hit = lowered.contains(F.lit(marker.lower()))
        candidate = hit if candidate is None else candidate | hit
    events = events.where(F.lit(False) if candidate is None else candidate) \
        .select(spec.session, spec.text)
    norm = F.lower(_strip_unicode(text))
    aggs, rows = [], []
    for i, (marker, _) in enumerate(spec.script_markers):
        exact = text == F.lit(marker)
        near = (text != F.lit(marker)) & (norm == F.lit(marker.lower()))
        aggs += [
            F.count_if(exact).alias(f"e{i}"),
            F.count_if(near).alias(f"n{i}"),
            F.count_distinct(F.when(exact, F.col(spec.session))).alias(f"es{i}"),
            F.count_distinct(F.when(near, F.col(spec.session))).alias(f"ns{i}"),
        ]
        rows.append(F.struct(
            F.lit(marker).alias("marker"),
            F.col(f"e{i}").cast("bigint").alias("exact_rows"),
            F.col(f"n{i}").cast("bigint").alias("near_rows"),
            F.col(f"es{i}").cast("bigint").alias("exact_sessions"),
            F.col(f"ns{i}").cast("bigint").alias("near_sessions"),
        ))
    return events.agg(*aggs).select(F.inline(F.array(*rows)))


def stored_prediction_audit(scores: DataFrame, n_questions: int = 18) -> DataFrame:
    """Per model: rows, sessions, repeated rows, conflicting keys, missing cells, bad values."""
    per_row = scores.groupBy(*scores.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_cell = (
        scores.groupBy("model_name", "session_id", "question")
        .agg(F.count_distinct("prediction").alias("_preds"))
    )
    cells = per_cell.groupBy("model_name").agg(
        F.count_if(F.col("_preds") > 1).alias("conflicting_keys"),
        F.count_if(F.col("question").between(1, n_questions)).alias("_cells"),
        F.count_distinct("session_id").alias("sessions"),
    )
    pred, prob = F.col("prediction"), F.col("probability")
    bad = ~pred.isin(0.0, 1.0) | (prob.isNotNull() & ((prob < 0) | (prob > 1)))
    rows = per_row.groupBy("model_name").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.coalesce(bad, F.lit(True)), F.col("_n")).otherwise(0)).alias("bad_values"),
    )
    return rows.join(cells, "model_name").select(
        "model_name",
        F.col("rows").cast("bigint"),
        F.col("sessions").cast("bigint"),
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
        F.col("conflicting_keys").cast("bigint"),
        (F.col("sessions") * n_questions - F.col("_cells")).cast("bigint").alias("missing_cells"),
        F.col("bad_values").cast("bigint"),
    )


def template_keys(template: DataFrame) -> DataFrame:
    """Session and question of each '<session>_q<n>' template key (digits before '_')."""
    key = F.col("session_id")
    return template.select(
        F.regexp_extract(key, r"^([0-9]+)_", 1).try_cast("bigint").alias("session"),
        F.regexp_extract(key, r"_q([0-9]+)$", 1).try_cast("int").alias("question"),
    )


def submission_coverage(template: DataFrame, test_events: DataFrame, spec: EventSpec,
                        n_questions: int = 18) -> DataFrame:
    """One row comparing the template's sessions and questions with the test log."""
    keys = template_keys(template)
    per_session = keys.groupBy("session").agg(F.count_distinct("question").alias("_q")) \
        .withColumn("_in_template", F.lit(True))
    logged = test_events.select(F.col(spec.session).alias("session")) \
        .where(F.col("session").isNotNull()).distinct().withColumn("_in_log", F.lit(True))
    both = per_session.join(logged, "session", "full_outer")
    in_t = F.coalesce(F.col("_in_template"), F.lit(False))
    in_l = F.coalesce(F.col("_in_log"), F.lit(False))
    summary = both.agg(
        F.count_if(in_t).alias("template_sessions"),
        F.count_if(in_t & ~in_l).alias("sessions_without_events"),
        F.count_if(in_l & ~in_t).alias("sessions_without_template"),
        F.count_if(in_t & (F.col("_q") < n_questions)).alias("incomplete_sessions"),
    )
    rows = template.agg(F.count(F.lit(1)).alias("template_rows"))
    return rows.withColumn("_k", F.lit(1)).join(
        F.broadcast(summary.withColumn("_k", F.lit(1))), "_k"
    ).select(
        F.col("template_rows").cast("bigint"),
        *[F.col(c).cast("bigint").alias(c) for c in
          ("template_sessions", "sessions_without_events", "sessions_without_template",
           "incomplete_sessions")],
    )
