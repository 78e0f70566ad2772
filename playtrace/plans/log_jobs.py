"""Jobs that explore and audit the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace import storage
from playtrace.operators import behaviour as beh
from playtrace.operators import durations as dur
from playtrace.operators import explore as ex
from playtrace.operators import quality as qual
from playtrace.operators import sequence as seq
from playtrace.operators import sessions as ses
from playtrace.plans.ingest_jobs import parsed_train_events
from playtrace.sources import tables
from playtrace.spec import CHAPTERS, EVENT_COLUMNS, GAME

# The kiosk play-through: a session that never ends and holds a large share of rows.
KIOSK_SESSION = 21030415009999999
CROSSTAB_SUBTYPES = ["basic", "undefined", "open", "close", "prev", "next"]
ORDER_KEYS = ["session_id", "index", "elapsed_time", "event_name", "level_group"]


def _events(spark: SparkSession, root: str) -> DataFrame:
    return tables.events(spark, root)


def count_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct sessions, and of stored rows."""
    return ex.count_sessions(_events(spark, root))


def distinct_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The set of session ids present in the log."""
    return ses.distinct_sessions(_events(spark, root))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per level group, null being its own group."""
    return ex.value_counts(_events(spark, root), "level_group")


def event_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Event types from rarest to commonest."""
    return ex.event_frequency(_events(spark, root), GAME)


def representative_text(spark: SparkSession, root: str) -> DataFrame:
    """One dialogue text per (level group, object) among observation clicks."""
    return ex.representative_text(_events(spark, root), GAME)


def event_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Event type by subtype, for the fixed subtype list."""
    return ex.event_crosstab(_events(spark, root), "event_name", "name", CROSSTAB_SUBTYPES)


def session_head(spark: SparkSession, root: str) -> DataFrame:
    """Opening events (index below 5) of every session."""
    cols = ["session_id", "index", "elapsed_time", "event_name", "name", "level_group"]
    return ex.session_head(_events(spark, root), GAME, cols, n=5)


def filter_session(spark: SparkSession, root: str) -> DataFrame:
    """Every row, tagged with whether it belongs to the kiosk session."""
    return ex.filter_session(_events(spark, root), KIOSK_SESSION, GAME, tag="kept")


def filter_event_types(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoint, notebook and observation clicks."""
    return ex.filter_event_types(_events(spark, root), GAME, "checkpoint", "notebook_click",
                                 "observation_click")


def filter_where(spark: SparkSession, root: str) -> DataFrame:
    """The curator's lines in the museum archive."""
    return ex.filter_where(
        _events(spark, root),
        "event_name = 'person_click' AND fqid = 'curator' AND room_fqid = 'museum.archive'",
        ["session_id", "index", "text", "text_fqid", "level_group"],
    )


def null_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose level group is missing."""
    return ex.null_rows(_events(spark, root), "level_group")


def reorder_columns(spark: SparkSession, root: str) -> DataFrame:
    """The log with its key columns first and the rest sorted by name."""
    return ex.reorder_columns(_events(spark, root), "session_id", "index", "elapsed_time",
                              "not_a_column")


def index_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    """Rows within [a-3, a+3) of a checkpoint index a of their session."""
    return ex.index_neighbourhood(_events(spark, root), GAME, before=3, after=3)


def event_context(spark: SparkSession, root: str) -> DataFrame:
    """Rows within [a-1, a+5) of a checkpoint, once each, with their anchor count."""
    return ex.event_context(_events(spark, root), GAME, before=1, after=5)


def event_context_by_level_group(spark: SparkSession, root: str) -> DataFrame:
    """The last row before each change of level group and the rows within 5 index steps after it."""
    return ex.context_by_group(_events(spark, root), GAME, before=1, after=5)


def preview_events(spark: SparkSession, root: str) -> DataFrame:
    """The first 10 rows in session order."""
    keys = _events(spark, root).select(*ORDER_KEYS)
    return ex.preview(keys, [F.col(c).asc_nulls_first() for c in ORDER_KEYS], 10)


def duplicate_event_keys(spark: SparkSession, root: str) -> DataFrame:
    """(session, index) pairs stored more than once."""
    return ex.duplicate_keys(_events(spark, root), ["session_id", "index"])


def sample_sessions(spark: SparkSession, root: str) -> DataFrame:
    """A 1% hash-bucket sample of sessions."""
    return ses.sample_sessions(_events(spark, root), 0.01, seed=1)


def sampled_session_events(spark: SparkSession, root: str) -> DataFrame:
    """All events of a 10% hash-bucket sample of sessions."""
    return ses.sampled_events(_events(spark, root), 0.10, seed=1)


def exclude_scored_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Events of sessions that no stored model scored."""
    scored = tables.scores(spark, root).select("session_id").distinct()
    return ses.exclude_sessions(_events(spark, root), scored)


def checkpoint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Sessions whose checkpoint count is not 3."""
    return ses.checkpoint_violations(_events(spark, root), GAME)


def union_events(spark: SparkSession, root: str) -> DataFrame:
    """The log merged with the events parsed from the raw CSV lines, identical rows once."""
    csv_rows = parsed_train_events(spark, root).select(*EVENT_COLUMNS)
    return ex.union_events(_events(spark, root), csv_rows)


# ------------------------------------------------------------------ order


def event_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Time since the previous event of the session, raw and clamped."""
    return seq.gap_since_previous(_events(spark, root), GAME)


def gap_to_next(spark: SparkSession, root: str) -> DataFrame:
    """Time to the next event of the session."""
    return seq.gap_to_next(_events(spark, root), GAME)


def gap_within_run(spark: SparkSession, root: str) -> DataFrame:
    """Event duration judged within runs of one event type."""
    return seq.gap_within_run(_events(spark, root), GAME)


def gap_since_same_event(spark: SparkSession, root: str) -> DataFrame:
    """Time since the previous event of the same type in the session."""
    return seq.gap_since_same_event(_events(spark, root), GAME)


def sequence_audit(spark: SparkSession, root: str) -> DataFrame:
    """Backward clock steps, index jumps and repeated indexes per session."""
    return seq.sequence_audit(_events(spark, root), GAME)


def add_row_id(spark: SparkSession, root: str) -> DataFrame:
    """A gap-free zero-based row id over the log in session order."""
    keys = _events(spark, root).select(*ORDER_KEYS)
    return seq.add_row_id(keys, GAME).select("row_id", *ORDER_KEYS)


def session_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One data-quality row per session."""
    return qual.session_quality_report(_events(spark, root), tables.answers(spark, root), GAME)


def script_marker_audit(spark: SparkSession, root: str) -> DataFrame:
    """Exact and near-variant occurrences of each script marker line."""
    return qual.script_marker_audit(_events(spark, root), GAME)


# ------------------------------------------------------------------ behaviour


def room_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Moves, sessions and share of departures for every pair of rooms."""
    return beh.room_transitions(_events(spark, root), GAME)


def level_progress(spark: SparkSession, root: str) -> DataFrame:
    """Where players give up, and how long each game level takes them."""
    return beh.level_progress(_events(spark, root), GAME, last_group=list(CHAPTERS)[-1])


def reading_pace(spark: SparkSession, root: str) -> DataFrame:
    """How long each player stays on dialogue lines, compared with all players."""
    return beh.reading_pace(_events(spark, root), GAME)


# ------------------------------------------------------------------ durations


def session_duration(spark: SparkSession, root: str) -> DataFrame:
    """Play time of every session in ms and hours."""
    return dur.session_duration(_events(spark, root), GAME)


def _stored_durations(spark: SparkSession, root: str) -> DataFrame:
    """One row per session, written once for statistics that read it several times."""
    storage.checkpoint_root(spark)
    return session_duration(spark, root).checkpoint()


def duration_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of session play time in hours."""
    return dur.duration_box_stats(_stored_durations(spark, root))


def duration_outlier_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions whose play time lies outside the box-plot fences."""
    return dur.outlier_sessions(_stored_durations(spark, root))


def duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per 3-hour bin of play time, starting at the minimum."""
    return dur.fixed_width_histogram(_stored_durations(spark, root),
                                     "total_hours", 3.0)


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of session play time in hours (unrounded)."""
    per_session = _events(spark, root).where(F.col("session_id").isNotNull()) \
        .groupBy("session_id").agg((F.max("elapsed_time") / 3.6e6).alias("total_hours"))
    return dur.approx_quantiles(per_session, "total_hours", [i / 10 for i in range(1, 10)])


def approx_session_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact events and approximate distinct sessions per event type.

    A HyperLogLog sketch per event type keeps exact coupon lists while a type
    has few sessions, so small counts come out exact and large ones within
    about 1% (lgConfigK 14).
    """
    ev = _events(spark, root)
    return ev.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id", 14)).alias("sessions_approx"),
    )
