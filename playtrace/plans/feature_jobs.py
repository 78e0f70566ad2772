"""Jobs from the raw event log to cleaned logs, splits, features and model input.

Each job takes the Spark session and the folder holding the source tables, and
returns a DataFrame.  Jobs that store a stage write it under the session's
checkpoint folder (see :mod:`playtrace.storage`), keyed by the source folder
and the job's parameters; when that stage is already complete, a rerun reads it
instead of recomputing it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace import storage
from playtrace.operators import features as feat
from playtrace.operators import labels as lab
from playtrace.operators import repair
from playtrace.operators import sessions as ses
from playtrace.operators.drift import distribution_distance
from playtrace.plans import encoding
from playtrace.sources import tables
from playtrace.spec import GAME, LABEL_COLUMNS, EventSpec

ENCODER_VERSION = "v1"


LOG, TEST_LOG, ANSWERS = ("game_log",), ("game_log_test",), ("game_answers",)


def clean_event_log(spark: SparkSession, root: str, spec: EventSpec = GAME) -> DataFrame:
    """Removes sessions whose checkpoint count is not the expected one.

    Writes the removed sessions with their counts, then the cleaned log.
    """
    events = tables.events(spark, root)
    removed_path = storage.stage_path(spark, "removed_sessions", root, LOG, spec)
    storage.materialize(spark, removed_path, lambda: ses.checkpoint_violations(events, spec))
    path = storage.stage_path(spark, "clean_log", root, LOG, spec)
    return storage.materialize(spark, path, lambda: ses.drop_invalid_sessions(events, spec))


def repair_event_log(spark: SparkSession, root: str, spec: EventSpec = GAME) -> DataFrame:
    """Mends defective sessions and stores the mended log.

    Also stores the sessions that can't be mended, with the chapters whose checkpoint they lack.
    """
    events = tables.events(spark, root)
    storage.materialize(spark, storage.stage_path(spark, "unmendable_sessions", root, LOG, spec), lambda: repair.unmendable_sessions(events, spec))
    return storage.materialize(spark, storage.stage_path(spark, "mended_log", root, LOG, spec), lambda: repair.repair_events(events, spec))


def split_sessions(spark: SparkSession, root: str, spec: EventSpec = GAME,
                   train_fraction: float = 0.8, seed: int = 1) -> DataFrame:
    """Assigns every valid session to 'train' or 'test' by a stable hash bucket.

    Also writes the cleaned events as two Parquet sets (``split=train`` and
    ``split=test``), each in a write of its own: one write of both would sort all
    rows by their set first.
    """
    events = tables.events(spark, root)
    path = storage.stage_path(spark, "split_events", root, LOG, spec, train_fraction, seed)
    if storage.finished_attempt(spark, path, marker=storage.DONE_MARKER) is None:
        attempt = storage.new_attempt(path)
        sets = ses.split_by_session(ses.drop_invalid_sessions(events, spec), train_fraction, seed, spec.session)
        for name, rows in zip(("train", "test"), sets):
            storage.write_parquet(rows, f"{attempt}/split={name}")
        storage.mark_done(spark, attempt)
    return ses.split_sessions(ses.valid_sessions(events, spec), train_fraction, seed)


def session_features_table(spark: SparkSession, root: str, spec: EventSpec = GAME) -> DataFrame:
    """The stored feature table of valid game-log sessions (built on first use)."""
    path = storage.stage_path(spark, "session_features", root, LOG, spec)
    events = tables.events(spark, root)
    return storage.materialize(
        spark, path,
        lambda: feat.session_features(events, spec, require_markers=spec.expected_markers),
    )


def build_session_features(spark: SparkSession, root: str) -> DataFrame:
    """One behaviour-feature row per valid session (stored as Parquet)."""
    return session_features_table(spark, root)


def test_session_features(spark: SparkSession, root: str, spec: EventSpec = GAME) -> DataFrame:
    """Features of every held-out play-through, with no checkpoint filter."""
    events = tables.test_events(spark, root)
    path = storage.stage_path(spark, "test_session_features", root, TEST_LOG, spec)
    return storage.materialize(spark, path, lambda: feat.session_features(events, spec))


def chapter_features(spark: SparkSession, root: str, spec: EventSpec = GAME) -> DataFrame:
    """One behaviour-feature row per valid session and chapter (level group).

    Questions are asked at the end of each chapter; features of one chapter
    carry no information from later play, unlike the whole-session features.
    """
    events = tables.events(spark, root)
    return feat.chapter_features(events, spec, require_markers=spec.expected_markers)


def segment_summary(spark: SparkSession, root: str, spec: EventSpec = GAME) -> DataFrame:
    """First-level summary of valid sessions by session, event type and level group."""
    events = tables.events(spark, root)
    return feat.segment_summary(events, spec, require_markers=spec.expected_markers)


def session_segment_features(spark: SparkSession, root: str, spec: EventSpec = GAME) -> DataFrame:
    """The segment summary with each segment's distinct dialogue lines."""
    return feat.segment_summary(tables.events(spark, root), spec, require_markers=spec.expected_markers, with_texts=True)


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Distance between training and test sessions in each behaviour feature."""
    train, test = session_features_table(spark, root), test_session_features(spark, root)
    numeric = [c for c in feat.SESSION_FEATURE_COLUMNS if c in encoding.RAW_SLOTS]
    found = distribution_distance(train, test, numeric, [encoding.CATEGORY])
    return found.withColumnsRenamed({"n_left": "train_sessions", "n_right": "test_sessions"})


def label_matrix_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored wide label matrix, with its unusable-key and repeated-key reports."""
    answers = tables.answers(spark, root)
    storage.materialize(spark, storage.stage_path(spark, "unusable_answer_keys", root, ANSWERS),
                        lambda: lab.unusable_keys(answers))
    storage.materialize(spark, storage.stage_path(spark, "repeated_answer_keys", root, ANSWERS),
                        lambda: lab.duplicate_answer_keys(answers))
    return storage.materialize(spark, storage.stage_path(spark, "label_matrix", root, ANSWERS),
                               lambda: lab.label_matrix(answers))


def build_label_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One row per session with a usable answer key, and columns q1..q18."""
    return label_matrix_table(spark, root)


def _model_input_paths(spark: SparkSession, root: str, tag: str, *params) -> tuple[str, str]:
    base = storage.stage_path(spark, "model_input", root, LOG + ANSWERS, tag, ENCODER_VERSION, *params)
    return f"{base}/rows", f"{base}/encoder"


def fitted_encoder(spark: SparkSession, base: str, train_slots: DataFrame,
                   keep_unseen: bool) -> PipelineModel:
    """The saved encoder under ``base``, fitted on ``train_slots`` and saved if absent."""
    done = storage.finished_attempt(spark, base, marker=storage.DONE_MARKER)
    if done is not None:
        return PipelineModel.load(done)
    encoder = encoding.fit_encoder(train_slots, keep_unseen)
    path = storage.new_attempt(base)
    encoder.write().save(path)
    storage.mark_done(spark, path)
    return encoder


def model_input_table(spark: SparkSession, root: str, train_fraction: float = 0.8,
                      seed: int = 1, keep_unseen: bool = False) -> DataFrame:
    """17-slot model rows of valid sessions with split and answers (stored, reused).

    The encoder is fitted on training rows only and saved beside the rows, so
    a restart reuses both and yields the same rows.
    """
    rows_path, enc_path = _model_input_paths(spark, root, "split", train_fraction, seed, keep_unseen)

    def build() -> DataFrame:
        feats = session_features_table(spark, root)
        labels = label_matrix_table(spark, root)
        split = ses.split_sessions(feats.select("session_id"), train_fraction, seed) \
            .select("session_id", "split")
        slots = encoding.slot_frame(feats).join(split, "session_id")
        encoder = fitted_encoder(spark, enc_path, slots.where(F.col("split") == "train"),
                                 keep_unseen)
        encoded = encoding.encode(encoder, slots, extra=("split",))
        return ses.attach_labels(encoded, labels).select(
            "session_id", "split", *encoding.SLOTS, *LABEL_COLUMNS
        )

    return storage.materialize(spark, rows_path, build)


def build_model_input(spark: SparkSession, root: str) -> DataFrame:
    """Valid sessions as 17 scaled and encoded slots, with split and answers."""
    return model_input_table(spark, root)
