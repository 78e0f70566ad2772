"""Session features and chapter predictions that follow an event stream.

Features depend on the order of a session's rows, so a late row changes those of
its neighbours.  Sessions are cut into slices, as in the batch jobs.  Spark's state
store keeps the rows of each slice; a micro-batch gets back the slices it added
to, whole, and renews their summaries.  A session's features follow from its
summaries, which are far fewer than its rows.  So a micro-batch costs what it
touches, and the result depends neither on arrival order nor on batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playtrace.operators import progress
from playtrace.operators import sessions as ses
from playtrace.operators.features import SESSION_FEATURE_COLUMNS
from playtrace.operators.sequence import CHUNK, chunk_of
from playtrace.plans.chapter_jobs import chapter_models
from playtrace.plans.feature_jobs import ANSWERS, LOG
from playtrace.spec import EVENT_SCHEMA, GAME, TEST_EVENT_SCHEMA, EventSpec
from playtrace.storage import table_signature
from playtrace.streaming import source

RESULT_SCHEMA = (
    "session_id bigint, max_index int, inv_hours double, inv_hours_0_4 double, "
    "inv_hours_5_12 double, optional_observations bigint, closed_area_attempts bigint, "
    "notebook_opens bigint, notebook_page_turns bigint, fullscreen int, hq int, music int, "
    "mean_gap_ms_cutscene double, mean_gap_ms_person double, mean_gap_ms_navigate double, "
    "script_type string"
)
PREDICTION_SCHEMA = "session_id bigint, question int, prediction int, probability double"


def _grown(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds new rows to a slice's earlier ones, and returns all."""
    rows = [*(state.get[0] if state.exists else []), *(row for batch in batches for row in batch["event"])]
    state.update((rows,))
    yield pd.DataFrame({"event": rows})


def changed_slices(stream: DataFrame, spec: EventSpec = GAME) -> DataFrame:
    """All rows so far of every slice that a micro-batch adds to, each as JSON in the column ``event``.

    Only what features are made of is kept; of texts, the lines that tell a script.
    """
    lines = [text for text, _ in spec.script_markers]
    told = stream.where(F.col(spec.session).isNotNull()).withColumn(spec.text, F.when(F.col(spec.text).isin(lines), F.col(spec.text)))
    columns = dict.fromkeys([spec.session, *spec.order, spec.text, "hover_duration", *spec.settings, *(r.column for r in spec.counters)])
    slices = told.select(spec.session, F.coalesce(chunk_of(spec), F.lit(0)).alias(CHUNK), F.to_json(F.struct(*columns)).alias("event"))
    return slices.groupBy(spec.session, CHUNK).applyInPandasWithState(
        _grown, "event string", "events array<string>", "update", GroupStateTimeout.NoTimeout
    )


def _follow(spark: SparkSession, root: str, table: str, schema, work: str, results: Callable[[DataFrame], DataFrame],
            files_per_batch: int | None, spec: EventSpec) -> None:
    """Keeps ``results`` of the slice summaries of each session that a micro-batch touches."""
    layout = spark.createDataFrame([], EVENT_SCHEMA).schema.simpleString()

    def renew(batch: DataFrame, epoch: int) -> None:
        events = batch.select(F.from_json("event", layout).alias("e")).select("e.*")
        source.keep(progress.slice_summaries(events, spec), f"{work}/summaries", epoch)
        summaries = spark.read.parquet(f"{work}/summaries")
        touched = summaries.where(F.col(source.EPOCH) == epoch).select("session_id").distinct()
        current = source.newest(spark, f"{work}/summaries", progress.SLICE_KEY)
        source.keep(results(ses.keep_sessions(current, touched)), f"{work}/results", epoch)

    stream = source.table_stream(spark, root, table, schema, files_per_batch)
    source.run_available(changed_slices(stream, spec).writeStream.outputMode("update").foreachBatch(renew), f"{work}/checkpoint")


def stream_session_features(spark: SparkSession, root: str, files_per_batch: int | None = None, spec: EventSpec = GAME) -> DataFrame:
    """Streams the game log and returns the features of all sessions that are valid so far."""
    work = source.work_folder(spark, "stream_session_features", root, "game_log", spec)

    def results(summaries: DataFrame) -> DataFrame:
        markers = summaries.groupBy("session_id").agg((F.sum("markers") == spec.expected_markers).alias("valid"))
        features = progress.features_from(summaries, spec).where(F.col(progress.CUTOFF) == progress.WHOLE)
        return features.drop(progress.CUTOFF).join(markers, "session_id")

    _follow(spark, root, "game_log", EVENT_SCHEMA, work, results, files_per_batch, spec)
    return source.newest(spark, f"{work}/results", ["session_id"], f"{RESULT_SCHEMA}, valid boolean").where("valid").select(*SESSION_FEATURE_COLUMNS)


def stream_chapter_predictions(spark: SparkSession, root: str, files_per_batch: int | None = None, spec: EventSpec = GAME) -> DataFrame:
    """Streams unlabelled play-throughs and returns the predicted answers of every chapter finished so far.

    A checkpoint releases the questions of its chapter.  Rows that come later still correct them.
    """
    models = chapter_models(spark, root, only_training=False)
    learnt_from = [table_signature(spark, f"{root.rstrip('/')}/{t}.parquet") for t in LOG + ANSWERS]
    work = source.work_folder(spark, "stream_chapter_predictions", root, "game_log_test", spec, *learnt_from)

    def results(summaries: DataFrame) -> DataFrame:
        ends = summaries.select("session_id", F.inline("segments")).where(F.col(spec.event) == spec.marker)
        released = ends.select("session_id", progress.chapter_number(spec).alias(progress.CUTOFF)).where(F.col(progress.CUTOFF).isNotNull()).distinct()
        scored = models.predict(progress.features_from(summaries, spec).join(released, ["session_id", progress.CUTOFF]))
        return scored.select("session_id", "question", (F.col("probability") > 0.5).cast("int").alias("prediction"), "probability")

    _follow(spark, root, "game_log_test", TEST_EVENT_SCHEMA, work, results, files_per_batch, spec)
    return source.newest(spark, f"{work}/results", ["session_id", "question"], PREDICTION_SCHEMA)
