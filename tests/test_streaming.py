"""Streams give the batch jobs' results, in any batches and order, after restarts and for rewritten tables."""

import pytest
from pyspark.sql import functions as F

from playtrace.operators.features import session_features
from playtrace.operators.progress import features_by_chapter
from playtrace.plans.chapter_jobs import chapter_models
from playtrace.sources import tables
from playtrace.spec import CHAPTERS, GAME
from playtrace.streaming.counts import stream_event_counts
from playtrace.streaming.features import stream_chapter_predictions, stream_session_features
from tests.conftest import data_dir


def rounded(df):
    return sorted((tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def wanted(log):
    """Counts and features of a whole log."""
    counts = log.groupBy("session_id", "event_name").agg(F.count("*").alias("events"))
    return rounded(counts), rounded(session_features(log.where("session_id is not null"), GAME, require_markers=3))


def streamed(spark, root, files=None):
    counts = stream_event_counts(spark, root, files).select("session_id", "event_name", "events")
    return rounded(counts), rounded(stream_session_features(spark, root, files))


def test_late_rows_restarts_and_rewritten_tables(spark, tmp_path):
    events, root = tables.events(spark, data_dir("sf0.001")), str(tmp_path)
    path = f"{root}/game_log.parquet"
    for part in ("elapsed_time % 3 = 0", "elapsed_time % 3 <> 0 or elapsed_time is null"):
        events.where(part).repartition(3).write.mode("append").parquet(path)
        want = wanted(spark.read.parquet(path))
        assert streamed(spark, root, 2) == want
        assert streamed(spark, root) == want  # nothing new: nothing changes
    events.where("index % 2 = 0").repartition(2).write.mode("overwrite").parquet(path)
    assert streamed(spark, root) == wanted(spark.read.parquet(path))


@pytest.mark.parametrize("folder", ["odd"])
def test_odd_rows(spark, folder):
    root = data_dir(folder)
    assert streamed(spark, root) == wanted(tables.events(spark, root))


def test_chapter_predictions(spark, tmp_path):
    source, root = data_dir("sf0.01"), str(tmp_path)
    for name in ("game_log", "game_answers"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    log = tables.test_events(spark, source)
    ends = log.where("event_name = 'checkpoint'").select("session_id", "level_group").distinct().collect()
    released = {(r[0], q) for r in ends for q in CHAPTERS.get(r[1], ())}
    scored = chapter_models(spark, root, only_training=False).predict(features_by_chapter(log, GAME).where("cutoff < 3"))
    want = {(r["session_id"], r["question"]): (int(r["probability"] > 0.5), r["probability"]) for r in scored.collect()}
    path = f"{root}/game_log_test.parquet"
    for k, part in enumerate(("event_name <> 'checkpoint' and index % 2 = 0", "event_name = 'checkpoint'", "event_name <> 'checkpoint' and index % 2 <> 0")):
        log.where(part).repartition(2).write.mode("append").parquet(path)
        got = stream_chapter_predictions(spark, root, files_per_batch=1)
        rows = {(r["session_id"], r["question"]): (r["prediction"], r["probability"]) for r in got.collect()}
        assert len(rows) == got.count() and rows.keys() == (released if k else set())
    assert rows == {k: (p, pytest.approx(q)) for k, (p, q) in want.items() if k in released}
