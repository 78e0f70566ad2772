"""Laws of the jobs on rooms, levels, reading, repair, drift and feature importance."""

import pytest
from pyspark.sql import functions as F

from playtrace.operators import behaviour, repair
from playtrace.operators.drift import distribution_distance
from playtrace.operators.durations import grouped_medians
from playtrace.plans import encoding, feature_jobs, log_jobs, model_jobs, validation_jobs
from playtrace.plans.models import PRESETS
from playtrace.sources import tables
from playtrace.spec import EVENT_SCHEMA, GAME
from tests.compare import diff_rows
from tests.conftest import data_dir


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def log(spark, *rows):
    """A made-up log from the given columns; the others are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in EVENT_SCHEMA.names) for r in rows], EVENT_SCHEMA)


@pytest.mark.parametrize("job", [behaviour.room_transitions, behaviour.reading_pace, lambda df, spec: behaviour.level_progress(df, spec, "13-22"), repair.repair_events])
def test_repeated_rows_and_slices_change_nothing(spark, job):
    events = tables.events(spark, data_dir("odd"))
    want = rows_of(job(events, GAME))
    assert want and not diff_rows(rows_of(job(events.union(events), GAME.with_chunk_span(7))), want)
    assert rows_of(job(events.limit(0), GAME)) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_is_final_and_leaves_three_checkpoints(spark, folder):
    mended = feature_jobs.repair_event_log(spark, data_dir(folder))
    again = repair.repair_events(mended.repartition(5), GAME)
    assert not diff_rows(rows_of(again), rows_of(mended))
    assert {r["n"] for r in mended.groupBy("session_id").agg(F.count_if(F.col("event_name") == "checkpoint").alias("n")).collect()} == {3}
    events = tables.events(spark, data_dir(folder))
    lost = {r["session_id"] for r in repair.unmendable_sessions(events, GAME).collect()}
    kept = {r[0] for r in mended.select("session_id").distinct().collect()}
    assert not lost & kept and lost | kept == {r[0] for r in events.select("session_id").distinct().collect()}


def test_repair_of_a_small_log(spark):
    base = {"session_id": 1, "name": "basic", "room_fqid": "hall"}
    rows = [
        {**base, "index": 0, "elapsed_time": 50, "event_name": "map_click", "level": 3},
        {**base, "index": 5000, "elapsed_time": 20, "event_name": "checkpoint", "level": 4, "level_group": "0-4"},
        {**base, "index": 5001, "elapsed_time": 90, "event_name": "checkpoint", "level": 4, "level_group": "0-4"},
        {**base, "index": 5002, "elapsed_time": 95, "event_name": "checkpoint", "level": 12},
        {**base, "index": 5003, "elapsed_time": 60, "event_name": "checkpoint", "level": 22, "level_group": "13-22"},
        {**base, "index": 5003, "elapsed_time": 61, "event_name": "checkpoint", "level": 22, "level_group": "13-22", "text": "later"},
        {**base, "index": 5004, "elapsed_time": 99, "event_name": "checkpoint", "level": 30},
        {**base, "session_id": 2, "index": 0, "elapsed_time": 1, "event_name": "checkpoint", "level": 1},
    ]
    mended = repair.repair_events(log(spark, *rows), GAME).select("index", "elapsed_time", "level_group", "text")
    assert sorted(rows_of(mended), key=str) == [(0, 50, "0-4", None), (5000, 50, "0-4", None), (5002, 95, "5-12", None), (5003, 95, "13-22", None)]
    assert rows_of(repair.unmendable_sessions(log(spark, *rows), GAME)) == [(2, ["5-12", "13-22"])]


def test_everyone_gives_up_once_or_finishes(spark):
    root = data_dir("sf0.01")
    events = tables.events(spark, root)
    finished = events.where("event_name = 'checkpoint' and level_group = '13-22'").select("session_id").distinct()
    open_ended = events.where("level is not null").select("session_id").distinct().subtract(finished).count()
    assert log_jobs.level_progress(spark, root).agg(F.sum("gave_up")).first()[0] == open_ended


def test_medians_by_group(spark):
    values = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 5.0), ("a", 9.0), ("b", 2.0), ("b", None), ("c", None)], "k string, v double")
    assert sorted(rows_of(grouped_medians(values, ["k"], "v"))) == [("a", 3.0), ("b", 2.0)]


def test_distance_between_distributions(spark):
    schema = "x double, same int, kind string, gone int"
    left = spark.createDataFrame([(1.0, 7, "p", None), (2.0, 7, "p", None), (None, 8, "q", None)], schema)
    right = spark.createDataFrame([(3.0, 7, "q", 1), (4.0, 7, "r", 1), (4.0, 8, None, 1)], schema)
    found = {r[0]: tuple(r)[1:] for r in distribution_distance(left, right, ["x", "same", "gone"], ["kind"]).collect()}
    assert found == {"x": (2, 3, 1.0), "same": (3, 3, 0.0), "gone": (0, 3, None), "kind": (3, 2, pytest.approx(2 / 3))}
    back = {r[0]: r[3] for r in distribution_distance(right, left, ["x", "same", "gone"], ["kind"]).collect()}
    assert back == {name: row[2] for name, row in found.items()}
    nothing = distribution_distance(left.limit(0), right.limit(0), ["x", "same", "gone"], ["kind"])
    assert sorted(rows_of(nothing)) == [(name, 0, 0, None) for name in ("gone", "kind", "same", "x")]


def test_importance_of_features(spark):
    root = data_dir("sf0.1")
    found = validation_jobs.feature_importance(spark, root).collect()
    truth = model_jobs._split_rows(spark, root, "test").drop("features")
    answered = {q: truth.where(F.col(f"q{q}").isNotNull()).count() for q in (1, 9, 18)}
    assert len(found) == 18 * 15 and all(r["sessions"] == answered.get(r["question"], r["sessions"]) for r in found)
    assert all(0 <= r["accuracy"] <= 1 and -1 <= r["importance"] <= 1 for r in found)
    scored = model_jobs.train_forest_models(spark, root).where("question = 9").join(truth.select("session_id", "q9"), "session_id").where("q9 is not null")
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("q9")).cast("int"))).first()[0]
    assert all(r["accuracy"] == pytest.approx(accuracy) for r in found if r["question"] == 9)
    assert any(r["importance"] > 0 for r in found)
    # A feature that never varies tells nothing.
    model = model_jobs.trained_model(spark, root, "random_forest", PRESETS["default"]["random_forest"])
    constant = validation_jobs.permutation_importance(model, truth.withColumns({c: F.lit(1.0) for c in encoding.SLOTS[11:]}), repeats=2)
    assert {r["importance"] for r in constant.where("feature like 'inv_hours%' or feature = 'script_type'").collect()} == {0.0}


@pytest.mark.parametrize("rows_per_block", [10, 100_000])
def test_slots_are_exchanged_among_answered_sessions(spark, rows_per_block):
    rows = model_jobs._split_rows(spark, data_dir("sf0.1"), "test").drop("features").withColumn("f00", F.col("session_id").cast("double"))
    cells = validation_jobs.exchange_slots(rows, 2, rows_per_block).select("question", "repeat", "own.f00", F.col("other.f00").alias("other")).collect()
    for group in {(r["question"], r["repeat"]) for r in cells}:
        own, other = ([r[c] for r in cells if (r["question"], r["repeat"]) == group] for c in ("f00", "other"))
        assert sorted(own) == sorted(other) and own != other
