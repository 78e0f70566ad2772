"""Splits, samples, partition independence and stage storage."""

import os
from dataclasses import replace

from pyspark.sql import functions as F

from playtrace import storage
from playtrace.operators import features as feat
from playtrace.operators import sessions as ses
from playtrace.plans import feature_jobs
from playtrace.sources import tables
from playtrace.spec import GAME
from tests.conftest import data_dir


def test_split_is_disjoint_and_complete(spark):
    events = tables.events(spark, data_dir("sf0.01"))
    train, test = ses.split_by_session(events, 0.8, seed=1)
    train_ids = {r[0] for r in train.select("session_id").distinct().collect()}
    test_ids = {r[0] for r in test.select("session_id").distinct().collect()}
    all_ids = {r[0] for r in events.select("session_id").distinct().where("session_id IS NOT NULL").collect()}
    assert not train_ids & test_ids
    assert train_ids | test_ids == all_ids
    assert train.count() + test.count() == events.where("session_id IS NOT NULL").count()


def test_larger_sample_is_a_superset(spark):
    events = tables.events(spark, data_dir("sf0.01"))
    small = {r[0] for r in ses.sample_sessions(events, 0.2).collect()}
    large = {r[0] for r in ses.sample_sessions(events, 0.6).collect()}
    assert small <= large and len(large) > len(small)


def test_features_do_not_depend_on_partitioning(spark):
    events = tables.events(spark, data_dir("odd"))
    one = feat.session_features(events.coalesce(1), GAME, require_markers=3)
    many = feat.session_features(events.repartition(13), GAME, require_markers=3)
    rounded = lambda df: sorted(
        tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()
    )
    assert rounded(one) == rounded(many)


def test_invalid_sessions_are_dropped_before_any_window(spark):
    events = tables.events(spark, data_dir("sf0.001"))
    plan = feat.session_features(events, GAME, require_markers=3)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "ObjectHashAggregate" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stage_is_written_once_and_reused(spark):
    base = storage.stage_path(spark, "unit_stage", data_dir("sf0.001"), ("game_log",), "p")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    first = storage.materialize(spark, base, build)
    second = storage.materialize(spark, base, build)
    assert len(calls) == 1
    assert sorted(r[0] for r in first.collect()) == sorted(r[0] for r in second.collect()) == list(range(5))
    attempts = [d for d in storage.list_subdirs(spark, base) if d.startswith("attempt-")]
    assert len(attempts) == 1


def test_crashed_attempt_is_left_alone_and_ignored(spark):
    base = storage.stage_path(spark, "unit_crash", data_dir("sf0.001"), ())
    crashed = storage.new_attempt(base)
    os.makedirs(crashed.removeprefix("file:"))
    with open(os.path.join(crashed.removeprefix("file:"), "part-0.parquet"), "w") as f:
        f.write("half written")
    out = storage.materialize(spark, base, lambda: spark.range(3))
    assert out.count() == 3
    assert os.path.exists(os.path.join(crashed.removeprefix("file:"), "part-0.parquet"))


def test_stored_features_are_reused_by_a_rerun(spark):
    root = data_dir("sf0.001")
    a = feature_jobs.build_session_features(spark, root)
    b = feature_jobs.build_session_features(spark, root)
    assert a.inputFiles() == b.inputFiles()


def test_unusable_and_repeated_answer_keys_are_reported(spark):
    from playtrace.operators import labels as lab

    answers = spark.createDataFrame(
        # Invented answer keys, some deliberately malformed.
        [("20090312431273200_q1", 1), ("20090312431273200_q1", 0), ("20090312431273200_Q2", 1),
         (" 20090312431273200_q3", 1), ("20090312431273200_q19", 1), ("20090312431273200_q04", 1),
         ("x_q5", 1), ("20090312431273201_q18", None), ("20090312431273201_q2", 0)],
        "session_id string, correct int",
    )
    wide = {r["session_id"]: r for r in lab.label_matrix(answers).collect()}
    assert set(wide) == {20090312431273200, 20090312431273201}
    assert wide[20090312431273200]["q1"] == 1 and wide[20090312431273200]["q2"] is None
    assert wide[20090312431273201]["q18"] is None and wide[20090312431273201]["q2"] == 0
    bad = {r[0] for r in lab.unusable_keys(answers).collect()}
    assert bad == {"20090312431273200_Q2", " 20090312431273200_q3", "20090312431273200_q19",
                   "20090312431273200_q04", "x_q5"}
    repeated = lab.duplicate_answer_keys(answers).where(F.col("rows") > 1).collect()
    assert [(r["session_id"], r["values"]) for r in repeated] == [("20090312431273200_q1", 2)]


def test_invalid_sessions_are_removed_by_an_anti_join(spark):
    events = tables.events(spark, data_dir("sf0.01"))
    lost = events.where("session_id is not null").limit(5).withColumn("session_id", F.lit(None).cast("bigint"))
    kept = ses.drop_invalid_sessions(events.union(lost), GAME)
    assert "LeftAnti" in kept._jdf.queryExecution().executedPlan().toString()
    valid = ses.keep_sessions(events, ses.valid_sessions(events, GAME))
    assert kept.exceptAll(valid).isEmpty() and valid.exceptAll(kept).isEmpty()


def test_stages_follow_their_tables_and_rules(spark, tmp_path):
    """A table rewritten at the same size, and a changed counter rule, give fresh results."""
    root = str(tmp_path)
    answers = "session_id string, correct int"
    for value in (0, 1):
        # Invented answers.
        spark.createDataFrame([(f"20090312431273200_q{q}", value) for q in (1, 2)], answers).coalesce(1) \
            .write.mode("overwrite").parquet(f"{root}/game_answers.parquet")
        assert feature_jobs.build_label_matrix(spark, root).first()["q1"] == value

    log = data_dir("sf0.001")
    first = feature_jobs.session_features_table(spark, log, GAME)
    other = replace(GAME, counters=tuple(replace(c, values=("none",)) if c.name == "optional_observations" else c for c in GAME.counters))
    changed = feature_jobs.session_features_table(spark, log, other)
    total = lambda df: df.agg(F.sum("optional_observations")).first()[0]
    assert total(first) > 0 == total(changed)


def test_split_stores_both_sets_without_sorting_the_log(spark, monkeypatch):
    """A write that is partitioned by the set sorts all rows by it."""
    root, written, write = data_dir("sf0.001"), {}, storage.write_parquet

    def watched(df, path, partition_by=(), mode="errorifexists"):
        written[path.rsplit("/", 1)[-1]] = (path, partition_by)
        write(df, path, partition_by, mode)

    monkeypatch.setattr(storage, "write_parquet", watched)
    split = {r["session_id"]: r["split"] for r in feature_jobs.split_sessions(spark, root, train_fraction=0.6, seed=3).collect()}
    assert {name: by for name, (_, by) in written.items()} == {"split=train": (), "split=test": ()}
    stored = spark.read.parquet(written["split=train"][0].rsplit("/", 1)[0])
    assert {(r["session_id"], r["split"]) for r in stored.select("session_id", "split").distinct().collect()} == set(split.items())
    assert stored.count() == ses.drop_invalid_sessions(tables.events(spark, root), GAME).count()


def test_quality_report_shuffles_rows_before_it_groups_them(spark):
    from playtrace.plans import log_jobs

    plan = log_jobs.session_quality_report(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString().split("\n")
    digests = [k for k, line in enumerate(plan) if "Exchange hashpartitioning" in line and "_digest" in line]
    assert digests and all("Aggregate" not in plan[k + 1] for k in digests)
