"""Pipeline stages: chained steps, SQL steps, the savable feature pipeline, stored predictions."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from playtrace import storage
from playtrace.functions.columns import hash_bucket
from playtrace.operators import metrics as met
from playtrace.plans import model_jobs
from playtrace.plans.feature_jobs import model_input_table
from playtrace.plans.stages import chain_steps, feature_pipeline, sql_step
from playtrace.sources import tables
from tests.conftest import data_dir


def test_chain_steps_run_in_order(spark):
    df = spark.range(5)
    stage = chain_steps(lambda d: d.withColumn("x", F.col("id") * 2),
                        (lambda d, k: d.where(F.col("x") > k), 3))
    assert [r["id"] for r in stage.transform(df).orderBy("id").collect()] == [2, 3, 4]


def test_sql_step(spark):
    out = sql_step("SELECT id * 10 AS y FROM __THIS__ WHERE id < 2").transform(spark.range(4))
    assert sorted(r["y"] for r in out.collect()) == [0, 10]


def test_feature_pipeline_reproduces_the_model_input(spark, tmp_path):
    root = data_dir("sf0.01")
    events = tables.events(spark, root)
    train_events = events.where(hash_bucket(F.col("session_id"), 1) < 8000)
    fitted = feature_pipeline().fit(train_events)
    fitted.write().save(str(tmp_path / "pipeline"))
    again = PipelineModel.load(str(tmp_path / "pipeline"))

    got = again.transform(events).select("session_id", vector_to_array("features").alias("v"))
    want = model_input_table(spark, root).select(
        "session_id", F.array(*[F.col(f"f{i:02d}") for i in range(17)]).alias("v"))
    got = {r["session_id"]: r["v"] for r in got.collect()}
    want = {r["session_id"]: r["v"] for r in want.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-9)


def test_stored_predictions_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, 1, 1.0, 0.9), (1, 2, 0.0, 0.2)],
                               "session_id bigint, question int, prediction double, probability double")
    rows = lambda: sorted(tuple(r) for r in model_jobs.load_predictions(spark, str(tmp_path), "m").collect())
    first = model_jobs.store_predictions(df, str(tmp_path), "m")
    assert rows() == sorted(tuple(r) for r in df.collect())
    again = df.withColumn("prediction", 1 - F.col("prediction"))
    assert model_jobs.store_predictions(again, str(tmp_path), "m") != first
    assert rows() == sorted(tuple(r) for r in again.collect())
    os.makedirs(storage.new_attempt(f"{tmp_path}/m"))  # a store that crashed
    assert rows() == sorted(tuple(r) for r in again.collect())


def test_changed_model_settings_are_another_stage():
    from playtrace.plans.models import logistic

    assert model_jobs._settings(logistic(5)) == model_jobs._settings(logistic(5)) != model_jobs._settings(logistic(6))


def test_a_feature_without_any_value_counts_as_zero(spark):
    from playtrace.plans import encoding

    slots = _slot_rows(spark, ["normal", "dry"]).withColumn("f07", F.lit(None).cast("double"))
    rows = encoding.encode(encoding.fit_encoder(slots), slots).collect()
    assert [r["f07"] for r in rows] == [0.0, 0.0]


def test_single_metrics_equal_the_combined_pass(spark):
    sets = spark.createDataFrame(
        # Invented label sets.
        [("m", 1, [1.0], [1.0]), ("m", 2, [2.0, 3.0], [2.0]), ("m", 3, [], [])],
        "model_name string, session_id bigint, label array<double>, prediction array<double>")
    allm = met.multilabel_metrics(sets).first()
    assert met.subset_accuracy(sets).first()["subset_accuracy"] == allm["subset_accuracy"]
    assert met.hamming_loss(sets).first()["hamming_loss"] == allm["hamming_loss"]
    assert met.micro_f1(sets).first()["micro_f1"] == allm["micro_f1"]
    assert met.example_f1(sets).first()["example_f1"] == allm["example_f1"]


def _slot_rows(spark, types):
    """Invented session features: one row per script type, the same numbers for all."""
    from playtrace.plans import encoding

    cols = ", ".join(f"{c} double" for c in encoding.RAW_SLOTS)
    rows = [(i, *[float(i + j) for j in range(len(encoding.RAW_SLOTS))], t) for i, t in enumerate(types)]
    df = spark.createDataFrame(rows, f"session_id bigint, {cols}, script_type string")
    return encoding.slot_frame(df)


def test_unseen_script_type_fails_unless_kept(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from playtrace.plans import encoding

    train = _slot_rows(spark, ["normal", "normal", "dry", "nosnark"])
    scoring = _slot_rows(spark, ["nohumor"])
    strict = encoding.fit_encoder(train)
    with pytest.raises((PySparkException, Py4JJavaError)):
        encoding.encode(strict, scoring).collect()
    kept = encoding.fit_encoder(train, keep_unseen=True)
    row = encoding.encode(kept, scoring).first()
    assert (row["f14"], row["f15"], row["f16"]) == (0.0, 0.0, 0.0)
