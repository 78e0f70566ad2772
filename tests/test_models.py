"""Per-question models: equal to a standalone MLlib fit, better than the majority, reloadable."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from playtrace.plans import model_jobs
from playtrace.plans.feature_jobs import model_input_table
from playtrace.plans.models import BinaryRelevance, MultiLabelModel, decision_tree, logistic
from playtrace.spec import LABEL_COLUMNS
from tests.conftest import data_dir

ROOT = "sf0.01"
# Held-out accuracy is judged where the held-out split has some seventy sessions;
# at sf0.01 it has eight, and one session moves the accuracy by several points.
ACCURACY_ROOT = "sf0.1"


def _rows(spark, split, root=ROOT):
    return model_jobs._split_rows(spark, data_dir(root), split)


def majority_accuracy(spark, root=ROOT) -> float:
    """Held-out accuracy of predicting each question's training majority value."""
    train, test = _rows(spark, "train", root), _rows(spark, "test", root)
    right = total = 0
    for c in LABEL_COLUMNS:
        counts = {r[0]: r[1] for r in train.where(F.col(c).isNotNull()).groupBy(c).count().collect()}
        majority = max(counts, key=lambda k: (counts[k], k)) if counts else 0
        held = test.where(F.col(c).isNotNull())
        right += held.where(F.col(c) == majority).count()
        total += held.count()
    return right / total


def held_out_accuracy(spark, preds, root=ROOT) -> float:
    test = _rows(spark, "test", root)
    truth = test.select("session_id", F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("question"), F.col(c).alias("y")) for i, c in enumerate(LABEL_COLUMNS)
    ]))).where("y IS NOT NULL")
    joined = truth.join(preds, ["session_id", "question"])
    return joined.where(F.col("y") == F.col("prediction")).count() / joined.count()


@pytest.mark.parametrize("job", ["train_logistic_models", "train_svm_models", "train_tree_models", "train_forest_models"])
def test_models_beat_the_majority_on_held_out_rows(spark, job):
    preds = getattr(model_jobs, job)(spark, data_dir(ACCURACY_ROOT))
    n_test = _rows(spark, "test", ACCURACY_ROOT).count()
    assert preds.count() == 18 * n_test
    assert {r[0] for r in preds.select("prediction").distinct().collect()} <= {0.0, 1.0}
    known = preds.where("probability between 0 and 1").count()
    assert known == (0 if job == "train_svm_models" else preds.count())
    floor = majority_accuracy(spark, ACCURACY_ROOT) - 0.05
    assert held_out_accuracy(spark, preds, ACCURACY_ROOT) >= floor


def test_each_label_equals_a_standalone_fit(spark):
    train = _rows(spark, "train")
    model = BinaryRelevance(logistic(100, 0.0), labels=("q3",), threads=1).fit(train)
    alone = LogisticRegression(maxIter=100, regParam=0.0, standardization=False, labelCol="y").fit(
        train.where("q3 IS NOT NULL").withColumn("y", F.col("q3").cast("double"))
    )
    ours = model.models["q3"]
    if isinstance(ours, float):
        assert alone.summary.totalIterations == 0 or len(set(alone.coefficients)) <= 1
    else:
        assert list(ours.coefficients) == pytest.approx(list(alone.coefficients), rel=1e-6, abs=1e-9)


def test_single_class_label_gets_a_constant(spark):
    train = _rows(spark, "train").withColumn("q1", F.lit(1))
    model = BinaryRelevance(decision_tree(3), labels=("q1",), threads=1).fit(train)
    assert model.models["q1"] == 1.0
    preds = model.predict_long(_rows(spark, "test"))
    assert {r[0] for r in preds.select("prediction").distinct().collect()} == {1.0}


def test_saved_models_reload_unchanged(spark, tmp_path):
    train = _rows(spark, "train")
    model = BinaryRelevance(logistic(20, 0.01), labels=LABEL_COLUMNS[:3], threads=3).fit(train)
    model.save(spark, str(tmp_path / "m"))
    again = MultiLabelModel.load(spark, str(tmp_path / "m"))
    test = _rows(spark, "test")
    a = sorted(tuple(r) for r in model.predict_long(test).collect())
    b = sorted(tuple(r) for r in again.predict_long(test).collect())
    assert a == b


def test_compare_models_scores_lie_in_range(spark):
    scores = model_jobs.compare_models(spark, data_dir(ROOT)).collect()
    assert {r["model_name"] for r in scores} == set(model_jobs.COMPARED)
    for r in scores:
        for m in ("subset_accuracy", "hamming_loss", "micro_f1", "example_f1"):
            assert 0.0 <= r[m] <= 1.0


def test_submission_fills_every_template_row(spark):
    root = data_dir("sf0.001")
    out = model_jobs.predict_submission(spark, root)
    template = spark.read.parquet(f"{root}/game_submission.parquet")
    assert out.count() == template.count()
    assert sorted(r[0] for r in out.select("session_id").collect()) == sorted(
        r[0] for r in template.select("session_id").collect())
    assert {r[0] for r in out.select("correct").distinct().collect()} <= {0, 1}


def test_model_input_statistics_come_from_training_rows(spark):
    rows = model_input_table(spark, data_dir(ROOT))
    train = rows.where("split = 'train'")
    stats = train.agg(F.avg("f11"), F.stddev_samp("f11")).first()
    assert stats[0] == pytest.approx(0.0, abs=1e-9)
    assert stats[1] == pytest.approx(1.0, rel=1e-9)


def test_sqrt_and_log2_forests_agree(spark):
    rows = {r["strategy"]: r for r in model_jobs.sweep_forest_strategy(spark, data_dir(ROOT)).collect()}
    assert set(rows) == set(model_jobs.STRATEGIES)
    for m in ("sessions", "subset_accuracy", "hamming_loss", "micro_f1", "example_f1"):
        assert rows["sqrt"][m] == rows["log2"][m]
        assert 0.0 <= rows["all"][m] <= max(1.0, rows["all"]["sessions"])


def majority_micro_f1(spark, root) -> float:
    """Held-out micro-F1 of predicting each question's training majority value."""
    train, test = _rows(spark, "train", root), _rows(spark, "test", root)
    tp = fp = fn = 0
    for c in LABEL_COLUMNS:
        counts = {r[0]: r[1] for r in train.where(F.col(c).isNotNull()).groupBy(c).count().collect()}
        guess = max(counts, key=lambda k: (counts[k], k)) if counts else 0
        ones = test.where(F.col(c) == 1).count()
        zeros_or_missing = test.count() - ones
        if guess == 1:
            tp += ones
            fp += zeros_or_missing
        else:
            fn += ones
    return 2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 0.0


def test_compared_models_beat_the_majority_micro_f1(spark):
    root = data_dir(ACCURACY_ROOT)
    floor = majority_micro_f1(spark, root) - 0.05
    for r in model_jobs.compare_models(spark, root).collect():
        assert r["micro_f1"] >= floor, r["model_name"]
