"""Multi-label metrics against MLlib's evaluator."""

import pytest
from pyspark.ml.evaluation import MultilabelClassificationEvaluator

from playtrace.operators import metrics as met

SETS = [
    # Invented label sets; each row has at least one true label, where MLlib agrees with us.
    ("m", 1, [1.0, 2.0], [1.0, 2.0]),
    ("m", 2, [1.0, 3.0], [1.0]),
    ("m", 3, [2.0], [4.0, 5.0]),
    ("m", 4, [1.0, 2.0, 3.0], []),
]


@pytest.mark.parametrize("metric, column", [
    ("subsetAccuracy", "subset_accuracy"), ("microF1Measure", "micro_f1"), ("f1Measure", "example_f1"),
])
def test_metrics_agree_with_mllib(spark, metric, column):
    df = spark.createDataFrame(SETS, "model_name string, session_id bigint, label array<double>, "
                                     "prediction array<double>")
    ours = met.multilabel_metrics(df, n_labels=18).first()[column]
    theirs = MultilabelClassificationEvaluator(metricName=metric).evaluate(df)
    assert ours == pytest.approx(theirs)


def test_hamming_loss_uses_the_declared_label_count(spark):
    df = spark.createDataFrame(SETS, "model_name string, session_id bigint, label array<double>, "
                                     "prediction array<double>")
    wrong = 0 + 1 + 3 + 3
    assert met.multilabel_metrics(df, n_labels=18).first()["hamming_loss"] == pytest.approx(wrong / (4 * 18))


def test_two_empty_sets_score_one(spark):
    df = spark.createDataFrame([("m", 1, [], []), ("m", 2, [1.0], [])],
                               "model_name string, session_id bigint, label array<double>, "
                               "prediction array<double>")
    row = met.multilabel_metrics(df).first()
    assert row["example_f1"] == pytest.approx(0.5)
    assert row["micro_f1"] == 0.0
    assert row["subset_accuracy"] == pytest.approx(0.5)
