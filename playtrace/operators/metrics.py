"""Multi-label evaluation of stored or fresh predictions.

Predictions come in long form, one row per (model, session, question).  They
are folded into two bounded arrays per (model, session) — the true and the
predicted label sets, at most one element per question — and every metric is
one aggregate over those rows.  ``L`` is the declared label count, so the
Hamming loss never exceeds 1; two empty sets score 1 for example F1 and
Jaccard accuracy, and any other zero denominator scores 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.functions.columns import safe_ratio
from playtrace.spec import QUESTIONS

Y, P = "label", "prediction"


def truth_sets(values: DataFrame, questions: tuple[int, ...] = QUESTIONS) -> DataFrame:
    """Per session: ascending ``array<double>`` of questions answered 1."""
    return (
        values.where((F.col("correct") == 1) & F.col("question").isin(*questions))
        .groupBy("session_id")
        .agg(F.array_sort(F.collect_set(F.col("question").cast("double"))).alias(Y))
    )


def prediction_sets(scores: DataFrame, questions: tuple[int, ...] = QUESTIONS) -> DataFrame:
    """Per (model, session) in the scores: ascending array of questions predicted 1.

    Repeated rows count once and a missing row means 'not predicted'.
    """
    q = F.col("question")
    return scores.groupBy("model_name", "session_id").agg(
        F.array_sort(
            F.collect_set(F.when((F.col("prediction") == 1) & q.isin(*questions), q.cast("double")))
        ).alias(P)
    )


def label_sets(scores: DataFrame, values: DataFrame, questions: tuple[int, ...] = QUESTIONS) -> DataFrame:
    """(model, session, label, prediction): true and predicted sets, both ascending."""
    preds = prediction_sets(scores, questions)
    truth = truth_sets(values, questions)
    empty = F.array().cast("array<double>")
    return preds.join(truth, "session_id", "left").select(
        "model_name", "session_id", F.coalesce(F.col(Y), empty).alias(Y), F.col(P)
    )


def _set_sizes(sets: DataFrame) -> DataFrame:
    y, p = F.col(Y), F.col(P)
    return sets.select(
        "*",
        F.size(y).alias("_ny"),
        F.size(p).alias("_np"),
        F.size(F.array_intersect(y, p)).alias("_tp"),
    )


def multilabel_metrics(sets: DataFrame, n_labels: int = 18, by: str = "model_name") -> DataFrame:
    """Subset accuracy, Hamming loss, micro-F1 and example-F1 per model, in one pass."""
    s = _set_sizes(sets)
    ny, np_, tp = F.col("_ny"), F.col("_np"), F.col("_tp")
    equal = (ny == np_) & (tp == ny)
    wrong = ny + np_ - 2 * tp
    ex_f1 = F.when((ny + np_) == 0, F.lit(1.0)).otherwise(2.0 * tp / (ny + np_))
    agg = s.groupBy(by).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(equal.cast("double")).alias("subset_accuracy"),
        F.sum(wrong).alias("_wrong"),
        F.sum(tp).alias("_tp"),
        F.sum(np_ - tp).alias("_fp"),
        F.sum(ny - tp).alias("_fn"),
        F.avg(ex_f1).alias("example_f1"),
    )
    return agg.select(
        by,
        F.col("sessions").cast("bigint"),
        "subset_accuracy",
        safe_ratio(F.col("_wrong"), F.col("sessions") * n_labels).alias("hamming_loss"),
        safe_ratio(2 * F.col("_tp"), 2 * F.col("_tp") + F.col("_fp") + F.col("_fn")).alias("micro_f1"),
        "example_f1",
    )


def subset_accuracy(sets: DataFrame, by: str = "model_name") -> DataFrame:
    """Share of sessions whose predicted set equals the true set."""
    return multilabel_metrics(sets, by=by).select(by, "subset_accuracy")


def hamming_loss(sets: DataFrame, n_labels: int = 18, by: str = "model_name") -> DataFrame:
    """Wrong cells divided by sessions times the declared label count."""
    return multilabel_metrics(sets, n_labels, by).select(by, "hamming_loss")


def micro_f1(sets: DataFrame, by: str = "model_name") -> DataFrame:
    """2TP / (2TP + FP + FN) over all cells."""
    return multilabel_metrics(sets, by=by).select(by, "micro_f1")


def example_f1(sets: DataFrame, by: str = "model_name") -> DataFrame:
    """Mean over sessions of 2|Y and P| / (|Y| + |P|), 1 when both are empty."""
    return multilabel_metrics(sets, by=by).select(by, "example_f1")


def set_precision_recall(sets: DataFrame, by: str = "model_name") -> DataFrame:
    """Per model: mean Jaccard accuracy, precision and recall; micro precision and recall."""
    s = _set_sizes(sets)
    ny, np_, tp = F.col("_ny"), F.col("_np"), F.col("_tp")
    union = ny + np_ - tp
    agg = s.groupBy(by).agg(
        F.avg(F.when(union == 0, F.lit(1.0)).otherwise(tp / union)).alias("accuracy"),
        F.avg(safe_ratio(tp, np_)).alias("precision"),
        F.avg(safe_ratio(tp, ny)).alias("recall"),
        F.sum(tp).alias("_tp"),
        F.sum(np_).alias("_np"),
        F.sum(ny).alias("_ny"),
    )
    return agg.select(
        by, "accuracy", "precision", "recall",
        safe_ratio(F.col("_tp"), F.col("_np")).alias("micro_precision"),
        safe_ratio(F.col("_tp"), F.col("_ny")).alias("micro_recall"),
    )


def confusion_by_label(sets: DataFrame, questions: tuple[int, ...] = QUESTIONS,
                       by: str = "model_name") -> DataFrame:
    """TN, FP, FN, TP per model and question; the four cells add up to the sessions."""
    qs = F.array(*[F.lit(q) for q in questions])
    cells = sets.select(by, F.col(Y), F.col(P), F.explode(qs).alias("question")).select(
        by, "question",
        F.array_contains(F.col(Y), F.col("question").cast("double")).alias("_y"),
        F.array_contains(F.col(P), F.col("question").cast("double")).alias("_p"),
    )
    return cells.groupBy(by, "question").agg(
        F.count_if(~F.col("_y") & ~F.col("_p")).alias("tn"),
        F.count_if(~F.col("_y") & F.col("_p")).alias("fp"),
        F.count_if(F.col("_y") & ~F.col("_p")).alias("fn"),
        F.count_if(F.col("_y") & F.col("_p")).alias("tp"),
    ).select(by, F.col("question").cast("int"), "tn", "fp", "fn", "tp")


def metrics_by_label(confusion: DataFrame, by: str = "model_name") -> DataFrame:
    """Precision, recall and F1 per question, plus question 0 holding their plain mean."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    per = confusion.select(
        by, "question",
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )
    macro = per.groupBy(by).agg(
        F.lit(0).alias("question"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
    )
    return per.unionByName(macro)


def model_differences(sets: DataFrame) -> DataFrame:
    """For every two models: mean difference of their errors over the sessions both scored, and whether chance explains it.

    A negative ``difference`` speaks for ``model_a``.  It is significant beyond 1.96 standard errors, and
    neither that nor the standard error is known from a single session.
    """
    errors = _set_sizes(sets).select("session_id", "model_name", (F.col("_ny") + F.col("_np") - 2 * F.col("_tp")).alias("errors"))
    first, second = (errors.withColumnsRenamed({"model_name": f"model_{k}", "errors": f"errors_{k}"}) for k in "ab")
    both = first.join(second, "session_id").where("model_a < model_b").withColumn("_gap", F.col("errors_a") - F.col("errors_b"))
    compared = both.groupBy("model_a", "model_b").agg(F.count("*").alias("sessions"), F.avg("_gap").alias("difference"), (F.stddev_samp("_gap") / F.sqrt(F.count("*"))).alias("standard_error"))
    return compared.withColumn("significant", F.abs("difference") > 1.96 * F.col("standard_error"))
