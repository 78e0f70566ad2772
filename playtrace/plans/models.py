"""Binary relevance: one independent MLlib classifier per label.

Each label is fitted on the training rows where it is not null.  A label with a
single class gets a constant predictor (MLlib's linear SVM refuses one class,
and trees would return a one-slot probability).  Fits are distributed MLlib
jobs; a bounded thread pool submits several at once, the way ``OneVsRest``
parallelises its binary fits.  The fitted models hold a few coefficients or
small trees each and can be saved and loaded back.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.spec import LABEL_COLUMNS

_MODEL_CLASSES = {
    "LogisticRegressionModel": LogisticRegressionModel,
    "LinearSVCModel": LinearSVCModel,
    "DecisionTreeClassificationModel": DecisionTreeClassificationModel,
    "RandomForestClassificationModel": RandomForestClassificationModel,
}


def logistic(max_iter: int = 100, reg: float = 0.0):
    return lambda: LogisticRegression(maxIter=max_iter, regParam=reg, standardization=False)


def linear_svm(max_iter: int = 100, reg: float = 0.0):
    return lambda: LinearSVC(maxIter=max_iter, regParam=reg, standardization=False)


def decision_tree(max_depth: int = 5, seed: int = 1):
    return lambda: DecisionTreeClassifier(impurity="gini", maxDepth=max_depth, seed=seed)


def random_forest(num_trees: int = 20, max_depth: int = 5, strategy: str = "sqrt", seed: int = 1):
    return lambda: RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth,
                                          featureSubsetStrategy=strategy, seed=seed)


# The default setting of each family, and a lighter "cloud" preset (fewer iterations, a small penalty).
PRESETS: dict[str, dict[str, Callable]] = {
    "default": {
        "logistic_regression": logistic(100, 0.0),
        "linear_svm": linear_svm(100, 0.0),
        "decision_tree": decision_tree(5),
        "random_forest": random_forest(20, 5, "sqrt"),
    },
    "cloud": {
        "logistic_regression": logistic(10, 0.01),
        "linear_svm": linear_svm(10, 0.01),
        "decision_tree": decision_tree(3),
        "random_forest": random_forest(20, 5, "sqrt"),
    },
}


@dataclass
class MultiLabelModel:
    """Fitted per-label models; a float entry is a constant prediction."""

    models: dict[str, object]
    features_col: str = "features"
    labels: tuple[str, ...] = LABEL_COLUMNS
    key: str = "session_id"
    meta: dict = field(default_factory=dict)

    def predict_long(self, df: DataFrame) -> DataFrame:
        """(key, question, prediction, probability) for every row and label.

        All label models are applied to the same rows in one plan; the
        per-label outputs are unpivoted with ``inline``.
        """
        out = df
        cells = []
        for label in self.labels:
            q = int(label[1:])
            m = self.models[label]
            if isinstance(m, float):
                pred, prob = F.lit(m), F.lit(m)
                if self.meta.get("no_probability"):
                    prob = F.lit(None).cast("double")
            else:
                m = m.copy()
                m.setFeaturesCol(self.features_col)
                m.setPredictionCol(f"_pred_{label}")
                m.setRawPredictionCol(f"_raw_{label}")
                has_prob = hasattr(m, "setProbabilityCol")
                if has_prob:
                    m.setProbabilityCol(f"_prob_{label}")
                out = m.transform(out)
                pred = F.col(f"_pred_{label}")
                prob = (vector_to_array(F.col(f"_prob_{label}"))[1] if has_prob
                        else F.lit(None).cast("double"))
            cells.append(F.struct(F.lit(q).alias("question"), pred.cast("double").alias("prediction"),
                                  prob.cast("double").alias("probability")))
        return out.select(self.key, F.inline(F.array(*cells)))

    def save(self, spark, path: str, threads: int = 18) -> None:
        """Writes each label's model under ``path/<label>`` and a small JSON index.

        The label models are written concurrently; each write is a few small
        Spark jobs, so writing them one by one would be mostly waiting.
        """
        kinds = {}
        fitted = []
        for label, m in self.models.items():
            if isinstance(m, float):
                kinds[label] = {"constant": m}
            else:
                kinds[label] = {"class": type(m).__name__}
                fitted.append((label, m))
        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            list(pool.map(lambda lm: lm[1].write().save(f"{path}/{lm[0]}"), fitted))
        meta = {"labels": list(self.labels), "features_col": self.features_col, "key": self.key,
                "kinds": kinds, "meta": self.meta}
        # Written last: its _SUCCESS marks the whole save as finished.
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1) \
            .write.text(f"{path}/_labels")

    @classmethod
    def load(cls, spark, path: str, threads: int = 18) -> "MultiLabelModel":
        meta = json.loads(spark.read.text(f"{path}/_labels").first()["value"])

        def load_one(item):
            label, kind = item
            if "constant" in kind:
                return label, float(kind["constant"])
            return label, _MODEL_CLASSES[kind["class"]].load(f"{path}/{label}")

        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            models = dict(pool.map(load_one, meta["kinds"].items()))
        return cls(models, meta["features_col"], tuple(meta["labels"]), meta["key"], meta["meta"])


@dataclass
class BinaryRelevance:
    """Fits ``make()`` once per label column, in parallel threads."""

    make: Callable[[], object]
    labels: tuple[str, ...] = LABEL_COLUMNS
    features_col: str = "features"
    key: str = "session_id"
    threads: int = 4
    no_probability: bool = False

    def fit(self, train: DataFrame) -> MultiLabelModel:
        # One aggregate finds every label's classes, instead of one job per label.
        stats = train.agg(*[
            F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c) for c in self.labels
        ]).first()
        data = train.select(self.features_col, *self.labels).persist()
        try:
            def fit_one(label: str):
                lo, hi = stats[label]["lo"], stats[label]["hi"]
                if lo is None or lo == hi:
                    return label, float(lo or 0)
                est = self.make()
                est.setFeaturesCol(self.features_col)
                est.setLabelCol("label")
                rows = data.where(F.col(label).isNotNull()).select(
                    self.features_col, F.col(label).cast("double").alias("label"))
                return label, est.fit(rows)

            with ThreadPoolExecutor(max_workers=max(1, self.threads)) as pool:
                fitted = dict(pool.map(fit_one, self.labels))
        finally:
            data.unpersist()
        return MultiLabelModel(fitted, self.features_col, self.labels, self.key,
                               {"no_probability": self.no_probability})


def binary_relevance(make: Callable[[], object], labels: tuple[str, ...] = LABEL_COLUMNS,
                     threads: int = 18, no_probability: bool = False) -> BinaryRelevance:
    """One independent classifier from ``make()`` per label column."""
    return BinaryRelevance(make, labels=labels, threads=threads, no_probability=no_probability)


def _fit_and_score(make, train: DataFrame, test: DataFrame, no_probability: bool = False) -> DataFrame:
    model = binary_relevance(make, no_probability=no_probability).fit(train)
    return model.predict_long(test)


def multilabel_logistic(train: DataFrame, test: DataFrame, max_iter: int = 100,
                        reg: float = 0.0) -> DataFrame:
    """Per-question logistic regressions fitted on ``train``, scored on ``test`` (long form)."""
    return _fit_and_score(logistic(max_iter, reg), train, test)


def multilabel_svm(train: DataFrame, test: DataFrame, max_iter: int = 100, reg: float = 0.0) -> DataFrame:
    """Per-question linear SVMs; the probability column is null."""
    return _fit_and_score(linear_svm(max_iter, reg), train, test, no_probability=True)


def multilabel_tree(train: DataFrame, test: DataFrame, max_depth: int = 5, seed: int = 1) -> DataFrame:
    """Per-question Gini decision trees."""
    return _fit_and_score(decision_tree(max_depth, seed), train, test)


def multilabel_forest(train: DataFrame, test: DataFrame, num_trees: int = 20, max_depth: int = 5,
                      strategy: str = "sqrt", seed: int = 1) -> DataFrame:
    """Per-question random forests."""
    return _fit_and_score(random_forest(num_trees, max_depth, strategy, seed), train, test)
