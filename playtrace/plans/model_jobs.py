"""Jobs that train, store, score and compare the multi-label models.

Training rows are the model input of valid sessions (one row per session),
fixed to a hash partitioning by session id and sorted inside partitions
before fitting, so seeded fits (trees, forests) repeat exactly.  Each model's
held-out predictions are stored under its name; evaluation reads stored
predictions and never refits when they exist.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace import storage
from playtrace.operators import labels as lab
from playtrace.operators import metrics as met
from playtrace.operators import quality as qual
from playtrace.operators.durations import equal_width_histogram
from playtrace.operators.sequence import ordered_offsets
from playtrace.plans import encoding
from playtrace.plans.feature_jobs import (
    ANSWERS,
    LOG,
    TEST_LOG,
    label_matrix_table,
    model_input_table,
    session_features_table,
    test_session_features,
)
from playtrace.plans.models import PRESETS, BinaryRelevance, MultiLabelModel, random_forest
from playtrace.sources import tables
from playtrace.spec import GAME, LABEL_COLUMNS

# A saved multi-label model is finished once its label index is written.
MODEL_MARKER = "_labels/_SUCCESS"
# Training rows per partition: a row is one session's 17 slots and 18 labels
# (about 300 bytes), so a partition holds some 60 MB.  Small tables fit from one
# partition, where every optimiser step is a single task.
FIT_ROWS_PER_PARTITION = 200_000
MAX_FIT_THREADS = 18
COMPARED = ("logistic_regression", "linear_svm", "decision_tree", "random_forest")
STRATEGIES = ("all", "sqrt", "log2", "onethird")


def fit_partitions(rows: int) -> int:
    return max(1, -(-rows // FIT_ROWS_PER_PARTITION))


def fit_threads(spark: SparkSession) -> int:
    """Label fits submitted at once.

    An optimiser step over a small training table is a one-task job whose time
    is mostly scheduling latency, so all labels are fitted at once even on few
    cores; on a large table each step is a wide job and the scheduler queues
    the tasks of concurrent fits.
    """
    return MAX_FIT_THREADS


def _fixed_layout(df: DataFrame) -> DataFrame:
    """A partitioning and row order that depend only on the data.

    The partition count follows the row count, so seeded fits (trees,
    forests) repeat exactly on the same data.
    """
    parts = fit_partitions(df.count())
    return df.repartition(parts, "session_id").sortWithinPartitions("session_id")


def _split_rows(spark: SparkSession, root: str, split: str) -> DataFrame:
    rows = model_input_table(spark, root).where(F.col("split") == split)
    return encoding.assemble(rows)


def _settings(make) -> str:
    """The class and all parameters of the estimator that ``make`` builds."""
    estimator = make()
    values = {p.name: v for p, v in estimator.extractParamMap().items()}
    return f"{type(estimator).__name__} {sorted(values.items())}"


def trained_model(spark: SparkSession, root: str, name: str, make, no_probability=False) -> MultiLabelModel:
    """Fits (or loads the saved) per-question models of one family on the training split."""
    base = storage.stage_path(spark, "models", root, LOG + ANSWERS, name, _settings(make), no_probability)
    done = storage.finished_attempt(spark, base, marker=MODEL_MARKER)
    if done is not None:
        return MultiLabelModel.load(spark, done)
    train = _fixed_layout(_split_rows(spark, root, "train"))
    model = BinaryRelevance(make, threads=fit_threads(spark),
                            no_probability=no_probability).fit(train)
    model.save(spark, storage.new_attempt(base))
    return model


def stored_predictions(spark: SparkSession, root: str, name: str, make=None,
                       no_probability: bool = False, preset: str = "default") -> DataFrame:
    """Held-out predictions of one model, stored under its name; fitted only if absent."""
    factory = make or PRESETS[preset][name]
    path = storage.stage_path(spark, "predictions", root, LOG + ANSWERS, name, _settings(factory), no_probability)

    def build() -> DataFrame:
        model = trained_model(spark, root, name, factory, no_probability)
        return model.predict_long(_split_rows(spark, root, "test"))

    return storage.materialize(spark, path, build)


def store_predictions(df: DataFrame, root: str, name: str) -> str:
    """Stores scored rows as the current ones of ``name`` under ``root`` and returns where.

    Earlier rows stay readable until this write has finished.
    """
    path = storage.new_attempt(f"{root.rstrip('/')}/{name}")
    storage.write_parquet(df, path)
    return path


def load_predictions(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads the rows stored last under a model name; an error if no store finished."""
    done = storage.finished_attempt(spark, f"{root.rstrip('/')}/{name}", latest=True)
    if done is None:
        raise FileNotFoundError(f"no stored predictions for {name!r} under {root}")
    return spark.read.parquet(done)


def train_logistic_models(spark: SparkSession, root: str) -> DataFrame:
    """Eighteen logistic regressions (100 iterations, no penalty) scored on held-out sessions."""
    return stored_predictions(spark, root, "logistic_regression")


def train_svm_models(spark: SparkSession, root: str) -> DataFrame:
    """Eighteen linear SVMs scored on held-out sessions; no probability."""
    return stored_predictions(spark, root, "linear_svm", no_probability=True)


def train_tree_models(spark: SparkSession, root: str) -> DataFrame:
    """Eighteen Gini trees of depth 5 scored on held-out sessions."""
    return stored_predictions(spark, root, "decision_tree")


def train_forest_models(spark: SparkSession, root: str) -> DataFrame:
    """Eighteen forests of 20 depth-5 trees scored on held-out sessions."""
    return stored_predictions(spark, root, "random_forest")


def _held_out_truth(spark: SparkSession, root: str) -> DataFrame:
    """(session_id, question, correct) of held-out model rows, from the label matrix."""
    rows = model_input_table(spark, root).where(F.col("split") == "test")
    return lab.unpivot_labels(rows.select("session_id", *LABEL_COLUMNS), ["session_id"])


def _evaluate(preds_by_model: DataFrame, truth: DataFrame, by: str) -> DataFrame:
    sets = met.label_sets(preds_by_model.withColumnRenamed(by, "model_name"), truth)
    return met.multilabel_metrics(sets).withColumnRenamed("model_name", by)


def _stored_in_parallel(spark: SparkSession, root: str, jobs: dict[str, Callable[[], DataFrame]], tag: str) -> DataFrame:
    """Runs the candidates' fit-or-load jobs concurrently and stacks their predictions.

    The model input that all of them read is stored first, once.
    Each candidate's fits are latency-bound MLlib jobs, so candidates fitted
    side by side finish in about the time of the slowest one.
    """
    model_input_table(spark, root)
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        done = dict(zip(jobs, pool.map(lambda make: make(), jobs.values())))
    parts = [preds.withColumn(tag, F.lit(name)) for name, preds in done.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Held-out subset accuracy, Hamming loss, micro-F1 and example-F1 per model family."""
    jobs = {
        name: (lambda name=name: stored_predictions(
            spark, root, name, no_probability=(name == "linear_svm")))
        for name in COMPARED
    }
    return _evaluate(_stored_in_parallel(spark, root, jobs, "model_name"), _held_out_truth(spark, root),
                     "model_name")


def sweep_forest_strategy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out metrics of 20-tree forests per feature-subset strategy."""
    jobs = {
        s: (lambda s=s: stored_predictions(
            spark, root, f"random_forest_{s}", make=random_forest(20, 5, s, 1)))
        for s in STRATEGIES
    }
    return _evaluate(_stored_in_parallel(spark, root, jobs, "strategy"), _held_out_truth(spark, root), "strategy")


def predict_submission(spark: SparkSession, root: str) -> DataFrame:
    """Fills the submission template from a logistic model trained on all valid sessions.

    The encoder and the model are fitted on every valid, answered game-log
    session; test sessions get the same feature rules without a checkpoint
    filter, and template sessions without events are scored from training means.
    """
    path = storage.stage_path(spark, "submission", root, LOG + ANSWERS + TEST_LOG + ("game_submission",), "logistic_regression")

    def build() -> DataFrame:
        feats = session_features_table(spark, root)
        labels = label_matrix_table(spark, root)
        train_slots = encoding.slot_frame(feats.join(labels.select("session_id"), "session_id"))
        encoder = encoding.fit_encoder(train_slots, keep_unseen=True)
        train = encoding.assemble(
            encoding.encode(encoder, train_slots).join(labels, "session_id")
        )
        model = BinaryRelevance(PRESETS["default"]["logistic_regression"],
                                threads=fit_threads(spark)).fit(_fixed_layout(train))
        template = tables.submission(spark, root)
        keys = template.select(
            "session_id", "session_level",
            F.regexp_extract("session_id", r"^([0-9]+)_", 1).try_cast("bigint").alias("_session"),
            F.regexp_extract("session_id", r"_q([0-9]+)$", 1).try_cast("int").alias("question"),
        )
        test_feats = test_session_features(spark, root)
        sessions = keys.select(F.col("_session").alias("session_id")).distinct()
        slots = encoding.slot_frame(sessions.join(test_feats, "session_id", "left"))
        scored = model.predict_long(encoding.assemble(encoding.encode(encoder, slots)))
        return keys.join(
            scored.withColumnRenamed("session_id", "_session"), ["_session", "question"], "left"
        ).select(
            "session_id",
            F.coalesce(F.col("prediction"), F.lit(0.0)).cast("int").alias("correct"),
            "session_level",
        )

    return storage.materialize(spark, path, build)


# ------------------------------------------------------------------ stored scores


def _score_sets(spark: SparkSession, root: str) -> DataFrame:
    scores = tables.scores(spark, root)
    values = lab.answer_values(tables.answers(spark, root))
    return met.label_sets(scores, values)


def label_sets(spark: SparkSession, root: str) -> DataFrame:
    """True and predicted question sets per stored model and session."""
    return _score_sets(spark, root)


def evaluate_stored_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The four multi-label metrics per stored model, in one pass."""
    return met.multilabel_metrics(_score_sets(spark, root))


def confusion_by_label(spark: SparkSession, root: str) -> DataFrame:
    """TN, FP, FN, TP per stored model and question."""
    return met.confusion_by_label(_score_sets(spark, root))


def metrics_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 per stored model and question, with their macro mean."""
    return met.metrics_by_label(met.confusion_by_label(_score_sets(spark, root)))


def set_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    """Jaccard accuracy, precision, recall and their micro forms per stored model."""
    return met.set_precision_recall(_score_sets(spark, root))


def stored_prediction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeats, conflicts, missing cells and bad values per stored model."""
    return qual.stored_prediction_audit(tables.scores(spark, root))


PREVIEW_STATEMENT = (
    "SELECT model_name, session_id, question, prediction FROM __THIS__ "
    "ORDER BY model_name, session_id, question LIMIT 20"
)


def preview_predictions(spark: SparkSession, root: str) -> DataFrame:
    """A SQL-defined preview of stored predictions, as a reusable ML stage."""
    return SQLTransformer(statement=PREVIEW_STATEMENT).transform(tables.scores(spark, root))


def rank_sessions(spark: SparkSession, root: str) -> DataFrame:
    """All valid sessions by descending scaled inverse play time, ranked 1..N."""
    rows = model_input_table(spark, root).select("session_id", F.col("f11"))
    ranked = ordered_offsets(rows, [F.col("f11").desc_nulls_last(), F.col("session_id").asc()],
                             out="_before")
    return ranked.select((F.col("_before") + 1).alias("rank"), "session_id", "f11")


def feature_histogram(spark: SparkSession, root: str) -> DataFrame:
    """20-bin histogram of scaled inverse play time without the single most extreme session."""
    rows = model_input_table(spark, root).select("session_id", "f11").where(F.col("f11").isNotNull())
    top = rows.orderBy(F.col("f11").desc(), F.col("session_id").asc()).limit(1)
    rest = rows.join(top.select("session_id"), "session_id", "left_anti")
    return equal_width_histogram(rest, "f11", 20)

