"""Jobs that compare models more closely, and publish the best one.

Cross-validation scores every valid session once, by models that never saw it.
A chain of classifiers lets each question use the answers to the earlier ones.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtrace import storage
from playtrace.functions.columns import safe_ratio
from playtrace.operators import labels as lab
from playtrace.operators import metrics as met
from playtrace.operators import sessions as ses
from playtrace.plans import encoding
from playtrace.plans.encoding import RAW_SLOTS
from playtrace.plans.feature_jobs import ANSWERS, LOG, label_matrix_table, session_features_table
from playtrace.plans.model_jobs import COMPARED, _fixed_layout, _settings, _split_rows, evaluate_stored_predictions, fit_threads, label_sets, load_predictions, store_predictions, trained_model
from playtrace.plans.models import PRESETS, BinaryRelevance, MultiLabelModel, logistic
from playtrace.sources import tables
from playtrace.spec import LABEL_COLUMNS, QUESTIONS

FOLDS = 3
PUBLISHED = "current"
THRESHOLDS = range(5, 100, 5)


def fold_input(spark: SparkSession, root: str, fold: int) -> DataFrame:
    """Model input of all valid sessions with statistics from the other folds alone, and each session's ``fold`` (stored, reused)."""

    def build() -> DataFrame:
        features = session_features_table(spark, root)
        folds = ses.split_sessions(features.select("session_id")).select("session_id", (F.col("bucket") % FOLDS).alias("fold"))
        slots = encoding.slot_frame(features).join(folds, "session_id")
        encoder = encoding.fit_encoder(slots.where(F.col("fold") != fold), keep_unseen=True)
        return ses.attach_labels(encoding.encode(encoder, slots, extra=("fold",)), label_matrix_table(spark, root))

    return storage.materialize(spark, storage.stage_path(spark, "fold_input", root, LOG + ANSWERS, FOLDS, fold), build)


def out_of_fold_predictions(spark: SparkSession, root: str, name: str, fold: int, preset: str = "cloud") -> DataFrame:
    """One model's predictions for a fold after a fit on the others (stored, reused)."""
    make = PRESETS[preset][name]

    def build() -> DataFrame:
        rows = encoding.assemble(fold_input(spark, root, fold))
        model = BinaryRelevance(make, threads=fit_threads(spark), no_probability=name == "linear_svm").fit(_fixed_layout(rows.where(F.col("fold") != fold)))
        return model.predict_long(rows.where(F.col("fold") == fold))

    return storage.materialize(spark, storage.stage_path(spark, "fold_predictions", root, LOG + ANSWERS, FOLDS, fold, name, _settings(make)), build)


def cross_validate_models(spark: SparkSession, root: str) -> DataFrame:
    """The four multi-label metrics of each model family on each of three folds, with the lighter preset."""
    for fold in range(FOLDS):
        fold_input(spark, root, fold)
    runs = [(name, fold) for name in COMPARED for fold in range(FOLDS)]
    with ThreadPoolExecutor(max_workers=len(COMPARED)) as pool:
        scored = list(pool.map(lambda run: out_of_fold_predictions(spark, root, *run), runs))
    named = (rows.withColumn("model_name", F.struct(F.lit(name).alias("model_name"), F.lit(fold).alias("fold"))) for (name, fold), rows in zip(runs, scored))
    answers = lab.answer_values(tables.answers(spark, root))
    metrics = met.multilabel_metrics(met.label_sets(reduce(DataFrame.unionByName, named), answers))
    return metrics.select("model_name.*", "sessions", "subset_accuracy", "hamming_loss", "micro_f1", "example_f1")


def _chain_features(rows: DataFrame, question: int, earlier: list[Column]) -> DataFrame:
    """The model slots and the answers to all earlier questions as one vector."""
    columns = [f"_before_{k}" for k in range(1, question)]
    rows = rows.withColumns(dict(zip(columns, (F.coalesce(c.cast("double"), F.lit(0.0)) for c in earlier)))) if columns else rows
    return VectorAssembler(inputCols=[*encoding.SLOTS, *columns], outputCol="features").transform(rows).drop(*columns)


def fit_and_score_chain(train: DataFrame, test: DataFrame, threads: int = len(QUESTIONS)) -> DataFrame:
    """A chain of logistic regressions: fitted with the true earlier answers, and scored with the chain's own predictions.

    The fits don't need each other, so they run at once.  The answers of ``test`` are never read.
    """
    train = train.persist()

    def fit(question: int):
        known = _chain_features(train.where(F.col(f"q{question}").isNotNull()), question, [F.col(f"q{k}") for k in range(1, question)])
        return BinaryRelevance(logistic(100, 0.0), labels=(f"q{question}",), threads=1).fit(known).models[f"q{question}"]

    try:
        with ThreadPoolExecutor(max_workers=threads) as pool:
            models = list(pool.map(fit, QUESTIONS))
    finally:
        train.unpersist()
    rows = test.select("session_id", *encoding.SLOTS)
    for question, model in zip(QUESTIONS, models):
        if isinstance(model, float):
            rows = rows.withColumns({f"_said_{question}": F.lit(model), f"_chance_{question}": F.lit(model)})
            continue
        rows = _chain_features(rows, question, [F.col(f"_said_{k}") for k in range(1, question)])
        scored = model.copy().setPredictionCol(f"_said_{question}").setRawPredictionCol("_raw").setProbabilityCol("_both").transform(rows)
        rows = scored.withColumn(f"_chance_{question}", vector_to_array("_both")[1]).drop("_raw", "_both", "features")
    cells = (F.struct(F.lit(q).alias("question"), F.col(f"_said_{q}").alias("prediction"), F.col(f"_chance_{q}").alias("probability")) for q in QUESTIONS)
    return rows.select("session_id", F.inline(F.array(*cells)))


def train_chain_models(spark: SparkSession, root: str) -> DataFrame:
    """Eighteen logistic regressions, each with the answers to the earlier questions, scored on held-out sessions."""

    def build() -> DataFrame:
        train, test = (_split_rows(spark, root, split).drop("features") for split in ("train", "test"))
        return fit_and_score_chain(_fixed_layout(train), test, fit_threads(spark))

    return storage.materialize(spark, storage.stage_path(spark, "predictions", root, LOG + ANSWERS, "logistic_chain"), build)


# ------------------------------------------------------------------ importance


def exchange_slots(rows: DataFrame, repeats: int, rows_per_block: int) -> DataFrame:
    """For every answered question, session and repetition: the session's own slots and those of another such session.

    Sessions stand in a random circle, and each takes the slots of the next one.  A circle holds about
    ``rows_per_block`` sessions, chosen at random, so that no task has to order all of them.
    """
    blocks = max(1, rows.count() // rows_per_block)
    answers = F.array(*(F.struct(F.lit(q).alias("question"), F.col(f"q{q}").alias("answer")) for q in QUESTIONS))
    cells = rows.select("session_id", F.struct(*encoding.SLOTS).alias("own"), F.inline(answers)).where("answer is not null")
    cells = cells.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    place = F.xxhash64("session_id", "question", "repeat")
    circle = Window.partitionBy("question", "repeat", F.pmod(F.xxhash64("repeat", "session_id"), F.lit(blocks))).orderBy(place, "session_id")
    return cells.withColumn("other", F.coalesce(F.lead("own").over(circle), F.first("own").over(circle)))


def permutation_importance(model: MultiLabelModel, rows: DataFrame, repeats: int = 5, rows_per_block: int = 100_000) -> DataFrame:
    """Accuracy of each question's model, and what it loses when one feature's values are exchanged between sessions.

    The models are not fitted again.  ``rows`` hold encoded slots and answers; the script type's slots are exchanged together.
    """
    storage.checkpoint_root(rows.sparkSession)
    cells = exchange_slots(rows, repeats, rows_per_block).checkpoint()
    slots = {c: {f"f{k:02d}"} for k, c in enumerate(RAW_SLOTS)} | {encoding.CATEGORY: set(encoding.SLOTS[len(RAW_SLOTS) :])}
    # The unchanged slots are scored as often as each exchange, so equal predictions cancel out exactly.
    variants = F.array(*(
        F.struct(F.lit(name).cast("string").alias("feature"), *(F.col("other" if slot in changed else "own")[slot].alias(slot) for slot in encoding.SLOTS))
        for name, changed in {None: set(), **slots}.items()
    ))

    def scored(question: int) -> DataFrame:
        known = encoding.assemble(cells.where(F.col("question") == question).select("question", "answer", F.inline(variants)))
        fitted = model.models[f"q{question}"]
        said = known.withColumn("_said", F.lit(fitted)) if isinstance(fitted, float) else fitted.copy().setPredictionCol("_said").transform(known)
        return said.groupBy("question", "feature").agg(F.count("*").alias("cells"), F.count_if(F.col("_said") == F.col("answer")).alias("right"))

    counts = reduce(DataFrame.unionByName, map(scored, QUESTIONS))
    unchanged = F.max(F.when(F.col("feature").isNull(), F.col("right"))).over(Window.partitionBy("question"))
    return counts.withColumn("_unchanged", unchanged).where("feature is not null").select(
        "question", "feature", (F.col("cells") / repeats).cast("bigint").alias("sessions"),
        (F.col("_unchanged") / F.col("cells")).alias("accuracy"), ((F.col("_unchanged") - F.col("right")) / F.col("cells")).alias("importance"),
    )


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much each question's random forest relies on each behaviour feature, on held-out sessions."""
    model = trained_model(spark, root, "random_forest", PRESETS["default"]["random_forest"])
    return permutation_importance(model, _split_rows(spark, root, "test").drop("features"))


# ------------------------------------------------------------------ stored scores


def publish_best_model(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the stored predictions of the model with the best micro-F1, and returns all that is published then.

    The new rows take the place of the old ones once they are written whole; until then the old ones stay readable.
    """
    best = evaluate_stored_predictions(spark, root).orderBy(F.desc("micro_f1"), "model_name").select("model_name").first()
    scores = tables.scores(spark, root)
    rows = scores.where(F.col("model_name") == (best["model_name"] if best else None)).distinct()
    place = storage.work_path(spark, "published", root)
    store_predictions(rows, place, PUBLISHED)
    return load_predictions(spark, place, PUBLISHED)


def model_differences(spark: SparkSession, root: str) -> DataFrame:
    """For every two stored models, whether one is really better or their scores differ only by chance."""
    return met.model_differences(label_sets(spark, root))


def decision_threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    """Micro-F1 of every stored model with probabilities at nineteen decision thresholds, with the best one marked.

    Cells are counted once, by the highest threshold that they pass; a sum over the higher ones gives each threshold's counts.
    """
    cells = tables.scores(spark, root).groupBy("model_name", "session_id", "question").agg(F.max("probability").alias("probability"))
    models = cells.groupBy("model_name").agg(F.max("probability").alias("any")).where("any is not null").select("model_name")
    cells = cells.join(F.broadcast(models), "model_name")  # one row per model
    right = lab.answer_values(tables.answers(spark, root)).where("correct = 1").select("session_id", "question", F.lit(1).alias("truth"))
    passed = F.size(F.filter(F.array(*(F.lit(t / 100) for t in THRESHOLDS)), lambda t: F.col("probability") > t))
    counted = (
        cells.where(F.col("question").isin(*QUESTIONS)).join(right, ["session_id", "question"], "left")
        .groupBy("model_name", F.greatest(passed, F.lit(0)).alias("passed")).agg(F.count("*").alias("cells"), F.count("truth").alias("right"))
    )
    # Right answers count even where the model has no row for the question.
    positives = cells.select("model_name", "session_id").distinct().join(right, "session_id").groupBy("model_name").agg(F.count("*").alias("positives"))
    steps = F.explode(F.array(*(F.struct(F.lit(t).alias("threshold_pct"), F.lit(k).alias("step")) for k, t in enumerate(THRESHOLDS, 1)))).alias("s")
    above = F.col("passed") >= F.col("s.step")
    curve = (
        counted.join(positives, "model_name", "left").select("*", steps).groupBy("model_name", "s.threshold_pct")
        .agg(F.coalesce(F.sum(F.when(above, F.col("right"))), F.lit(0)).alias("tp"), F.coalesce(F.sum(F.when(above, F.col("cells") - F.col("right"))), F.lit(0)).alias("fp"),
             F.coalesce(F.first("positives"), F.lit(0)).alias("positives"))
        .withColumn("fn", F.col("positives") - F.col("tp"))
        .withColumn("micro_f1", safe_ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")))
    )
    best = curve.groupBy("model_name").agg(F.max(F.struct("micro_f1", -F.col("threshold_pct"))).alias("top"))
    return curve.join(best, "model_name").select("model_name", "threshold_pct", "tp", "fp", "fn", "micro_f1", (F.col("threshold_pct") == -F.col("top.col2")).alias("best"))


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every behaviour feature with each later one and with each answer, in one pass.

    Each pair counts the valid sessions that have both values; it is null where a value never varies.
    """
    order = [c for c in session_features_table(spark, root).columns if c in RAW_SLOTS]
    rows = ses.attach_labels(session_features_table(spark, root), label_matrix_table(spark, root))
    pairs = [(a, b) for k, a in enumerate(order) for b in (*order[k + 1 :], *LABEL_COLUMNS)]

    def pair(a: str, b: str) -> Column:
        x, y = (F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.col(c).cast("double")) for c in (a, b))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return F.struct(F.lit(a).alias("feature"), F.lit(b).alias("other"), F.count(x).alias("sessions"), F.when(varies, F.corr(x, y)).alias("correlation"))

    return rows.agg(F.array(*(pair(a, b) for a, b in pairs)).alias("pairs")).select(F.inline("pairs"))
