"""Jobs that predict a chapter's answers from play up to the end of that chapter.

There is a set of models per chapter, each with an encoder of its own, as features
such as play time mean something else after one chapter than after three.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace import storage
from playtrace.operators import progress
from playtrace.operators import sessions as ses
from playtrace.plans import encoding
from playtrace.plans.feature_jobs import ANSWERS, LOG, fitted_encoder, label_matrix_table
from playtrace.plans.model_jobs import MODEL_MARKER, _fixed_layout, _settings, fit_threads
from playtrace.plans.models import BinaryRelevance, MultiLabelModel, random_forest
from playtrace.sources import tables
from playtrace.spec import CHAPTERS, GAME, EventSpec

MODEL_NAME = "chapter_forest"


@dataclass
class ChapterModels:
    """For each chapter, a fitted encoder and one model per question."""

    encoders: list[PipelineModel]
    models: list[MultiLabelModel]

    def predict(self, features: DataFrame) -> DataFrame:
        """(session_id, question, prediction, probability) for each session and chapter in ``features``."""
        parts = []
        for k, (encoder, model) in enumerate(zip(self.encoders, self.models)):
            slots = encoding.slot_frame(features.where(F.col(progress.CUTOFF) == k))
            parts.append(model.predict_long(encoding.assemble(encoding.encode(encoder, slots))))
        return reduce(DataFrame.unionByName, parts)


def chapter_features_table(spark: SparkSession, root: str, spec: EventSpec = GAME) -> DataFrame:
    """Features at the end of each chapter, a row for every valid session and chapter (stored, reused).

    Sessions without a row up to the end of a chapter have null features there.
    """
    events = tables.events(spark, root)
    summaries = storage.materialize(
        spark, storage.stage_path(spark, "slice_summaries", root, LOG, spec), lambda: progress.slice_summaries(events, spec)
    )

    def build() -> DataFrame:
        valid = summaries.groupBy(spec.session).agg(F.sum("markers").alias("markers")).where(F.col("markers") == spec.expected_markers)
        every = valid.select("session_id", F.explode(F.sequence(F.lit(0), F.lit(len(CHAPTERS) - 1))).alias(progress.CUTOFF))
        known = progress.features_from(ses.keep_sessions(summaries, valid), spec)
        return every.join(known, ["session_id", progress.CUTOFF], "left")

    return storage.materialize(spark, storage.stage_path(spark, "progress_features", root, LOG, spec), build)


def chapter_models(spark: SparkSession, root: str, only_training: bool = True) -> ChapterModels:
    """Forests of 20 depth-5 trees per question, fitted (or loaded, if saved) on training sessions or on all valid ones."""
    make = random_forest(20, 5, "sqrt", 1)
    base = storage.stage_path(spark, "chapter_models", root, LOG + ANSWERS, only_training, _settings(make))
    features, labels = chapter_features_table(spark, root), label_matrix_table(spark, root)
    if only_training:
        split = ses.split_sessions(features.select("session_id").distinct()).where("split = 'train'")
        features = ses.keep_sessions(features, split)

    def fit(k: int, questions: tuple[int, ...]) -> tuple[PipelineModel, MultiLabelModel]:
        slots = encoding.slot_frame(features.where(F.col(progress.CUTOFF) == k))
        encoder = fitted_encoder(spark, f"{base}/encoder{k}", slots, keep_unseen=True)
        done = storage.finished_attempt(spark, f"{base}/models{k}", marker=MODEL_MARKER)
        if done is not None:
            return encoder, MultiLabelModel.load(spark, done)
        answered = encoding.assemble(encoding.encode(encoder, slots)).join(labels, "session_id")
        model = BinaryRelevance(make, labels=tuple(f"q{q}" for q in questions), threads=fit_threads(spark)).fit(_fixed_layout(answered))
        model.save(spark, storage.new_attempt(f"{base}/models{k}"))
        return encoder, model

    with ThreadPoolExecutor(max_workers=len(CHAPTERS)) as pool:
        fitted = list(pool.map(fit, range(len(CHAPTERS)), CHAPTERS.values()))
    return ChapterModels(*map(list, zip(*fitted)))


def train_chapter_models(spark: SparkSession, root: str) -> DataFrame:
    """Forests that predict each question from play up to the end of its chapter, scored on held-out sessions."""

    def build() -> DataFrame:
        features = chapter_features_table(spark, root)
        split = ses.split_sessions(features.select("session_id").distinct()).where("split = 'test'")
        return chapter_models(spark, root).predict(ses.keep_sessions(features, split))

    return storage.materialize(spark, storage.stage_path(spark, "predictions", root, LOG + ANSWERS, MODEL_NAME), build)
