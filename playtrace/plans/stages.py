"""Pipeline stages: chained DataFrame steps, SQL steps, feature encoders and the feature pipeline.

``chain_steps`` and ``sql_step`` let users add whole-table steps to an ML
pipeline.  ``SessionFeatures`` is the event-log-to-features step as a proper
``pyspark.ml`` Transformer whose parameters are plain values, so a fitted
``feature_pipeline`` can be saved and loaded like any MLlib pipeline.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Model, Pipeline, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from playtrace.operators.features import session_features
from playtrace.plans import encoding
from playtrace.spec import GAME


class ChainedSteps(Transformer):
    """Runs DataFrame functions, or ``(function, *args)`` tuples, in order.

    The steps are arbitrary Python callables, so this stage is for composing a
    job in one process; it is not saved with a pipeline.
    """

    def __init__(self, steps: tuple):
        super().__init__()
        self.steps = steps

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset
        for step in self.steps:
            fn, args = (step[0], step[1:]) if isinstance(step, tuple) else (step, ())
            out = out.transform(fn, *args)
        return out


def chain_steps(*steps: Callable | tuple) -> Transformer:
    """One ML stage that applies the given DataFrame steps in order."""
    return ChainedSteps(steps)


def sql_step(statement: str) -> Transformer:
    """A SQL statement over ``__THIS__`` as a pipeline stage."""
    return SQLTransformer(statement=statement)


def assemble_features(cols: list[str], out: str = "features") -> Transformer:
    """Concatenates scalar and vector columns, in order, into one vector."""
    return VectorAssembler(inputCols=list(cols), outputCol=out)


def standardize(train: DataFrame, col: str, out: str | None = None) -> Model:
    """Subtracts the training mean and divides by the training sample standard deviation."""
    return StandardScaler(withMean=True, withStd=True, inputCol=col,
                          outputCol=out or f"{col}_scaled").fit(train)


def index_category(train: DataFrame, col: str, out: str | None = None, keep_unseen: bool = False) -> Model:
    """Numbers categories by falling training frequency, ties alphabetical."""
    return StringIndexer(inputCol=col, outputCol=out or f"{col}_index",
                         stringOrderType="frequencyDesc",
                         handleInvalid="keep" if keep_unseen else "error").fit(train)


def one_hot(train: DataFrame, col: str, out: str | None = None) -> Model:
    """Dummy columns of an indexed category; the last category is all zeros."""
    return OneHotEncoder(inputCol=col, outputCol=out or f"{col}_onehot", dropLast=True).fit(train)


class SessionFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Game events to one behaviour-feature row per session (a savable stage)."""

    requireMarkers = Param(Params._dummy(), "requireMarkers",
                           "keep only sessions with this many checkpoint rows; -1 keeps all",
                           typeConverter=TypeConverters.toInt)

    def __init__(self, requireMarkers: int = 3):
        super().__init__()
        self._setDefault(requireMarkers=3)
        self._set(requireMarkers=requireMarkers)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        markers = self.getOrDefault(self.requireMarkers)
        return session_features(dataset, GAME, require_markers=None if markers < 0 else markers)


class SlotColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Session features renamed to the raw model slots f00..f13 (as double) plus the category."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return encoding.slot_frame(dataset)


def feature_pipeline(require_markers: int = 3, keep_unseen: bool = False) -> Pipeline:
    """Events to model input: features, imputation, scaling, one-hot, one vector.

    Fit it on training events only; the fitted pipeline then turns any events
    into ``features`` vectors with the training statistics.  The one-hot width
    follows the number of script types seen in training.
    """
    imputed = [f"_imp_{c}" for c in encoding.RAW]
    times = [imputed[i] for i in encoding.SCALED]
    unscaled = [c for i, c in enumerate(imputed) if i not in encoding.SCALED]
    return Pipeline(stages=[
        SessionFeatures(requireMarkers=require_markers),
        SlotColumns(),
        encoding.FillSlots(),
        VectorAssembler(inputCols=times, outputCol="_times"),
        StandardScaler(withMean=True, withStd=True, inputCol="_times", outputCol="_times_scaled"),
        StringIndexer(inputCol=encoding.CATEGORY, outputCol="_category",
                      stringOrderType="frequencyDesc",
                      handleInvalid="keep" if keep_unseen else "error"),
        OneHotEncoder(inputCol="_category", outputCol="_dummies", dropLast=True),
        VectorAssembler(inputCols=[*unscaled, "_times_scaled", "_dummies"], outputCol="features"),
    ])


__all__ = [
    "ChainedSteps",
    "SessionFeatures",
    "SlotColumns",
    "assemble_features",
    "chain_steps",
    "feature_pipeline",
    "index_category",
    "one_hot",
    "sql_step",
    "standardize",
]
