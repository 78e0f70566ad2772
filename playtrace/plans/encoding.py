"""Session features to the 17-slot model input.

Slots f00..f10 are raw counts, settings and mean gaps; f11..f13 are the three
inverse play times, standardised; f14..f16 one-hot encode the script type.
Missing values take the training mean first.  Every statistic comes from the
training rows only, through ``pyspark.ml`` stages whose fitted state is a few
numbers per column, so the fitted encoder is tiny and can be saved and reused.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Feature columns in slot order f00..f13; the last three are scaled.
RAW_SLOTS = (
    "max_index", "optional_observations", "closed_area_attempts", "notebook_opens",
    "notebook_page_turns", "fullscreen", "hq", "music", "mean_gap_ms_cutscene",
    "mean_gap_ms_person", "mean_gap_ms_navigate", "inv_hours", "inv_hours_0_4", "inv_hours_5_12",
)
SCALED = (11, 12, 13)
N_DUMMIES = 3
SLOTS = tuple(f"f{i:02d}" for i in range(len(RAW_SLOTS) + N_DUMMIES))
CATEGORY = "script_type"


def _imputed(i: int) -> str:
    return f"_imp_f{i:02d}"


RAW = tuple(f"f{i:02d}" for i in range(len(RAW_SLOTS)))


class FillSlots(Estimator):
    """Fills nulls of the raw slots with the training mean, or with 0 where no training row has a value."""

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        means = dataset.agg(*[F.mean(c).alias(c) for c in RAW]).first()
        filled = (f"coalesce({c}, {means[c] or 0.0!r}D) AS _imp_{c}" for c in RAW)
        return SQLTransformer(statement=f"SELECT *, {', '.join(filled)} FROM __THIS__")


def encoder_pipeline(keep_unseen: bool = False) -> Pipeline:
    """Training means for nulls -> assembler -> standard scaler -> string indexer.

    The indexer numbers script types by falling training frequency, ties in
    alphabetical order.  An unseen type fails the transform unless
    ``keep_unseen``, which encodes it as all-zero dummies.
    """
    return Pipeline(stages=[
        FillSlots(),
        VectorAssembler(inputCols=[_imputed(i) for i in SCALED], outputCol="_times"),
        StandardScaler(withMean=True, withStd=True, inputCol="_times", outputCol="_times_scaled"),
        StringIndexer(inputCol=CATEGORY, outputCol="_category", stringOrderType="frequencyDesc",
                      handleInvalid="keep" if keep_unseen else "error"),
    ])


def slot_frame(features: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Session features renamed to raw slots f00..f13 (as double), plus the category."""
    return features.select(
        "session_id",
        *[F.col(c).cast("double").alias(f"f{i:02d}") for i, c in enumerate(RAW_SLOTS)],
        CATEGORY,
        *extra,
    )


def fit_encoder(train_slots: DataFrame, keep_unseen: bool = False) -> PipelineModel:
    return encoder_pipeline(keep_unseen).fit(train_slots)


def encode(model: PipelineModel, slots: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Applies a fitted encoder: returns session_id, f00..f16, then ``extra`` columns."""
    labels = model.stages[-1].labels
    n_real = min(N_DUMMIES, max(len(labels) - 1, 0))
    out = model.transform(slots)
    scaled = vector_to_array(F.col("_times_scaled"))
    cols = []
    for i in range(len(RAW_SLOTS)):
        if i in SCALED:
            cols.append(scaled[SCALED.index(i)].alias(f"f{i:02d}"))
        else:
            cols.append(F.col(_imputed(i)).alias(f"f{i:02d}"))
    for k in range(N_DUMMIES):
        dummy = F.when(F.col("_category") == float(k), 1.0).otherwise(0.0) if k < n_real else F.lit(0.0)
        cols.append(dummy.alias(f"f{len(RAW_SLOTS) + k:02d}"))
    return out.select("session_id", *cols, *extra)


def assemble(df: DataFrame, out: str = "features") -> DataFrame:
    """Concatenates the 17 slots into one ML vector column."""
    return VectorAssembler(inputCols=list(SLOTS), outputCol=out).transform(df)
