"""Opening the game's sources with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playtrace import spec


class SchemaMismatch(ValueError):
    """A source's stored columns or types differ from its declaration."""


@dataclass(frozen=True)
class Source:
    """A named table: where it lives relative to the dataset root, and its schema."""

    name: str
    schema: T.StructType
    file: str | None = None

    def path(self, root: str) -> str:
        return f"{root.rstrip('/')}/{self.file or self.name + '.parquet'}"


GAME_LOG = Source("game_log", spec.EVENT_SCHEMA)
GAME_LOG_TEST = Source("game_log_test", spec.TEST_EVENT_SCHEMA)
GAME_ANSWERS = Source("game_answers", spec.ANSWER_SCHEMA)
GAME_SUBMISSION = Source("game_submission", spec.SUBMISSION_SCHEMA)
MODEL_SCORES = Source("model_scores", spec.SCORE_SCHEMA)
RAW_LINES = Source("raw_lines", spec.RAW_LINE_SCHEMA)

GAME_SOURCES = (GAME_LOG, GAME_LOG_TEST, GAME_ANSWERS, GAME_SUBMISSION)


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Returns ``df`` if its columns and types are exactly the declared ones."""
    if _shape(df.schema) != _shape(declared):
        raise SchemaMismatch(
            f"{name}: stored columns {_shape(df.schema)} differ from declared {_shape(declared)}"
        )
    return df


def read_source(spark: SparkSession, root: str, source: Source) -> DataFrame:
    """Lazily opens a Parquet source and checks it against its declaration.

    Only the footer is read here; no rows are scanned until an action runs.
    """
    df = spark.read.parquet(source.path(root))
    return check_schema(df, source.schema, source.name)


def load_dataset(
    spark: SparkSession, root: str, sources: tuple[Source, ...] = GAME_SOURCES
) -> dict[str, DataFrame]:
    """One lazily opened, schema-checked DataFrame per named source."""
    return {s.name: read_source(spark, root, s) for s in sources}


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and stored row count, repeats included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, GAME_LOG)


def test_events(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, GAME_LOG_TEST)


def answers(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, GAME_ANSWERS)


def submission(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, GAME_SUBMISSION)


def scores(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, MODEL_SCORES)


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, RAW_LINES)
