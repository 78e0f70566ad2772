"""Jobs over the answer table, alone or joined with session features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace.operators import labels as lab
from playtrace.operators import quality as qual
from playtrace.plans.feature_jobs import label_matrix_table, session_features_table
from playtrace.sources import tables
from playtrace.spec import GAME


def parse_label_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every answer row with its key split into session and question (null when unusable)."""
    return lab.parse_label_keys(tables.answers(spark, root))


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Wrong and right answers per question."""
    return lab.label_balance(tables.answers(spark, root))


def least_labelled_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The three sessions with the fewest answer rows."""
    return lab.least_labelled_sessions(tables.answers(spark, root), k=3)


def duplicate_answer_keys(spark: SparkSession, root: str) -> DataFrame:
    """Answer keys stored more than once, with their distinct values."""
    return lab.duplicate_answer_keys(tables.answers(spark, root))


def label_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that are unanswered, answered without events, or incompletely answered."""
    return lab.label_coverage(tables.events(spark, root), tables.answers(spark, root))


def unpivot_labels(spark: SparkSession, root: str) -> DataFrame:
    """Valid sessions' features repeated on one row per question, with the answer."""
    feats = session_features_table(spark, root)
    wide = feats.join(label_matrix_table(spark, root), "session_id", "left")
    keep = ["session_id", "max_index", "inv_hours", "optional_observations", "notebook_opens",
            "script_type"]
    return lab.unpivot_labels(wide, keep)


def correctness_by_script_type(spark: SparkSession, root: str) -> DataFrame:
    """Share of right answers per question for each script type of valid sessions."""
    scripts = session_features_table(spark, root).select("session_id", "script_type")
    values = lab.answer_values(tables.answers(spark, root)).where(F.col("correct").isNotNull())
    return (
        scripts.join(values, "session_id")
        .groupBy("script_type", "question")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("correct") == 1).alias("right"))
        .withColumn("rate", F.col("right") / F.col("sessions"))
    )


def submission_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Whether the submission template and the test log describe the same sessions."""
    return qual.submission_coverage(tables.submission(spark, root), tables.test_events(spark, root),
                                    GAME)
