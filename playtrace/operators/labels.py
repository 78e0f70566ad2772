"""Answer labels: composite keys, the wide label matrix, and label checks.

Answers arrive as ``<session>_q<n>`` keys with a 0/1 value.  Keys are parsed
with built-in regular expressions; unusable keys become null instead of
failing the job.  One value is kept per session and question: the largest
non-null one, so a key stored as both 0 and 1 counts as answered right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrace.functions.columns import parse_label_key
from playtrace.spec import LABEL_COLUMNS, QUESTIONS


def parse_label_keys(answers: DataFrame, key: str = "session_id", value: str = "correct") -> DataFrame:
    """One row per answer row: the key text, its session id and question (or nulls), the value."""
    session, question = parse_label_key(F.col(key))
    return answers.select(
        F.col(key).alias("key"),
        session.alias("session_id"),
        question.alias("question"),
        F.col(value).alias("correct"),
    )


def usable_answers(answers: DataFrame) -> DataFrame:
    """Rows with a usable key: (session_id, question, correct), repeats kept."""
    return parse_label_keys(answers).where(F.col("session_id").isNotNull()).drop("key")


def unusable_keys(answers: DataFrame) -> DataFrame:
    """Answer rows whose key cannot be parsed, kept for reporting."""
    return parse_label_keys(answers).where(F.col("session_id").isNull()).select("key", "correct")


def answer_values(answers: DataFrame) -> DataFrame:
    """One value per (session, question): the largest non-null answer, null if none."""
    return usable_answers(answers).groupBy("session_id", "question").agg(
        F.max("correct").alias("correct")
    )


def pivot_labels(long_values: DataFrame, questions: tuple[int, ...] = QUESTIONS) -> DataFrame:
    """One row per session and one ``q<n>`` column per question.

    The question list is fixed, so no extra job discovers pivot values and the
    columns come out in numeric order.
    """
    return long_values.groupBy("session_id").agg(
        *[F.max(F.when(F.col("question") == q, F.col("correct"))).alias(f"q{q}") for q in questions]
    )


def label_matrix(answers: DataFrame) -> DataFrame:
    """Raw answers to the wide label matrix (session_id, q1..q18)."""
    return pivot_labels(usable_answers(answers))


def unpivot_labels(wide: DataFrame, keep: list[str], questions: tuple[int, ...] = QUESTIONS) -> DataFrame:
    """One row per session and question: ``question``, ``correct``, then ``keep`` columns."""
    cells = F.array(*[
        F.struct(F.lit(q).alias("question"), F.col(f"q{q}").cast("int").alias("correct"))
        for q in questions
    ])
    return wide.select(*keep, F.inline(cells)).select("session_id", "question", "correct",
                                                      *[k for k in keep if k != "session_id"])


def label_balance(answers: DataFrame) -> DataFrame:
    """Sessions answering each question wrong and right."""
    return (
        answer_values(answers)
        .where(F.col("correct").isNotNull())
        .groupBy("question")
        .agg(F.count_if(F.col("correct") == 0).alias("wrong"),
             F.count_if(F.col("correct") == 1).alias("right"))
    )


def least_labelled_sessions(answers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` sessions with the fewest answer rows, ties by id (a top-k report)."""
    counts = usable_answers(answers).groupBy("session_id").agg(F.count(F.lit(1)).alias("answers"))
    top = counts.orderBy(F.col("answers").asc(), F.col("session_id").asc()).limit(k)
    # At most k rows: the window below sees a bounded input.
    w = Window.orderBy(F.col("answers").asc(), F.col("session_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "session_id", "answers")


def duplicate_answer_keys(answers: DataFrame, key: str = "session_id") -> DataFrame:
    """Keys stored more than once, exactly as stored, and how many distinct values they hold."""
    return (
        answers.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("correct").alias("values"))
        .where(F.col("rows") > 1)
    )


def answered_questions(answers: DataFrame) -> DataFrame:
    """Per session with a usable key: the number of distinct questions with a value."""
    return (
        usable_answers(answers)
        .groupBy("session_id")
        .agg(F.count_distinct(F.when(F.col("correct").isNotNull(), F.col("question"))).alias("questions"))
    )


def label_coverage(event_sessions: DataFrame, answers: DataFrame, n_questions: int = 18) -> DataFrame:
    """Sessions whose answers and events disagree.

    ``no_answers``: in the log, no answered question; ``no_events``: answered
    but absent from the log; ``incomplete``: in the log with 1 to n-1 answered.
    """
    logged = event_sessions.select("session_id").where(F.col("session_id").isNotNull()) \
        .distinct().withColumn("_logged", F.lit(True))
    answered = answered_questions(answers)
    both = logged.join(answered, "session_id", "full_outer")
    q = F.coalesce(F.col("questions"), F.lit(0)).cast("bigint")
    in_log = F.coalesce(F.col("_logged"), F.lit(False))
    issue = (
        F.when(in_log & (q == 0), "no_answers")
        .when(~in_log & (q > 0), "no_events")
        .when(in_log & (q < n_questions), "incomplete")
    )
    return both.select("session_id", issue.alias("issue"), q.alias("questions")).where(
        F.col("issue").isNotNull()
    )


__all__ = [
    "LABEL_COLUMNS",
    "answer_values",
    "answered_questions",
    "duplicate_answer_keys",
    "label_balance",
    "label_coverage",
    "label_matrix",
    "least_labelled_sessions",
    "parse_label_keys",
    "pivot_labels",
    "unpivot_labels",
    "unusable_keys",
    "usable_answers",
]
