"""Jobs that open the game's sources and parse raw CSV exports.

The raw exports are kept as a table of physical lines.  Spark's CSV parser
(``from_csv``) runs on each line where it is stored, so parsing is a map-only
stage that scales with the number of lines and keeps each row's file name and
line number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace import storage
from playtrace.operators import sessions as ses
from playtrace.sources import csv as csvsrc
from playtrace.sources import tables
from playtrace.spec import ANSWER_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA, TEST_EVENT_SCHEMA

TRAIN_PREFIX = "train-"
TEST_PREFIX = "test-"
ANSWER_PREFIX = "train_labels-"
LINES = ("raw_lines",)
LOG = ("game_log",)
# What every event has.
REQUIRED = ("session_id", "index", "elapsed_time", "event_name", "name", "room_fqid")


def load_game_sources(spark: SparkSession, root: str) -> DataFrame:
    """Opens the four game sources with their declared schemas; one row count each."""
    return tables.table_counts(tables.load_dataset(spark, root))


def parsed_train_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed events of the raw train CSV lines, with file name and line number."""
    return csvsrc.parse_lines(tables.raw_lines(spark, root), EVENT_SCHEMA, TRAIN_PREFIX)


def ingest_event_csv(spark: SparkSession, root: str) -> DataFrame:
    """Parses raw train lines into typed events and stores them as Parquet."""
    path = storage.stage_path(spark, "ingested_events", root, LINES)
    return storage.materialize(spark, path, lambda: parsed_train_events(spark, root))


def ingest_test_event_csv(spark: SparkSession, root: str) -> DataFrame:
    """Parses raw test lines with the held-out schema and stores them as Parquet."""
    path = storage.stage_path(spark, "ingested_test_events", root, LINES)
    return storage.materialize(
        spark, path,
        lambda: csvsrc.parse_lines(tables.raw_lines(spark, root), TEST_EVENT_SCHEMA, TEST_PREFIX),
    )


def ingest_answer_csv(spark: SparkSession, root: str) -> DataFrame:
    """Parses raw answer lines into (key, correct) rows and stores them as Parquet."""
    path = storage.stage_path(spark, "ingested_answers", root, LINES)
    return storage.materialize(
        spark, path,
        lambda: csvsrc.parse_lines(tables.raw_lines(spark, root), ANSWER_SCHEMA, ANSWER_PREFIX),
    )


def read_csv_strings(spark: SparkSession, root: str) -> DataFrame:
    """Raw train lines with every column as text."""
    return csvsrc.parse_lines(tables.raw_lines(spark, root), csvsrc.all_strings(EVENT_SCHEMA),
                              TRAIN_PREFIX)


def read_csv_inferred(spark: SparkSession, root: str) -> DataFrame:
    """The narrowest type every field of each train column parses as."""
    lines = tables.raw_lines(spark, root)
    header = (
        lines.where(lines.file_name.startswith(TRAIN_PREFIX) & (lines.line_no == 1))
        .orderBy("file_name").select("line").limit(1).collect()
    )
    columns = header[0]["line"].split(",") if header else list(EVENT_SCHEMA.fieldNames())
    return csvsrc.infer_line_types(lines, TRAIN_PREFIX, columns)


def incomplete() -> Column:
    """True for an event that lacks a required value."""
    return reduce(Column.__or__, (F.col(c).isNull() for c in REQUIRED))


def replace_sessions(log: DataFrame, exported: DataFrame) -> DataFrame:
    """The log with every session that has a complete exported row replaced by all such rows.

    Repeated rows are kept.  Replacing with the same rows again changes nothing.
    """
    accepted = exported.where(~incomplete()).select(*EVENT_COLUMNS)
    return ses.exclude_sessions(log, ses.distinct_sessions(accepted)).select(*EVENT_COLUMNS).unionByName(accepted)


def merge_new_exports(spark: SparkSession, root: str) -> DataFrame:
    """Loads the exported train lines into the event log and stores the merged log.

    Lines without a required value are stored apart, with their file name and line number.
    """
    lines = csvsrc.parse_lines(tables.raw_lines(spark, root), EVENT_SCHEMA, TRAIN_PREFIX, keep=("file_name", "line_no", "line"))
    set_aside(spark, root, lines)
    path = storage.stage_path(spark, "merged_log", root, LOG + LINES)
    return storage.materialize(spark, path, lambda: replace_sessions(tables.events(spark, root), lines))


def set_aside(spark: SparkSession, root: str, lines: DataFrame) -> DataFrame:
    """``file_name``, ``line_no`` and ``line`` of the exported lines that can't be loaded (stored, reused)."""
    path = storage.stage_path(spark, "set_aside_lines", root, LINES)
    return storage.materialize(spark, path, lambda: lines.where(incomplete()).select("file_name", "line_no", "line"))


def export_event_csv(spark: SparkSession, root: str) -> DataFrame:
    """Writes the event log as CSV files and returns the rows as they read back."""
    base = storage.stage_path(spark, "exported_csv", root, LOG)
    done = storage.finished_attempt(spark, base)
    if done is None:
        done = storage.new_attempt(base)
        csvsrc.write_csv_exact(tables.events(spark, root), done)
    return csvsrc.read_csv_exact(spark, done, EVENT_SCHEMA)
