"""Session-level selection: validity, cleaning, sampling, splitting, key joins.

Joins against session-key tables are equi-joins on the session id, and invalid
sessions are removed by an anti-join with the few that are invalid.  No side is
forced to be broadcast: Spark does that where its measured size allows it, and
adaptive execution splits the partition of a very long session otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.functions.columns import hash_bucket
from playtrace.spec import EventSpec


def marker_counts(events: DataFrame, spec: EventSpec) -> DataFrame:
    """Per non-null session: rows whose event type is the marker, zero included."""
    return (
        events.where(F.col(spec.session).isNotNull())
        .groupBy(spec.session)
        .agg(F.count_if(F.col(spec.event) == spec.marker).alias("checkpoints"))
    )


def checkpoint_violations(events: DataFrame, spec: EventSpec, expected: int | None = None) -> DataFrame:
    """Sessions whose number of marker rows is not the expected one."""
    expected = spec.expected_markers if expected is None else expected
    return marker_counts(events, spec).where(F.col("checkpoints") != expected)


def valid_sessions(events: DataFrame, spec: EventSpec, expected: int | None = None) -> DataFrame:
    """Sessions with exactly the expected number of marker rows (repeats counted)."""
    expected = spec.expected_markers if expected is None else expected
    return marker_counts(events, spec).where(F.col("checkpoints") == expected).select(spec.session)


def keep_sessions(df: DataFrame, keys: DataFrame, key: str = "session_id") -> DataFrame:
    """All rows of the listed sessions."""
    return df.join(keys.select(key), key, "left_semi")


def exclude_sessions(df: DataFrame, keys: DataFrame, key: str = "session_id") -> DataFrame:
    """All rows of the other sessions; a null key matches nothing and is kept."""
    return df.join(keys.select(key), key, "left_anti")


def drop_invalid_sessions(events: DataFrame, spec: EventSpec, expected: int | None = None) -> DataFrame:
    """The event log without sessions whose marker count is wrong (zero included), and without null sessions."""
    rows = events.where(F.col(spec.session).isNotNull())
    return exclude_sessions(rows, checkpoint_violations(events, spec, expected), spec.session)


def distinct_sessions(df: DataFrame, key: str = "session_id") -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def with_bucket(df: DataFrame, key: str = "session_id", seed: int = 1) -> DataFrame:
    return df.withColumn("bucket", hash_bucket(F.col(key), seed))


def sample_sessions(df: DataFrame, fraction: float, seed: int = 1, key: str = "session_id") -> DataFrame:
    """Distinct sessions whose hash bucket is below ``fraction * 10000``."""
    limit = int(round(fraction * 10_000))
    return with_bucket(distinct_sessions(df, key), key, seed).where(F.col("bucket") < limit)


def sampled_events(df: DataFrame, fraction: float, seed: int = 1, key: str = "session_id") -> DataFrame:
    """All rows of the sampled sessions.

    The bucket depends only on the key, so each row is tested where it lies:
    a map-only filter, no join and no shuffle.
    """
    limit = int(round(fraction * 10_000))
    return df.where(F.col(key).isNotNull() & (hash_bucket(F.col(key), seed) < limit))


def split_label(bucket_col: str = "bucket", train_fraction: float = 0.8):
    return F.when(F.col(bucket_col) < int(round(train_fraction * 10_000)), "train").otherwise("test")


def split_sessions(
    sessions: DataFrame, train_fraction: float = 0.8, seed: int = 1, key: str = "session_id"
) -> DataFrame:
    """(session, bucket, split): 'train' below ``train_fraction * 10000``, else 'test'."""
    return with_bucket(sessions, key, seed).withColumn("split", split_label("bucket", train_fraction))


def split_by_session(
    df: DataFrame, train_fraction: float = 0.8, seed: int = 1, key: str = "session_id"
) -> tuple[DataFrame, DataFrame]:
    """Two disjoint, complete row sets that never divide a session (map-only filters)."""
    b = hash_bucket(F.col(key), seed)
    cut = int(round(train_fraction * 10_000))
    return df.where(b < cut), df.where(b >= cut)


def attach_labels(features: DataFrame, wide_labels: DataFrame, key: str = "session_id") -> DataFrame:
    """Adds the label columns; sessions without labels stay, with nulls."""
    return features.join(wide_labels, key, "left")
