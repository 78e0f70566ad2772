"""Scalar and array column functions (all built-in Spark expressions)."""

from playtrace.functions.columns import (
    LABEL_KEY_PATTERN,
    MS_PER_HOUR,
    clamp_negative,
    classify_script,
    hash_bucket,
    hours_rounded,
    ms_to_hours,
    parse_label_key,
    reciprocal,
    row_digest,
    safe_ratio,
    to_label_set,
    vector_element,
)

__all__ = [
    "LABEL_KEY_PATTERN",
    "MS_PER_HOUR",
    "clamp_negative",
    "classify_script",
    "hash_bucket",
    "hours_rounded",
    "ms_to_hours",
    "parse_label_key",
    "reciprocal",
    "row_digest",
    "safe_ratio",
    "to_label_set",
    "vector_element",
]
