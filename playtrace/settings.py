"""Session settings sized for a given input, for callers who build the SparkSession.

The library never changes a running session's settings; these are the
values to start a session with when the log is large.  Shuffle partitions are
sized so that a partition of shuffled event rows stays near
``partition_bytes``, file splits read the same amount, and adaptive execution
coalesces small partitions and splits skewed ones (one session may hold a
large share of all rows).
"""

from __future__ import annotations

import math

MB = 1024 * 1024


def cluster_settings(input_bytes: int, total_cores: int, partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Spark settings for reading about ``input_bytes`` of Parquet on ``total_cores`` cores."""
    partitions = max(total_cores * 2, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        # Session-key tables are broadcast only when adaptive execution measures them small.
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MB),
    }
