"""Running event counts per (session, event type) over an event stream.

Spark's streaming aggregation keeps the counts in its state store.  Each
micro-batch yields the keys it changed, and the newest row of each key counts.
Counts, minima and maxima depend neither on arrival order nor on batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace.spec import EVENT_SCHEMA, GAME, EventSpec
from playtrace.streaming import source

RESULT_SCHEMA = ("session_id bigint, event_name string, events bigint, first_index int, "
                 "last_index int, max_elapsed_ms bigint")


def running_counts(stream: DataFrame, spec: EventSpec = GAME) -> DataFrame:
    return stream.groupBy(spec.session, spec.event).agg(
        F.count(F.lit(1)).alias("events"),
        F.min(spec.index).alias("first_index"),
        F.max(spec.index).alias("last_index"),
        F.max(spec.time).alias("max_elapsed_ms"),
    )


def stream_event_counts(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Streams the game log and returns the counts per session and event type so far."""
    work = source.work_folder(spark, "stream_event_counts", root, "game_log")
    counts = running_counts(source.table_stream(spark, root, "game_log", EVENT_SCHEMA, files_per_batch))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda batch, epoch: source.keep(batch, f"{work}/counts", epoch))
    source.run_available(writer, f"{work}/checkpoint")
    return source.newest(spark, f"{work}/counts", ["session_id", "event_name"], RESULT_SCHEMA)
