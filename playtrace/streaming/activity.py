"""Events and active sessions per calendar day over an event stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace.spec import EVENT_SCHEMA, GAME, EventSpec
from playtrace.streaming import source

HOUR_MS, DAY_MS = 3_600_000, 86_400_000


def event_day(spec: EventSpec = GAME) -> Column:
    """The date of an event: its session's start hour, which begins the session id as YYMMDDHH, plus its elapsed time.

    Null for ids that aren't of 17 digits or don't begin with a date and an hour.
    """
    digits = F.col(spec.session).cast("string")
    hour = F.substring(digits, 7, 2).try_cast("int")
    date = F.when(F.length(digits) == 17, F.try_to_date(F.concat(F.lit("20"), F.substring(digits, 1, 6)), "yyyyMMdd"))
    days = F.floor((hour * F.lit(HOUR_MS).cast("bigint") + F.col(spec.time)) / DAY_MS).cast("int")
    return F.when(hour.between(0, 23) & (F.col(spec.session) > 0), F.date_add(date, days))


def stream_daily_activity(spark: SparkSession, root: str, files_per_batch: int | None = None, spec: EventSpec = GAME) -> DataFrame:
    """Streams the game log and returns each day's events and distinct sessions so far.

    The stream counts per day and session, so a late row adds to its day, and a session is never counted twice.
    """
    work = source.work_folder(spark, "stream_daily_activity", root, "game_log", spec)
    stream = source.table_stream(spark, root, "game_log", EVENT_SCHEMA, files_per_batch)
    counts = stream.groupBy(event_day(spec).alias("day"), spec.session).agg(F.count("*").alias("events"))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda batch, epoch: source.keep(batch, f"{work}/counts", epoch))
    source.run_available(writer, f"{work}/checkpoint")
    newest = source.newest(spark, f"{work}/counts", ["day", spec.session], "day date, session_id bigint, events bigint")
    return newest.groupBy("day").agg(F.sum("events").alias("events"), F.count(spec.session).alias("sessions"))
