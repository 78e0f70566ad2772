"""How players move, progress and read: rooms, levels and dialogue lines.

All three look at neighbouring rows of a session, through the slices of
``sequence``, so one endless session spreads over many tasks.  Medians come from
ranks across range partitions, never from the values of one group in one task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrace.functions.columns import clamp_negative
from playtrace.operators.durations import grouped_medians
from playtrace.operators.sequence import NEXT, PREV, clamped_gaps, order_struct, with_neighbours
from playtrace.spec import EventSpec
from playtrace.storage import checkpoint_root

DIALOGUE_EVENTS = ("person_click", "cutscene_click")


def room_transitions(df: DataFrame, spec: EventSpec, room: str = "room_fqid") -> DataFrame:
    """Moves, sessions and share of departures for every pair of rooms that players moved between.

    A move is a row in another room than the session's previous row.  Moves are first
    counted per session, so that sessions are counted without a second exchange of rows.
    """
    rows = with_neighbours(df.where(F.col(spec.session).isNotNull()), replace(spec, order=(*spec.order, room)))
    left = F.col(PREV).getField(room)
    moves = rows.where(left != F.col(room)).groupBy(spec.session, left.alias("from_room"), F.col(room).alias("to_room")).agg(F.count("*").alias("_moves"))
    pairs = moves.groupBy("from_room", "to_room").agg(F.sum("_moves").alias("moves"), F.count("*").alias("sessions"))
    return pairs.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_room")))


def level_progress(df: DataFrame, spec: EventSpec, last_group: str, level: str = "level") -> DataFrame:
    """Per level: sessions that reached it, those that gave up there, and the median time spent in it.

    A session gave up in its highest level if it has no marker row of ``last_group``.
    A row's time since the previous one counts for the row's level; rows without a level count for none.
    """
    checkpoint_root(df.sparkSession)
    rows = clamped_gaps(df.where(F.col(spec.session).isNotNull()), replace(spec, order=(*spec.order, level)))
    ended = (F.col(spec.event) == spec.marker) & (F.col(spec.group) == last_group)
    spent = rows.groupBy(spec.session, level).agg(F.sum("_gap").alias("_ms"), F.count_if(ended).alias("_ended"))
    # A session has one row per level here.
    session = Window.partitionBy(spec.session)
    gave_up = (F.col(level) == F.max(level).over(session)) & (F.sum("_ended").over(session) == 0)
    reached = spent.select(level, "_ms", gave_up.alias("_gave_up")).where(F.col(level).isNotNull()).checkpoint()
    counts = reached.groupBy(level).agg(F.count("*").alias("sessions"), F.count_if("_gave_up").alias("gave_up"))
    medians = grouped_medians(reached, [level], "_ms")
    return counts.join(medians, level, "left").select(level, "sessions", "gave_up", (F.col("median") / 1000).alias("median_seconds"))


def readings(df: DataFrame, spec: EventSpec) -> DataFrame:
    """Session, text and ``read_ms`` of every dialogue line that was followed by another event.

    Rows are ordered by all columns.  Repeated rows are neighbours then, and only the last of them counts.
    """
    everything = replace(spec, order=tuple(c for c in df.columns if c != spec.session))
    rows = with_neighbours(df.where(F.col(spec.session).isNotNull()), everything, prev=False, nxt=True)
    following = F.col(NEXT)
    shown = F.col(spec.event).isin(*DIALOGUE_EVENTS) & (F.col(spec.text) != "")
    once = following.isNotNull() & ~following.eqNullSafe(order_struct(everything))
    return rows.where(shown & once).select(spec.session, spec.text, clamp_negative(following.getField(spec.time) - F.col(spec.time)).alias("read_ms"))


def reading_pace(df: DataFrame, spec: EventSpec) -> DataFrame:
    """Per session: lines read, median time per character, and the share read faster than the line's median over all players."""
    checkpoint_root(df.sparkSession)
    read = readings(df, spec).withColumn("_pace", F.col("read_ms") / F.length(spec.text)).checkpoint()
    usual = grouped_medians(read, [spec.text], "read_ms", "_usual")
    faster = read.join(usual, spec.text).groupBy(spec.session).agg(F.count("*").alias("readings"), F.count_if(F.col("read_ms") < F.col("_usual")).alias("_faster"))
    pace = grouped_medians(read, [spec.session], "_pace", "median_ms_per_char")
    return faster.join(pace, spec.session).select(spec.session, "readings", "median_ms_per_char", (F.col("_faster") / F.col("readings")).alias("faster_share"))
