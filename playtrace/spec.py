"""Column roles, declared schemas and the game preset.

Every operator in the package takes an :class:`EventSpec` that names the
columns it works on, so the same code runs on any event log keyed by a session
id and ordered by a per-session index.  :data:`GAME` is the preset for the
detective game's click log.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

SESSION = "session_id"


@dataclass(frozen=True)
class CounterRule:
    """A named row counter: rows of one event type whose column matches.

    ``values`` are compared exactly; ``contains`` adds a substring match and
    ``exclude`` removes values again, which lets ``blocked_exits`` say
    "contains 'block' except block_magnify".
    """

    name: str
    event: str
    column: str
    values: tuple[str, ...] = ()
    contains: str | None = None
    exclude: tuple[str, ...] = ()


@dataclass(frozen=True)
class EventSpec:
    """Names the columns an event-log operator reads.

    ``order`` is the total order of a session's rows (ascending, nulls first),
    ``chunk_span`` the width in index units of the sub-session slices that
    per-session windows are computed over, so a session of any length is
    spread over many tasks.
    """

    session: str = SESSION
    index: str = "index"
    time: str = "elapsed_time"
    event: str = "event_name"
    subtype: str = "name"
    group: str = "level_group"
    text: str = "text"
    fqid: str = "fqid"
    settings: tuple[str, ...] = ("fullscreen", "hq", "music")
    order: tuple[str, ...] = ("index", "elapsed_time", "event_name", "level_group")
    marker: str = "checkpoint"
    expected_markers: int = 3
    chunk_span: int = 4096
    # Width in time units of the slices of rows that have no index.
    time_chunk_ms: int = 600_000
    counters: tuple[CounterRule, ...] = field(default_factory=tuple)
    # (text, label) pairs in priority order, then the label for no match.
    script_markers: tuple[tuple[str, str], ...] = ()
    script_default: str = "nosnark"
    # Event types whose mean gap becomes a session feature, with their column suffix.
    gap_events: tuple[tuple[str, str], ...] = ()
    # Level groups with their own inverse-time feature, with their column suffix.
    timed_groups: tuple[tuple[str, str], ...] = ()

    @property
    def order_and_key(self) -> tuple[str, ...]:
        return (self.session, *self.order)

    def with_chunk_span(self, span: int) -> "EventSpec":
        return replace(self, chunk_span=span)


# Row counters of the game: which observation and notebook clicks count as what.
GAME_COUNTERS = (
    CounterRule("optional_observations", "observation_click", "fqid",
                ("lockeddoor", "coffee", "block_magnify", "photo")),
    CounterRule("closed_area_attempts", "observation_click", "fqid", ("outtolunch", "janitor")),
    CounterRule("blocked_exits", "observation_click", "fqid", ("need_glasses",),
                contains="block", exclude=("block_magnify",)),
    CounterRule("notebook_opens", "notebook_click", "name", ("open",)),
    CounterRule("notebook_page_turns", "notebook_click", "name", ("prev", "next")),
    CounterRule("notebook_clicks", "notebook_click", "name", ("prev", "next", "basic")),
)

# The three dialogue lines that identify a player's script, in priority order.
GAME_SCRIPT_MARKERS = (
    ("Meetings are BORING!", "normal"),
    ("Sure!", "dry"),
    ("Do I have to?", "nohumor"),
)

GAME = EventSpec(
    counters=GAME_COUNTERS,
    script_markers=GAME_SCRIPT_MARKERS,
    script_default="nosnark",
    gap_events=(("cutscene_click", "cutscene"), ("person_click", "person"),
                ("navigate_click", "navigate")),
    timed_groups=(("0-4", "0_4"), ("5-12", "5_12")),
)

QUESTIONS = tuple(range(1, 19))
LABEL_COLUMNS = tuple(f"q{q}" for q in QUESTIONS)

# Each chapter (level group), in order of play, and the questions asked at its end.
CHAPTERS = {"0-4": tuple(range(1, 4)), "5-12": tuple(range(4, 14)), "13-22": tuple(range(14, 19))}


def _schema(ddl: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in ddl])


_EVENT_HEAD = [
    ("session_id", T.LongType()),
    ("index", T.IntegerType()),
    ("elapsed_time", T.LongType()),
    ("event_name", T.StringType()),
    ("name", T.StringType()),
    ("level", T.IntegerType()),
]
_EVENT_TAIL = [
    ("hover_duration", T.DoubleType()),
    ("text", T.StringType()),
    ("fqid", T.StringType()),
    ("room_fqid", T.StringType()),
    ("text_fqid", T.StringType()),
    ("fullscreen", T.IntegerType()),
    ("hq", T.IntegerType()),
    ("music", T.IntegerType()),
    ("level_group", T.StringType()),
]

EVENT_SCHEMA = _schema(_EVENT_HEAD + [
    ("page", T.IntegerType()),
    ("room_coor_x", T.DoubleType()),
    ("room_coor_y", T.DoubleType()),
    ("screen_coor_x", T.IntegerType()),
    ("screen_coor_y", T.IntegerType()),
] + _EVENT_TAIL)

# The held-out log writes page and screen coordinates as doubles and adds the chapter.
TEST_EVENT_SCHEMA = _schema(_EVENT_HEAD + [
    ("page", T.DoubleType()),
    ("room_coor_x", T.DoubleType()),
    ("room_coor_y", T.DoubleType()),
    ("screen_coor_x", T.DoubleType()),
    ("screen_coor_y", T.DoubleType()),
] + _EVENT_TAIL + [("session_level", T.IntegerType())])

ANSWER_SCHEMA = _schema([("session_id", T.StringType()), ("correct", T.IntegerType())])

SUBMISSION_SCHEMA = _schema([
    ("session_id", T.StringType()),
    ("correct", T.IntegerType()),
    ("session_level", T.IntegerType()),
])

SCORE_SCHEMA = _schema([
    ("model_name", T.StringType()),
    ("session_id", T.LongType()),
    ("question", T.IntegerType()),
    ("prediction", T.DoubleType()),
    ("probability", T.DoubleType()),
])

RAW_LINE_SCHEMA = _schema([
    ("line_id", T.LongType()),
    ("file_name", T.StringType()),
    ("line_no", T.IntegerType()),
    ("line", T.StringType()),
])

EVENT_COLUMNS = tuple(EVENT_SCHEMA.fieldNames())
