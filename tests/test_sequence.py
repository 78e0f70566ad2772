"""Order operators checked against a plain-Python walk over each session's rows.

A chunk span of 4 index values (and 300 ms for rows without an index) cuts
every session into many chunks, so the neighbour of most rows is found across
a chunk edge.
"""

import random
from dataclasses import replace

import pytest

from playtrace.operators import explore
from playtrace.operators import sequence as seq
from playtrace.sources import tables
from playtrace.spec import GAME
from tests.conftest import data_dir

COLUMNS = "session_id bigint, index int, elapsed_time bigint, event_name string, level_group string"
EVENTS = ["checkpoint", "person_click", "navigate_click", "notebook_click"]
GROUPS = ["0-4", "5-12", "13-22", None]


def made_up_rows(seed: int = 7) -> list[tuple]:
    """Invented events: gaps in the index, repeats, ties, nulls and a clock that steps back."""
    rng = random.Random(seed)
    rows = []
    for s, length in [(21030415009999999, 120), (20090312431273200, 30), (20090312431273201, 9),
                      (5, 1), (None, 4)]:
        t, idx = 0, 0
        for _ in range(length):
            idx += rng.choice([0, 1, 1, 1, 2, 7])
            t += rng.choice([-50, 0, 10, 200, 5000])
            row = (s, None if rng.random() < 0.05 else idx, t, rng.choice(EVENTS), rng.choice(GROUPS))
            rows.append(row)
            if rng.random() < 0.1:
                rows.append(row)
    return rows


def order_key(row):
    return tuple((v is not None, v) for v in row[1:])


def srt(rows):
    """Rows sorted with nulls first in every position."""
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is not None, v) for v in t))


def sessions(rows):
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    return {k: sorted(v, key=order_key) for k, v in by.items()}


def brute_gaps(rows):
    out = []
    for ordered in sessions(rows).values():
        for i, r in enumerate(ordered):
            prev = ordered[i - 1] if i else None
            nxt = ordered[i + 1] if i + 1 < len(ordered) else None
            gap = 0 if prev is None else r[2] - prev[2]
            run = (0 if nxt is None else nxt[2] - r[2] if nxt[3] == r[3]
                   else r[2] - prev[2] if prev is not None and prev[3] == r[3] else r[2])
            same = [p for p in ordered[:i] if p[3] == r[3]]
            out.append((r, gap, max(gap, 0), 0 if nxt is None else nxt[2] - r[2], run,
                        None if not same else r[2] - same[-1][2]))
    return out


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(made_up_rows(), COLUMNS)


# Tiny chunks: 4 index values, and 300 ms for rows without an index.
SMALL = replace(GAME, chunk_span=4, time_chunk_ms=300)


def test_gaps_match_a_walk_over_each_session(events):
    want = brute_gaps(made_up_rows())
    keys = list(events.columns)
    got_prev = srt(seq.gap_since_previous(events, SMALL).select(*keys, "gap_ms", "gap_clamped_ms").collect())
    assert got_prev == srt((*r, g, c) for r, g, c, _, _, _ in want)
    got_next = srt(seq.gap_to_next(events, SMALL).select(*keys, "gap_next_ms").collect())
    assert got_next == srt((*r, n) for r, _, _, n, _, _ in want)
    got_run = srt(seq.gap_within_run(events, SMALL).select(*keys, "run_gap_ms").collect())
    assert got_run == srt((*r, x) for r, _, _, _, x, _ in want)
    got_same = srt(seq.gap_since_same_event(events, SMALL).select(*keys, "same_type_gap_ms").collect())
    assert got_same == srt((*r, s) for r, _, _, _, _, s in want)


def test_chunk_span_does_not_change_results(events):
    small = srt(seq.gap_since_previous(events, SMALL).collect())
    large = srt(seq.gap_since_previous(events, GAME).collect())
    assert small == large


def test_sequence_audit_counts(events):
    want = {}
    for s, ordered in sessions(made_up_rows()).items():
        if s is None:
            continue
        c = dict(events=len(ordered), backward_steps=0, checkpoint_jumps=0, other_jumps=0,
                 repeated_indexes=0)
        for prev, r in zip(ordered, ordered[1:]):
            c["backward_steps"] += r[2] < prev[2]
            if r[1] is not None and prev[1] is not None:
                if r[1] > prev[1] + 1:
                    c["checkpoint_jumps" if prev[3] == "checkpoint" else "other_jumps"] += 1
                c["repeated_indexes"] += r[1] == prev[1]
        want[s] = c
    got = {r["session_id"]: {k: r[k] for k in want[r["session_id"]]}
           for r in seq.sequence_audit(events, SMALL).collect()}
    assert got == want


def test_row_ids_are_gap_free_in_session_order(events, spark):
    rows = seq.add_row_id(events, SMALL).collect()
    ids = sorted(r["row_id"] for r in rows)
    assert ids == list(range(len(made_up_rows())))
    by_id = [tuple(r[c] for c in events.columns) for r in sorted(rows, key=lambda r: r["row_id"])]
    assert by_id == srt(made_up_rows())


def test_session_rows_never_meet_in_one_window(events):
    plan = seq.gap_since_previous(events, GAME)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rows_without_a_session_never_form_a_valid_session(spark):
    from playtrace.operators.features import session_features

    # Invented rows: three checkpoints without a session id, and one valid session.
    rows = [(None, i, 10 * i, "checkpoint", "0-4") for i in range(3)]
    rows += [(7, i, 10 * i, "checkpoint", "0-4") for i in range(3)]
    df = spark.createDataFrame(rows, COLUMNS).selectExpr(
        "*", "cast(null as string) name", "cast(null as string) text", "cast(null as string) fqid",
        "cast(null as double) hover_duration", "1 fullscreen", "1 hq", "1 music")
    got = [r["session_id"] for r in session_features(df, GAME, require_markers=3).collect()]
    assert got == [7]


def test_event_rows_are_exchanged_once(spark):
    events = tables.events(spark, data_dir("sf0.001"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (seq.gap_since_previous(events, GAME), seq.clamped_gaps(events, GAME, 3)):
            plan = job._jdf.queryExecution().executedPlan().toString()
            # Up from the scan to the first exchange: rows that no aggregate has summed up.
            lines = plan.split("\n")
            raw = [k for k, line in enumerate(lines) if "Exchange hashpartitioning" in line and "HashAggregate" not in lines[k + 1] and "SortAggregate" not in lines[k + 1] and "Project" in lines[k + 1]]
            assert len([k for k in raw if "FileScan" in "".join(lines[k + 1 : k + 5])]) == 1, plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job", [seq.gap_since_same_event, seq.gap_within_run, seq.sequence_audit])
def test_no_task_sorts_its_whole_input_file(events, job):
    """The aggregate next to the scan keeps a hash table; one of texts or structs would sort the rows."""
    plan = job(events, GAME)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in [line for line in plan.split("\n") if "Aggregate" in line][-1]


@pytest.mark.parametrize("job", [seq.gap_within_run, seq.sequence_audit])
def test_tasks_do_not_grow_with_the_log(events, monkeypatch, job):
    """Many small parts, however few bytes Spark would put together for a task."""
    want = srt(job(events, GAME).collect())
    monkeypatch.setattr(seq, "ROWS_PER_TASK", 4)
    few = GAME.with_chunk_span(4)
    found = job(events, few)
    assert srt(found.collect()) == want
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_rows_near_markers_are_found_without_a_shuffle(spark, events):
    rows = [tuple(r) for r in events.collect()]
    anchors = {(r[0], r[1]) for r in rows if r[3] == "checkpoint" and None not in r[:2]}
    want = [r for r in rows if None not in r[:2] and any((r[0], r[1] + k) in anchors for k in range(-4, 3))]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = explore.index_neighbourhood(events, GAME, 2, 5)
        assert srt(found.collect()) == srt(want)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_long_logs_are_dealt_out_before_identical_rows_go(events, monkeypatch):
    """No task next to the scan keeps the distinct rows of its whole file."""
    monkeypatch.setattr(seq, "ROWS_PER_TASK", 4)
    merged = explore.union_events(events, events.where("session_id is null"))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange"), plan
    assert srt(merged.collect()) == srt({tuple(r) for r in events.collect()})
