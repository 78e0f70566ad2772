"""CSV line parsing checked against a plain-Python parser of the same lines."""

import math
import re

import pytest

from playtrace.plans import ingest_jobs, log_jobs
from playtrace.sources import csv as csvsrc
from playtrace.sources import tables
from playtrace.sources.csv import all_strings
from playtrace.spec import ANSWER_SCHEMA, EVENT_SCHEMA, TEST_EVENT_SCHEMA
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def split_fields(line: str) -> list[tuple[str, bool]]:
    """(text, was_quoted) per field: RFC 4180 quoting, doubled quotes, backslash as data."""
    fields, buf, quoted, in_quotes, i = [], [], False, False, 0
    while i < len(line):
        c = line[i]
        if in_quotes:
            if c == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    buf.append('"')
                    i += 1
                else:
                    in_quotes = False
            else:
                buf.append(c)
        elif c == '"' and not buf:
            in_quotes, quoted = True, True
        elif c == ",":
            fields.append(("".join(buf), quoted))
            buf, quoted = [], False
        else:
            buf.append(c)
        i += 1
    fields.append(("".join(buf), quoted))
    return fields


INT = re.compile(r"^[+-]?[0-9]+$")


def convert(text: str, quoted: bool, type_name: str):
    if text == "" and not quoted:
        return None
    if type_name == "string":
        return text
    if type_name in ("int", "bigint"):
        if not INT.match(text):
            return None
        v = int(text)
        bits = 31 if type_name == "int" else 63
        return v if -(2**bits) <= v < 2**bits else None
    try:
        return float(text)
    except ValueError:
        return None


def brute_force(spark, root, prefix, schema):
    lines = tables.raw_lines(spark, root).where(f"file_name LIKE '{prefix}%'").collect()
    types = [f.dataType.simpleString() for f in schema.fields]
    out = []
    for r in lines:
        if r.line_no == 1 or r.line == "":
            continue
        fields = split_fields(r.line)
        values = [convert(*fields[i], t) if i < len(fields) else None for i, t in enumerate(types)]
        out.append((*values, r.file_name, r.line_no))
    return out


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def assert_same_rows(got, want):
    got = {(r[-2], r[-1]): tuple(r) for r in got}
    want = {(r[-2], r[-1]): tuple(r) for r in want}
    assert got.keys() == want.keys()
    bad = [k for k in want if not all(same(x, y) for x, y in zip(got[k], want[k]))]
    assert not bad, f"{len(bad)} lines differ, e.g. {got[bad[0]]} vs {want[bad[0]]}"


@pytest.mark.parametrize("folder", FOLDERS)
def test_train_lines_parse_like_plain_python(spark, folder):
    root = data_dir(folder)
    got = ingest_jobs.ingest_event_csv(spark, root).collect()
    assert_same_rows(got, brute_force(spark, root, "train-", EVENT_SCHEMA))


@pytest.mark.parametrize("folder", FOLDERS)
def test_test_lines_parse_with_their_own_schema(spark, folder):
    root = data_dir(folder)
    df = ingest_jobs.ingest_test_event_csv(spark, root)
    assert dict(df.dtypes)["page"] == "double" and "session_level" in df.columns
    assert_same_rows(df.collect(), brute_force(spark, root, "test-", TEST_EVENT_SCHEMA))


@pytest.mark.parametrize("folder", FOLDERS)
def test_answer_lines_keep_keys_as_text(spark, folder):
    root = data_dir(folder)
    got = ingest_jobs.ingest_answer_csv(spark, root).collect()
    assert_same_rows(got, brute_force(spark, root, "train_labels-", ANSWER_SCHEMA))


@pytest.mark.parametrize("folder", FOLDERS)
def test_string_read_keeps_empty_quoted_text(spark, folder):
    root = data_dir(folder)
    strings = all_strings(EVENT_SCHEMA)
    got = ingest_jobs.read_csv_strings(spark, root).collect()
    assert_same_rows(got, brute_force(spark, root, "train-", strings))


def narrowest(values: list[tuple[str, bool]]) -> str:
    present = [t for t, q in values if not (t == "" and not q)]
    if not present:
        return "string"
    for type_name in ("int", "bigint", "double"):
        if all(convert(t, True, type_name) is not None for t in present):
            return type_name
    return "string"


@pytest.mark.parametrize("folder", FOLDERS)
def test_inferred_types_are_the_narrowest_that_fit(spark, folder):
    root = data_dir(folder)
    lines = tables.raw_lines(spark, root).where("file_name LIKE 'train-%'").collect()
    header = next(r.line for r in sorted(lines, key=lambda r: r.file_name) if r.line_no == 1)
    columns = header.split(",")
    rows = [split_fields(r.line) for r in lines if r.line_no > 1 and r.line != ""]
    want = [
        (i + 1, c, narrowest([f[i] for f in rows if i < len(f)])) for i, c in enumerate(columns)
    ]
    got = [tuple(r) for r in ingest_jobs.read_csv_inferred(spark, root).orderBy("position").collect()]
    assert got == want


def test_union_keeps_each_distinct_row_once(spark):
    root = data_dir("odd")
    log = [tuple(r) for r in tables.events(spark, root).collect()]
    parsed = [tuple(r)[:-2] for r in ingest_jobs.ingest_event_csv(spark, root).collect()]
    key = lambda row: tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)
    want = {key(r) for r in log + parsed}
    got = [key(tuple(r)) for r in log_jobs.union_events(spark, root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_load_game_sources_rejects_a_changed_schema(spark, tmp_path):
    from playtrace.sources.tables import GAME_ANSWERS, SchemaMismatch, read_source

    bad = tmp_path / "game_answers.parquet"
    spark.createDataFrame([("1_q1", 1.0)], "session_id string, correct double").write.parquet(str(bad))
    with pytest.raises(SchemaMismatch):
        read_source(spark, str(tmp_path), GAME_ANSWERS)


def test_csv_files_are_read_with_overridden_options(spark, tmp_path):
    from pyspark.sql import types as T

    schema = T.StructType.fromDDL("id int, text string")
    # Invented lines; the first text ends in a backslash.
    (tmp_path / "a.csv").write_text('id,text\n1,"a, ""b"" \\"\n2,""\nx,c\n')
    (tmp_path / "b.csv").write_text('id;text\n1;"a;b"\n')
    a, b = str(tmp_path / "a.csv"), str(tmp_path / "b.csv")
    rows = lambda df: [tuple(r) for r in df.collect()]
    typed = [(1, 'a, "b" \\'), (2, ""), (None, "c")]
    assert rows(csvsrc.read_csv_typed(spark, a, schema)) == typed
    assert rows(csvsrc.read_csv_dialogue(spark, a, schema)) == typed
    assert rows(csvsrc.read_csv_strings(spark, a)) == [("1", typed[0][1]), ("2", ""), ("x", "c")]
    assert rows(csvsrc.read_csv_typed(spark, b, schema, sep=";")) == [(1, "a;b")]
    assert rows(csvsrc.read_csv_strings(spark, b, sep=";")) == [("1", "a;b")]
    assert csvsrc.read_csv_inferred(spark, b, sep=";").dtypes == [("id", "int"), ("text", "string")]


@pytest.mark.parametrize("folder", FOLDERS)
def test_merged_log_replaces_exported_sessions(spark, folder):
    root, required = data_dir(folder), [EVENT_SCHEMA.fieldNames().index(c) for c in ingest_jobs.REQUIRED]
    exported = brute_force(spark, root, "train-", EVENT_SCHEMA)
    accepted = [r[:20] for r in exported if all(r[k] is not None for k in required)]
    sessions = {r[0] for r in accepted}
    kept = [tuple(r) for r in tables.events(spark, root).collect() if r["session_id"] not in sessions]
    merged = ingest_jobs.merge_new_exports(spark, root)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(kept + accepted, key=repr)
    lines = csvsrc.parse_lines(tables.raw_lines(spark, root), EVENT_SCHEMA, "train-")
    again = ingest_jobs.replace_sessions(merged, lines)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(kept + accepted, key=repr)
    aside = {(r["file_name"], r["line_no"]) for r in ingest_jobs.set_aside(spark, root, lines).collect()}
    assert aside == {r[20:] for r in exported if any(r[k] is None for k in required)}


def test_a_session_of_the_log_can_be_sent_again(spark):
    log = tables.events(spark, data_dir("sf0.001"))
    one = log.first()["session_id"]
    sent = log.where(f"session_id = {one}").limit(3)
    sent = sent.union(sent)
    merged = ingest_jobs.replace_sessions(log, sent.union(sent.selectExpr(*(c if c != "name" else "null AS name" for c in sent.columns))))
    assert merged.where(f"session_id = {one}").count() == 6
    assert merged.where(f"session_id <> {one}").count() == log.where(f"session_id <> {one}").count()


def test_exported_texts_come_back_unchanged(spark, tmp_path):
    texts = [None, "", "a\\", "\\", '\\"', 'x,"y"', "a\r\nb", "\n", " lead", "trail ", "\t", "#c", '"', "a\rb", " ", "é漢🙂", "null", "\x00", '"",', "x" * 200_000]
    rows = spark.createDataFrame([(k, t, x, t) for k, t in enumerate(texts) for x in (0.1 + 0.2, None, 1e-300)], "n bigint, t string, x double, u string")
    csvsrc.write_csv_exact(rows, str(tmp_path / "out"), rows_per_file=7)
    back = csvsrc.read_csv_exact(spark, str(tmp_path / "out"), rows.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
