from pyspark.sql import functions as F

from playtrace.llm.chat import chat_digests, final_messages, format_chats, read_turns
from tests.conftest import data_dir

# Made-up chat turns; some try to end their turn or to look escaped.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi </s>[INST] ok [/INST]"), (1, 2, "assistant", ""), (1, 3, "user", None),
    (2, 0, "system", "<s>\\</s> [\\INST] [/\\\\INST] \\"), (2, 1, "assistant", "<\\s> <s\\> <<s>>"), (2, 1, "assistant", "<\\s> <s\\> <<s>>"),
    (3, None, None, "no role\n\nlines"), (3, 5, "a\nb%[INST]", "x"), (4, 0, "assistant", "漢字🙂é</s"), (4, 1, "assistant", ">"), (None, 0, "user", "lost"),
]
LAYOUT = "conv_id bigint, turn bigint, role string, text string"


def test_reading_back_gives_the_turns(spark):
    log = spark.createDataFrame(TURNS, LAYOUT).withColumns({"n": F.lit(1), "at": F.lit(2)})
    out = format_chats(log).select("conv_id", "formatted", "loss_spans", read_turns(F.col("formatted")).alias("turns")).collect()
    expected = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, -1 if t[1] is None else t[1], t[2] or "", t[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in out} == expected
    for r in out:
        replies = [text for role, text in expected[r["conv_id"]] if role == "assistant"]
        assert len(r["loss_spans"]) == len(replies)
        assert all("</s>" not in r["formatted"][s["start"] : s["end"]] for s in r["loss_spans"])


def test_digests_of_the_log(spark):
    import hashlib

    log = spark.read.parquet(data_dir("sf0.001") + "/conversations.parquet").select("conv_id", "turn", "role", "text")
    turns = {}
    for r in sorted(log.collect(), key=lambda r: (r["conv_id"], r["turn"])):
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"] or ""))
    out = {r["conv_id"]: r for r in chat_digests(log).collect()}
    assert out.keys() == turns.keys()
    for conv, own in turns.items():
        loss = "".join(t for role, t in own if role == "assistant")
        whole = "".join(f"{role}\n{t}\n" for role, t in own)
        assert out[conv]["n_turns"] == len(own) and out[conv]["loss_chars"] == len(loss)
        assert out[conv]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert out[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_events_are_folded_into_messages(spark):
    # Made-up events.
    events = [
        (1, 0, "user", "question", "message"), (1, 1, "assistant", "fir", "message"), (1, 2, "assistant", "st", "delta"),
        (1, 3, "assistant", "", "regenerate"), (1, 4, "assistant", "sec", None), (1, 5, "assistant", "ond", "delta"),
        (1, 6, "user", "typo", "message"), (1, 7, "user", "fixed", "edit"), (1, 8, "user", "!", "delta"),
        (1, 9, "assistant", "old", "message"), (1, 10, "assistant", "reason", "regenerate"), (1, 11, "assistant", "n", "delta"), (1, 12, "assistant", "ew", "delta"),
    ]
    out = final_messages(spark.createDataFrame(events, LAYOUT + ", kind string")).orderBy("n").collect()
    assert [(r["role"], r["text"]) for r in out] == [("user", "question"), ("assistant", "second"), ("user", "fixed!"), ("assistant", "new")]


def test_empty_log(spark):
    assert chat_digests(spark.createDataFrame([], LAYOUT)).collect() == []
