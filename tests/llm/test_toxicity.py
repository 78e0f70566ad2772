import itertools
import math
import random
import re

import pytest

from playtrace.llm import deobfuscate
from playtrace.llm.deobfuscate import Reader, character_model, restore_texts
from playtrace.llm.toxicity import score_toxicity
from tests.conftest import data_dir
from tests.llm.corpora import frame, odd_texts


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")


@pytest.fixture(scope="module")
def reader(corpus):
    return Reader(character_model(corpus))


def test_disguised_words_are_restored(reader):
    # Disguises made up for the test.
    disguised = ["1d10t", "cl0wn", "m0r0n", "$tup1d", "tr@sh", "l0$er", "w0rthl3ss", "idiooooot", "stuuupid", "p@thet1c"]
    assert [reader.read(w) for w in disguised] == ["idiot", "clown", "moron", "stupid", "trash", "loser", "worthless", "idiot", "stupid", "pathetic"]
    assert reader.read("What an I D I O T he is, s-t-u-p-i-d!") == "what an idiot he is, stupid!"


def test_other_words_stay(reader):
    for text in ("The  thing, on 12 of 300 (and) more!", "well-known: a\nb", "ééé".replace("éé", "é"), "", "%%% *** !!!"):
        assert reader.read(text) == " ".join(text.lower().split())
    assert reader.read(None) is None


def test_reading_is_the_cheapest_of_all(reader):
    """Viterbi finds the same cost as trying every path of the lattice."""

    def cost(slots, choice):
        text, total, state = "".join(c[0] for c in choice), sum(c[1] for c in choice), deobfuscate.START
        for c in text + " ":
            run = state * 28 + (ord(c) - 97 if "a" <= c <= "z" else 26 if c.isalpha() else 27)
            total -= reader.model[run]
            state = run % 28**3
        return total

    rng = random.Random(8)
    for _ in range(40):
        span = "".join(rng.choice("abdeiot01$!tttooo3") for _ in range(7))
        slots = list(reader._slots(span))
        best = min(itertools.product(*slots), key=lambda c: cost(slots, c))
        same = [c for c in itertools.product(*slots) if "".join(x[0] for x in c) == reader.decode(span)]
        assert min(cost(slots, c) for c in same) == pytest.approx(cost(slots, best), abs=1e-4)


def test_long_texts_are_read_whole(reader, monkeypatch):
    text = ("a b c d " + "some words ") * 300 + "1d10t"
    whole = reader.read(text)
    monkeypatch.setattr(deobfuscate, "PIECE", 100)
    assert reader.read(text) == whole and whole.endswith(" idiot")


def test_held_out_documents(spark, corpus):
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    corpus = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    scored = score_toxicity(corpus, labels)
    rows = scored.where("held_out").join(labels.where("toxic is not null"), "doc_id").collect()
    toxic, clean = ([r["score"] for r in rows if r["toxic"] == t] for t in (1, 0))
    assert sum((t > c) + (t == c) / 2 for t in toxic for c in clean) / (len(toxic) * len(clean)) > 0.9
    caught = sum(r["predicted"] for r in rows if r["toxic"]) / len(toxic)
    wrong = sum(r["predicted"] for r in rows if not r["toxic"]) / len(clean)
    assert caught > 0.8 and wrong < 0.01
    # The same documents with their insults disguised are still found.
    hide = str.maketrans("ioa", "10@")
    insults = re.compile("idiot|clown|moron|loser|trash|stupid|pathetic|disgusting")
    hits = [r["text"] for r in corpus.join(scored.where("predicted = 1"), "doc_id").limit(50).collect()]
    hidden = frame(spark, [insults.sub(lambda m: m[0].translate(hide), t) for t in hits], first=10**9).select("doc_id", "text")
    again = score_toxicity(corpus.select("doc_id", "text").union(hidden), labels).where("doc_id >= 1000000000")
    assert again.where("predicted = 1").count() >= 45


def test_odd_texts(spark):
    texts = odd_texts() + ["a " * 5000, "x" * 100_000, "1" * 1000 + "a"]
    documents = frame(spark, texts)
    labels = spark.createDataFrame([(1, 0, None), (5, 1, 0), (7, 1, None), (8, None, 1), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    for known in (labels, labels.where("false")):
        scores = [r["score"] for r in score_toxicity(documents, known).collect()]
        assert len(scores) == len(texts) and all(math.isfinite(s) and 0 <= s <= 1 for s in scores)
    assert score_toxicity(documents.where("false"), labels).collect() == []
    restored = restore_texts(documents)
    assert restored.columns == [*documents.columns, "restored"] and restored.where("restored is null").count() == 2
