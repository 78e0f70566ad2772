import pickle
import random
import re

import pytest

from playtrace.llm.decontaminate import ItemIndex, find_items, remove_items
from tests.conftest import data_dir
from tests.llm.corpora import frame, odd_texts, prose


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_brute_force(texts, items, window=10):
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in texts.items():
        words, hit, found = words_of(text), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if (key := tuple(words[k : k + size])) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[key]
        out[doc] = (len(words), len(hit), sorted(found))
    return out


def found(documents, items, **options):
    return {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["items"])) for r in find_items(documents, items, **options).collect()}


@pytest.fixture
def planted(spark):
    rng = random.Random(4)
    items = [(k, prose(rng, n)) for k, n in enumerate((30, 10, 9, 4, 1, 25))] + [(6, None), (7, ""), (8, "?!")]
    items.append((9, items[0][1]))
    passage = items[0][1].split(" ")
    texts = odd_texts() + [
        prose(rng, 50) + " " + ", ".join(passage[3:15]).upper() + ". " + prose(rng, 50),
        " ".join(passage[:9]), items[2][1], items[3][1] + " " + items[4][1], " ".join(passage[5:] + passage[:20]),
    ]
    return texts, items


def test_planted_passages_equal_brute_force(spark, planted):
    texts, items = planted
    table = spark.createDataFrame(items, "item_id bigint, text string")
    assert found(frame(spark, texts), table) == by_brute_force(dict(enumerate(texts)), items)
    assert found(frame(spark, texts), table, part_bytes=300) == by_brute_force(dict(enumerate(texts)), items)
    none = table.where("false")
    assert {r[1] for r in found(frame(spark, texts), none).values()} == {0}
    assert found(frame(spark, []), table) == {}


def test_documents_equal_brute_force(spark):
    documents, items = (spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = by_brute_force({r["doc_id"]: r["text"] for r in documents.collect()}, [(r["item_id"], r["text"]) for r in items.collect()])
    assert found(documents, items) == expected


def test_passages_are_cut_out(spark, planted):
    texts, items = planted
    table = spark.createDataFrame(items[:1], "item_id bigint, text string")
    documents = frame(spark, texts)
    out = {r["doc_id"]: r["text"] for r in remove_items(documents, table).collect()}
    mostly = len(texts) - 1
    assert out.keys() == set(range(len(texts))) - {mostly}
    start, end = texts[11].split(items[0][1].split(" ")[3].upper())[0], texts[11].split(". ")[1]
    assert out.pop(11) == f"{start}. {end}"
    assert all(text == texts[k] for k, text in out.items())


def test_an_index_of_several_automata_stays_small():
    rng = random.Random(8)
    items = [(k, prose(rng, 400)) for k in range(300)]
    one, several = ItemIndex(items, 10), ItemIndex(items, 10, build_bytes=100_000)
    assert len(one.parts) == 1 < len(several.parts)
    text_bytes = sum(len(text) for _, text in items)
    for index in (one, several):
        assert len(pickle.dumps(index)) - index.known.nbytes < 12 * text_bytes
    for _, text in items[::50]:
        sequence = [one.vocabulary[w] for w in one.split(text)]
        ends = [{(end, size) for part in index.parts for end, size, _ in part.found(sequence)} for index in (one, several)]
        assert ends[0] == ends[1] == {(end, 10) for end in range(10, 401)}
