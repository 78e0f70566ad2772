import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

from playtrace.llm.jobs import token_ranks
from playtrace.llm.sharding import balanced_shards, place_units, shard_documents
from playtrace.llm.tokens import SPLIT_PATTERN, parse_ranks
from tests.conftest import data_dir
from tests.llm.corpora import frame, odd_texts


def dealt(documents, shards=8):
    rows, texts = shard_documents(documents, token_ranks(), shards).collect(), {r["doc_id"]: (r["text"] or "").encode() for r in documents.collect()}
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    slots = defaultdict(list)
    for r in rows:
        text = texts[r["doc_id"]]
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and slots.keys() <= set(range(shards))
    return rows


def test_odd_texts_have_a_slot(spark):
    dealt(frame(spark, odd_texts()))
    assert dealt(frame(spark, [])) == []


def test_one_text_in_half_of_the_rows(spark):
    rows = dealt(frame(spark, ["the same text"] * 3000 + [f"text {k}" for k in range(3000)]))
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(8)]
    assert max(sizes) < 1.03 * min(sizes)


def test_units_go_where_the_room_left_points_their_way():
    loads = np.array([[6, 0], [0, 6], [4, 0], [0, 4], [2, 2]], float)
    placed = place_units(loads, 2)
    filled = [loads[placed == s].sum(axis=0).tolist() for s in range(2)]
    assert sorted(filled) == [[6, 6], [6, 6]]


def test_tokens_are_those_of_the_vocabulary(spark):
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(token_ranks()), special_tokens={})
    texts = ["", None, "one two  three", "一二三四五六七八" * 50, "spaceless" * 200]
    found = {r["doc_id"]: r["tokens"] for r in shard_documents(frame(spark, texts), token_ranks()).collect()}
    assert [found[k] for k in sorted(found)] == [len(plain.encode_ordinary(t or "")) for t in texts]


def test_the_law_is_named(spark):
    rows = balanced_shards(frame(spark, ["a", "b", None]), token_ranks()).collect()
    assert {(r["law"], r["grown_shard"]) for r in rows} == {("bytes", None)}


@pytest.mark.parametrize("resource", ["size", "tokens", "rows"])
def test_shards_are_near_equal(spark, resource):
    rows = dealt(spark.read.parquet(data_dir("sf0.01") + "/documents.parquet"))
    weight = lambda r: 1 if resource == "rows" else r[resource]
    loads = [sum(weight(r) for r in rows if r["shard"] == s) for s in range(8)]
    largest = 20 if resource == "rows" else max(map(weight, rows))
    assert max(loads) - min(loads) <= max(0.05 * max(loads), largest)
