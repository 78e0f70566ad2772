import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from playtrace.llm.importance import Features, draw_by_importance, span_crcs
from tests.llm.corpora import frame, odd_texts, prose


def test_checksums_of_spans_of_all_lengths():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 400_000, dtype=np.uint8)
    ends = np.cumsum(np.concatenate((np.arange(1, 300), [4096, 4097, 100_003, 1, 2])))
    starts = np.concatenate(([0], ends[:-1]))
    assert span_crcs(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    overlapping = rng.integers(0, 1000, 50)
    assert span_crcs(data, overlapping, overlapping + 200).tolist() == [zlib.crc32(data[a : a + 200].tobytes()) for a in overlapping]


def word_list(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


def plainly(texts, target, percent, min_words, seed, longest, buckets):
    def found(text):
        w = word_list(text)
        return [zlib.crc32(b" ".join(w[k : k + n])) % buckets for n in range(1, longest + 1) for k in range(len(w) - n + 1)]

    corpus, wanted = (Counter(b for t in some for b in found(t)) for some in (texts, target))
    size, total = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (size + buckets) / ((corpus[b] + 1) * (total + buckets))))
    rows = []
    for k, text in enumerate(texts):
        h = int(hashlib.sha256(f"{seed}:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found(text)))
        rows.append((k, len(found(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if len(word_list(texts[r[0]])) >= min_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: n for n, r in enumerate(able[: percent * len(able) // 100], 1)}
    return [(*r, rank.get(r[0])) for r in rows]


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_plain_python(spark, longest):
    rng = random.Random(5)
    texts = odd_texts() + [prose(rng, rng.randrange(1, 60)) + rng.choice(["", ".", "--"]) for _ in range(120)] + ["x" * 1000, "a,b;c"]
    target = [None, "", *(prose(rng, 30) for _ in range(5)), "one a,b"]
    got = draw_by_importance(frame(spark, texts), frame(spark, target), 25, 10, 7, Features(longest, 997))
    assert sorted(map(tuple, got.collect())) == plainly(texts, target, 25, 10, 7, longest, 997)


def test_empty_tables_and_repeated_rows(spark):
    rng = random.Random(6)
    one, none = frame(spark, [prose(rng, 30)]), frame(spark, [])
    assert draw_by_importance(none, one).collect() == []
    assert [r["rank"] for r in draw_by_importance(one, none).collect()] == [None]
    twice = draw_by_importance(one.union(one), none, percent=100).collect()
    assert sorted(r["rank"] for r in twice) == [1, 2]
