import math
from fractions import Fraction

import numpy as np
import pytest

from playtrace.llm import quality
from playtrace.llm.jobs import token_ranks
from playtrace.llm.language import PieceModel, identify_languages
from tests.conftest import data_dir
from tests.llm.corpora import frame, odd_texts


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")


def test_quality_of_held_out_documents(spark, corpus):
    labels = spark.read.parquet(data_dir("sf0.01") + "/labels.parquet")
    scored = quality.score_quality(corpus, labels)
    rows = scored.where("held_out").join(labels.where("quality is not null"), "doc_id").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    ranked = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert ranked > 0.9
    assert sum(r["predicted"] == r["quality"] for r in rows) / len(rows) > 0.85
    assert scored.count() == corpus.count()


def test_language_of_held_out_documents(corpus):
    out = identify_languages(corpus, token_ranks())
    rows = out.where("held_out").join(corpus.where("lang is not null").select("doc_id", "lang"), "doc_id").where("lang_pred <> 'und'").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) / len(rows) > 0.95
    assert out.count() == corpus.count()


def test_odd_texts(spark):
    texts = odd_texts() + ["123 !?", "ab" * 100_000]
    documents = frame(spark, texts)
    labels = spark.createDataFrame([(1, 0, None), (5, 1, 0), (7, 1, None), (8, None, 1), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    for known in (labels, labels.where("false")):
        scores = [r["score"] for r in quality.score_quality(documents, known).collect()]
        assert len(scores) == len(texts) and all(math.isfinite(s) and 0 <= s <= 1 for s in scores)
    assert quality.score_quality(documents.where("false"), labels).collect() == []
    named = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(documents, token_ranks()).collect()}
    silent = {k for k, t in enumerate(texts) if not any(c.isalpha() for c in t or "")}
    assert {k for k, (lang, _) in named.items() if lang == "und"} == silent
    assert all(0 <= score <= 1 for _, score in named.values())
    assert identify_languages(documents.where("false"), token_ranks()).collect() == []


def test_word_scores_sum_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b"bbab"]
    chances = np.random.default_rng(2).dirichlet(np.ones(len(pieces)), 2).T / 8

    def every_cut(text, column):
        if not text:
            return Fraction(1)
        return sum(Fraction(chances[k, column]) * every_cut(text[len(p) :], column) for k, p in enumerate(pieces) if text.startswith(p))

    def log_sum(text, column):
        """The same sum for long words, border by border in logarithms."""
        logs = [0.0]
        for end in range(1, len(text) + 1):
            parts = [logs[end - len(p)] + math.log(chances[k, column]) for k, p in enumerate(pieces) if text[:end].endswith(p)]
            logs.append(max(parts) + math.log(sum(math.exp(x - max(parts)) for x in parts)))
        return logs[-1]

    short = [b"a", b"ab", b"abab", b"bbabaab", b"aabbabab"]
    long = [b"ab" * 16, b"abb" * 50, b"bbaba" * 51, b"aab" * 86, b"abbab" * 900]
    text = b"".join(short + long)
    ends = np.cumsum([len(w) for w in short + long])
    scores = PieceModel(pieces, chances).score_words(np.frombuffer(text, np.uint8), np.concatenate(([0], ends[:-1])), ends)
    for k, word in enumerate(short + long):
        for column in range(2):
            expected = math.log(every_cut(b" " + word, column)) if word in short else log_sum(b" " + word, column)
            assert scores[k, column] == pytest.approx(expected, rel=1e-9)
