"""Small made-up corpora for the tests, and plain-Python versions of what the operators compute."""

import random
import re

WORDS = "river stone window garden letter market winter silver engine bottle planet forest ribbon candle hammer".split()
LAYOUT = "doc_id bigint, text string, lang string, source string, n_chars int, node bigint, key string, removed string"


def prose(rng, words):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def frame(spark, texts, first=0):
    """Documents with ids from ``first``; the columns after ``n_chars`` have names that operators use inside."""
    rows = [(first + k, t, "en", None, None if t is None else len(t), 7, "k", None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, LAYOUT)


def odd_texts():
    """Null, empty, blank, one-word, very long and repeated texts, and characters outside ASCII."""
    rng = random.Random(3)
    long = prose(rng, 60_000)
    return [None, "", " \n\t ", "one", "ONE", long, long, "İstanbul ŻÓŁĆ 漢字 🙂 five six", "a\n\nb\n", None, "\x00 zero \x0b tab"]


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def smallest_reachable(nodes, links):
    """Per node: the smallest one reachable over links."""
    top = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(top[a], top[b])
            if (top[a], top[b]) != (low, low):
                top[a] = top[b] = low
                changed = True
    return top
