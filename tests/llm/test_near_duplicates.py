import random
from itertools import combinations

from playtrace.llm.near_duplicates import near_duplicate_groups
from tests.conftest import data_dir
from tests.llm.corpora import frame, odd_texts, prose, shingles, smallest_reachable


def by_brute_force(texts):
    sets = {k: shingles(t) for k, t in texts.items()}
    links = [
        (a, b) for a, b in combinations(sorted(sets), 2)
        if 5 * min(len(sets[a]), len(sets[b])) >= 4 * max(len(sets[a]), len(sets[b])) > 0
        and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    top = smallest_reachable(sets, links)
    return {k: (len(sets[k]), top[k]) for k in sets}


def found(documents):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(documents).collect()}


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = "changed" + str(rng.randrange(1000))
    return " ".join(words)


def test_chains_of_edits_equal_brute_force(spark):
    rng = random.Random(1)
    texts = odd_texts()
    for length in (3, 5, 9, 12, 30, 64, 130, 400):
        for _ in range(3):
            text = prose(rng, length)
            for _ in range(8):  # each copy of the one before, so ends of a chain may be far apart
                texts.append(text)
                text = edited(rng, text, rng.choice((0, 1, max(1, length // 60), length // 30)))
    rng.shuffle(texts)
    assert found(frame(spark, texts)) == by_brute_force(dict(enumerate(texts)))


def test_documents_equal_brute_force(spark):
    documents = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    assert found(documents) == by_brute_force({r["doc_id"]: r["text"] for r in documents.collect()})


def test_no_documents(spark):
    assert found(frame(spark, [])) == {}
