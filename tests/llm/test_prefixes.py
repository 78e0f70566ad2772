import hashlib
import random
import zlib

from playtrace.llm.contraction import subtree_totals
from playtrace.llm.prefixes import grafted, numbered_turns, prefix_trie

LAYOUT = "conv_id bigint, turn bigint, role string, text string, source string"


def plain_totals(parents, values):
    """Each node's value plus those of all below it; a parent is always a smaller number."""
    totals = dict(values)
    for node in sorted(parents, reverse=True):
        if parents[node] is not None:
            totals[parents[node]] += totals[node]
    return totals


def test_totals_of_chains_stars_and_random_trees(spark):
    rng = random.Random(2)
    shapes = [lambda k: k - 1, lambda k: 0, lambda k: rng.randrange(k), lambda k: max(0, k - rng.choice((1, 1, 1, 7))), lambda k: rng.choice((None, k - 1, k // 2))]
    parents = {1000 * n + k: None if not k or (p := shape(k)) is None else 1000 * n + p for n, shape in enumerate(shapes) for k in range(150)}
    values = {node: rng.randrange(100) for node in parents}
    forest = spark.createDataFrame([(n, p, values[n]) for n, p in parents.items()], "node bigint, parent bigint, v bigint")
    assert dict(map(tuple, subtree_totals(forest, ["v"]).collect())) == plain_totals(parents, values)
    assert subtree_totals(forest.where("false"), ["v"]).collect() == []


def plain_trie(log, family=5, most=8):
    convs = {}
    for c, turn, role, text, _ in sorted(log, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        convs.setdefault(c, []).append((role or "", text or ""))
    rebuilt = {}
    for c, own in convs.items():
        h = zlib.crc32(str(c).encode()) % (most + 1)
        rebuilt[c] = (*convs.get(c - c % family, [])[:h], *own[h:])
    nodes = {}
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(c)
    rows = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(map(str, sorted(c for c in members if rebuilt[c] == path)))
        parent = min(nodes[path[:-1]]) if path else None
        rows.append((min(members), len(path), parent, len(members), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def trie(spark, log):
    turns = numbered_turns(spark.createDataFrame(log, LAYOUT))
    return sorted(map(tuple, prefix_trie(grafted(turns, 5, 8)).collect()), key=lambda r: r[:2])


def test_equals_plain_python(spark):
    # Made-up turns of a few short texts, so that many conversations begin alike.
    rng = random.Random(4)
    log = [(c, t, rng.choice(("user", "user", None)), rng.choice(("hi", "hé", "", None, "ok then")), "s") for c in range(3, 90) if c % 7 for t in range(rng.randrange(1, 12))]
    log += [(c, t, "user", "same", None) for c in range(100, 130) for t in range(3)]
    log += [(200, t, "user", f"turn {t}", None) for t in range(60)]
    log.append((77, None, "system", "first", None))
    assert trie(spark, log) == sorted(plain_trie(log), key=lambda r: r[:2])


def test_slices_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr("playtrace.llm.prefixes.SLICE", 4)
    log = [(c, t, "user", f"turn {t}", None) for c in (*range(10, 40), 1) for t in range(30 if c % 2 else 9)]
    assert trie(spark, log) == sorted(plain_trie(log), key=lambda r: r[:2])
    repeated = [(5, 0, "user", "hi", None)] * 3
    assert trie(spark, repeated) == plain_trie(repeated)
    assert trie(spark, []) == []
