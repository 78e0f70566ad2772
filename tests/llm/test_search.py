import math

import numpy as np
from pyspark.sql import functions as F

from playtrace.llm.search import top_k
from tests.conftest import data_dir


def by_brute_force(vectors, k, every):
    usable = {i: np.floor(np.array(v, float) * 256).astype(int) for i, v in vectors if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = max(map(len, usable.values()), default=0)
    usable = {i: np.pad(v, (0, width - len(v))) for i, v in usable.items()}
    out = set()
    for q in (i for i in usable if i % every == 0):
        scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:k]
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return out


def found(vectors, **settings):
    return {tuple(r) for r in top_k(vectors, F.col("vec_id") % settings.pop("every", 50) == 0, **settings).collect()}


def test_embeddings_equal_brute_force(spark):
    vectors = spark.read.parquet(data_dir("sf0.001") + "/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in vectors.collect()]
    assert found(vectors) == by_brute_force(rows, 5, 50)
    assert found(vectors, every=7, block_rows=20, k=3) == by_brute_force(rows, 3, 7)


def test_odd_vectors(spark):
    rows = [(0, [0.5, -0.5]), (1, [0.5, -0.5]), (2, [0.5, -0.5]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (None, [1.0, 1.0]), (50, []), (100, [9.0])]
    vectors = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id bigint, embedding array<float>, score int, rank int")
    assert found(vectors) == by_brute_force(rows, 5, 50)
    for few in ("false", "vec_id = 0", "vec_id = 1"):
        assert found(vectors.where(few)) == set()
