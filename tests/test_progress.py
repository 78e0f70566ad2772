"""Features at the end of a chapter equal those of a log that ends there."""

import pytest
from pyspark.sql import functions as F

from playtrace.operators import sequence as seq
from playtrace.operators.features import session_features
from playtrace.operators.progress import WHOLE, features_by_chapter
from playtrace.sources import tables
from playtrace.spec import CHAPTERS, GAME
from tests.conftest import data_dir


def rounded(df):
    return sorted((tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("span", [4096, 50])
def test_equals_the_features_of_a_shortened_log(spark, folder, span):
    spec = GAME.with_chunk_span(span)
    events = tables.events(spark, data_dir(folder))
    found = features_by_chapter(events, spec).persist()
    for k in range(len(CHAPTERS)):
        known = events.where(F.col("level_group").isin(*list(CHAPTERS)[: k + 1]) & F.col("session_id").isNotNull())
        want = session_features(known, spec)
        assert rounded(found.where(F.col("cutoff") == k).drop("cutoff")) == rounded(want)
    whole = session_features(events.where("session_id is not null"), spec)
    assert rounded(found.where(F.col("cutoff") == WHOLE).drop("cutoff")) == rounded(whole)
    found.unpersist()


def test_tasks_do_not_grow_with_the_log(spark, monkeypatch):
    """Rows and summaries are both dealt out in small parts, and features stay the same."""
    events = tables.events(spark, data_dir("odd"))
    want = rounded(features_by_chapter(events, GAME))
    monkeypatch.setattr(seq, "ROWS_PER_TASK", 500)
    found = features_by_chapter(events, GAME)
    assert found._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") == 2
    assert rounded(found) == want
