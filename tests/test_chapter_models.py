"""Chapter models know nothing of later chapters, and do as well as the majority."""

import pytest
from pyspark.sql import functions as F

from playtrace.plans.chapter_jobs import chapter_features_table, chapter_models, train_chapter_models
from playtrace.sources import tables
from playtrace.spec import CHAPTERS
from tests.conftest import data_dir
from tests.test_models import held_out_accuracy, majority_accuracy


def values(df):
    return {(r["session_id"], r["question"]): (r["prediction"], r["probability"]) for r in df.collect()}


def test_held_out_predictions(spark):
    root = data_dir("sf0.1")
    scored = train_chapter_models(spark, root)
    rows = values(scored)
    assert scored.columns == ["session_id", "question", "prediction", "probability"]
    assert len(rows) == scored.count() == 18 * scored.select("session_id").distinct().count()
    assert all(p == float(q > 0.5) for p, q in rows.values())
    assert held_out_accuracy(spark, scored, "sf0.1") >= majority_accuracy(spark, "sf0.1") - 0.05


def test_later_chapters_change_nothing(spark, tmp_path):
    """The same models score a log whose last chapter was played differently."""
    root = data_dir("sf0.01")
    models = chapter_models(spark, root)
    events = tables.events(spark, root)
    last = list(CHAPTERS)[-1]
    other = events.withColumns({
        "elapsed_time": F.when(F.col("level_group") == last, F.col("elapsed_time") * 3).otherwise(F.col("elapsed_time")),
        "hq": F.when(F.col("level_group") == last, 1 - F.col("hq")).otherwise(F.col("hq")),
    })
    other.write.parquet(str(tmp_path / "game_log.parquet"))
    before, after = (values(models.predict(chapter_features_table(spark, r))) for r in (root, str(tmp_path)))
    earlier = {key for key in before if key[1] not in CHAPTERS[last]}
    assert before.keys() == after.keys() and {k: before[k] for k in earlier} == {k: after[k] for k in earlier}
    assert before != after


@pytest.mark.parametrize("folder", ["odd"])
def test_odd_rows(spark, folder):
    scored = train_chapter_models(spark, data_dir(folder))
    assert scored.count() == len(values(scored))
