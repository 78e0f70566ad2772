"""Cross-validation, classifier chains, publication and correlations."""

import math
from statistics import correlation

import pytest
from pyspark.sql import functions as F

from playtrace import storage
from playtrace.plans import model_jobs, validation_jobs
from playtrace.plans.feature_jobs import label_matrix_table, session_features_table
from playtrace.sources import tables
from playtrace.spec import LABEL_COLUMNS
from tests.conftest import data_dir
from tests.test_models import held_out_accuracy, majority_accuracy


def test_every_session_is_held_out_once(spark):
    root = data_dir("sf0.01")
    metrics = validation_jobs.cross_validate_models(spark, root).collect()
    sessions = {r[0] for r in session_features_table(spark, root).select("session_id").collect()}
    assert len(metrics) == 4 * 3 and all(0 <= r[c] <= 1 for r in metrics for c in ("subset_accuracy", "hamming_loss", "micro_f1", "example_f1"))
    scored = [r[0] for fold in range(3) for r in validation_jobs.out_of_fold_predictions(spark, root, "decision_tree", fold).where("question = 1").collect()]
    assert len(scored) == len(sessions) and set(scored) == sessions
    assert sum(r["sessions"] for r in metrics if r["model_name"] == "linear_svm") == len(sessions)


def test_statistics_come_from_the_other_folds(spark):
    rows = validation_jobs.fold_input(spark, data_dir("sf0.01"), 1)
    for held, mean in rows.groupBy(F.col("fold") == 1).agg(F.avg("f11")).collect():
        assert held or mean == pytest.approx(0, abs=1e-9)


def test_chain_ignores_held_out_answers(spark):
    root = data_dir("sf0.1")
    scored = validation_jobs.train_chain_models(spark, root)
    assert held_out_accuracy(spark, scored, "sf0.1") >= majority_accuracy(spark, "sf0.1") - 0.05
    assert all(r["prediction"] == float(r["probability"] > 0.5) for r in scored.collect())
    train, test = (model_jobs._split_rows(spark, data_dir("sf0.01"), s).drop("features") for s in ("train", "test"))
    flipped = test.withColumns({c: 1 - F.coalesce(c, F.lit(0)) for c in LABEL_COLUMNS})
    first, second = (sorted(map(tuple, validation_jobs.fit_and_score_chain(train.coalesce(1), t).collect())) for t in (test, flipped))
    assert first == second and len(first) == 18 * test.count()


def test_publication_replaces_all_earlier_rows(spark, monkeypatch):
    root = data_dir("sf0.01")
    published = validation_jobs.publish_best_model(spark, root)
    rows = sorted(map(tuple, published.collect()))
    assert len(rows) == published.select("session_id", "question").distinct().count()
    place = storage.work_path(spark, "published", root)
    other = tables.scores(spark, root).limit(3)
    model_jobs.store_predictions(other, place, validation_jobs.PUBLISHED)
    assert model_jobs.load_predictions(spark, place, validation_jobs.PUBLISHED).count() == 3
    assert sorted(map(tuple, validation_jobs.publish_best_model(spark, root).collect())) == rows
    # A publication that fails half-way leaves these rows readable.
    failing = tables.scores(spark, root).withColumn("question", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        model_jobs.store_predictions(failing, place, validation_jobs.PUBLISHED)
    assert sorted(map(tuple, model_jobs.load_predictions(spark, place, validation_jobs.PUBLISHED).collect())) == rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_correlations_equal_a_plain_computation(spark, folder):
    root = data_dir(folder)
    features = {r["session_id"]: r.asDict() for r in session_features_table(spark, root).drop("script_type").collect()}
    for r in label_matrix_table(spark, root).collect():
        if r["session_id"] in features:
            features[r["session_id"]].update(r.asDict())
    names = [c for c in next(iter(features.values())) if c != "session_id" and c not in LABEL_COLUMNS]
    got = {(r["feature"], r["other"]): (r["sessions"], r["correlation"]) for r in validation_jobs.feature_correlations(spark, root).collect()}
    assert len(got) == 343 and all(names.index(a) < names.index(b) for a, b in got if b in names)
    for (a, b), (sessions, found) in got.items():
        both = [(r[a], r[b]) for r in features.values() if r.get(a) is not None and r.get(b) is not None]
        x, y = zip(*both) if both else ((), ())
        assert sessions == len(both)
        want = correlation(x, y) if len(set(x)) > 1 and len(set(y)) > 1 else None
        assert found == want or math.isclose(found, want, rel_tol=1e-7, abs_tol=1e-9)
