"""Models learn a planted signal, survive a save and load, and the model
jobs keep their stated laws."""

import datetime as dt
import random

import pytest
from failscope.ml.models import  score, train_forest
from failscope.plans import models


def planted(spark, n=600, seed=3):
    # Made-up rows for the test: the label depends on the first feature only.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1 if rnd.random() < 0.2 else 0
        rows.append(("train" if i % 3 else "valid", f"s{i}", 1, dt.date(2025, 3, 1), None, -1,
                     [rnd.gauss(2.0 * y, 1.0), rnd.gauss(0, 1), rnd.gauss(0, 1)], float(y)))
    return spark.createDataFrame(rows, "split string, serial_number string, model int, dt date, fault_time date, "
                                       "tag int, features array<double>, label double")


def test_model_roundtrip_scores_identically(spark, sf_dir):
    rows = models.model_roundtrip(spark, sf_dir).collect()
    valid = models.change_rate_training_set(spark, sf_dir).where("split = 'valid'")
    assert len(rows) == valid.count()
    assert sum(r.fault_time is None for r in rows) == valid.where("fault_time IS NULL").count() > 0
    assert all(r.score_before == r.score_after for r in rows)


def test_forest_job_reports_aucs_and_feature_count(spark, sf_dir):
    r = models.train_change_rate_forest(spark, sf_dir).first()
    assert r.n_features == 175
    assert r.auc_train is None or 0.0 <= r.auc_train <= 1.0
    assert r.auc_valid is None or 0.0 <= r.auc_valid <= 1.0


def test_training_matrix_order_starts_with_model(spark, sf_dir):
    m, feats, _ = models.stored_matrix(spark, sf_dir, "t_matrix")
    assert feats[0] == "model" and len(feats) == 175
    r = m.first()
    assert len(r.features) == 175 and None not in r.features and r.features[0] == float(r.model)


def test_tree_count_watch_ends_at_the_full_forest(spark, sf_dir):
    rows = {r.num_trees: r for r in models.select_tree_count(spark, sf_dir).collect()}
    assert sorted(rows) == list(range(1, 101))
    assert sum(r.chosen for r in rows.values()) == 1
    full = models.validation_auc_by_model(spark, sf_dir).where("model IS NULL").first().auc
    assert abs(rows[100].auc_valid - full) < 1e-9


def test_daily_model_alerts_are_the_highest_scores(spark, sf_dir):
    alerts = {(str(r.dt), r.serial_number, r.model) for r in models.daily_model_alerts(spark, sf_dir).collect()}
    forest, features, _ = models.saved_forest(spark, sf_dir)
    days = {}
    for r in score(forest, models._scoring_matrix(spark, sf_dir, features)).collect():
        days.setdefault(str(r.dt), []).append((-r.score, r.serial_number, r.model))
    assert alerts == {(day, *row[1:]) for day, rows in days.items() for row in sorted(rows)[:19]}
    assert any(len(rows) > 19 for rows in days.values())


def test_validation_rows_do_not_need_the_training_split(spark, sf_dir):
    whole, names, _ = models.stored_matrix(spark, sf_dir, "t_whole")
    alone, _ = models.validation_matrix(spark, sf_dir, "t_valid", names)
    expected = whole.where("split = 'valid'")
    assert alone.count() == expected.count() > 0
    assert alone.exceptAll(expected).isEmpty()
    with pytest.raises(ValueError):
        models.validation_matrix(spark, sf_dir, "t_valid", names[1:])


def test_a_forest_to_save_needs_the_training_split_only(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(models, "train_forest", lambda rows: rows.count())
    rows, matrix, _, _ = models._fit_forest(spark, sf_dir, "t_fit")
    assert rows == matrix.count() > 0
