"""The bot classifier separates hold-out accounts, and its model is saved and reloaded."""

from __future__ import annotations

import os
import tempfile

import pytest

from botlens.operators import classifier
from botlens.plans import jobs, more_jobs


def _auc(rows):
    pos = [p for label, p in rows if label]
    neg = [p for label, p in rows if not label]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_holdout_auc(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    model_dir = tempfile.mkdtemp(prefix="model-", dir="/tmp") + "/m"
    rows = more_jobs.train_bot_classifier(spark, d, model_dir).collect()
    assert len(rows) > 20
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert _auc([(r.label, r.probability) for r in rows]) >= 0.8
    unscored = more_jobs.predict_unscored_accounts(spark, d, model_dir).collect()
    assert unscored and all(0.0 <= r.probability <= 1.0 for r in unscored)
    authors = {r.screen_name.lower() for r in jobs.english_statuses(spark, d).collect() if r.screen_name is not None}
    scored = {r.name_key for r in jobs.account_scores(spark, d).collect() if r.english_score is not None}
    assert sorted(r.name_key for r in unscored) == sorted(authors - scored)


def test_training_set_is_written_and_lies_in_few_partitions(spark, data_root):
    features, _, labelled = more_jobs._training_set(spark, os.path.join(data_root, "sf0.001"))
    assert all("account-features" in path for path in features.inputFiles())
    assert labelled.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism


def test_prediction_makes_features_once(spark, data_root, monkeypatch):
    made = []
    features = classifier.account_features

    def stop(labelled):
        raise InterruptedError

    monkeypatch.setattr(classifier, "account_features", lambda *tables: made.append(1) or features(*tables))
    monkeypatch.setattr(classifier, "train", stop)
    with pytest.raises(InterruptedError):
        more_jobs.predict_unscored_accounts(spark, os.path.join(data_root, "sf0.001"))
    assert made == [1]
