"""The forest: weights, determinism, persistence and usefulness."""

import tempfile

import pytest


def test_reports_leave_the_saved_model_alone(spark, small, monkeypatch):
    from parcelytics.plans import modeling
    from parcelytics.sources import latest_version

    fit = modeling.fit_model
    monkeypatch.setattr(modeling, "fit_model", lambda spark, root: fit(spark, root, num_trees=3, max_depth=3))
    modeling.late_delivery_model(spark, small)
    saved = latest_version(spark, modeling.model_dir(spark, small))
    for report in (modeling.feature_importances, modeling.predict_late, modeling.late_alert_thresholds,
                   modeling.train_late_classifier, modeling.permutation_importance):
        assert report(spark, small).count()
    assert latest_version(spark, modeling.model_dir(spark, small)) == saved
    modeling.save_and_reload_model(spark, small)
    assert latest_version(spark, modeling.model_dir(spark, small)) != saved
