"""Stratified split, class weights, baseline and the classification report."""

import math

import pytest
from pyspark.sql import functions as F

from parcelytics.operators import evaluation as E


def labelled(spark, actual_predicted):
    return spark.createDataFrame([(f"o{i}", a, p) for i, (a, p) in enumerate(actual_predicted)],
                                 "order_id string, is_late int, prediction int")


def test_weights_and_baseline(spark):
    df = labelled(spark, [(0, 0)] * 8 + [(1, 0)] * 2)
    w = {r.is_late: r.weight for r in E.balanced_class_weights(df).collect()}
    assert w == {0: 0.625, 1: 2.5}
    b = E.majority_baseline(df).first()
    assert (b.majority_class, b.accuracy) == (0, 0.8)


def test_baseline_tie_prefers_zero(spark):
    b = E.majority_baseline(labelled(spark, [(0, 0), (1, 1)])).first()
    assert (b.majority_class, b.accuracy) == (0, 0.5)


def test_report_example(spark):
    df = labelled(spark, [(0, 0)] * 6 + [(0, 1)] * 2 + [(1, 0)] + [(1, 1)])
    rep = {r.label: r for r in E.classification_report(df).collect()}
    assert rep["1"].precision == pytest.approx(1 / 3) and rep["1"].recall == 0.5
    assert rep["1"].f1 == pytest.approx(0.4) and rep["accuracy"].f1 == pytest.approx(0.7)
    assert rep["accuracy"].precision is None and rep["macro avg"].support == 10
    assert rep["weighted avg"].recall == pytest.approx(0.7)
    cm = {(r.actual, r.predicted): r.row_count for r in E.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 6, (0, 1): 2, (1, 0): 1, (1, 1): 1}


def test_no_late_prediction_is_not_an_error(spark):
    df = labelled(spark, [(0, 0)] * 3 + [(1, 0)])
    rep = {r.label: r for r in E.classification_report(df).collect()}
    assert rep["1"].precision == 0.0 and rep["1"].f1 == 0.0
    cm = {(r.actual, r.predicted): r.row_count for r in E.confusion_matrix(df).collect()}
    assert cm[(1, 1)] == 0 and cm[(0, 1)] == 0


@pytest.mark.parametrize("n0, n1", [(921, 79), (7, 3), (2, 2), (50, 0)])
def test_split_is_exact_stratified_and_repeatable(spark, n0, n1):
    df = spark.createDataFrame([(f"k{i}", 0) for i in range(n0)] + [(f"j{i}", 1) for i in range(n1)],
                               "order_id string, is_late int").repartition(3)
    split = E.stratified_split(df, buckets=8)
    rows = split.collect()
    assert len(rows) == n0 + n1 and len({r.order_id for r in rows}) == n0 + n1
    test = [r for r in rows if r.split == "test"]
    assert len(test) == math.ceil(0.2 * (n0 + n1))
    for label, n in ((0, n0), (1, n1)):
        assert abs(sum(r.is_late == label for r in test) - 0.2 * n) < 1
    again = {r.order_id: r.split for r in E.stratified_split(df.repartition(5), buckets=8).collect()}
    assert again == {r.order_id: r.split for r in rows}
    shares = E.class_balance(split).groupBy("split").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-12 for r in shares)
