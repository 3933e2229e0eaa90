"""Metrics against a hand-worked confusion matrix and a brute-force AUC."""

from __future__ import annotations

import random

import pytest

from rowsmith.operators import evaluate as EV


def test_weighted_metrics_example(spark):
    rows = [(1.0, 1.0)] * 2 + [(1.0, 0.0)] * 2 + [(0.0, 1.0)] + [(0.0, 0.0)] * 5
    df = spark.createDataFrame(rows, "label double, prediction double")
    m = EV.weighted_metrics(EV.confusion_matrix(df)).collect()[0]
    assert m["accuracy"] == pytest.approx(0.7)
    assert m["precision"] == pytest.approx(0.6952, abs=1e-4)
    assert m["recall"] == pytest.approx(0.7)
    assert m["f1"] == pytest.approx(0.6901, abs=1e-4)


def test_never_predicted_class_has_zero_precision(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    m = EV.weighted_metrics(EV.confusion_matrix(df)).collect()[0]
    assert m["precision"] == pytest.approx((2 / 3) * (2 / 3))


def test_exact_auc_with_ties(spark):
    rnd = random.Random(1)
    rows = [(float(rnd.random() < 0.3), float(rnd.randint(0, 9))) for _ in range(400)]
    pos = [s for l, s in rows if l == 1.0]
    neg = [s for l, s in rows if l == 0.0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "label double, score double")
    assert EV.roc_auc(df, "score") == pytest.approx(brute, abs=1e-12)
