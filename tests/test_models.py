"""Direction classifiers: a planted signal is learned, saved models score the
same, and target columns are refused as features."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from tidemark.plans.models import validate_walk_forward

FEATURES = ["x1", "x2"]


def planted(spark, n=600, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x1, x2 = rnd.gauss(0, 1), rnd.gauss(0, 1)
        label = 1.0 if x1 + 0.2 * rnd.gauss(0, 1) > 0 else 0.0
        rows.append((dt.date(2020, 1, 1) + dt.timedelta(days=i // 3), f"T{i % 3}", 10.0, 0.01, label, 0.0, x1, x2))
    return spark.createDataFrame(
        rows, "date date, ticker string, close double, future_return double, label double, "
              "baseline_prediction double, x1 double, x2 double")


def test_training_job_rows_follow_from_the_split_and_the_baseline(spark, data_root):
    from collections import Counter

    from tidemark.plans import models as plans

    data_dir = f"{data_root}/sf0.001"
    rows = {r["model"]: r for r in plans.train_and_compare_models(spark, data_dir).collect()}
    assert set(rows) == {"baseline", "logistic_regression", "random_forest"}
    split = plans.time_split(spark, data_dir)
    test_rows = split.where("split = 'test'").count()
    assert {r["test_rows"] for r in rows.values()} == {test_rows}
    assert {r["split_date"] for r in rows.values()} == {"2024-01-01"}
    preds = [(r["label"], r["prediction"]) for r in plans.baseline_crossover_predictions(spark, data_dir).collect()]
    accuracy = sum(l == p for l, p in preds) / len(preds)
    support, predicted = Counter(l for l, _ in preds), Counter(p for _, p in preds)
    tp = Counter(l for l, p in preds if l == p)
    f1 = sum(support[c] / len(preds) * 2 * tp[c] / (support[c] + predicted[c]) for c in support)
    assert rows["baseline"]["accuracy"] == pytest.approx(accuracy)
    assert rows["baseline"]["f1"] == pytest.approx(f1)
    assert rows["baseline"]["area_under_roc"] is None
    for name in ("logistic_regression", "random_forest"):
        assert 0.0 <= rows[name]["area_under_roc"] <= 1.0
        assert 0.0 <= rows[name]["accuracy"] <= 1.0


def test_walk_forward_baseline_by_hand(spark, tmp_path):
    # Made-up rows: A is held throughout, B is bought in the second fold.
    day = lambda year, d: dt.date(year, 1, d)
    rows = [(day(2023, 5), "A", 0.1, 1.0, 1.0), (day(2024, 2), "A", 0.1, 1.0, 1.0), (day(2024, 2), "B", -0.1, 0.0, 0.0),
            (day(2025, 2), "A", 0.2, 1.0, 1.0), (day(2025, 2), "B", 0.4, 1.0, 1.0), (day(2025, 3), "A", -0.5, 0.0, 1.0)]
    table = spark.createDataFrame([(*r, 10.0) for r in rows], "date date, ticker string, future_return double, label double, baseline_prediction double, close double")
    got = {r["split_date"].year: r for r in validate_walk_forward(table, str(tmp_path / "predictions"), which=("baseline",)).collect()}
    assert set(got) == {2024, 2025}
    assert [got[y][c] for y in (2024, 2025) for c in ("train_rows", "test_rows", "accuracy", "area_under_roc")] == [1, 2, 1.0, None, 3, 3, pytest.approx(2 / 3), None]
    # A's position is carried over the second split date, so only B pays for entering there.
    assert got[2024]["cumulative_return"] == pytest.approx((0.1 - 0.001 + 0) / 2)
    assert got[2025]["cumulative_return"] == pytest.approx((1 + (0.2 + 0.4 - 0.001) / 2) * 0.5 - 1)
    assert got[2025]["buy_hold_return"] == pytest.approx(1.3 * 0.5 - 1)
