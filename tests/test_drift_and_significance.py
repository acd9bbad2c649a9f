"""Feature drift, the interval of a strategy's alpha, and the search for model settings."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tidemark.operators.drift import feature_drift
from tidemark.operators.significance import alpha_and_beta, resampled_alphas, strategy_alpha
from tidemark.plans import backtest, models

DAY = dt.date(2024, 1, 31)


def test_drift_of_small_samples(spark):
    rows = [("train", DAY, v) for v in (1.0, 2.0, 3.0, 4.0, float("nan"))] + [
        ("test", dt.date(2024, 2, 1), 3.0), ("test", dt.date(2024, 2, 29), 4.0), ("test", dt.date(2024, 3, 1), 9.0),
        ("test", dt.date(2024, 4, 1), float("nan"))]
    table = spark.createDataFrame(rows, "split string, date date, f double")
    assert sorted(map(tuple, feature_drift(table, ["f"]).collect())) == [
        ("f", dt.date(2024, 2, 1), 4, 2, 0.5), ("f", dt.date(2024, 3, 1), 4, 1, 1.0)]


def test_drift_sorts_once_for_all_features(spark):
    rows = [(side, DAY, float(i), float(-i)) for side in ("train", "test") for i in range(9)]
    found = feature_drift(spark.createDataFrame(rows, "split string, date date, f double, g double"), ["f", "g"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") == 0 and plan.count("Sort [part") == 1
    assert {r["distance"] for r in found.collect()} == {0.0}


def test_drift_matches_sorted_arrays(spark, sf001):
    table = models.split.time_split(models.materialized_features(spark, sf001))
    pdf = table.toPandas()
    train = pdf[pdf["split"] == "train"]
    got = models.feature_drift(spark, sf001).collect()
    months = {str(d)[:7] for d in pdf.loc[pdf["split"] == "test", "date"]}
    assert len(got) == 10 * len(months)
    for r in got:
        a = np.sort(train[r["feature"]].dropna())
        inside = (pdf["split"] == "test") & (pdf["date"].astype(str).str[:7] == str(r["month"])[:7])
        b = np.sort(pdf.loc[inside, r["feature"]].dropna())
        x = np.concatenate([a, b])
        want = np.abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)).max()
        assert (r["train_rows"], r["month_rows"]) == (len(a), len(b))
        assert r["distance"] == pytest.approx(want, abs=1e-12)


def test_resamples_match_joined_blocks():
    rng = np.random.default_rng(1)
    market = rng.normal(0, 0.01, 130)
    strategy = 0.4 * market + rng.normal(0.001, 0.01, 130)
    plain = []
    for _ in range(20_000):
        dates = np.concatenate([(s + np.arange(20)) % 130 for s in rng.integers(130, size=7)])[:130]
        plain.append(alpha_and_beta(strategy[dates], market[dates])[0])
    low, high = np.percentile(resampled_alphas(strategy, market), [2.5, 97.5])
    assert np.percentile(plain, 1.9) < low < np.percentile(plain, 3.1)
    assert np.percentile(plain, 96.9) < high < np.percentile(plain, 98.1)


def test_short_and_flat_series(spark):
    days = [("short", DAY + dt.timedelta(days=i), 0.01 * (i % 5), 0.02 * (i % 3)) for i in range(20)]
    days += [("flat", DAY + dt.timedelta(days=i), 0.01, 0.1) for i in range(50)]
    daily = spark.createDataFrame(days, "model string, date date, strategy_return double, buy_hold_return double")
    rows = {r["model"]: r for r in strategy_alpha(daily).collect()}
    for r in rows.values():
        assert (r["alpha_low"], r["alpha_high"]) == pytest.approx((r["alpha"], r["alpha"]), abs=1e-9)
    assert (rows["flat"]["alpha"], rows["flat"]["beta"]) == (pytest.approx(0.01), 0.0)


def test_every_model_has_an_interval(spark, sf001):
    rows = backtest.strategy_alpha_significance(spark, sf001).collect()
    assert rows and all(r["alpha_low"] <= r["alpha_high"] for r in rows)


def test_tuning_chooses_by_validation_and_tests_the_chosen(spark, data_root, tmp_path):
    table = models.materialized_features(spark, f"{data_root}/sf0.001")
    grid = {"logistic_regression": ("reg_param", (0.01, 0.1)), "random_forest": ("max_depth", (2, 3))}
    rows = models.tune_models(table, str(tmp_path), grid, {"num_trees": 5, "seed": 42}).collect()
    assert len(rows) == 4 and {r["fit_rows"] + r["validation_rows"] for r in rows} == {models.split.train_test(table)[0].count()}
    for name in grid:
        mine = [r for r in rows if r["model"] == name]
        (chosen,) = (r for r in mine if r["chosen"])
        assert chosen["validation_auc"] == max(r["validation_auc"] for r in mine) and chosen["test_auc"] is not None
        assert all(r["test_auc"] is None and r["test_accuracy"] is None for r in mine if not r["chosen"])
        assert models.models.load_model(f"{tmp_path}/{name}")
