"""Rank correlation of features and the backtest of the models' average position."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tidemark.operators.backtest import consensus_predictions
from tidemark.operators.features import feature_names, feature_rank_correlation
from tidemark.plans import backtest, features

DAY = dt.date(2024, 1, 2)


def test_rank_correlation_matches_pandas(spark, sf001):
    got = {r["feature"]: r for r in features.feature_rank_correlation(spark, sf001).collect()}
    assert set(got) == set(feature_names())
    table = features.feature_table(spark, sf001).toPandas().dropna(subset=["future_return"])
    for name in ("daily_return", "volume_change"):
        days = pd.Series([
            day[name].rank().corr(day["future_return"].rank())
            for _, day in table.dropna(subset=[name]).groupby("date")
            if day[name].nunique() > 1 and day["future_return"].nunique() > 1])
        assert got[name]["dates"] == len(days)
        assert got[name]["mean_correlation"] == pytest.approx(days.mean())
        assert got[name]["stddev_correlation"] == pytest.approx(days.std())


def test_days_without_two_values_do_not_count(spark):
    table = spark.createDataFrame([(DAY, 0.1, 1.0), (DAY, 0.2, 1.0)], "date date, future_return double, f double")
    assert [tuple(r) for r in feature_rank_correlation(table, ["f"]).collect()] == [("f", 0, None, None)]


def test_ranks_share_ties_and_leave_out_missing_values(spark):
    nan = float("nan")
    rows = [(DAY, 0.3, 1.0, 5.0), (DAY, 0.1, 1.0, nan), (DAY, 0.1, 7.0, 2.0), (DAY, 0.2, nan, 2.0), (DAY, -0.4, None, 9.0), (DAY, None, 3.0, 3.0)]
    rows += [(DAY + dt.timedelta(days=1), y, x, 1.0) for y, x in ((0.1, 1.0), (0.2, 2.0), (0.2, 3.0), (0.5, -1.0))]
    table = spark.createDataFrame(rows, "date date, future_return double, f double, g double")
    frame = pd.DataFrame(rows, columns=["date", "y", "f", "g"]).dropna(subset=["y"])
    got = {r["feature"]: r for r in feature_rank_correlation(table, ["f", "g"]).collect()}
    for name, dates in (("f", 2), ("g", 1)):
        days = [d[name].rank().corr(d["y"].rank()) for _, d in frame.dropna(subset=[name]).groupby("date") if d[name].nunique() > 1]
        assert got[name]["dates"] == len(days) == dates
        assert got[name]["mean_correlation"] == pytest.approx(sum(days) / dates)
    assert [tuple(r) for r in feature_rank_correlation(table.limit(0), ["f"]).collect()] == [("f", 0, None, None)]


def test_rank_correlation_shuffles_once_by_date(spark, sf001, tmp_path):
    features.feature_table(spark, sf001).write.parquet(str(tmp_path / "features"))
    found = feature_rank_correlation(spark.read.parquet(str(tmp_path / "features")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1  # every sort of a task holds all of its rows


def test_consensus_averages_models_and_ignores_repeats(spark):
    rows = [("m", DAY, " a ", 1.0), ("m", DAY, "A", 1.0), ("m", DAY, "A", -3.0), ("n", DAY, "A", 1.0),
            ("n", DAY, "A", float("nan")), ("n", DAY, "B", 1.0), ("n", None, "A", 1.0)]
    signals = spark.createDataFrame(rows, "model string, date date, ticker string, prediction double")
    labels = spark.createDataFrame([("A", DAY, 0.5, 1.0)], "ticker string, date date, future_return double, label double")
    assert [tuple(r) for r in consensus_predictions(signals, labels).collect()] == [(DAY, "A", 0.5, 1.0, 0.75)]


def test_consensus_report_has_both_strategies(spark, sf001):
    rows = backtest.consensus_backtest(spark, sf001).collect()
    assert {r["strategy"] for r in rows} == {"model_long_cash", "equal_weight_buy_hold"}
    assert all(r["prediction_rows"] > 0 for r in rows)
