"""Backtest rules on hand-computed cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import backtest as bt

D = [dt.date(2024, 1, d) for d in (2, 3, 4)]
SCHEMA = "model string, date date, ticker string, future_return double, label double, prediction double, baseline_prediction double"


def signals(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def two_ticker_case(spark):
    return signals(spark, [
        ("m", D[0], "A", 0.02, 1.0, 1.0, 0.0),
        ("m", D[0], "B", -0.02, 0.0, 0.0, 0.0),
        ("m", D[1], "A", -0.01, 0.0, 1.0, 0.0),
        ("m", D[1], "B", 0.04, 1.0, 1.0, 0.0),
        ("m", D[2], "A", 0.03, 1.0, 0.0, 0.0),
        ("m", D[2], "B", None, 1.0, 1.0, 0.0),
    ])


def test_portfolio_and_equity_hand_case(spark):
    clean = bt.clean_signals(two_ticker_case(spark))
    daily = bt.portfolio_daily(bt.position_ledger(clean, 0.001))
    curve = bt.equity_curve(daily).orderBy("date").collect()
    assert [r["strategy_return"] for r in curve] == pytest.approx([0.0095, 0.0145, -0.001])
    assert [r["buy_hold_return"] for r in curve] == pytest.approx([0.0, 0.015, 0.03])
    assert [r["mean_position"] for r in curve] == pytest.approx([0.5, 1.0, 0.0])
    assert [r["trades"] for r in curve] == pytest.approx([1.0, 1.0, 1.0])
    assert [r["strategy_equity"] for r in curve] == pytest.approx([1.0095, 1.024138, 1.023114], abs=1e-6)


def test_summary_hand_case(spark):
    series = spark.createDataFrame(
        [("s", dt.date(2024, 1, i + 1), r) for i, r in enumerate([-0.1, 0.2, -0.05, 0.0])],
        "k string, date date, r double",
    )
    row = bt.summarize_returns(series, ["k"]).first()
    assert row["periods"] == 4
    assert row["cumulative_return"] == pytest.approx(0.026)
    assert row["annualized_return"] == pytest.approx(4.038297, abs=1e-6)
    assert row["sharpe_ratio"] == pytest.approx(1.509009, abs=1e-6)
    assert row["max_drawdown"] == pytest.approx(-0.05)
    assert row["win_rate"] == pytest.approx(0.25)
    assert row["mean_daily_return"] == pytest.approx(0.0125)
    assert row["daily_volatility"] == pytest.approx(0.131498, abs=1e-6)


@pytest.mark.parametrize("returns", [[0.05], [0.0, 0.0, 0.0]])
def test_degenerate_series_have_zero_sharpe_and_volatility(spark, returns):
    series = spark.createDataFrame(
        [("s", dt.date(2024, 1, i + 1), r) for i, r in enumerate(returns)], "k string, date date, r double"
    )
    row = bt.summarize_returns(series, ["k"]).first()
    assert row["sharpe_ratio"] == 0.0 and row["daily_volatility"] == 0.0


def test_nulls_count_as_flat_days_in_the_summary(spark):
    series = spark.createDataFrame([("s", D[0], 0.1), ("s", D[1], None)], "k string, date date, r double")
    assert bt.summarize_returns(series, ["k"]).first()["win_rate"] == pytest.approx(0.5)


def test_negative_final_equity_has_null_annualized_return(spark):
    series = spark.createDataFrame([("s", D[0], -1.5), ("s", D[1], 0.1)], "k string, date date, r double")
    row = bt.summarize_returns(series, ["k"]).first()
    assert row["cumulative_return"] < -1 and row["annualized_return"] is None


def test_cleaning_drops_nan_before_clipping(spark):
    rows = signals(spark, [
        ("m", D[0], "A", 0.01, 1.0, float("nan"), 0.0),
        ("m", D[1], "A", float("nan"), 1.0, 1.0, 0.0),
        ("m", D[2], "A", 0.01, 1.0, 1.5, 0.0),
        ("m", D[2], "B", 0.01, 1.0, -0.5, 0.0),
    ])
    out = bt.clean_signals(rows).orderBy("ticker").collect()
    assert [(r["ticker"], r["prediction"]) for r in out] == [("A", 1.0), ("B", 0.0)]


def test_classification_hand_case(spark):
    pairs = [(1, 1), (0, 1), (0, 0), (1, 1), (1, 0)]
    rows = signals(spark, [("m", D[0], f"T{i}", 0.01, float(l), float(p), 0.0) for i, (l, p) in enumerate(pairs)])
    row = bt.classification_summary(bt.clean_signals(rows)).first()
    assert (row["tp"], row["fp"], row["tn"], row["fn"]) == (2, 1, 1, 1)
    assert row["accuracy"] == pytest.approx(0.6)
    assert row["f1"] == pytest.approx(0.666667, abs=1e-6)


def test_report_always_long_at_zero_cost_matches_buy_and_hold(spark):
    rows = signals(spark, [
        ("m", D[i], t, r, 1.0, 1.0, 0.0)
        for i in range(3) for t, r in (("A", 0.01 * (i + 1)), ("B", -0.02 * i))
    ])
    report = {r["strategy"]: r for r in bt.backtest_report(rows, cost_rate=0.0).collect()}
    a, b = report[bt.MODEL_STRATEGY], report[bt.BUY_HOLD_STRATEGY]
    for c in ("cumulative_return", "sharpe_ratio", "max_drawdown", "win_rate"):
        assert a[c] == pytest.approx(b[c])


def test_report_gives_zero_rows_to_a_model_without_usable_signals(spark):
    rows = signals(spark, [("empty", D[0], "A", None, 1.0, 1.0, 0.0), ("ok", D[0], "A", 0.01, 1.0, 1.0, 0.0)])
    report = bt.backtest_report(rows).where(F.col("model") == "empty").collect()
    assert len(report) == 2
    for r in report:
        assert r["periods"] == 0 and r["prediction_rows"] == 0 and r["cumulative_return"] == 0.0


def test_final_equity_equals_one_plus_cumulative_return(spark):
    clean = bt.clean_signals(two_ticker_case(spark))
    daily = bt.portfolio_daily(bt.position_ledger(clean))
    last = bt.equity_curve(daily).orderBy(F.col("date").desc()).first()["strategy_equity"]
    summary = bt.strategy_summary(daily).where(F.col("strategy") == bt.MODEL_STRATEGY).first()
    assert last == pytest.approx(1 + summary["cumulative_return"])


def test_cost_sweep_total_cost_is_linear_in_rate(spark):
    sweep = {r["cost_rate"]: r for r in bt.cost_sensitivity_sweep(two_ticker_case(spark), (0.0, 0.001, 0.002)).collect()}
    assert sweep[0.0]["total_cost"] == 0.0
    assert sweep[0.002]["total_cost"] == pytest.approx(2 * sweep[0.001]["total_cost"])
    assert len({r["periods"] for r in sweep.values()}) == 1
