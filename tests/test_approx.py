"""Approximate queries stay within their stated error against exact DuckDB results."""

from __future__ import annotations

import math

import duckdb
import pytest

from tidemark.plans import backtest, prices
from tidemark.plans.features_sql import FEATURE_ROWS
from tidemark.plans.prices_sql import ACCEPTED_LINES


def exact(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW bars AS SELECT * FROM read_parquet('{data_dir}/bars.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_return_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    returns: dict[str, list[float]] = {}
    for ticker, r in exact(f"WITH {FEATURE_ROWS} SELECT ticker, daily_return FROM f2 WHERE daily_return IS NOT NULL",
                           data_dir):
        returns.setdefault(ticker, []).append(r)
    for row in backtest.approx_return_quantiles(spark, data_dir).collect():
        values = sorted(returns[row["ticker"]])
        n = len(values)
        assert row["n"] == n
        assert row["p01"] <= row["p05"] <= row["p50"] <= row["p95"] <= row["p99"]
        for q, name in [(0.01, "p01"), (0.05, "p05"), (0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            if n < 100:
                assert row[name] == values[max(1, math.ceil(q * n)) - 1]
            else:
                ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
                assert any(abs(rank - q * n) <= 0.01 * n for rank in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_tickers_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = dict(exact(f"WITH {ACCEPTED_LINES} SELECT date, count(DISTINCT ticker) FROM accepted GROUP BY date",
                      data_dir))
    lines = dict(exact(f"WITH {ACCEPTED_LINES} SELECT date, count(*) FROM accepted GROUP BY date", data_dir))
    got = prices.approx_distinct_tickers_by_day(spark, data_dir).collect()
    assert len(got) == len(want)
    for row in got:
        e = want[row["date"]]
        assert row["lines"] == lines[row["date"]]
        if e < 20:
            assert row["approx_tickers"] == e
        else:
            assert abs(row["approx_tickers"] - e) <= round(0.05 * e)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_binned_auc_within_one_percent_of_exact(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {r["model"]: r["area_under_roc"] for r in backtest.evaluate_signals(spark, data_dir).collect()}
    binned = backtest.approx_auc_binned(spark, data_dir).collect()
    assert binned
    for row in binned:
        assert row["area_under_roc"] == pytest.approx(exact[row["model"]], rel=0.01)
    for row in backtest.approx_auc_binned(spark, data_dir, bins=0).collect():
        assert row["area_under_roc"] == pytest.approx(exact[row["model"]], rel=1e-12)
