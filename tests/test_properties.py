"""Property tests: summaries and the ledger equal brute-force Python on random input."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import backtest as bt

returns = st.lists(
    st.one_of(st.none(), st.floats(min_value=-0.5, max_value=0.5, allow_nan=False)), min_size=1, max_size=40
)


def brute_summary(rs):
    r = [0.0 if x is None else x for x in rs]
    n = len(r)
    growth, equity = 1.0, []
    for x in r:
        growth *= 1 + x
        equity.append(growth)
    peak, drawdowns = -math.inf, []
    for e in equity:
        peak = max(peak, e)
        drawdowns.append(e / peak - 1 if peak != 0 else None)
    sd = statistics.stdev(r) if n > 1 else None
    mean = sum(r) / n
    return {
        "periods": n,
        "cumulative_return": growth - 1,
        "annualized_return": growth ** (252 / n) - 1 if growth >= 0 else None,
        "sharpe_ratio": math.sqrt(252) * mean / sd if sd else 0.0,
        "max_drawdown": min(d for d in drawdowns if d is not None),
        "win_rate": sum(x > 0 for x in r) / n,
        "mean_daily_return": mean,
        "daily_volatility": sd if sd is not None else 0.0,
    }


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rs=returns)
def test_summary_equals_brute_force(spark, rs):
    start = dt.date(2024, 1, 1)
    series = spark.createDataFrame(
        [("k", start + dt.timedelta(days=i), r) for i, r in enumerate(rs)], "k string, date date, r double"
    )
    got = bt.summarize_returns(series, ["k"]).first().asDict()
    want = brute_summary(rs)
    for name, value in want.items():
        if value is None:
            assert got[name] is None, name
        elif name == "sharpe_ratio" and want["daily_volatility"] < 1e-12:
            continue
        else:
            assert got[name] == pytest.approx(value, rel=1e-9, abs=1e-9), name


signal_rows = st.lists(
    st.tuples(st.integers(0, 15), st.sampled_from(["A", "B"]), st.sampled_from([0.0, 0.5, 1.0, 1.7, -0.2]),
              st.floats(-0.1, 0.1, allow_nan=False)),
    min_size=1, max_size=30,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=signal_rows)
def test_ledger_equals_brute_force(spark, rows):
    start = dt.date(2024, 1, 1)
    data = [("m", start + dt.timedelta(days=d), t, fr, 1.0, p, 0.0) for d, t, p, fr in rows]
    df = spark.createDataFrame(
        data, "model string, date date, ticker string, future_return double, label double, prediction double, "
              "baseline_prediction double")
    got = sorted((r["ticker"], r["date"], r["prediction"], r["future_return"], r["previous_position"],
                  r["trade_size"], r["strategy_return"])
                 for r in bt.position_ledger(bt.clean_signals(df), 0.001).collect())
    want = []
    for ticker in ("A", "B"):
        ordered = sorted((d, min(max(p, 0.0), 1.0), fr) for d, t, p, fr in rows if t == ticker)
        prev = 0.0
        for d, p, fr in ordered:
            trade = abs(p - prev)
            want.append((ticker, start + dt.timedelta(days=d), p, fr, prev, trade, p * fr - trade * 0.001))
            prev = p
    want.sort()
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4] and g[4:] == pytest.approx(w[4:], abs=1e-12)


line_text = st.sampled_from(["aapl", " AAPL", "msft\t", "# comment", "", "   ", "﻿nvda", "tsla ", " ibm"])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line_text, min_size=0, max_size=25), limit=st.one_of(st.none(), st.integers(0, 10)))
def test_universe_equals_brute_force(spark, lines, limit):
    from tidemark.operators.universe import resolve_universe

    df = spark.createDataFrame(
        [(7, i + 1, "lists/x.txt", t) for i, t in enumerate(lines)] or [(8, 1, "lists/y.txt", "")],
        "list_id long, line_no long, list_name string, line string",
    )
    kept = []
    for t in lines:
        t = t.removeprefix("﻿").strip()
        if t and not t.startswith("#"):
            kept.append(t.upper())
    if limit is not None:
        kept = kept[:limit]
    want = []
    for t in kept:
        if t not in want:
            want.append(t)
    got = [r["ticker"] for r in sorted(resolve_universe(df, limit).collect(), key=lambda r: (r["list_id"], r["position"]))]
    assert got == want


meta_line = st.sampled_from(["a=1", "a = 2 ", "- b=3", "c=x=y", "header:", "", "  ", "noequals", "d=", "=e"])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(meta_line, min_size=0, max_size=12), newline=st.sampled_from(["\n", "\r\n"]))
def test_metadata_equals_brute_force(spark, lines, newline):
    from tidemark.operators.runs import discover_runs, locate_run_files, parse_run_metadata

    content = newline.join(lines)
    files = spark.createDataFrame(
        [("run1/metadata.txt", content, len(content), dt.datetime(2026, 1, 1))],
        "path string, content string, size_bytes long, modified_at timestamp",
    )
    want = {}
    for raw in content.splitlines():
        line = raw.strip()
        if not line or line.startswith("- ") or line.endswith(":") or "=" not in line:
            continue
        key, value = line.split("=", 1)
        want[key.strip()] = value.strip()
    located = locate_run_files(files, discover_runs(files))
    got = {r["key"]: r["value"] for r in parse_run_metadata(files, located).collect()}
    assert got == want


prices_series = st.lists(
    st.tuples(st.sampled_from([0.0, 5.0, 10.0, 10.5, 11.0, 250.0]), st.sampled_from([0.0, 100.0, 250.0])),
    min_size=1, max_size=30,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=prices_series)
def test_features_equal_brute_force(spark, series):
    from tidemark.operators.features import add_features

    start = dt.date(2024, 1, 1)
    panel = spark.createDataFrame(
        [(start + dt.timedelta(days=i), "T", c, c, c, c, c, v) for i, (c, v) in enumerate(series)],
        "date date, ticker string, open double, high double, low double, close double, adj_close double, "
        "volume double",
    )
    got = add_features(panel, ma_windows=(3,), volatility_window=4, return_lags=(2,), crossover=(3, 3))
    rows = got.orderBy("date").collect()
    closes = [c for c, _ in series]
    vols = [v for _, v in series]
    dr = [None] + [(closes[i] / closes[i - 1] - 1) if closes[i - 1] != 0 else None for i in range(1, len(closes))]
    for i, r in enumerate(rows):
        assert r["daily_return"] == (pytest.approx(dr[i]) if dr[i] is not None else None)
        vc = vols[i] / vols[i - 1] - 1 if i > 0 and vols[i - 1] > 0 else None
        assert r["volume_change"] == (pytest.approx(vc) if vc is not None else None)
        window = closes[max(0, i - 2): i + 1]
        assert r["ma3"] == pytest.approx(sum(window) / len(window))
        rets = [x for x in dr[max(0, i - 3): i + 1] if x is not None]
        sd = statistics.stdev(rets) if len(rets) >= 2 else None
        assert r["rolling_volatility_4"] == (pytest.approx(sd, abs=1e-12) if sd is not None else None)
        lag = dr[i - 2] if i >= 2 else None
        assert r["return_lag_2"] == (pytest.approx(lag) if lag is not None else None)
        fr = closes[i + 1] / closes[i] - 1 if i + 1 < len(closes) and closes[i] != 0 else None
        assert r["future_return"] == (pytest.approx(fr) if fr is not None else None)
        assert r["label"] == (1.0 if fr is not None and fr > 0 else 0.0)
