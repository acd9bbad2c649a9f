"""Feature rules on hand-computed cases, plus the no-look-ahead property."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import features as feat


def panel_of(spark, ticker, closes, volumes=None, start=dt.date(2024, 1, 1)):
    volumes = volumes or [1000.0] * len(closes)
    rows = [
        (start + dt.timedelta(days=i), ticker, c, c, c, c, c, v)
        for i, (c, v) in enumerate(zip(closes, volumes))
    ]
    return spark.createDataFrame(
        rows, "date date, ticker string, open double, high double, low double, close double, adj_close double, volume double"
    )


def by_date(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("date").collect()]


def approx(values, expected, tol=1e-6):
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v == pytest.approx(e, abs=tol)


def test_hand_case_window_three(spark):
    p = panel_of(spark, "A", [100.0, 110.0, 99.0, 99.0, 108.9], [1000.0, 0.0, 500.0, 1000.0, 1000.0])
    out = feat.add_features(p, ma_windows=(3,), volatility_window=3, return_lags=(1,), crossover=(3, 3))
    rows = by_date(out, "daily_return", "volume_change", "ma3", "rolling_volatility_3", "future_return", "label")
    approx([r[0] for r in rows], [None, 0.1, -0.1, 0.0, 0.1])
    approx([r[1] for r in rows], [None, -1.0, None, 1.0, 0.0])
    approx([r[2] for r in rows], [100.0, 105.0, 103.0, 102.666667, 102.3])
    approx([r[3] for r in rows], [None, None, 0.141421, 0.1, 0.1])
    approx([r[4] for r in rows], [0.1, -0.1, 0.0, 0.1, None])
    assert [r[5] for r in rows] == [1.0, 0.0, 0.0, 1.0, 0.0]
    full = feat.add_features(p, ma_windows=(3,), volatility_window=3, return_lags=(1,), crossover=(3, 3),
                             full_windows=True)
    approx([r[0] for r in by_date(full, "ma3")], [None, None, 103.0, 102.666667, 102.3])


def test_zero_close_and_zero_volume_give_null_not_error(spark):
    p = panel_of(spark, "Z", [10.0, 0.0, 5.0], [0.0, 100.0, 50.0])
    out = feat.add_features(p, ma_windows=(2,), volatility_window=2, return_lags=(1,), crossover=(2, 2))
    rows = by_date(out, "daily_return", "volume_change", "future_return")
    assert rows[1][0] == pytest.approx(-1.0)
    assert rows[2][0] is None          # previous close is 0
    assert rows[1][1] is None          # previous volume is 0
    assert rows[1][2] is None          # current close is 0


def test_feature_table_drops_warm_up_rows_and_keeps_last_row(spark):
    closes = [100.0 + i for i in range(30)]
    table = feat.build_feature_table(panel_of(spark, "T", closes))
    dates = [r["date"] for r in table.orderBy("date").collect()]
    assert len(dates) == 30 - 6
    last = table.orderBy(F.col("date").desc()).first()
    assert last["future_return"] is None and last["label"] == 0.0
    full = feat.full_window_features(panel_of(spark, "T", closes))
    assert full.count() == 30 - 20


def test_later_bar_changes_no_earlier_feature(spark):
    closes = [100.0 + (i % 7) for i in range(40)]
    base = feat.build_feature_table(panel_of(spark, "T", closes)).where(F.col("date") < dt.date(2024, 2, 8))
    changed = closes[:38] + [500.0, 1.0]
    other = feat.build_feature_table(panel_of(spark, "T", changed)).where(F.col("date") < dt.date(2024, 2, 8))
    cols = [c for c in base.columns if c not in ("future_return", "label")]
    assert sorted(base.select(cols).collect()) == sorted(other.select(cols).collect())


def test_tickers_are_independent(spark):
    a = panel_of(spark, "A", [10.0 + i for i in range(25)])
    b = panel_of(spark, "B", [50.0 - i for i in range(25)])
    both = feat.build_feature_table(a.unionByName(b)).where(F.col("ticker") == "A")
    alone = feat.build_feature_table(a)
    assert sorted(both.collect()) == sorted(alone.collect())


def test_feature_names_follow_parameters():
    assert feat.feature_names((3, 7), 9, (2,)) == [
        "daily_return", "ma3", "ma7", "rolling_volatility_9", "volume_change", "return_lag_2"
    ]
