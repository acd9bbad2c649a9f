"""Ingest rules, the one-bar-per-day rule and the quality report laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import ingest

SCHEMA = ("ticker string, bar_time timestamp_ntz, open double, high double, low double, close double, "
          "adj_close double, volume double, vendor string, file_name string, received_at timestamp")
NAN = float("nan")


def bars(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def line(t, bt, close, recv, vendor="v1", **kw):
    v = dict(open=close, high=close, low=close, adj_close=close, volume=100.0)
    v.update(kw)
    return (t, bt, v["open"], v["high"], v["low"], close, v["adj_close"], v["volume"], vendor, "f.csv", recv)


def sample(spark):
    d = dt.datetime(2024, 1, 2)
    r = dt.datetime(2024, 1, 3)
    return bars(spark, [
        line(" aapl\t", d, 10.0, r),
        line("AAPL", d, 10.0, r),                                  # exact repeat after cleaning
        line("AAPL", d, 11.0, r + dt.timedelta(days=9), "v2"),     # restated, late
        line("AAPL", d.replace(hour=15), 9.0, r),                  # later intraday snapshot wins the day
        line("   ", d, 1.0, r),
        line(None, d, 1.0, r),
        line("MSFT", None, 1.0, r),
        line("MSFT", d, NAN, r),
        line("MSFT", d, 0.0, r, volume=NAN),
    ])


def test_panel_keeps_latest_bar_time_then_latest_arrival(spark):
    panel = ingest.clean_price_panel(sample(spark)).orderBy("ticker").collect()
    assert [(r["ticker"], r["close"]) for r in panel] == [("AAPL", 9.0), ("MSFT", 0.0)]
    assert panel[1]["volume"] is None


def test_quarantine_plus_ingest_is_every_line(spark):
    b = sample(spark)
    q = ingest.quarantine_rejected_bars(b)
    assert q.count() + ingest.ingest_prices(b).count() == b.count()
    assert sorted(r["reason"] for r in q.collect()) == ["missing_close", "missing_date", "missing_ticker", "missing_ticker"]


def test_quality_report_laws(spark):
    b = sample(spark)
    rep = ingest.bar_quality_report(b).collect()
    total = sum(r["rows"] for r in rep)
    parts = sum(r["missing_ticker"] + r["missing_date"] + r["missing_close"] + r["superseded"] + r["kept"] for r in rep)
    assert total == parts == b.count()
    assert sum(r["kept"] for r in rep) == ingest.clean_price_panel(b).count()
    assert sum(r["late"] for r in rep) == 1
    assert sum(r["zero_close"] for r in rep) == 1 and sum(r["nan_values"] for r in rep) == 1


def test_restated_bars_counts_versions(spark):
    out = {r["ticker"]: r for r in ingest.restated_bars(sample(spark)).collect()}
    assert out["AAPL"]["versions"] == 2 and out["AAPL"]["final_close"] == 11.0
    # A NaN close and a zero close for the same bar are two versions; the later-ranked one wins.
    assert out["MSFT"]["versions"] == 2 and out["MSFT"]["final_close"] == 0.0


def test_order_and_repeats_do_not_matter(spark):
    b = sample(spark)
    shuffled = b.unionByName(b.limit(3)).repartition(5).orderBy(F.rand(1))
    assert sorted(ingest.clean_price_panel(b).collect()) == sorted(ingest.clean_price_panel(shuffled).collect())
