"""Streaming jobs and the incremental price store equal their batch counterparts,
independent of batch boundaries and across restarts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import backtest as bt
from tidemark.operators.features import build_feature_table, feature_names
from tidemark.operators.ingest import clean_price_panel
from tidemark.plans.price_store import  read_stored_prices, upsert_daily_batches
from tidemark.sources.tables import shared_work_dir
from tidemark.streaming.signal_ledger import read_ledger, start_signal_ledger

BAR_SCHEMA = ("ticker string, bar_time timestamp_ntz, open double, high double, low double, close double, "
              "adj_close double, volume double, vendor string, file_name string, received_at timestamp")


def made_up_bars(spark, n_days=60, seed=5):
    """Invented bars for two tickers, with late restatements, repeats and a padded ticker."""
    rnd = random.Random(seed)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for t in ("AAA", "BBB"):
        px = 100.0
        for d in range(n_days):
            px *= 1 + rnd.gauss(0, 0.01)
            bt_ = start + dt.timedelta(days=d)
            recv = bt_ + dt.timedelta(hours=20)
            rows.append((t, bt_, px, px, px, px, px, 1000.0 + d, "v", "f", recv))
            if d % 11 == 3:  # restated two weeks later
                rows.append((f" {t.lower()}", bt_, px, px, px, px * 1.01, px, 1000.0, "v", "f",
                             recv + dt.timedelta(days=14)))
            if d % 13 == 5:
                rows.append(rows[-1])
    return spark.createDataFrame(rows, BAR_SCHEMA)


def write_chunks(df, folder, order_col, chunks, first, last):
    tagged = df.withColumn("_c", order_col)
    for i in range(first, last + 1):
        tagged.where(F.col("_c") == i).drop("_c").coalesce(1).write.mode("append").parquet(folder)


def arrival_chunks(df, chunks):
    lo, hi = df.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    width = (hi - lo) // chunks + 1
    return F.floor((F.unix_micros("received_at") - F.lit(lo)) / F.lit(width))


def test_signal_stream_in_any_order_equals_the_batch_ledger(spark):
    rnd = random.Random(2)
    rows = []
    for model in ("m1", "m2"):
        for t in ("A", "B", "C"):
            for d in range(25):
                rows.append((dt.date(2024, 1, 1) + dt.timedelta(days=d), t, model, 10.0, rnd.gauss(0, 0.01),
                             1.0, float(rnd.random() < 0.5), 0.0, None, None))
    schema = ("date date, ticker string, model string, close double, future_return double, label double, "
              "prediction double, baseline_prediction double, probability array<double>, raw_prediction array<double>")
    signals = spark.createDataFrame(rows, schema)
    work = shared_work_dir(spark, "test-signal-stream")
    order = F.pmod(F.xxhash64("date", "ticker", "model"), F.lit(4))
    for first, last in ((0, 1), (2, 3)):
        write_chunks(signals, f"{work}/src", order, 4, first, last)
        stream = spark.readStream.schema(signals.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/src")
        start_signal_ledger(stream, f"{work}/out", f"{work}/ckpt").awaitTermination()
    got = read_ledger(spark, f"{work}/out")
    want = bt.position_ledger(bt.clean_signals(signals))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_bars_that_arrive_after_their_day_was_applied_are_not_lost(spark):
    bars = made_up_bars(spark, n_days=3)
    store = shared_work_dir(spark, "test-store")
    at_noon = bars.where("NOT (ticker = 'BBB' AND bar_time = '2024-01-03')")
    upsert_daily_batches(spark, at_noon, store)
    assert upsert_daily_batches(spark, bars, store) == []
    assert sorted(read_stored_prices(spark, store).collect()) == sorted(clean_price_panel(bars).collect())
