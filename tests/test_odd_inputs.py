"""Inputs that the sample tables lack: odd names, skewed scores, unusual files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import runs
from tidemark.operators.ingest import approx_distinct_tickers_by_day
from tidemark.operators.reshape import unpivot_wide_prices
from tidemark.plans.backtest import run_backtest
from tidemark.sources.prices import read_prices, write_prices
from tidemark.sources.tables import shared_work_dir

PREDICTIONS = "date date, ticker string, future_return double, label double, prediction double"


def predictions(spark, n=4):
    rows = [(dt.date(2024, 1, 1 + i), "A", 0.01 * i, 1.0, float(i % 2)) for i in range(n)]
    return spark.createDataFrame(rows, PREDICTIONS)


@pytest.mark.parametrize("n", [4, 0])
def test_backtest_of_one_plain_table(spark, n):
    out = shared_work_dir(spark, "test-plain")
    report = run_backtest(predictions(spark, n), f"{out}/metrics", f"{out}/equity")
    rows = {r["strategy"]: r for r in report.collect()}
    assert len(rows) == 2 and "model" not in report.columns
    assert {r["periods"] for r in rows.values()} == {n}
    assert n or {r["cumulative_return"] for r in rows.values()} == {0.0}


def test_backtest_keeps_odd_model_names(spark):
    names = [" m1 ", "", "two\nlines", 'a "quoted" one']
    named = predictions(spark).withColumn("model", F.explode(F.array(*[F.lit(n) for n in names])))
    out = shared_work_dir(spark, "test-names")
    assert sorted(r["model"] for r in run_backtest(named, f"{out}/m", f"{out}/e").collect()) == sorted(names * 2)


def test_few_tickers_are_counted_exactly(spark):
    at = dt.datetime(2024, 1, 2)
    fields = ["ticker string", "bar_time timestamp_ntz", "open double", "high double", "low double", "close double",
              "adj_close double", "volume double", "vendor string", "file_name string", "received_at timestamp"]
    rows = [(t, at, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "v", "f", at) for t in ("AVII", "AMKM")]
    assert approx_distinct_tickers_by_day(spark.createDataFrame(rows, ", ".join(fields))).first()["approx_tickers"] == 2


def test_result_file_with_an_unnamed_column_and_odd_numbers(spark):
    content = ",model,accuracy\n0,a,0.5\n1,b,0.5d\n2,c,0x1p3\n3,d,-1e-3\n"
    df = spark.createDataFrame([("r", content)], "run string, content string")
    rows = runs.csv_rows(df, [("model", "text"), ("accuracy", "number")]).collect()
    assert {r["model"]: r["accuracy"] for r in rows} == {"a": 0.5, "b": None, "c": None, "d": -0.001}


def test_two_equal_rates_are_refused(spark):
    card = spark.createDataFrame([("i", "r", 1.0), ("i", "r", 1.0)], "instance_type string, region string, hourly_usd double")
    with pytest.raises(ValueError):
        runs.hourly_rate(card, "i", "r")


@pytest.mark.parametrize("ticker", ["LOW", "CLOSE", "ABC"])
def test_wide_frames_with_confusing_tickers_and_extra_fields(spark, ticker):
    fields = ["Open", "High", "Low", "Close", "Volume", "Dividends"]
    values = {f: F.lit(float(i)) for i, f in enumerate(fields)}
    day = spark.range(1).select(F.lit("2024-01-02").alias("date"))
    field_outer = day.select("date", *[F.struct(v.alias(ticker)).alias(f) for f, v in values.items()])
    ticker_outer = day.select("date", F.struct(*[v.alias(f) for f, v in values.items()]).alias(ticker))
    for frame in (field_outer, ticker_outer):
        for known in (None, [ticker]):
            row = unpivot_wide_prices(frame, tickers=known).first()
            assert (row["ticker"], row["close"], row["volume"]) == (ticker, 3.0, 4.0)


def test_prices_with_line_breaks_survive_csv(spark):
    row = (dt.date(2024, 1, 2), "A\nB", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)
    schema = "date date, ticker string, open double, high double, low double, close double, adj_close double, volume double"
    path = shared_work_dir(spark, "test-csv")
    write_prices(spark.createDataFrame([row], schema), csv_path=path)
    assert [tuple(r) for r in read_prices(spark, path).collect()] == [row]
