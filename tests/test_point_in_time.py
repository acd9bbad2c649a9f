"""Features as known at each date's cutoff, and the backtest that compares them with the final ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tidemark.operators.features import build_feature_table, feature_names
from tidemark.operators.ingest import clean_price_panel
from tidemark.operators.point_in_time import DEPTH, bar_versions, known_histories, point_in_time_features
from tidemark.plans import backtest
from tidemark.sources.tables import read_table

KNOWN = ["date", "ticker", "close", "baseline_prediction", *feature_names()]


def known_on(bars, day: dt.date):
    """The lines that had arrived before midnight UTC two days after the start of ``day``."""
    cutoff = dt.datetime.combine(day + dt.timedelta(days=2), dt.time(), dt.timezone.utc).timestamp()
    return bars.where(F.unix_micros("received_at") < int(cutoff) * 1_000_000)


def by_key(df, columns=KNOWN):
    return {r[:2]: r[2:] for r in rows_of_spark(df.select(*columns))}


def assert_close(got, want):
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row, rel=1e-9, abs=1e-12), key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_date_equals_a_table_built_from_what_was_known(spark, data_root, folder):
    bars = read_table(spark, f"{data_root}/{folder}", "bars")
    got = by_key(point_in_time_features(bars).cache())
    dates = sorted({d for d, _ in got})
    assert dates
    for day in dates[:: max(len(dates) // 6, 1)]:
        known = known_on(bars, day)
        want = by_key(build_feature_table(clean_price_panel(known)).where(F.col("date") == F.lit(day)))
        assert_close({k: v for k, v in got.items() if k[0] == day}, want)


def invented_bars(spark, late: dict[int, int], days: int = 60):
    """Made-up closes of one ticker; ``late`` maps a day's number to the days its bar was delayed."""
    start = dt.datetime(2024, 1, 1)
    rows = [("A", start + dt.timedelta(days=i), 100.0 + (i * 37) % 11, 10.0 + i % 7, start + dt.timedelta(days=i + late.get(i, 0), hours=9))
            for i in range(days)]
    return spark.createDataFrame(rows, "ticker string, bar_time timestamp_ntz, close double, volume double, received_at timestamp").withColumns(
        {c: F.col("close") for c in ("open", "high", "low", "adj_close")})


def test_punctual_bars_give_the_feature_table(spark):
    bars = invented_bars(spark, {3: 1})
    assert_close(by_key(point_in_time_features(bars)), by_key(build_feature_table(clean_price_panel(bars))))


def test_each_date_is_one_row_with_its_history(spark):
    histories = known_histories(bar_versions(invented_bars(spark, {3: 9}))).collect()
    assert len(histories) == 59  # all dates but the late one
    assert min(len(r["bars"]) for r in histories if r["date"] > dt.date(2024, 2, 1)) >= DEPTH


def test_long_outage_counts_once_it_is_delivered(spark):
    bars = invented_bars(spark, {i: 50 - i for i in range(10, 45)})
    got = by_key(point_in_time_features(bars))
    numbers = {(d - dt.date(2024, 1, 1)).days for d, _ in got}
    assert numbers == {6, 7, 8, 9, *range(45, 60)}
    for number in (46, 48, 49, 55):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=number)
        known = known_on(bars, day)
        want = by_key(build_feature_table(clean_price_panel(known)).where(F.col("date") == F.lit(day)))
        assert_close({k: v for k, v in got.items() if k[0] == day}, want)


def test_final_basis_is_the_crossover_backtest(spark, sf001):
    report = backtest.point_in_time_backtest(spark, sf001)
    rows = {(r[0], r[1]): r[2:] for r in rows_of_spark(report)}
    assert {basis for basis, _ in rows} == {"final", "as_known"} and len(rows) == 4
    for strategy, *values in rows_of_spark(backtest.crossover_backtest(spark, sf001)):
        assert rows["final", strategy] == pytest.approx(tuple(values), rel=1e-9, abs=1e-12)
