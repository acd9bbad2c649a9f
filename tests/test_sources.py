"""Readers: price fallback and validation, watch-list files, run folders, wide frames."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators.reshape import unpivot_wide_prices, union_by_name
from tidemark.plans.universe import import_watch_list_prices
from tidemark.sources.prices import VALUE_COLUMNS, MissingColumnsError, read_prices, write_prices


def test_csv_fallback_only_on_a_missing_path(spark, tmp_path):
    csv = tmp_path / "prices_csv"
    csv.mkdir()
    (csv / "part.csv").write_text("Date,Ticker,Open,High,Low,Close,Volume\n2024-01-02,aapl,1,2,0.5,1.5,100\n"
                                  "2024-01-03,aapl,1,2,0.5,,100\n")
    out = read_prices(spark, [str(tmp_path / "missing.parquet"), str(csv)]).collect()
    assert len(out) == 1 and out[0]["ticker"] == "AAPL" and out[0]["adj_close"] == 1.5
    assert out[0]["date"] == dt.date(2024, 1, 2)


def test_missing_columns_are_all_named(spark, tmp_path):
    csv = tmp_path / "bad_csv"
    csv.mkdir()
    (csv / "part.csv").write_text("date,ticker,close\n2024-01-02,A,1\n")
    with pytest.raises(MissingColumnsError) as err:
        read_prices(spark, [str(csv)])
    assert err.value.missing == ["open", "high", "low", "volume"]


def test_flat_and_unknown_wide_frames(spark):
    flat = spark.createDataFrame([(dt.datetime(2024, 1, 2, 15), 1.0, 2.0, 0.5, 1.5, 10.0)],
                                 "Datetime timestamp, Open double, High double, Low double, Close double, Volume double")
    row = unpivot_wide_prices(flat, tickers=["aapl"]).first()
    assert (row["date"], row["ticker"], row["adj_close"]) == (dt.date(2024, 1, 2), "AAPL", 1.5)
    with pytest.raises(ValueError):
        unpivot_wide_prices(flat, tickers=["A", "B"])
    odd = spark.createDataFrame([(dt.date(2024, 1, 2), (1.0,))], "date date, X struct<Y: double>")
    with pytest.raises(ValueError):
        unpivot_wide_prices(odd)


def test_union_by_name_fills_absent_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([("y", 2)], "b string, k int")
    rows = sorted(union_by_name([a, b]).collect(), key=lambda r: r["k"])
    assert (rows[0]["b"], rows[1]["a"]) == (None, None)


def test_a_corrupt_candidate_fails_instead_of_falling_back(spark, tmp_path):
    bad = tmp_path / "prices.parquet"
    bad.mkdir()
    # Made up for the test: a file that claims to be Parquet but is not.
    (bad / "part-0.parquet").write_bytes(b"not a parquet file")
    csv = tmp_path / "prices_csv"
    csv.mkdir()
    (csv / "part.csv").write_text("date,ticker,open,high,low,close,volume\n2024-01-02,A,1,1,1,1,1\n")
    with pytest.raises(Exception) as err:
        read_prices(spark, [str(bad), str(csv)]).collect()
    assert not isinstance(err.value, FileNotFoundError)


def test_strict_reading_fails_on_a_malformed_number(spark, tmp_path):
    csv = tmp_path / "prices_csv"
    csv.mkdir()
    (csv / "part.csv").write_text("date,ticker,open,high,low,close,volume\n2024-01-02,A,1,1,1,oops,1\n")
    assert read_prices(spark, [str(csv)]).count() == 0
    with pytest.raises(Exception):
        read_prices(spark, [str(csv)], strict=True).collect()


def test_only_requested_tickers_of_a_wide_frame_are_returned(spark):
    day = dt.date(2024, 1, 2)
    outer = spark.createDataFrame([(day, (1.0, 2.0), (3.0, 4.0), (5.0, None))],
                                  "date date, AAA struct<Open: double, Close: double>, LOW struct<Open: double, Close: double>, "
                                  "CCC struct<Open: double, Close: double>")
    fields = spark.createDataFrame([(day, (1.0, 3.0), (2.0, 4.0))], "date date, Open struct<AAA: double, LOW: double>, Close struct<AAA: double, LOW: double>")
    names = lambda frame, *tickers: sorted(r["ticker"] for r in unpivot_wide_prices(frame, tickers=tickers).collect())
    for frame in (outer, fields):
        assert names(frame, "aaa", "GONE") == ["AAA"] and names(frame, "LOW") == ["LOW"] and names(frame, "GONE") == []
        assert sorted(r["ticker"] for r in unpivot_wide_prices(frame).collect()) == ["AAA", "LOW"]


def test_watch_lists_choose_what_is_imported(spark, tmp_path):
    lists = tmp_path / "watch lists"
    lists.mkdir()
    (lists / "a.txt").write_text("\ufeff# tech\n aaa \ngone\n")
    (lists / "b.txt").write_text("AAA\nlow\n")
    frame = spark.createDataFrame([(dt.date(2024, 1, d), (1.0, 2.0, 9.0), (3.0, 4.0, 9.0), (5.0, 6.0, 9.0)) for d in (2, 3)], "date date, " + ", ".join(
        f"{t} struct<Open: double, Close: double, Dividends: double>" for t in ("AAA", "LOW", "OTHER")))
    got = import_watch_list_prices(frame, str(lists), str(tmp_path / "out put"), end="2024-01-03").collect()
    assert sorted((r["ticker"], r["date"].day, r["close"], r["adj_close"], r["high"]) for r in got) == [("AAA", 2, 2.0, 2.0, None), ("LOW", 2, 4.0, 4.0, None)]
    assert sorted(read_prices(spark, str(tmp_path / "out put" / "prices_csv")).collect()) == sorted(got)
    missing = spark.read.csv(str(tmp_path / "out put" / "missing_tickers"), header=True).collect()
    assert [r["ticker"] for r in missing] == ["GONE"]
    (lists / "a.txt").write_text("gone")
    (lists / "b.txt").write_text("")
    with pytest.raises(ValueError, match="none of the 1 requested"):
        import_watch_list_prices(frame, str(lists), str(tmp_path / "none"))


def test_odd_tickers_survive_csv_files_of_one_line_a_record(spark, tmp_path):
    # Made-up tickers with everything that CSV gives a meaning.
    tickers = ["A\nB", "A\r\nB", "A\\NB", "A\\", "\\\nB", 'Q"R', '"', ",", " PAD ", "A\\\\NB"]
    prices = spark.createDataFrame([(dt.date(2024, 1, 2), t, *[1.0] * 6) for t in tickers], "date date, ticker string, " + ", ".join(
        f"{c} double" for c in VALUE_COLUMNS))
    write_prices(prices, csv_path=str(tmp_path / "csv"))
    assert sorted(r["ticker"] for r in read_prices(spark, str(tmp_path / "csv")).collect()) == sorted(tickers)
    lines = sum(len(f.read_text().splitlines()) - 1 for f in (tmp_path / "csv").glob("*.csv"))
    assert lines == len(tickers)


def test_a_wide_frame_may_name_tickers_with_quotes(spark):
    ticker = "A'B`C\\D"  # made up for this test
    frame = spark.createDataFrame([("2024-01-02", (1.0, 2.0))], f"date string, `{ticker.replace('`', '``')}` struct<Open: double, Close: double>")
    row = unpivot_wide_prices(frame).first()
    assert (row["ticker"], row["open"], row["close"], row["adj_close"]) == (ticker, 1.0, 2.0, 2.0)


def test_a_wide_frame_may_have_tickers_as_keys_of_maps(spark, tmp_path):
    """Far more tickers than a schema can name, in both header orders."""
    group = "named_struct('Open', id + 0.5D, 'Adj Close', IF(id % 2 = 0, id + 2D, NULL), 'Close', IF(id = 7, NULL, id + 1D), 'Dividends', 0D)"
    entries = f"transform(sequence(0, 19999), id -> struct(concat(' t', id), {group}))"
    outer = spark.sql(f"SELECT DATE'2024-01-02' + CAST(d.id AS INT) AS date, map_from_entries({entries}) AS quotes FROM range(2) d").localCheckpoint()
    fields = outer.selectExpr("date", *[f"transform_values(quotes, (t, g) -> g.`{f}`) AS `{f}`" for f in ("Adj Close", "Close", "Dividends")],
                              "map_filter(transform_values(quotes, (t, g) -> g.Open), (t, v) -> v > 9) AS Open")
    for frame, lowest in ((outer, 0.5), (fields, None)):
        rows = unpivot_wide_prices(frame)
        assert rows.count() == 2 * 19_999 and rows.where("ticker = 'T7'").count() == 0
        got = unpivot_wide_prices(frame, tickers=["t0", "T11", "GONE"]).orderBy("date", "ticker").collect()
        assert [r[:] for r in got[:2]] == [(dt.date(2024, 1, 2), "T0", lowest, None, None, 1.0, 2.0, None),
                                           (dt.date(2024, 1, 2), "T11", 11.5, None, None, 12.0, None, None)]
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists" / "a.txt").write_text("t5\nt7\nt19999\n")
    stored = import_watch_list_prices(outer, str(tmp_path / "lists"), str(tmp_path / "out"), start="2024-01-03").collect()
    assert sorted((r["ticker"], r["date"].day, r["close"]) for r in stored) == [("T19999", 3, 20000.0), ("T5", 3, 6.0)]
    with pytest.raises(ValueError, match="not tickers"):
        unpivot_wide_prices(outer.selectExpr("date", "transform_values(quotes, (t, g) -> named_struct('X', 1D)) AS quotes"))
