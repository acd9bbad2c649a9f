"""Watch-list queries over ``universe_lines`` and the price panel."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import universe as uv
from tidemark.operators.ingest import select_date_range
from tidemark.operators.reshape import frame_tickers, unpivot_wide_prices
from tidemark.plans.prices import bars, panel
from tidemark.sources.prices import PRICE_COLUMNS, write_prices, write_report_csv
from tidemark.sources.run_folders import read_watch_lists
from tidemark.sources.tables import UNIVERSE_LINES, read_table, stored_copy


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watch-list lines table."""
    return read_table(spark, data_dir, UNIVERSE_LINES)


def resolve_universe(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Ordered, de-duplicated tickers of every watch list."""
    return uv.resolve_universe(lines(spark, data_dir), limit)


def missing_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested tickers without any price data."""
    return uv.missing_tickers(uv.resolve_universe(lines(spark, data_dir)), bars(spark, data_dir))


def smallest_list_id(lines_df: DataFrame) -> int:
    """The first watch list by id (a one-value aggregate)."""
    return lines_df.agg(F.min("list_id")).first()[0]


def filter_universe(spark: SparkSession, data_dir: str, list_id: int | None = None) -> DataFrame:
    """Panel rows of one watch list's tickers (the first list unless one is named)."""
    ul = lines(spark, data_dir)
    chosen = smallest_list_id(ul) if list_id is None else list_id
    return uv.filter_universe(panel(spark, data_dir), uv.resolve_universe(ul), chosen)


def first_n_tickers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` panel tickers alphabetically."""
    return uv.first_n_tickers(bars(spark, data_dir), n)


def universe_coverage_by_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watch list: tickers found, missing and the history they cover."""
    return uv.universe_coverage_by_list(lines(spark, data_dir), panel(spark, data_dir))


def import_watch_list_prices(
    frame: DataFrame, lists_folder: str, output_dir: str, start: str | None = "2018-01-01", end: str | None = None
) -> DataFrame:
    """Store the prices that a wide vendor frame holds for the tickers of all watch-list files in a folder.

    Writes ``prices.parquet``, ``prices_csv`` and ``missing_tickers`` below
    ``output_dir`` and returns the stored prices, one row for each ticker and
    date with ``start <= date < end``.  Requested tickers without bars are
    reported and skipped; if that is all of them, the import fails.  Only
    tickers that are columns of the frame reach the driver, not keys of its maps.
    """
    spark = frame.sparkSession
    requested = stored_copy(uv.resolve_universe(read_watch_lists(spark, lists_folder)).select("ticker").distinct(), "requested")
    tickers = frame_tickers(frame)
    if tickers is not None:  # only the requested columns are read
        offered = spark.createDataFrame([(t,) for t in tickers], "ticker string")
        tickers = [r["ticker"] for r in offered.join(requested, "ticker", "left_semi").collect()]
    prices = select_date_range(unpivot_wide_prices(frame, tickers=tickers), start, end)
    write_prices(prices.join(requested, "ticker", "left_semi").select(*PRICE_COLUMNS), f"{output_dir}/prices.parquet")
    stored = spark.read.parquet(f"{output_dir}/prices.parquet")
    write_prices(stored, csv_path=f"{output_dir}/prices_csv")
    write_report_csv(requested.join(stored, "ticker", "left_anti"), f"{output_dir}/missing_tickers")
    found, wanted = stored.select("ticker").distinct().count(), requested.count()
    if not found:
        raise ValueError(f"none of the {wanted} requested tickers has bars")
    if found < wanted:
        logging.getLogger(__name__).warning("%d requested tickers have no bars, see %s/missing_tickers", wanted - found, output_dir)
    return stored
