"""Price ingest jobs and queries over the raw ``bars`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import adjustment, ingest
from tidemark.sources.prices import read_prices, write_prices
from tidemark.sources.tables import BARS, CORPORATE_ACTIONS, read_table, shared_work_dir, stored_copy


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw vendor bar lines."""
    return read_table(spark, data_dir, BARS)


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean price panel of the raw bars."""
    return ingest.clean_price_panel(bars(spark, data_dir))


def run_ingest(bars_df: DataFrame, parquet_path: str, csv_path: str, quarantine_path: str | None = None) -> None:
    """Ingest job: accepted lines to Parquet and CSV, rejected lines to their own table."""
    write_prices(ingest.ingest_prices(bars_df), parquet_path, csv_path)
    if quarantine_path:
        ingest.quarantine_rejected_bars(bars_df).write.mode("overwrite").parquet(quarantine_path)


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bar lines as long daily price rows, stored as Parquet and CSV.

    The rows returned are read back from the Parquet copy just written.
    """
    out = shared_work_dir(spark, "ingest")
    run_ingest(bars(spark, data_dir), f"{out}/prices.parquet", f"{out}/prices_csv", f"{out}/quarantine.parquet")
    return read_prices(spark, [f"{out}/prices.parquet"])


def clean_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated bar per (ticker, date)."""
    return panel(spark, data_dir)


def quarantine_rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw lines with their reason, written next to the accepted prices."""
    out = shared_work_dir(spark, "ingest")
    run_ingest(bars(spark, data_dir), f"{out}/prices.parquet", f"{out}/prices_csv", f"{out}/quarantine.parquet")
    return spark.read.parquet(f"{out}/quarantine.parquet")


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor: lines accepted, rejected by reason, superseded, kept and late."""
    return ingest.bar_quality_report(bars(spark, data_dir))


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars delivered in more than one version."""
    return ingest.restated_bars(bars(spark, data_dir))


def select_date_range(
    spark: SparkSession, data_dir: str, start: str | None = "2018-01-01", end: str | None = None
) -> DataFrame:
    """Panel rows with ``start <= date < end``; the range is applied at the scan."""
    return ingest.clean_price_panel(ingest.bars_in_date_range(bars(spark, data_dir), start, end))


def approx_distinct_tickers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines and an estimate of distinct tickers per bar date."""
    return ingest.approx_distinct_tickers_by_day(bars(spark, data_dir))


def missing_bar_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days each ticker lacks within its history, as ranges to request again from the vendor."""
    return ingest.missing_bar_ranges(stored_copy(panel(spark, data_dir).select("ticker", "date"), "bar-dates"))


def adjusted_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices adjusted for announced splits and dividends, checked against the vendor's adjusted close."""
    return adjustment.adjusted_price_panel(panel(spark, data_dir), read_table(spark, data_dir, CORPORATE_ACTIONS))
