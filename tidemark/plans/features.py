"""Feature jobs and queries over the clean price panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import features as feat
from tidemark.operators import point_in_time, universe
from tidemark.operators.ingest import accepted_lines, best_bar_per_day, clean_price_panel
from tidemark.plans.prices import bars, panel
from tidemark.sources.prices import read_prices
from tidemark.sources.tables import shared_work_dir


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close return of every panel row."""
    return feat.daily_returns(panel(spark, data_dir))


def volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded bar-to-bar volume change of every panel row."""
    return feat.volume_change(panel(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 5, 10 and 20-row mean close of every panel row."""
    return feat.moving_averages(panel(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 20-row sample volatility of daily returns of every panel row."""
    return feat.rolling_volatility(panel(spark, data_dir))


def lagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns 1, 2, 3 and 5 rows earlier for every panel row."""
    return feat.lagged_returns(panel(spark, data_dir))


def forward_return_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-bar return and direction label of every panel row."""
    return feat.forward_return_labels(panel(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table computed from the raw bars, not stored."""
    return feat.build_feature_table(panel(spark, data_dir))


def full_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with rolling features only once their window is full."""
    return feat.full_window_features(panel(spark, data_dir))


def run_feature_job(
    spark: SparkSession,
    price_candidates: Sequence[str],
    output_path: str,
    partitions: int | None = None,
    **params,
) -> DataFrame:
    """Feature job: read stored prices (Parquet, falling back only to listed
    copies), compute the feature table and overwrite it as Parquet,
    hash-distributed by ticker so each file holds whole tickers.

    The window already clusters rows by ticker, so with the session's shuffle
    partition count the final repartition reuses that distribution.
    """
    prices = read_prices(spark, price_candidates)
    table = feat.build_feature_table(prices, **params)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table.repartition(n, "ticker").sortWithinPartitions("ticker", "date").write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole feature job from the raw bars: store the clean panel, then run the
    feature job on it and return the stored features."""
    out = shared_work_dir(spark, "features")
    clean_price_panel(bars(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/prices.parquet")
    return run_feature_job(spark, [f"{out}/prices.parquet", f"{out}/prices_csv"], f"{out}/features.parquet")


def first_n_ticker_features(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Feature table of the first ``n`` tickers alphabetically.

    The ``n`` tickers filter the raw lines before the dedupe, so only those
    tickers' bars are compared.
    """
    raw = bars(spark, data_dir)
    chosen = universe.first_n_tickers(raw, n).select("ticker")
    lines = accepted_lines(raw).join(chosen, "ticker", "left_semi")
    prices = best_bar_per_day(lines)
    return feat.build_feature_table(prices)


def feature_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each model feature ranks tickers by their next-bar return."""
    return feat.feature_rank_correlation(feature_table(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str, cutoff_days: int = point_in_time.DEFAULT_CUTOFF_DAYS) -> DataFrame:
    """The feature table as it stood when each signal was due, free of late and corrected bars."""
    return point_in_time.point_in_time_features(bars(spark, data_dir), cutoff_days)
