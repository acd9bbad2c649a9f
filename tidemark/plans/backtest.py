"""Backtest jobs and queries over supplied signals and the crossover rule."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import backtest as bt
from tidemark.operators import metrics, significance
from tidemark.operators.features import daily_returns as daily_return_rows
from tidemark.operators.features import forward_return_labels
from tidemark.operators.models import MODELS, predict_baseline
from tidemark.operators.split import train_test
from tidemark.plans.features import build_feature_table, point_in_time_features
from tidemark.plans.models import (
    QUERY_RF_PARAMS, baseline_test_predictions, materialized_features, run_training, store_predictions,
)
from tidemark.plans.prices import panel
from tidemark.sources.prices import PRICE_COLUMNS, require_columns, write_report_csv
from tidemark.sources.tables import SIGNALS, read_table, shared_work_dir, stored_copy


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supplied predictions table."""
    return read_table(spark, data_dir, SIGNALS)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied predictions cleaned for backtesting."""
    return bt.clean_signals(signals(spark, data_dir))


def ledger(spark: SparkSession, data_dir: str, cost_rate: float = bt.DEFAULT_COST_RATE) -> DataFrame:
    """The position ledger of the supplied predictions at ``cost_rate``."""
    return bt.position_ledger(clean(spark, data_dir), cost_rate)


def clean_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied predictions with unusable rows dropped and positions clipped to [0, 1]."""
    return clean(spark, data_dir).select(
        "model", "date", "ticker", "future_return", "label", "prediction", "baseline_prediction"
    )


def position_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous position, turnover, cost and net return of every cleaned signal."""
    return ledger(spark, data_dir)


def portfolio_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight daily portfolio per model."""
    return bt.portfolio_daily(ledger(spark, data_dir))


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The equity curve per model, which is also written as a CSV report."""
    curve = stored_copy(bt.equity_curve(bt.portfolio_daily(ledger(spark, data_dir))), "equity-curve")
    write_report_csv(curve, shared_work_dir(spark, "equity"))
    return curve


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawdown from the running equity peak for both strategies of every model."""
    return bt.drawdown_series(bt.equity_curve(bt.portfolio_daily(ledger(spark, data_dir))))


def strategy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk and return summary of the model strategy and of buy-and-hold per model."""
    return bt.strategy_summary(bt.portfolio_daily(ledger(spark, data_dir)))


def classification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and positive-class precision, recall and F1 per model."""
    return bt.classification_summary(clean(spark, data_dir))


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickers and rows of cleaned signals per model."""
    return bt.prediction_coverage(clean(spark, data_dir))


def run_backtest(
    predictions: DataFrame,
    metrics_path: str,
    equity_path: str,
    cost_rate: float = bt.DEFAULT_COST_RATE,
    keys: Sequence[str] = ("model",),
) -> DataFrame:
    """Backtest job: validate stored predictions, write the metrics and the
    equity curve as CSV (overwriting), and return the metrics.

    A table without the key columns is the predictions of one model: its
    report has two rows, also if it is empty.
    """
    require_columns(predictions, bt.PREDICTION_COLUMNS, "predictions")
    single, present = not keys or not set(keys) & set(predictions.columns), None
    if single:
        keys = ("_model",)
        predictions = predictions.withColumn("_model", F.lit(0))
        present = predictions.sparkSession.range(1).select(F.lit(0).alias("_model"))
    ledger_rows = bt.position_ledger(bt.clean_signals(predictions, keys), cost_rate, keys)
    daily = stored_copy(bt.portfolio_daily(ledger_rows, keys), "portfolio")
    report = stored_copy(bt.backtest_report(predictions, cost_rate, keys, daily, present).drop("_model"), "backtest-report")
    curve = bt.equity_curve(daily, keys).drop("_model")
    with ThreadPoolExecutor(2) as pool:  # two small reports, written side by side
        list(pool.map(write_report_csv, (report, curve), (metrics_path, equity_path)))
    return report


def backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole backtest of every model in ``signals``, also written as CSV reports."""
    out = shared_work_dir(spark, "backtest")
    return run_backtest(signals(spark, data_dir), f"{out}/backtest_metrics", f"{out}/equity_curve")


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the 5/20 crossover did against equal-weight buy-and-hold after costs
    on the test side (split 2024-01-01).

    As in the training-then-backtest workflow, the baseline's predictions are
    stored partitioned by model and the backtest reads the stored copy.
    """
    out = shared_work_dir(spark, "crossover")
    store_predictions(baseline_test_predictions(spark, data_dir).withColumn("model", F.lit("baseline")),
                      f"{out}/predictions")
    predictions = require_columns(spark.read.parquet(f"{out}/predictions"), bt.PREDICTION_COLUMNS, "predictions")
    return bt.backtest_report(predictions).drop("model")


def ticker_level_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's strategy performance on every single ticker."""
    return bt.ticker_level_backtest(ledger(spark, data_dir))


def cost_sensitivity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model strategy's summary per model over a grid of cost rates."""
    return bt.cost_sensitivity_sweep(signals(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models ranked by risk-adjusted return; the (two rows per model) report is
    stored once because the ranking reads it three times."""
    report = stored_copy(bt.backtest_report(signals(spark, data_dir)), "backtest-report")
    return bt.model_leaderboard(report)


def evaluate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, accuracy, class-weighted F1 and exact ROC area of supplied predictions per model."""
    return metrics.evaluate_signals(signals(spark, data_dir))


def approx_auc_binned(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """ROC area per model from a curve thinned to at most ``bins`` + 1 thresholds."""
    return metrics.approx_auc_binned(signals(spark, data_dir), bins)


def crossover_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossover rules over a grid of fast and slow windows, backtested on the test period."""
    return bt.crossover_sweep(panel(spark, data_dir).select(*PRICE_COLUMNS))


def ticker_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-and-hold return and risk of every ticker over its clean history."""
    return bt.ticker_performance(daily_return_rows(panel(spark, data_dir)))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate tail percentiles of each ticker's daily returns."""
    return bt.return_quantiles(daily_return_rows(panel(spark, data_dir)))


def consensus_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of all models' average position as one strategy that earns the price panel's returns."""
    out = shared_work_dir(spark, "consensus")
    labels = forward_return_labels(panel(spark, data_dir))
    predictions = stored_copy(bt.consensus_predictions(signals(spark, data_dir), labels), "consensus-predictions")
    return run_backtest(predictions, f"{out}/backtest_metrics", f"{out}/equity_curve")


def run_models_and_backtests(feature_table: DataFrame, output_dir: str, rf_params: dict | None = None) -> DataFrame:
    """Train all models on a feature table, then backtest each model's stored predictions on their own.

    Below ``output_dir`` it leaves predictions, models, the metrics history
    and, for every model, its backtest metrics and equity curve as CSV.
    """
    spark = feature_table.sparkSession
    run_training(spark, feature_table, f"{output_dir}/predictions", f"{output_dir}/models", f"{output_dir}/model_metrics",
                 rf_params=rf_params)

    def report(model: str) -> DataFrame:
        predictions = spark.read.parquet(f"{output_dir}/predictions/model={model}")
        result = run_backtest(predictions, f"{output_dir}/backtest_metrics/{model}", f"{output_dir}/equity_curve/{model}")
        return result.select(F.lit(model).alias("model"), "*")

    with ThreadPoolExecutor(len(MODELS)) as pool:
        first, *others = pool.map(report, MODELS)
    for other in others:
        first = first.unionByName(other)
    return first


def train_and_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole project run: features from raw bars, all models trained, and how each would have done after costs."""
    return run_models_and_backtests(build_feature_table(spark, data_dir), shared_work_dir(spark, "project-run"), QUERY_RF_PARAMS)


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the crossover strategy's result rests on bars that came, or were corrected, after the signal was due.

    Basis ``final`` takes its signals from all bars, ``as_known`` from those
    known in time.  Both are judged by the same returns on the same period.
    """
    _, test, cut = train_test(materialized_features(spark, data_dir))
    known = point_in_time_features(spark, data_dir).where(F.col("date") > F.lit(cut))
    signals_of = {"final": test, "as_known": known}
    final, as_known = (predict_baseline(rows).withColumn("basis", F.lit(basis)) for basis, rows in signals_of.items())
    predictions = stored_copy(final.unionByName(as_known), "point-in-time-signals")
    bases = spark.range(1).select(F.explode(F.array(*map(F.lit, signals_of))).alias("basis"))
    return bt.backtest_report(predictions, keys=["basis"], present=bases)


def strategy_alpha_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's mean daily return beyond its exposure to buy-and-hold, and whether luck could explain it."""
    return significance.strategy_alpha(bt.portfolio_daily(ledger(spark, data_dir)))
