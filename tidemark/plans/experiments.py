"""Series of whole project runs that leave run folders behind, and their comparison."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import runs as rn
from tidemark.operators.backtest import BUY_HOLD_STRATEGY, MODEL_STRATEGY
from tidemark.operators.models import MODELS
from tidemark.plans.backtest import run_backtest
from tidemark.plans.features import build_feature_table
from tidemark.plans.models import QUERY_RF_PARAMS, run_training
from tidemark.plans.runs import RunLogs
from tidemark.sources.run_folders import read_run_folder, write_text_file
from tidemark.sources.tables import shared_work_dir

TICKER_LIMITS = (10, 50, 100)


def csv_text(columns: Sequence[str], rows: Sequence[Sequence]) -> str:
    """A few rows as CSV with a header line; nulls are empty fields."""
    return "".join(",".join("" if v is None else str(v) for v in row) + "\n" for row in [columns, *rows])


def run_experiment(
    features: DataFrame, folder: str, limit: int, tickers: int, model: str, earlier: dict[str, float], rf_params: dict | None = None
) -> None:
    """Train and backtest one model and leave everything the run produced below ``folder``.

    ``earlier`` holds the seconds of stages that were run before.  The
    metadata file comes last, so a run that broke off has none.
    """
    spark, run_id = features.sparkSession, folder.rsplit("/", 1)[-1]
    started = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    clock = [time.monotonic()]
    metrics = run_training(spark, features, f"{folder}/predictions", f"{folder}/models", f"{folder}/metrics_history",
                           which=[model], rf_params=rf_params).collect()
    clock.append(time.monotonic())
    report = run_backtest(spark.read.parquet(f"{folder}/predictions/model={model}"), f"{folder}/backtest_report",
                          f"{folder}/equity_curve").collect()
    clock.append(time.monotonic())
    seconds = {**earlier, "training": clock[1] - clock[0], "backtest": clock[2] - clock[1]}
    seconds["total_pipeline"] = sum(seconds.values())

    for kind, rows in (("model", metrics), ("backtest", report)):
        names = [name for name, _ in rn.RESULT_SCHEMAS[kind]]
        write_text_file(spark, f"{folder}/{rn.RESULT_FILES[kind]}", csv_text(names, [[r[n] for n in names] for r in rows]))
    write_text_file(spark, f"{folder}/{rn.RESULT_FILES['stage']}", csv_text(
        ["run_id", "ticker_limit", "model", "stage", "runtime_seconds", "timestamp"],
        [(run_id, limit, model, stage, round(spent), started) for stage, spent in seconds.items()]))
    facts = {"timestamp": started, "ticker_limit": limit, "tickers": tickers, "model": model, "exit_code": 0}
    write_text_file(spark, f"{folder}/{rn.METADATA_FILE}", "".join(f"{k}={v}\n" for k, v in facts.items()))


def run_sizes(
    feature_table: DataFrame, output_dir: str, ticker_limits: Sequence[int] = TICKER_LIMITS, earlier: dict[str, float] | None = None,
    rf_params: dict | None = None, which: Sequence[str] = MODELS,
) -> DataFrame:
    """Train and backtest every model on the first n tickers, for each n, and compare the run folders left in ``output_dir``.

    Tickers count in code-point order.  Returns one row per limit and model.
    """
    limits = list(dict.fromkeys(ticker_limits))
    # At most the largest limit's number of names.
    names = [r[0] for r in feature_table.select("ticker").distinct().orderBy("ticker").limit(max(limits)).collect()]
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d_%H%M%S")
    with ThreadPoolExecutor(len(which)) as pool:  # one size at a time, its models side by side
        for limit in limits:
            chosen = names[:limit]
            rows = feature_table.where(F.col("ticker").isin(chosen))
            list(pool.map(lambda model: run_experiment(
                rows, f"{output_dir}/{stamp}_limit_{limit}_{model}", limit, len(chosen), model, earlier or {}, rf_params), which))
    return compare_sizes(feature_table.sparkSession, output_dir)


def compare_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Model quality and returns by universe size, read from the run folders below ``folder``."""
    logs = RunLogs.of(read_run_folder(spark, folder), only_timestamped=True,
                      contents=read_run_folder(spark, folder, rn.KIND_FILES.values()))
    size = rn.metadata_wide(logs.metadata, ["tickers"]).select("run_id", rn.whole_number(F.col("tickers")).alias("tickers"))
    returns = logs.table("backtest")
    model = returns.where(F.col("strategy") == MODEL_STRATEGY).select("run_id", "cumulative_return", "sharpe_ratio", "max_drawdown")
    market = returns.where(F.col("strategy") == BUY_HOLD_STRATEGY).select("run_id", F.col("cumulative_return").alias("buy_hold_return"))
    return logs.table("model").join(size, "run_id").join(model, "run_id", "left").join(market, "run_id", "left").select(
        "ticker_limit", "model", "tickers", "test_rows", "accuracy", "f1", "area_under_roc",
        "cumulative_return", "sharpe_ratio", "max_drawdown", "buy_hold_return")


def run_size_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How quality and returns change with the size of the universe: the project run for 10, 50 and 100 tickers."""
    start = time.monotonic()
    features = build_feature_table(spark, data_dir)
    return run_sizes(features, shared_work_dir(spark, "run-sizes"), earlier={"features": time.monotonic() - start},
                     rf_params=QUERY_RF_PARAMS)
