"""Split, training, scoring and evaluation jobs on the feature table."""

from __future__ import annotations

import calendar
import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import backtest, drift, metrics, models, split
from tidemark.operators.features import build_feature_table
from tidemark.plans.prices import panel
from tidemark.sources.tables import shared_work_dir, stored_copy

METRIC_COLUMNS = ["timestamp_utc", "model", "split_date", "test_rows", "accuracy", "f1", "area_under_roc"]


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table computed from the raw bars."""
    return build_feature_table(panel(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row's side of the chronological split and the split date used."""
    return split.time_split(materialized_features(spark, data_dir)).select("ticker", "date", "split", "split_date")


def label_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance, coverage and date range of each side of the split."""
    return split.label_balance_by_split(split.time_split(materialized_features(spark, data_dir)))


def materialized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table written once to the shared work folder.

    Several jobs (split probe, fits, scoring) read it; a stored copy cuts the
    lineage back to the raw bars and survives lost executors.
    """
    return stored_copy(features(spark, data_dir), "features")


def baseline_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crossover rule on the test side.

    The feature table is stored once: the split probe and every consumer of
    the predictions then read it instead of recomputing the windows.
    """
    _, test, _ = split.train_test(materialized_features(spark, data_dir))
    return models.predict_baseline(test)


def baseline_crossover_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5/20 crossover rule's predictions on the test side."""
    return baseline_test_predictions(spark, data_dir)


def logistic_regression_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic-regression direction scores on the test side."""
    train, test, _ = split.train_test(materialized_features(spark, data_dir))
    _, scored = models.predict_logistic_regression(train, test)
    return scored


def random_forest_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest direction scores on the test side."""
    train, test, _ = split.train_test(materialized_features(spark, data_dir))
    _, scored = models.predict_random_forest(train, test)
    return scored


def evaluate_predictions(predictions: DataFrame, split_date: dt.date, keys=("model",)) -> DataFrame:
    """One metrics row per model: rows, accuracy, weighted F1 and exact AUC.

    The baseline has no class scores, so its area is null.
    """
    return metrics.evaluate_signals(predictions, keys).withColumn("split_date", F.lit(split_date.isoformat()))


def store_predictions(predictions: DataFrame, path: str) -> None:
    """Write predictions partitioned by model, replacing only the models present."""
    (predictions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model").parquet(path))


def fit_and_score(name: str, train: DataFrame, test: DataFrame, rf_params: dict | None = None, lr_params: dict | None = None):
    """Fit the model called ``name`` on ``train``: ``(model, predictions for test)``; the baseline has no model and no scores.

    For a forest, ``train`` comes from :func:`tidemark.operators.models.arranged_for_fits`.
    """
    if name == models.BASELINE:
        none = F.lit(None).cast("array<double>")
        model, preds = None, models.predict_baseline(test).withColumns({"probability": none, "raw_prediction": none})
    elif name == models.LOGISTIC_REGRESSION:
        model, preds = models.predict_logistic_regression(train, test, arranged=True, **(lr_params or {}))
    else:
        model, preds = models.predict_random_forest(train, test, arranged=True, **(rf_params or {}))
    return model, preds.withColumn("model", F.lit(name))


def run_training(
    spark: SparkSession,
    feature_table: DataFrame,
    predictions_path: str,
    models_path: str,
    metrics_path: str,
    which=models.MODELS,
    split_date=split.DEFAULT_SPLIT_DATE,
    fraction: float = split.DEFAULT_FRACTION,
    rf_params: dict | None = None,
    lr_params: dict | None = None,
) -> DataFrame:
    """Training job: one split, the chosen models, stored predictions and models,
    and one appended metrics row per model.

    Predictions are written partitioned by model with dynamic partition
    overwrite, so re-running one model replaces only its part.
    """
    train, test, cut = split.train_test(feature_table, split_date, fraction)
    unknown = [m for m in which if m not in models.MODELS]
    if unknown:
        raise ValueError(f"unknown models {unknown}; choose from {models.MODELS}")

    # Only forests draw their samples by a row's place; other fits read the table as it is stored.
    arranged = models.arranged_for_fits(train, rf_params, lr_params) if models.RANDOM_FOREST in which else train

    def train_one(name: str) -> DataFrame:
        model, preds = fit_and_score(name, arranged, test, rf_params, lr_params)
        models.save_model(model, f"{models_path}/{name}")
        return preds

    # The fits are independent; submitted from separate threads, Spark runs
    # their jobs side by side on the same executors.
    with ThreadPoolExecutor(max_workers=max(len(which), 1)) as pool:
        scored = list(pool.map(train_one, which))
    if arranged is not train:
        arranged.unpersist()
    all_preds = scored[0]
    for df in scored[1:]:
        all_preds = all_preds.unionByName(df)
    store_predictions(all_preds, predictions_path)
    stored = spark.read.parquet(predictions_path).where(F.col("model").isin(*which))
    evaluated = evaluate_predictions(stored, cut)
    stamped = evaluated.withColumn(
        "timestamp_utc", F.date_format(F.to_utc_timestamp(F.current_timestamp(), spark.conf.get("spark.sql.session.timeZone")), "yyyy-MM-dd'T'HH:mm:ss")
    ).select(*METRIC_COLUMNS)
    stamped.write.mode("append").parquet(metrics_path)
    return spark.read.parquet(metrics_path)


QUERY_RF_PARAMS = {"num_trees": 80, "max_depth": 6, "seed": 42}


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job on the default split; one metrics row per model."""
    out = shared_work_dir(spark, "training")
    history = run_training(
        spark, materialized_features(spark, data_dir),
        f"{out}/predictions", f"{out}/models", f"{out}/model_metrics",
        rf_params=QUERY_RF_PARAMS,
    )
    return history.select("model", "split_date", "test_rows", "accuracy", "f1", "area_under_roc")


def score_with_saved_model(spark: SparkSession, data_dir: str, model_name: str = models.LOGISTIC_REGRESSION) -> DataFrame:
    """Fit and save a model, then reload it and score every complete feature row."""
    out = shared_work_dir(spark, "saved-model")
    feats = materialized_features(spark, data_dir)
    run_training(spark, feats, f"{out}/predictions", f"{out}/models", f"{out}/model_metrics", which=[model_name])
    loaded = models.load_model(f"{out}/models/{model_name}")
    return models.score(loaded, feats)


def _after_months(first: dt.date, months: int) -> dt.date:
    year, month = divmod(first.year * 12 + first.month - 1 + months, 12)
    return dt.date(year, month + 1, min(first.day, calendar.monthrange(year, month + 1)[1]))


def validate_walk_forward(
    feature_table: DataFrame,
    predictions_path: str,
    first_split: dt.date = dt.date(2024, 1, 1),
    step_months: int = 12,
    which=models.MODELS,
    rf_params: dict | None = None,
    cost_rate: float = backtest.DEFAULT_COST_RATE,
) -> DataFrame:
    """Fit every model anew at successive split dates and test each fit on the period up to the next one.

    A fold trains on all rows up to its split date.  Folds with an empty side
    are left out.  The test predictions of all folds are stored at
    ``predictions_path``.  A model's folds are backtested as one series, so a
    position held over a split date is not paid for again.  Returns one row per
    model and split date: rows on each side, accuracy, F1, ROC area and the
    returns of the strategy and of buy-and-hold over the fold.
    """
    first, last = feature_table.agg(F.min("date"), F.max("date")).first()
    splits = []
    while last and (day := _after_months(first_split, step_months * len(splits))) < last:
        splits.append(day)
    fold_of = F.size(F.filter(F.array(*map(F.lit, splits)).cast("array<date>"), lambda s: s < F.col("date")))  # 0: before all splits
    sizes = {r[0]: r[1] for r in feature_table.where("date IS NOT NULL").groupBy(fold_of).count().collect()}
    facts = [(split, sum(n for f, n in sizes.items() if f <= i), sizes.get(i + 1, 0)) for i, split in enumerate(splits)]
    folds = [f for f in facts if f[1] and f[2]]
    if not folds:
        raise ValueError(f"no split date from {first_split} on leaves rows on both sides ({first} to {last})")

    arranged = models.arranged_for_fits(feature_table.where(F.col("date") <= F.lit(folds[-1][0])), rf_params)

    def fold(split: dt.date, name: str) -> None:
        train = arranged.where(F.col("date") <= F.lit(split))
        following = splits[splits.index(split) + 1 :][:1]
        test = feature_table.where(F.col("date") > F.lit(split))
        test = test.where(F.col("date") <= F.lit(following[0])) if following else test
        _, scored = fit_and_score(name, train, test, rf_params)
        scored.drop("model").write.mode("overwrite").parquet(f"{predictions_path}/model={name}/split_date={split}")

    with ThreadPoolExecutor(max_workers=len(which)) as pool:  # one fold at a time, its models side by side
        for split, _, _ in folds:
            list(pool.map(lambda name: fold(split, name), which))
    arranged.unpersist()
    spark, keys = feature_table.sparkSession, ["model", "split_date"]
    scored = spark.read.parquet(predictions_path).withColumn("split_date", F.col("split_date").cast("date"))
    ledger = backtest.position_ledger(backtest.clean_signals(scored), cost_rate)
    split_of = F.get(F.array(*map(F.lit, splits)).cast("array<date>"), fold_of - 1).alias("split_date")
    returns = backtest.portfolio_daily(ledger).select("model", split_of, "strategy_return", "buy_hold_return").groupBy(*keys).agg(
        (F.product(1 + F.col("strategy_return")) - 1).alias("cumulative_return"),
        (F.product(1 + F.col("buy_hold_return")) - 1).alias("buy_hold_return"))
    counts = spark.createDataFrame(folds, "split_date date, train_rows long, _test_rows long")
    quality = metrics.evaluate_signals(scored, keys).drop("test_rows")
    return quality.join(counts, "split_date").join(returns, keys, "left").select(
        *keys, "train_rows", F.col("_test_rows").alias("test_rows"), "accuracy", "f1", "area_under_roc", "cumulative_return", "buy_hold_return")


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the models' quality and returns last: each is refitted every year from 2024 on and tested on the year that follows."""
    return validate_walk_forward(materialized_features(spark, data_dir), shared_work_dir(spark, "walk-forward"), rf_params=QUERY_RF_PARAMS)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how far each feature has moved from the values the models were trained on."""
    return drift.feature_drift(split.time_split(materialized_features(spark, data_dir)))


# Settings to try for each fitted model: the parameter's name and its values.
CANDIDATES = {models.LOGISTIC_REGRESSION: ("reg_param", (0.001, 0.01, 0.1)), models.RANDOM_FOREST: ("max_depth", (4, 6, 8))}


def tune_models(feature_table: DataFrame, models_path: str, candidates=None, rf_params: dict | None = None) -> DataFrame:
    """Choose each model's setting on the latest part of the training period, then test the chosen ones once.

    Every candidate is fitted on the earlier 80% of the training dates and
    judged by its ROC area on the rest.  The best (ties: the smaller value) is
    refitted on the whole train side, saved below ``models_path`` and scores
    the test side, which no earlier step reads.
    """
    spark, candidates = feature_table.sparkSession, candidates or CANDIDATES
    train, test, _ = split.train_test(feature_table)
    _, later, earlier_cut = split.train_test(train, split_date=None)
    arranged = models.arranged_for_fits(train, rf_params)
    earlier = arranged.where(F.col("date") <= F.lit(earlier_cut))
    grid = [(name, parameter, float(value)) for name, (parameter, values) in candidates.items() for value in values]

    def scored(name: str, parameter: str, value: float, fit_on: DataFrame, rows: DataFrame):
        chosen = {parameter: int(value) if parameter == "max_depth" else value}
        model, found = fit_and_score(name, fit_on, rows, {**(rf_params or {}), **chosen}, chosen)
        return model, found.withColumn("value", F.lit(value))

    def quality(tasks: list[tuple], fit_on: DataFrame, rows: DataFrame, save: bool = False) -> dict[tuple, tuple]:
        with ThreadPoolExecutor(len(candidates)) as pool:
            fitted = list(pool.map(lambda task: scored(*task, fit_on, rows), tasks))
            if save:
                list(pool.map(lambda task, pair: models.save_model(pair[0], f"{models_path}/{task[0]}"), tasks, fitted))
        together = fitted[0][1]
        for _, other in fitted[1:]:
            together = together.unionByName(other)
        # One row per candidate.
        return {(r["model"], r["value"]): (r["accuracy"], r["area_under_roc"])
                for r in metrics.evaluate_signals(together, ["model", "value"]).collect()}

    validated = quality(grid, earlier, later)
    area = {task: validated.get((task[0], task[2]), (None, None))[1] for task in grid}
    best = [max((t for t in grid if t[0] == name), key=lambda t: (area[t] is not None, area[t] or 0.0, -t[2])) for name in candidates]
    tested = quality(best, arranged, test, save=True)
    sizes = earlier.count(), later.count()
    arranged.unpersist()
    rows = [(*task, *sizes, area[task], task in best, *(tested.get((task[0], task[2]), (None, None)) if task in best else (None, None)))
            for task in grid]
    return spark.createDataFrame(rows, "model string, parameter string, value double, fit_rows long, validation_rows long, "
                                       "validation_auc double, chosen boolean, test_accuracy double, test_auc double")


def tune_direction_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which penalty and which tree depth suit the two fitted models, and how the chosen ones do on the test side."""
    return tune_models(materialized_features(spark, data_dir), f"{shared_work_dir(spark, 'tuning')}/models", rf_params=QUERY_RF_PARAMS)
