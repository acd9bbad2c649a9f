"""Backtest of long-or-cash direction signals after transaction costs.

The flow is ledger -> daily portfolio -> equity curve -> summary.  Every
operator takes optional extra grouping keys (``keys``), so several models,
cost rates or parameter pairs are backtested in one job and one shuffle
instead of one job each.

Windows run per (keys, ticker) for the ledger and per (keys) over dates for
the equity curve; both are bounded by the calendar, not by the number of
rows, because the portfolio is reduced to one row per date first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null, normalize_ticker
from tidemark.operators.features import (
    crossover_signal, forward_return_expr, ma_name, moving_average_expr, panel_window,
)
from tidemark.operators.ranking import running_totals
from tidemark.sources.prices import require_columns

DEFAULT_COST_RATE = 0.001
TRADING_DAYS = 252
RISK_FREE_RATE = 0.0
MODEL_STRATEGY = "model_long_cash"
BUY_HOLD_STRATEGY = "equal_weight_buy_hold"
STRATEGIES = (MODEL_STRATEGY, BUY_HOLD_STRATEGY)

PREDICTION_COLUMNS = ["date", "ticker", "future_return", "label", "prediction"]
LEDGER_COLUMNS = [
    "date", "ticker", "future_return", "label", "prediction", "previous_position",
    "trade_size", "transaction_cost", "strategy_return", "buy_hold_return",
]
SUMMARY_COLUMNS = [
    "periods", "cumulative_return", "annualized_return", "sharpe_ratio", "max_drawdown",
    "win_rate", "mean_daily_return", "daily_volatility",
]


def clean_signals(signals: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Drop rows lacking date, ticker, return or position, then clip the position.

    NaN counts as missing.  Dropping happens before clipping, so a NaN
    position is removed rather than clipped.  Repeats are kept.
    """
    require_columns(signals, PREDICTION_COLUMNS, "predictions")
    extra = [c for c in ("baseline_prediction",) if c in signals.columns]
    df = signals.select(
        *keys, "date", "ticker",
        nan_to_null("future_return").alias("future_return"),
        F.col("label").cast("double").alias("label"),
        nan_to_null(F.col("prediction").cast("double")).alias("prediction"),
        *extra,
    ).dropna(subset=["date", "ticker", "future_return", "prediction"])
    return df.withColumn("prediction", F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)))


def position_ledger(
    clean: DataFrame, cost_rate: float | Column = DEFAULT_COST_RATE, keys: Sequence[str] = ("model",)
) -> DataFrame:
    """Per (keys, ticker) in date order: previous position, turnover, cost and net return.

    The previous position is the previous surviving row's, 0.0 on the first
    row, so entry is charged and the final exit is not.  Rows sharing a date
    are ordered by prediction, future_return and label.
    """
    w = Window.partitionBy(*keys, "ticker").orderBy("date", "prediction", "future_return", "label")
    rate = cost_rate if isinstance(cost_rate, Column) else F.lit(float(cost_rate))
    prev = F.lag("prediction", 1, 0.0).over(w)
    ledger = clean.withColumn("previous_position", prev).withColumns({
        "trade_size": F.abs(F.col("prediction") - F.col("previous_position")),
    }).withColumns({
        "transaction_cost": F.col("trade_size") * rate,
    }).withColumns({
        "strategy_return": F.col("prediction") * F.col("future_return") - F.col("transaction_cost"),
        "buy_hold_return": F.col("future_return"),
    })
    return ledger.select(*keys, *LEDGER_COLUMNS)


def portfolio_daily(ledger: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Equal-weight daily portfolio over the tickers present that day."""
    return ledger.groupBy(*keys, "date").agg(
        F.avg("strategy_return").alias("strategy_return"),
        F.avg("buy_hold_return").alias("buy_hold_return"),
        F.avg("prediction").alias("mean_position"),
        F.sum("trade_size").alias("trades"),
    )


def _running(keys: Sequence[str], time: str = "date") -> Window:
    return Window.partitionBy(*keys).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def equity_curve(daily: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Running product of (1 + r) for the strategy and for buy-and-hold.

    ``product`` multiplies zero and negative factors as they are (a log-sum
    would fail on a return of -100% or less).
    """
    w = _running(keys)
    return daily.withColumns({
        "strategy_equity": F.product(1 + F.col("strategy_return")).over(w),
        "buy_hold_equity": F.product(1 + F.col("buy_hold_return")).over(w),
    })


def strategy_returns(daily: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Long form: one row per (keys, strategy, date) with the strategy's return."""
    return daily.select(
        *keys, "date",
        F.inline(F.array(
            F.struct(F.lit(MODEL_STRATEGY).alias("strategy"), F.col("strategy_return").alias("r")),
            F.struct(F.lit(BUY_HOLD_STRATEGY).alias("strategy"), F.col("buy_hold_return").alias("r")),
        )),
    )


def with_drawdown(series: DataFrame, keys: Sequence[str], r_col: str = "r") -> DataFrame:
    """Add ``equity`` (running product of 1 + r, null as 0) and ``drawdown``.

    The peak starts at the first equity value, not at 1.0, so a first-day loss
    is no drawdown.  The drawdown is null where the peak is 0.
    """
    w = _running(keys)
    eq = series.withColumn("equity", F.product(1 + F.coalesce(F.col(r_col), F.lit(0.0))).over(w))
    return eq.withColumn("drawdown", F.try_divide(F.col("equity"), F.max("equity").over(w)) - 1)


def drawdown_series(curve: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Drawdown from the running peak for both strategies of every key."""
    long = curve.select(
        *keys, "date",
        F.inline(F.array(
            F.struct(F.lit(MODEL_STRATEGY).alias("strategy"), F.col("strategy_equity").alias("equity")),
            F.struct(F.lit(BUY_HOLD_STRATEGY).alias("strategy"), F.col("buy_hold_equity").alias("equity")),
        )),
    )
    w = _running([*keys, "strategy"])
    return long.select(
        *keys, "strategy", "date", "equity",
        (F.try_divide(F.col("equity"), F.max("equity").over(w)) - 1).alias("drawdown"),
    )


def annualized(cumulative: Column, periods: Column, trading_days: int = TRADING_DAYS) -> Column:
    """(1 + cumulative)^(T / n) - 1; null when 1 + cumulative is negative."""
    growth = 1 + cumulative
    return F.when((growth >= 0) & (periods > 0), F.pow(growth, F.lit(float(trading_days)) / periods) - 1)


def sharpe(mean: Column, sd: Column, trading_days: int = TRADING_DAYS) -> Column:
    """sqrt(T) * mean / sample deviation; 0.0 when the deviation is 0 or undefined."""
    return F.coalesce(F.try_divide(F.lit(math.sqrt(trading_days)) * mean, sd), F.lit(0.0))


def summarize_returns(
    series: DataFrame,
    keys: Sequence[str],
    r_col: str = "r",
    trading_days: int = TRADING_DAYS,
    risk_free_rate: float = RISK_FREE_RATE,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Risk and return summary of each keyed daily return series (nulls as 0).

    One row per key: periods, cumulative and annualized return, Sharpe ratio,
    maximum drawdown, win rate, mean and sample deviation of the returns.
    ``extra`` aggregates (already aliased) are computed in the same pass and
    appended.
    """
    filled = series.withColumn(r_col, F.coalesce(F.col(r_col), F.lit(0.0)))
    dd = with_drawdown(filled, keys, r_col)
    excess = F.col(r_col) - F.lit(risk_free_rate / trading_days)
    agg = dd.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("periods"),
        (F.product(1 + F.col(r_col)) - 1).alias("cumulative_return"),
        F.avg(excess).alias("_mean_excess"),
        F.stddev_samp(excess).alias("_sd_excess"),
        F.min("drawdown").alias("max_drawdown"),
        F.avg((F.col(r_col) > 0).cast("double")).alias("win_rate"),
        F.avg(r_col).alias("mean_daily_return"),
        F.coalesce(F.stddev_samp(r_col), F.lit(0.0)).alias("daily_volatility"),
        *extra,
    )
    extra_names = agg.columns[len(keys) + 8:]
    return agg.select(
        *keys,
        "periods",
        "cumulative_return",
        annualized(F.col("cumulative_return"), F.col("periods"), trading_days).alias("annualized_return"),
        sharpe(F.col("_mean_excess"), F.col("_sd_excess"), trading_days).alias("sharpe_ratio"),
        F.coalesce(F.col("max_drawdown"), F.lit(0.0)).alias("max_drawdown"),
        "win_rate",
        "mean_daily_return",
        "daily_volatility",
        *extra_names,
    )


def strategy_summary(daily: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Summary of the model strategy and of buy-and-hold for every key."""
    return summarize_returns(strategy_returns(daily, keys), [*keys, "strategy"])


def _confusion_aggregates() -> list[Column]:
    """tp, fp, tn, fn over rows with a label, after truncating label and position."""
    lab = F.col("label").try_cast("long")
    pred = F.col("prediction").try_cast("long")
    has = lab.isNotNull()
    pos_l, pos_p = lab == 1, pred == 1
    return [
        F.count_if(has & pos_l & pos_p).alias("tp"),
        F.count_if(has & ~pos_l & pos_p).alias("fp"),
        F.count_if(has & ~pos_l & ~pos_p).alias("tn"),
        F.count_if(has & pos_l & ~pos_p).alias("fn"),
    ]


def _confusion_rates(counts: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    zero = F.lit(0.0)
    precision = F.coalesce(F.try_divide(tp.cast("double"), tp + fp), zero)
    recall = F.coalesce(F.try_divide(tp.cast("double"), tp + fn), zero)
    out = counts.select(
        *keys,
        (tp + fp + tn + fn).alias("rows"), "tp", "fp", "tn", "fn",
        F.coalesce(F.try_divide((tp + tn).cast("double"), tp + fp + tn + fn), zero).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        *carry,
    )
    return out.withColumn(
        "f1",
        F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), zero),
    )


def classification_summary(clean: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Confusion counts and positive-class precision, recall and F1.

    Label and position are truncated toward zero, so a 0.667 position is
    class 0; rows with a null label are left out.
    """
    counts = clean.groupBy(*keys).agg(*_confusion_aggregates())
    return _confusion_rates(counts, keys).select(
        *keys, "rows", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1"
    )


def prediction_coverage(clean: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Exact distinct tickers and row count per key."""
    return clean.groupBy(*keys).agg(
        F.count_distinct("ticker").alias("tickers"),
        F.count(F.lit(1)).alias("prediction_rows"),
    )


REPORT_COLUMNS = [
    "strategy", *SUMMARY_COLUMNS, "accuracy", "f1", "transaction_cost", "tickers", "prediction_rows",
]


def backtest_report(
    signals: DataFrame,
    cost_rate: float = DEFAULT_COST_RATE,
    keys: Sequence[str] = ("model",),
    daily: DataFrame | None = None,
    present: DataFrame | None = None,
) -> DataFrame:
    """Whole backtest: two rows per key (model strategy and buy-and-hold).

    ``daily`` may hand over the daily portfolio if it is stored already, and
    ``present`` the keys to report on if they are known.

    Every key present in ``signals`` gets both rows; a key none of whose rows
    survive cleaning gets zero metrics.  Classification quality and coverage
    are joined on the key, so both rows of a key share them.
    """
    clean = clean_signals(signals, keys)
    if daily is None:
        daily = portfolio_daily(position_ledger(clean, cost_rate, keys), keys)
    summary = strategy_summary(daily, keys)
    # Classification quality and coverage come from one aggregation of the clean rows.
    counts = clean.groupBy(*keys).agg(
        *_confusion_aggregates(),
        F.count_distinct("ticker").alias("tickers"),
        F.count(F.lit(1)).alias("prediction_rows"),
    )
    quality = _confusion_rates(counts, keys, carry=["tickers", "prediction_rows"]).select(
        *keys, "accuracy", "f1", "tickers", "prediction_rows"
    )
    present = (signals.select(*keys).distinct() if present is None else present).select(
        *keys, F.explode(F.array(*[F.lit(s) for s in STRATEGIES])).alias("strategy")
    )
    report = (
        present.join(summary.withColumn("_has", F.lit(True)), [*keys, "strategy"], "left")
        .join(quality, list(keys), "left")
    )
    has = F.col("_has").isNotNull()

    def metric(name: str, zero) -> Column:
        return F.when(has, F.col(name)).otherwise(zero)

    return report.select(
        *keys, "strategy",
        F.coalesce(F.col("periods"), F.lit(0)).cast("long").alias("periods"),
        *[metric(c, F.lit(0.0)).alias(c) for c in SUMMARY_COLUMNS[1:]],
        F.coalesce(F.col("accuracy"), F.lit(0.0)).alias("accuracy"),
        F.coalesce(F.col("f1"), F.lit(0.0)).alias("f1"),
        F.lit(float(cost_rate)).alias("transaction_cost"),
        F.coalesce(F.col("tickers"), F.lit(0)).cast("long").alias("tickers"),
        F.coalesce(F.col("prediction_rows"), F.lit(0)).cast("long").alias("prediction_rows"),
    )


def ticker_level_backtest(ledger: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Strategy performance of every key on every single ticker.

    The ticker's daily series is the mean strategy return of its rows that
    date; position and turnover sums ride along in the same aggregation.
    """
    per_day = ledger.groupBy(*keys, "ticker", "date").agg(
        F.avg("strategy_return").alias("r"),
        F.sum("prediction").alias("_positions"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("trade_size").alias("_trades"),
    )
    summary = summarize_returns(per_day, [*keys, "ticker"], extra=[
        (F.sum("_positions") / F.sum("_rows")).alias("mean_position"),
        F.sum("_trades").alias("trades"),
    ])
    return summary.select(
        *keys, "ticker", "periods", "cumulative_return", "sharpe_ratio", "max_drawdown", "win_rate",
        "mean_position", "trades",
    )


DEFAULT_COST_GRID = (0.0, 0.0005, 0.001, 0.0025, 0.005)


def cost_sensitivity_sweep(
    signals: DataFrame, rates: Sequence[float] = DEFAULT_COST_GRID, keys: Sequence[str] = ("model",)
) -> DataFrame:
    """The model strategy's summary at every cost rate, in one job.

    Costs are proportional to turnover, so one ledger without costs is summed
    per day, and only the daily rows are fanned out over the rate grid.
    """
    ledger = position_ledger(clean_signals(signals, keys), 0.0, keys)
    gross = ledger.groupBy(*keys, "date").agg(
        F.avg("strategy_return").alias("gross"), F.avg("trade_size").alias("turnover"), F.sum("trade_size").alias("trades"))
    swept, rate = [*keys, "cost_rate"], F.col("cost_rate")
    daily = gross.withColumn("cost_rate", F.explode(F.array(*[F.lit(float(r)) for r in rates]))).select(
        *swept, "date", (F.col("gross") - rate * F.col("turnover")).alias("r"), (rate * F.col("trades")).alias("day_cost"))
    summary = summarize_returns(daily, swept, extra=[F.sum("day_cost").alias("total_cost")])
    return summary.select(
        *swept, "periods", "cumulative_return", "annualized_return", "sharpe_ratio", "max_drawdown", "total_cost"
    )


def model_leaderboard(report: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Rank models by the model strategy's Sharpe ratio; ties share a rank.

    rank = 1 + the number of models with a strictly greater Sharpe ratio,
    computed with the sliced running totals rather than one global window.
    """
    model_rows = report.where(F.col("strategy") == MODEL_STRATEGY).select(
        *keys, "sharpe_ratio", "cumulative_return"
    )
    hold = report.where(F.col("strategy") == BUY_HOLD_STRATEGY).select(
        *keys, F.col("cumulative_return").alias("_hold")
    )
    per_value = model_rows.groupBy(F.negative("sharpe_ratio").alias("_neg_sharpe")).agg(
        F.count(F.lit(1)).alias("_models")
    )
    ranks = running_totals(per_value, [], "_neg_sharpe", ["_models"]).select(
        F.negative("_neg_sharpe").alias("sharpe_ratio"), (F.col("_models_before") + 1).alias("rank")
    )
    ranked = model_rows.join(hold, list(keys), "left").join(ranks, "sharpe_ratio", "left")
    return ranked.select(
        *keys, "rank", "sharpe_ratio", "cumulative_return",
        (F.col("cumulative_return") - F.col("_hold")).alias("excess_return"),
    )


SWEEP_FAST = (5, 10, 20)
SWEEP_SLOW = (20, 50, 100)


def crossover_sweep(
    prices: DataFrame,
    fast: Sequence[int] = SWEEP_FAST,
    slow: Sequence[int] = SWEEP_SLOW,
    split_date: str = "2024-01-01",
    cost_rate: float = DEFAULT_COST_RATE,
) -> DataFrame:
    """Backtest every (fast < slow) crossover rule in one job.

    Averages, positions and their turnover come from one ticker window over
    the panel.  Rows are fanned out over the fixed parameter grid only for the
    daily averages, which are combined before their shuffle.
    """
    pairs = [(f, s) for f in fast for s in slow if f < s]
    w = panel_window()
    windows = sorted({*fast, *slow})
    with_ma = prices.select(
        "ticker", "date",
        forward_return_expr(w, 1).alias("future_return"),
        *[moving_average_expr(w, n).alias(ma_name(n)) for n in windows],
    )
    kept = with_ma.where((F.col("date") > F.lit(split_date).cast("date")) & F.col("future_return").isNotNull())
    names = {pair: "_rule_{}_{}".format(*pair) for pair in pairs}
    positions = kept.select("ticker", "date", "future_return", *[
        crossover_signal(F.col(ma_name(f)), F.col(ma_name(s))).alias(name) for (f, s), name in names.items()])
    ledger = positions.withColumns({f"{name}_before": F.lag(name, 1, 0.0).over(w) for name in names.values()})
    keys = ["fast", "slow"]
    led = ledger.select("date", "future_return", F.inline(F.array(*[
        F.struct(F.lit(f).cast("long").alias("fast"), F.lit(s).cast("long").alias("slow"),
                 F.col(name).alias("prediction"), F.col(f"{name}_before").alias("previous_position"))
        for (f, s), name in names.items()
    ]))).withColumn("strategy_return", F.col("prediction") * F.col("future_return")
                    - F.abs(F.col("prediction") - F.col("previous_position")) * cost_rate)
    daily = led.groupBy(*keys, "date").agg(
        F.avg("strategy_return").alias("r"),
        F.sum("prediction").alias("_positions"),
        F.count(F.lit(1)).alias("_rows"),
    )
    summary = summarize_returns(
        daily, keys, extra=[(F.sum("_positions") / F.sum("_rows")).alias("mean_position")]
    )
    return summary.select(
        *keys, "periods", "cumulative_return", "sharpe_ratio", "max_drawdown", "win_rate", "mean_position"
    )


def ticker_performance(returns: DataFrame) -> DataFrame:
    """Buy-and-hold statistics of every ticker over its daily_return series."""
    r = F.col("daily_return")
    dd = with_drawdown(returns, ["ticker"], "daily_return")
    agg = dd.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("periods"),
        (F.product(1 + F.coalesce(r, F.lit(0.0))) - 1).alias("cumulative_return"),
        F.avg(r).alias("_mean"),
        F.stddev_samp(r).alias("_sd"),
        F.coalesce(F.avg((r > 0).cast("double")), F.lit(0.0)).alias("win_rate"),
        F.min("drawdown").alias("max_drawdown"),
    )
    return agg.select(
        "ticker", "periods", "cumulative_return",
        annualized(F.col("cumulative_return"), F.col("periods")).alias("annualized_return"),
        sharpe(F.col("_mean"), F.col("_sd")).alias("sharpe_ratio"),
        "max_drawdown", "win_rate",
    )


def return_quantiles(returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1/5/50/95/99th percentiles of each ticker's daily returns.

    ``percentile_approx`` keeps a bounded quantile sketch per ticker and
    merges sketches map-side, so no ticker's returns are gathered in one place.
    """
    qs = [0.01, 0.05, 0.5, 0.95, 0.99]
    non_null = returns.where(F.col("daily_return").isNotNull())
    agg = non_null.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("daily_return", qs, accuracy).alias("q"),
    )
    return agg.select("ticker", "n", *[F.col("q")[i].alias(name) for i, name in
                                       enumerate(["p01", "p05", "p50", "p95", "p99"])])


def consensus_predictions(signals: DataFrame, labels: DataFrame) -> DataFrame:
    """The mean position of all models per date and ticker, with the price panel's own returns and labels.

    A model's position is the mean of its distinct clipped predictions, so
    repeated rows change nothing.  Signals without a bar in ``labels`` drop out.
    """
    position = nan_to_null(F.col("prediction").cast("double"))
    by_model = signals.select("model", "date", normalize_ticker("ticker").alias("ticker"), position.alias("p")).where(
        "p is not null").withColumn("p", F.least(F.greatest("p", F.lit(0.0)), F.lit(1.0))).distinct().groupBy(
        "date", "ticker", "model").agg(F.avg("p").alias("p"))
    consensus = by_model.groupBy("date", "ticker").agg(F.avg("p").alias("prediction"))
    return consensus.join(labels, ["date", "ticker"]).select(*PREDICTION_COLUMNS)
