"""Per-ticker window features and the next-bar direction label.

Every offset counts rows, not calendar days, and nothing fills gaps.  All
features share one window specification (partition by ticker, order by date),
so the whole feature table needs a single exchange and a single sort of the
clean panel; the windows then run back to back in the same stage.  One
ticker's history is bounded by the calendar (one row per trading day), so a
ticker never overloads a task whatever the number of tickers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.sources.prices import PRICE_COLUMNS

DEFAULT_MA_WINDOWS = (5, 10, 20)
DEFAULT_VOLATILITY_WINDOW = 20
DEFAULT_RETURN_LAGS = (1, 2, 3, 5)
DEFAULT_HORIZON = 1
CROSSOVER_FAST = 5
CROSSOVER_SLOW = 20

TARGET_COLUMNS = ["future_return", "label", "baseline_prediction"]


def panel_window(entity: str | Sequence[str] = "ticker", time: str = "date") -> Window:
    """The window every feature shares: one ticker's rows in date order."""
    return Window.partitionBy(entity).orderBy(time)


def trailing(w: Window, rows: int) -> Window:
    """Current row and up to ``rows - 1`` earlier rows."""
    return w.rowsBetween(1 - rows, Window.currentRow)


def ma_name(w: int) -> str:
    """Column name of the moving average over ``w`` rows."""
    return f"ma{w}"


def volatility_name(w: int) -> str:
    """Column name of the rolling volatility over ``w`` rows."""
    return f"rolling_volatility_{w}"


def lag_name(k: int) -> str:
    """Column name of the daily return ``k`` rows earlier."""
    return f"return_lag_{k}"


def feature_names(
    ma_windows: Sequence[int] = DEFAULT_MA_WINDOWS,
    volatility_window: int = DEFAULT_VOLATILITY_WINDOW,
    return_lags: Sequence[int] = DEFAULT_RETURN_LAGS,
) -> list[str]:
    """Model feature columns, in the order the feature table stores them."""
    return (
        ["daily_return"]
        + [ma_name(w) for w in ma_windows]
        + [volatility_name(volatility_window), "volume_change"]
        + [lag_name(k) for k in return_lags]
    )


def daily_return_expr(w: Window) -> Column:
    """close / previous close - 1; null on the first row or a zero previous close."""
    return F.try_divide(F.col("close"), F.lag("close").over(w)) - 1


def volume_change_expr(w: Window) -> Column:
    """volume / previous volume - 1, only when the previous volume is positive."""
    prev = F.lag("volume").over(w)
    return F.when((prev > 0) & F.col("volume").isNotNull(), F.col("volume") / prev - 1)


def moving_average_expr(w: Window, rows: int, full_only: bool = False) -> Column:
    """Trailing mean close over ``rows`` rows; with ``full_only`` null until the window is full."""
    frame = trailing(w, rows)
    avg = F.avg("close").over(frame)
    return F.when(F.count("close").over(frame) == rows, avg) if full_only else avg


def volatility_expr(w: Window, rows: int, full_only: bool = False) -> Column:
    """Sample deviation of daily_return over the trailing frame (null below two)."""
    frame = trailing(w, rows)
    sd = F.stddev_samp("daily_return").over(frame)
    return F.when(F.count("daily_return").over(frame) == rows, sd) if full_only else sd


def forward_return_expr(w: Window, horizon: int) -> Column:
    """close ``horizon`` rows ahead / close - 1; null at the end or on a zero close."""
    return F.try_divide(F.lead("close", horizon).over(w), F.col("close")) - 1


def direction_label(future_return: Column) -> Column:
    """1.0 when the forward return is positive, else 0.0 (null included)."""
    return F.when(future_return > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def crossover_signal(fast: Column, slow: Column) -> Column:
    """1.0 when the fast moving average is above the slow one, else 0.0."""
    return F.when(fast > slow, F.lit(1.0)).otherwise(F.lit(0.0))


def daily_returns(panel: DataFrame) -> DataFrame:
    """Close-to-close return of every bar; no row is dropped."""
    w = panel_window()
    return panel.select("ticker", "date", daily_return_expr(w).alias("daily_return"))


def volume_change(panel: DataFrame) -> DataFrame:
    """Bar-to-bar relative volume change of every panel row."""
    w = panel_window()
    return panel.select("ticker", "date", volume_change_expr(w).alias("volume_change"))


def moving_averages(panel: DataFrame, windows: Sequence[int] = DEFAULT_MA_WINDOWS) -> DataFrame:
    """Trailing mean close per window; short windows at a ticker's start are allowed."""
    w = panel_window()
    return panel.select("ticker", "date", *[moving_average_expr(w, n).alias(ma_name(n)) for n in windows])


def rolling_volatility(panel: DataFrame, window: int = DEFAULT_VOLATILITY_WINDOW) -> DataFrame:
    """Trailing sample deviation of daily returns of every panel row."""
    w = panel_window()
    with_ret = panel.select("ticker", "date", daily_return_expr(w).alias("daily_return"))
    return with_ret.select("ticker", "date", volatility_expr(w, window).alias(volatility_name(window)))


def lagged_returns(panel: DataFrame, lags: Sequence[int] = DEFAULT_RETURN_LAGS) -> DataFrame:
    """Daily returns of earlier rows, aligned to every panel row."""
    w = panel_window()
    with_ret = panel.select("ticker", "date", daily_return_expr(w).alias("daily_return"))
    return with_ret.select(
        "ticker", "date", *[F.lag("daily_return", k).over(w).alias(lag_name(k)) for k in lags]
    )


def forward_return_labels(panel: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Forward return over ``horizon`` rows and the direction label of every panel row."""
    w = panel_window()
    fr = panel.select("ticker", "date", forward_return_expr(w, horizon).alias("future_return"))
    return fr.withColumn("label", direction_label(F.col("future_return")))


def add_features(
    panel: DataFrame,
    ma_windows: Sequence[int] = DEFAULT_MA_WINDOWS,
    volatility_window: int = DEFAULT_VOLATILITY_WINDOW,
    return_lags: Sequence[int] = DEFAULT_RETURN_LAGS,
    horizon: int = DEFAULT_HORIZON,
    crossover: tuple[int, int] = (CROSSOVER_FAST, CROSSOVER_SLOW),
    full_windows: bool = False,
    entity: str | Sequence[str] = "ticker",
) -> DataFrame:
    """All features and targets on every panel row, before incomplete rows are dropped."""
    w = panel_window(entity)
    windows = list(dict.fromkeys([*ma_windows, *crossover]))
    step1 = panel.withColumns({
        "daily_return": daily_return_expr(w),
        "volume_change": volume_change_expr(w),
        "future_return": forward_return_expr(w, horizon),
        **{ma_name(n): moving_average_expr(w, n, full_windows) for n in windows},
    })
    step2 = step1.withColumns({
        volatility_name(volatility_window): volatility_expr(w, volatility_window, full_windows),
        **{lag_name(k): F.lag("daily_return", k).over(w) for k in return_lags},
        "label": direction_label(F.col("future_return")),
        "baseline_prediction": crossover_signal(F.col(ma_name(crossover[0])), F.col(ma_name(crossover[1]))),
    })
    return step2


def build_feature_table(
    panel: DataFrame,
    ma_windows: Sequence[int] = DEFAULT_MA_WINDOWS,
    volatility_window: int = DEFAULT_VOLATILITY_WINDOW,
    return_lags: Sequence[int] = DEFAULT_RETURN_LAGS,
    horizon: int = DEFAULT_HORIZON,
    full_windows: bool = False,
    entity: str | Sequence[str] = "ticker",
) -> DataFrame:
    """The feature table: prices, targets and the model features, complete rows only.

    Rows with a null among the model features are dropped; the targets may be
    null (a ticker's last ``horizon`` rows keep a null future_return and label
    0.0).  With ``full_windows`` the rolling features stay null until their
    window is full, so each ticker loses its first bars instead of only six.
    ``entity`` may name more columns than the ticker, all of them the same for a
    ticker's rows: a panel that is distributed by them is not shuffled, and they
    are kept.
    """
    feats = feature_names(ma_windows, volatility_window, return_lags)
    full = add_features(panel, ma_windows, volatility_window, return_lags, horizon, full_windows=full_windows, entity=entity)
    kept = [] if isinstance(entity, str) else [c for c in entity if c not in PRICE_COLUMNS]
    return full.dropna(subset=feats).select(*kept, *PRICE_COLUMNS, *TARGET_COLUMNS, *feats)


def full_window_features(panel: DataFrame) -> DataFrame:
    """Feature table in which rolling features exist only once their window is full."""
    return build_feature_table(panel, full_windows=True)


def feature_rank_correlation(table: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """How well each feature ranks tickers by their next return: the daily rank correlation, averaged over days.

    Equal values share the mean of their ranks.  A day counts if both sides
    have at least two different values.  Every feature has a row.  The rows are
    shuffled and sorted once, by date, whatever the number of features; a task
    then holds one day's tickers at a time.
    """
    features = list(features or feature_names())
    rows = table.where(F.col("future_return").isNotNull()).select(
        "date", F.col("future_return").cast("double"), *[F.col(name).cast("double").alias(name) for name in features])

    def correlate(day: pd.DataFrame) -> pd.DataFrame:
        found = {}
        for name in features:
            known = day[day[name].notna()]
            x, y = known[name].rank(), known["future_return"].rank(na_option="bottom")
            x, y = (x - x.mean()).to_numpy(), (y - y.mean()).to_numpy()
            spread = math.sqrt(x @ x) * math.sqrt(y @ y)
            found[name] = [x @ y / spread if spread else None]
        return pd.DataFrame(found, dtype="float64")

    daily = rows.groupBy("date").applyInPandas(correlate, StructType([StructField(name, DoubleType()) for name in features]))
    return daily.agg(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.count(name).alias("dates"), F.avg(name).alias("mean_correlation"),
                 F.stddev_samp(name).alias("stddev_correlation")) for name in features]).alias("_rows")).select(F.inline("_rows"))
