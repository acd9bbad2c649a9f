"""The feature table as it stood when each signal was due.

A bar line counts for a date only if it had arrived by that date's cutoff, and
earlier bars count in the version known by then.  Every bar is therefore kept
in all its successive versions, and each date collects the versions that it
could see: those of at least its last ``DEPTH`` bars, because no feature looks
further back.  Features are computed within that row, so a task holds no more
rows than there are bar versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.features import (
    CROSSOVER_FAST, CROSSOVER_SLOW, DEFAULT_MA_WINDOWS, DEFAULT_RETURN_LAGS, DEFAULT_VOLATILITY_WINDOW, TARGET_COLUMNS,
    crossover_signal, feature_names, forward_return_labels, lag_name, ma_name, volatility_name,
)
from tidemark.operators.ingest import WINNER_ORDER, accepted_lines, clean_price_panel

DEFAULT_CUTOFF_DAYS = 2
# Bars that the features of one date can reach back to, that date included.
DEPTH = max(*DEFAULT_MA_WINDOWS, DEFAULT_VOLATILITY_WINDOW + 1, max(DEFAULT_RETURN_LAGS) + 2)


def bar_versions(bars: DataFrame, cutoff_days: int = DEFAULT_CUTOFF_DAYS) -> DataFrame:
    """Each (ticker, date) bar in its successive versions, distributed by ticker.

    A version holds for the dates from ``known_from`` up to, but without,
    ``known_until`` (null: for good).  A line is known for date d if it arrived
    before midnight UTC at the start of day d + ``cutoff_days``; a line without
    an arrival time is never known.
    """
    arrival_day = F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int")
    usable = F.date_from_unix_date(arrival_day - F.lit(cutoff_days) + 1)
    lines = accepted_lines(bars).where("received_at IS NOT NULL")
    best = lines.groupBy("ticker", "date", F.greatest("date", usable).alias("known_from")).agg(
        F.max(F.struct(*WINNER_ORDER)).alias("bar"))
    bar = Window.partitionBy("ticker", "date").orderBy("known_from")
    return best.repartition("ticker").select(
        "ticker", "date", "known_from", F.lead("known_from").over(bar).alias("known_until"), F.max("bar").over(bar).alias("bar"))


def known_histories(versions: DataFrame, depth: int = DEPTH) -> DataFrame:
    """For every date whose own bar was known in time, at least its last ``depth`` bars as they stood then.

    Returns one row per ``(ticker, date)`` with the array ``bars`` of date, close and volume, oldest first.
    """
    in_time = F.col("known_from") == F.col("date")
    numbered = versions.withColumn(
        "_number", F.count_if(in_time).over(Window.partitionBy("ticker").orderBy("date")))
    preceding = Window.partitionBy("ticker").orderBy("_number").rangeBetween(1 - depth, 0)
    version = F.struct("date", F.col("bar.close").alias("close"), F.col("bar.volume").alias("volume"), "known_from", "known_until")

    def seen(v: Column) -> Column:
        return (F.col("date") >= v["known_from"]) & (v["known_until"].isNull() | (F.col("date") < v["known_until"]))

    reached = numbered.withColumn("_versions", F.collect_list(version).over(preceding)).where(in_time)
    return reached.select("ticker", "date", F.sort_array(F.filter("_versions", seen)).alias("bars"))


def _last(values: str, rows: int) -> Column:
    """The last ``rows`` entries of an array, or all if it has fewer."""
    return F.slice(values, F.greatest(F.size(values) - rows + 1, F.lit(1)), F.lit(rows))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _mean(values: Column) -> Column:
    return F.try_divide(_total(values), F.size(values))


def point_in_time_features(bars: DataFrame, cutoff_days: int = DEFAULT_CUTOFF_DAYS) -> DataFrame:
    """Close, crossover rule and model features of each (ticker, date) from the bars known by its cutoff alone.

    A date whose own bar came too late has no row.  ``future_return`` and
    ``label`` say what really followed, so they use all bars.
    """
    history = known_histories(bar_versions(bars, cutoff_days)).select(
        "ticker", "date", F.col("bars.close").alias("_closes"), F.get("bars", F.size("bars") - 1)["volume"].alias("_volume"),
        F.get("bars", F.size("bars") - 2)["volume"].alias("_volume_before"))
    previous = F.transform("_closes", lambda _, i: F.get("_closes", i - 1))
    returns = history.withColumn("_returns", F.zip_with("_closes", previous, lambda close, before: F.try_divide(close, before) - 1))
    spread = returns.withColumn("_recent", F.filter(_last("_returns", DEFAULT_VOLATILITY_WINDOW), lambda x: x.isNotNull())).withColumn(
        "_mean", _mean(F.col("_recent")))
    squares = _total(F.transform("_recent", lambda x: (x - F.col("_mean")) * (x - F.col("_mean"))))

    values = {
        "close": F.get("_closes", F.size("_closes") - 1),
        "daily_return": F.get("_returns", F.size("_returns") - 1),
        "volume_change": F.when((F.col("_volume_before") > 0) & F.col("_volume").isNotNull(), F.col("_volume") / F.col("_volume_before") - 1),
        **{ma_name(n): _mean(_last("_closes", n)) for n in DEFAULT_MA_WINDOWS},
        volatility_name(DEFAULT_VOLATILITY_WINDOW): F.when(F.size("_recent") > 1, F.sqrt(squares / (F.size("_recent") - 1))),
        **{lag_name(k): F.get("_returns", F.size("_returns") - 1 - k) for k in DEFAULT_RETURN_LAGS},
    }
    # As a generated row, the values are computed once and not again for the filter on them.
    row = F.inline(F.array(F.struct(*[value.alias(name) for name, value in values.items()])))
    features = spread.select("ticker", "date", row).dropna(subset=feature_names()).withColumn(
        "baseline_prediction", crossover_signal(F.col(ma_name(CROSSOVER_FAST)), F.col(ma_name(CROSSOVER_SLOW))))
    return features.join(forward_return_labels(clean_price_panel(bars)), ["ticker", "date"]).select(
        "date", "ticker", "close", *TARGET_COLUMNS, *feature_names())
