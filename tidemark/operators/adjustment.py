"""Price history adjusted for splits and dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import normalize_ticker

PRICES = ("open", "high", "low", "close")


def latest_actions(actions: DataFrame) -> DataFrame:
    """The last message for each ticker, ex-date and kind, if it states a usable split or dividend."""
    latest = actions.select(normalize_ticker("ticker").alias("ticker"), "ex_date", "kind", "value", "received_at", "action_id").where(
        F.col("kind").isin("split", "dividend") & F.col("ticker").isNotNull() & F.col("ex_date").isNotNull()).groupBy(
        "ticker", "ex_date", "kind").agg(F.max_by("value", F.struct("received_at", "action_id")).alias("value"))
    return latest.where((F.col("value") > 0) & (F.col("value") < float("inf")))


def adjusted_price_panel(panel: DataFrame, actions: DataFrame) -> DataFrame:
    """Panel prices times the factors of all later actions, beside the vendor's adjusted close.

    A split divides earlier prices by its value; a dividend takes its share of
    the last close before the ex-date, and must be below it.  Actions before a
    ticker's first bar or after its last do not apply.  Bars and actions share
    one window per ticker, where an action comes before the bar of its ex-date.
    """
    nothing = F.lit(None).cast("double")
    bars = panel.select("ticker", "date", F.lit(0).alias("_action"), *PRICES, "adj_close", nothing.alias("value"),
                        F.lit(None).cast("string").alias("kind"))
    events = latest_actions(actions).select("ticker", F.col("ex_date").alias("date"), F.lit(1).alias("_action"),
                                            *[nothing.alias(c) for c in (*PRICES, "adj_close")], "value", "kind")
    ticker = Window.partitionBy("ticker")
    forward = ticker.orderBy("date", F.desc("_action")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backward = ticker.orderBy(F.desc("date"), "_action").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before, value = F.col("_before"), F.col("value")
    own = F.when(before.isNotNull() & F.col("_later"), F.when(F.col("kind") == "split", 1 / value).when(
        value < before, 1 - F.try_divide(value, before)))
    rows = bars.union(events).withColumns({
        "_before": F.last("close", ignorenulls=True).over(forward),
        "_later": F.count_if(F.col("_action") == 0).over(backward) > 0,
    }).withColumn("_own", own).withColumn("factor", F.coalesce(F.product("_own").over(backward), F.lit(1.0)))
    adjusted = rows.where("_action = 0").select(
        "date", "ticker", "factor", *[(F.col(c) * F.col("factor")).alias(c) for c in PRICES], F.col("adj_close").alias("vendor_adj_close"))
    return adjusted.withColumn("vendor_ratio", F.try_divide("vendor_adj_close", "close"))
