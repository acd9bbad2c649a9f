"""From raw vendor bar lines to the clean (ticker, date) price panel.

Raw lines carry a padded, mixed-case ticker, an exchange-local bar time that
may be intraday, NaN values, exact repeats and restatements that arrive later.
``ingest_prices`` applies the per-line rules; ``clean_price_panel`` keeps one
bar per (ticker, date).  The winner is chosen with a ``max`` over a struct, a
map-side-combinable aggregate: a symbol delivered as intraday snapshots is
collapsed to one row per day in every map task before anything is shuffled,
so even a symbol holding a third of all lines does not skew the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import is_missing_number, nan_to_null, normalize_ticker
from tidemark.sources.prices import PRICE_COLUMNS, VALUE_COLUMNS, require_columns

RAW_BAR_COLUMNS = [
    "ticker", "bar_time", "open", "high", "low", "close", "adj_close", "volume",
    "vendor", "file_name", "received_at",
]
REQUIRED_BAR_COLUMNS = ["ticker", "bar_time", "close"]

# Ranking of competing lines for one (ticker, date): latest bar time, latest
# arrival, then the greatest values.  Struct comparison puts null first, so a
# null value ranks below any number.
WINNER_ORDER = ["bar_time", "received_at", "close", "open", "high", "low", "adj_close", "volume"]


def normalized_bars(bars: DataFrame) -> DataFrame:
    """Every raw line with the ingest rules applied but nothing dropped.

    Adds ``date`` (calendar date of the local bar time); ``ticker`` is trimmed
    and upper-cased (empty becomes null) and NaN values become null.  The
    vendor, file name and arrival time are kept for lineage.
    """
    require_columns(bars, REQUIRED_BAR_COLUMNS, "bars")
    extra = [c for c in ("bar_time", "vendor", "file_name", "received_at") if c in bars.columns]
    values = [nan_to_null(c).alias(c) if c in bars.columns else F.lit(None).cast("double").alias(c)
              for c in VALUE_COLUMNS]
    return bars.select(
        F.to_date("bar_time").alias("date"),
        normalize_ticker("ticker").alias("ticker"),
        *values,
        *extra,
    )


def accepted_lines(bars: DataFrame) -> DataFrame:
    """Normalized lines that pass validation: ticker, date and close present."""
    return normalized_bars(bars).where(
        F.col("ticker").isNotNull() & F.col("date").isNotNull() & F.col("close").isNotNull()
    )


def ingest_prices(bars: DataFrame) -> DataFrame:
    """Long daily price rows, one per surviving raw line (repeats stay repeated).

    Nothing beyond the presence of ticker, date and close is checked: zero or
    negative prices, junk tickers and extreme values pass.
    """
    return accepted_lines(bars).select(*PRICE_COLUMNS)


def rejection_reason(bars: DataFrame) -> Column:
    """Why ingest drops a raw line, first failing check first; null if it passes."""
    ticker = normalize_ticker("ticker")
    return (
        F.when(ticker.isNull(), F.lit("missing_ticker"))
        .when(F.col("bar_time").isNull(), F.lit("missing_date"))
        .when(is_missing_number("close"), F.lit("missing_close"))
    )


def quarantine_rejected_bars(bars: DataFrame) -> DataFrame:
    """Raw lines that ingest drops, all original columns unchanged, plus ``reason``."""
    require_columns(bars, REQUIRED_BAR_COLUMNS, "bars")
    return bars.withColumn("reason", rejection_reason(bars)).where(F.col("reason").isNotNull())


def _winner_struct(order: list[str], carry: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry])


def best_bar_per_day(lines: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Keep one line per (ticker, date) by ``WINNER_ORDER``.

    ``lines`` are accepted, normalized lines.  ``carry`` names extra columns
    (such as the vendor) to return from the winning line; they also break the
    last ties.
    """
    carry = [c for c in (carry or []) if c not in WINNER_ORDER]
    order = [c for c in WINNER_ORDER if c in lines.columns]
    win = (
        lines.groupBy("ticker", "date")
        .agg(F.max(_winner_struct(order, carry)).alias("w"))
    )
    return win.select("date", "ticker", *[F.col(f"w.{c}").alias(c) for c in VALUE_COLUMNS + carry])


def clean_price_panel(bars: DataFrame) -> DataFrame:
    """One validated bar per (ticker, date): the input of every later job.

    The day's last intraday snapshot stands for the day; nothing is resampled
    and calendar gaps are not filled.
    """
    return best_bar_per_day(accepted_lines(bars)).select(*PRICE_COLUMNS)


def select_date_range(panel: DataFrame, start: str | None = "2018-01-01", end: str | None = None) -> DataFrame:
    """Rows with ``start <= date`` and, when ``end`` is given, ``date < end``."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("date") < F.lit(end).cast("date"))
    return panel.where(cond)


def bars_in_date_range(bars: DataFrame, start: str | None = "2018-01-01", end: str | None = None) -> DataFrame:
    """Raw lines whose bar date lies in ``[start, end)``, as a range on ``bar_time``.

    The one-bar-per-day rule works within whole days, so building the panel
    from these lines equals filtering the panel by date; unlike a filter on
    the derived date, this range reaches the Parquet scan and skips row
    groups outside it.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("bar_time") >= F.lit(start).cast("date").cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("bar_time") < F.lit(end).cast("date").cast("timestamp_ntz"))
    return bars.where(cond)


def late_flag(date_col: Column, received_col: Column, late_after_days: int) -> Column:
    """True when arrival is more than N days after midnight UTC of the bar date.

    Epoch arithmetic keeps the test independent of the session time zone.
    """
    deadline_us = (F.unix_date(date_col).cast("long") + F.lit(late_after_days)) * F.lit(86_400_000_000)
    return F.coalesce(F.unix_micros(received_col) > deadline_us, F.lit(False))


def bar_quality_report(bars: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per vendor: lines accepted, rejected by reason, superseded, kept and late.

    ``kept`` credits each panel row to the vendor of its winning line, so the
    kept counts over all vendors add up to the panel's row count.
    """
    require_columns(bars, REQUIRED_BAR_COLUMNS + ["vendor", "received_at"], "bars")
    reason = rejection_reason(bars)
    per_line = bars.select(
        "vendor",
        reason.alias("reason"),
        late_flag(F.to_date("bar_time"), F.col("received_at"), late_after_days).alias("late"),
        (F.isnan("open") | F.isnan("high") | F.isnan("low") | F.isnan("adj_close") | F.isnan("volume"))
        .alias("has_nan"),
        (F.col("close") == 0).alias("zero_close"),
    )
    ok = F.col("reason").isNull()
    lines = per_line.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason") == "missing_ticker").alias("missing_ticker"),
        F.count_if(F.col("reason") == "missing_date").alias("missing_date"),
        F.count_if(F.col("reason") == "missing_close").alias("missing_close"),
        F.count_if(ok & F.coalesce(F.col("has_nan"), F.lit(False))).alias("nan_values"),
        F.count_if(ok & F.coalesce(F.col("zero_close"), F.lit(False))).alias("zero_close"),
        F.count_if(ok).alias("accepted"),
        F.count_if(F.col("late")).alias("late"),
    )
    kept = (
        best_bar_per_day(accepted_lines(bars), carry=["vendor"])
        .groupBy("vendor").agg(F.count(F.lit(1)).alias("kept"))
    )
    out = lines.join(kept, lines["vendor"].eqNullSafe(kept["vendor"]), "left").drop(kept["vendor"])
    kept_n = F.coalesce(F.col("kept"), F.lit(0)).cast("long")
    return out.select(
        "vendor", "rows", "missing_ticker", "missing_date", "missing_close", "nan_values", "zero_close",
        (F.col("accepted") - kept_n).alias("superseded"),
        kept_n.alias("kept"),
        "late",
    )


def restated_bars(bars: DataFrame) -> DataFrame:
    """Bars delivered in more than one version, with first and last arrival.

    A version is a distinct set of the six values (null equals null).  Two
    aggregations, both combined map-side: versions per bar, then bars.
    """
    base = normalized_bars(bars).where(F.col("ticker").isNotNull() & F.col("bar_time").isNotNull())
    versions = base.groupBy("ticker", "bar_time", *VALUE_COLUMNS).agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    ranked = F.struct(
        F.col("last_received_at"), F.col("close"), F.col("open"), F.col("high"),
        F.col("low"), F.col("adj_close"), F.col("volume"),
    )
    per_bar = versions.groupBy("ticker", "bar_time").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.max(ranked).alias("w"),
    )
    return per_bar.where(F.col("versions") >= 2).select(
        "ticker", "bar_time", "versions", "first_received_at", "last_received_at",
        F.col("w.close").alias("final_close"),
    )


def approx_distinct_tickers_by_day(bars: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Accepted lines per bar date and a sketch's estimate of distinct tickers.

    The sketch is exact for small counts and off by about 0.8% for large ones.
    """
    return accepted_lines(bars).groupBy("date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("ticker", sketch_bits)).alias("approx_tickers"),
    )


def missing_bar_ranges(panel: DataFrame) -> DataFrame:
    """Runs of successive trading days that a ticker lacks between its first and last bar.

    A trading day is a date with a bar of any ticker.  The calendar holds one
    row per date, so the one window that numbers it stays small.
    """
    calendar = Window.orderBy("date")
    days = panel.select("date").distinct().select(
        "date", F.row_number().over(calendar).alias("_day"),
        F.lag("date").over(calendar).alias("last_missing"), F.lead("date").over(calendar).alias("_next"))
    bars = Window.partitionBy("ticker").orderBy("date")
    return panel.select("ticker", "date").join(days, "date").select(
        "ticker", F.lag("_next").over(bars).alias("first_missing"), "last_missing",
        (F.col("_day") - F.lag("_day").over(bars) - 1).cast("long").alias("missing_days"),
    ).where("missing_days > 0")
