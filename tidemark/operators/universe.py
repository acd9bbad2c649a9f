"""Watch lists: resolve ticker files into ordered, de-duplicated universes and
relate them to the price panel.

A watch list may be very long, so line order is never taken from a window
over a whole list: ranks come from the range-partitioned running totals in
:mod:`tidemark.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import strip_white_space
from tidemark.operators.ingest import accepted_lines
from tidemark.operators.ranking import dense_position, running_totals



def kept_lines(lines: DataFrame) -> DataFrame:
    """Ticker lines of each list: BOM removed, trimmed, blanks and '#' comments skipped.

    Returns ``list_id, line_no, ticker`` (upper case), repeats included.
    """
    line = F.col("line")
    without_bom = F.when(line.startswith("\ufeff"), F.substring(line, 2, 1 << 30)).otherwise(line)
    text = strip_white_space(without_bom)
    cleaned = lines.select("list_id", "line_no", text.alias("t"))
    return cleaned.where((F.col("t") != "") & ~F.col("t").startswith("#")).select(
        "list_id", "line_no", F.upper("t").alias("ticker")
    )


def resolve_universe(lines: DataFrame, limit: int | None = None) -> DataFrame:
    """Ordered, de-duplicated tickers of every list: ``list_id, position, ticker``.

    With a ``limit`` only the first ``limit`` kept lines count (repeats
    included) before de-duplication; each ticker keeps its first occurrence.
    """
    kept = kept_lines(lines)
    if limit is not None:
        ones = kept.withColumn("_one", F.lit(1).cast("long"))
        ranked = running_totals(ones, ["list_id"], "line_no", ["_one"])
        kept = ranked.where(F.col("_one_before") < limit).select("list_id", "line_no", "ticker")
    first = kept.groupBy("list_id", "ticker").agg(F.min("line_no").alias("first_line"))
    return dense_position(first, ["list_id"], "first_line").select("list_id", "position", "ticker")


def panel_tickers(bars: DataFrame) -> DataFrame:
    """Tickers with at least one clean panel row.

    Every accepted line's (ticker, date) has a panel winner, so the distinct
    accepted tickers are exactly the panel's - without the day-level dedupe.
    """
    return accepted_lines(bars).select("ticker").distinct()


def missing_tickers(resolved: DataFrame, bars: DataFrame) -> DataFrame:
    """Resolved (list, ticker) pairs whose ticker has no price data."""
    return resolved.join(panel_tickers(bars), "ticker", "left_anti").select("list_id", "position", "ticker")


def filter_universe(panel: DataFrame, resolved: DataFrame, list_id: int) -> DataFrame:
    """Panel rows of the tickers of one list (a semi-join; Spark picks the strategy by size)."""
    wanted = resolved.where(F.col("list_id") == F.lit(list_id)).select("ticker")
    return panel.join(wanted, "ticker", "left_semi").select(*panel.columns)


def first_n_tickers(bars: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` smallest panel tickers in code-point order, with rank 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n, so only ``n`` rows
    per task ever move.
    """
    top = panel_tickers(bars).orderBy("ticker").limit(n)
    return top.select("ticker", F.row_number().over(Window.orderBy("ticker")).cast("long").alias("rank"))


def universe_coverage_by_list(lines: DataFrame, panel: DataFrame) -> DataFrame:
    """Per list: lines, kept lines, distinct tickers, found and missing tickers, and
    the panel rows and date range of the found tickers."""
    per_list = lines.groupBy("list_id").agg(F.count(F.lit(1)).alias("lines"))
    kept = kept_lines(lines)
    kept_n = kept.groupBy("list_id").agg(F.count(F.lit(1)).alias("kept_lines"))
    distinct = kept.select("list_id", "ticker").distinct()
    ticker_stats = panel.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first"), F.max("date").alias("last")
    )
    matched = distinct.join(ticker_stats, "ticker", "left").groupBy("list_id").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count("rows").alias("found"),
        F.sum("rows").alias("panel_rows"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
    out = per_list.join(kept_n, "list_id", "left").join(matched, "list_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "list_id", "lines",
        F.coalesce("kept_lines", zero).alias("kept_lines"),
        F.coalesce("tickers", zero).alias("tickers"),
        F.coalesce("found", zero).alias("found"),
        (F.coalesce("tickers", zero) - F.coalesce("found", zero)).alias("missing"),
        F.coalesce("panel_rows", zero).cast("long").alias("panel_rows"),
        "first_date", "last_date",
    )
