"""The stored clean price table, kept current by daily delivery batches.

A batch is every bar line whose arrival (``received_at``) falls on one UTC
calendar day.  Batches are merged into a table with one row for each ticker and
date, of which only the touched partitions are read and written.  A commit
record then names the last day applied.  The merge can be repeated, so a run
that stops in between is simply done again.  The next run also reads the last
applied day once more, since bars may still have arrived after it was applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import BARS, read_if_stored, read_table, shared_work_dir
from tidemark.streaming.price_table import merge_bars, price_table, read_price_table

MICROS_PER_DAY = 86_400_000_000


def arrival_day(received_at: Column) -> Column:
    """UTC calendar day of an arrival time, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(received_at) / F.lit(MICROS_PER_DAY)).cast("int"))


def _midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc))


def last_committed_day(spark: SparkSession, store_root: str) -> dt.date | None:
    """The last delivery day that the stored table holds."""
    return read_if_stored(spark, f"{store_root}/commits", "day date").agg(F.max("day")).first()[0]


def upsert_daily_batches(spark: SparkSession, bars: DataFrame, store_root: str, max_days: int | None = None) -> list[dt.date]:
    """Merge every pending daily batch into the stored table; returns the days that were new.

    ``max_days`` stops early, as a scheduler's time budget would.  The range
    on ``received_at`` reaches the scan, so lines of other days are skipped.
    """
    last = last_committed_day(spark, store_root)
    if last:
        bars = bars.where(F.col("received_at") >= _midnight(last))
    pending = bars.select(arrival_day(F.col("received_at")).alias("day")).where("day IS NOT NULL").distinct().orderBy("day").collect()
    days = [r["day"] for r in pending if r["day"] != last][:max_days]
    end = max([*days, *([last] if last else [])], default=None)
    if end:
        merge_bars(price_table(f"{store_root}/prices"), bars.where(F.col("received_at") < _midnight(end + dt.timedelta(days=1))))
    if days:
        spark.createDataFrame([(end,)], "day date").write.mode("append").parquet(f"{store_root}/commits")
    return days


def read_stored_prices(spark: SparkSession, store_root: str) -> DataFrame:
    """The stored clean price table."""
    return read_price_table(spark, f"{store_root}/prices")


def incremental_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a stored price table current from the bars' daily batches.

    The run stops after a few days and then resumes from the commit records,
    as a restarted scheduler would, and returns the final stored table.
    """
    store = shared_work_dir(spark, "price-store")
    bars = read_table(spark, data_dir, BARS)
    upsert_daily_batches(spark, bars, store, max_days=3)
    upsert_daily_batches(spark, bars, store)
    return read_stored_prices(spark, store)
