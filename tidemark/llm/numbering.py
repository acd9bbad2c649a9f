"""Column helpers: keyed permutations of numbers, and consecutive numbers for the rows of a large table."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ranking import slice_by_order

ROUNDS = 6


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also if ``use`` reads it inside a loop over an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def permuted_number(number: Column, size: int, key: str) -> Column:
    """The place of ``number`` (0 to ``size`` - 1) in a keyed shuffle of those numbers.

    A Feistel network permutes the square of side ceil(sqrt(size)), which is a
    little larger than ``size``.  A result outside the range is permuted again
    until it falls inside (cycle walking).  A walk visits each of the surplus
    numbers at most once, so the step list below is always long enough.
    """
    side = max(math.isqrt(max(size, 1) - 1) + 1, 2)
    keys = F.array(*[F.lit(f"{key}/{i}") for i in range(ROUNDS)])

    def once(x: Column) -> Column:
        return F.aggregate(
            keys,
            F.struct(F.floor(x / side).cast("long").alias("left"), F.pmod(x, F.lit(side)).cast("long").alias("right")),
            lambda s, k: F.struct(
                s["right"].alias("left"),
                F.pmod(s["left"] + F.pmod(F.xxhash64(s["right"], k), F.lit(side)), F.lit(side)).cast("long").alias("right"),
            ),
            lambda s: s["left"] * side + s["right"],
        )

    first = once(number.cast("long"))
    surplus = side * side - size
    if surplus <= 0:
        return first
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(surplus)), first, lambda x, _: F.when(x < size, x).otherwise(once(x))
    )
    return F.when(first < size, first).otherwise(walked)


def with_row_number(df: DataFrame, order_col: str, *tie_cols: str, name: str = "row_number") -> DataFrame:
    """Number all rows from 0 in the order of a numeric column, nulls last.

    The order is cut into slices at quantiles, so each task sorts one slice;
    only the slices' row counts meet in one place.  Rows that tie in all the
    given columns are interchangeable.
    """
    slices = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    sliced = slice_by_order(df, order_col, slices).withColumn("_slice", F.coalesce("_slice", F.lit(math.inf)))
    counts = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)  # one row for each slice
    offsets = counts.select("_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_slice").orderBy(*[F.col(c).asc_nulls_last() for c in (order_col, *tie_cols)])
    return (
        sliced.withColumn("_place", F.row_number().over(within) - 1)
        .join(offsets, "_slice")
        .select(*df.columns, (F.col("_offset") + F.col("_place")).alias(name))
    )
