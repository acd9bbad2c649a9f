"""Exact running totals along an order, without funnelling a group into one task.

A window ``partitionBy(g).orderBy(x)`` sends a whole group to one task.  When
a group can hold a large share of all rows (one model's scores, one watch
list's lines), this module computes the same running totals with a
two-level prefix sum instead:

1. cut the order column into slices at fixed quantile bounds (computed once,
   so every consumer of the slicing agrees), so each slice holds a
   contiguous stretch of every group's order;
2. total every (group, slice) pair - a table of at most groups x slices
   rows - and prefix-sum those totals per group;
3. prefix-sum within each (group, slice) and add the slice's offset.

Each task sorts one balanced (group, slice) stretch; no task ever holds a
whole group, however skewed the groups are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "_slice"
_ORDER = "_order_value"


def _num_slices(df: DataFrame, num_slices: int | None) -> int:
    if num_slices:
        return num_slices
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def slice_by_order(df: DataFrame, order_col: str, num_slices: int, relative_error: float = 0.001) -> DataFrame:
    """Add ``_slice``: a slice number that never decreases as ``order_col`` grows.

    The slice bounds are approximate quantiles of the order column, so slices
    are balanced; the assignment is a deterministic binary search.
    """
    numeric = df.withColumn(_ORDER, F.col(order_col).cast("double"))
    probs = [i / num_slices for i in range(1, num_slices)]
    bounds = numeric.approxQuantile(_ORDER, probs, relative_error) if probs else []
    splits = sorted({b for b in bounds if b is not None and not math.isnan(b) and not math.isinf(b)})
    if not splits:
        return numeric.withColumn(_SLICE, F.lit(0.0)).drop(_ORDER)
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol=_ORDER, outputCol=_SLICE, handleInvalid="keep"
    )
    return bucketizer.transform(numeric).drop(_ORDER)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    num_slices: int | None = None,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``<v>_before`` for each value column: its sum over rows of the same
    group that come earlier in ``order_col`` order.

    ``order_col`` must be numeric, non-null and unique within a group
    (aggregate ties first).  With ``inclusive`` the current row is counted
    too.  Rows keep all their columns.
    """
    sliced = slice_by_order(df, order_col, _num_slices(df, num_slices))
    totals = sliced.groupBy(_SLICE, *group_cols).agg(*[F.sum(v).alias(v) for v in value_cols])
    # At most (groups x slices) rows; without groups, at most ``num_slices`` rows in one window.
    prior = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _SLICE, *group_cols,
        *[F.coalesce(F.sum(v).over(prior), F.lit(0)).alias(f"{v}_offset") for v in value_cols],
    )
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(_SLICE, *group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, end)
    local = sliced.withColumns({f"{v}_local": F.coalesce(F.sum(v).over(within), F.lit(0)) for v in value_cols})
    joined = local.join(offsets, on=[_SLICE, *group_cols], how="inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"{v}_offset") + F.col(f"{v}_local")).alias(f"{v}_before") for v in value_cols],
    )


def dense_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    name: str = "position",
    num_slices: int | None = None,
) -> DataFrame:
    """1-based rank of each row in its group by a unique ``order_col``."""
    counted = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_totals(counted, group_cols, order_col, ["_one"], num_slices=num_slices)
    return ranked.withColumn(name, F.col("_one_before") + 1).drop("_one", "_one_before")
