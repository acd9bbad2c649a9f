"""How far features have moved from the values that models were trained on."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.features import feature_names


def feature_drift(split: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Per feature and month of the test side: the greatest distance between its distribution and the train side's.

    ``split`` is a feature table with the side of each row.  Between two
    values of a month only the train share grows, so the greatest distance
    lies at one of the month's values or just below it.  Every feature is cut
    into slices of about equally many rows; a task compares one slice at a time,
    and the slices' few results are then put on top of each other.  Null and
    NaN values are left out.
    """
    features = list(features or feature_names())
    month = F.when(F.col("split") == "test", F.trunc("date", "month")).alias("month")
    table = split.select(month, *[F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double")).alias(name) for name in features])
    counted = table.groupBy("month").agg(*[F.count(name).alias(name) for name in features]).collect()  # one row per month
    sizes = {name: {r["month"]: r[name] for r in counted if r[name]} for name in features}

    slices = max(int(split.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2)
    quantiles = table.approxQuantile(features, [i / slices for i in range(1, slices)], min(0.001, 0.25 / slices))
    bounds = [[-math.inf, *sorted({0.0, *filter(math.isfinite, found)}), math.inf] for found in quantiles]
    places = [f"slice of {name}" for name in features]
    sliced = Bucketizer(splitsArray=bounds, inputCols=features, outputCols=places, handleInvalid="keep").transform(table)
    # One number stands for a feature and its slice, which keeps the many rows narrow.
    width = max(map(len, bounds))
    long = sliced.select("month", F.inline(F.array(*[
        F.struct((F.col(f"`{place}`") + i * width).cast("int").alias("part"), F.col(name).alias("value"))
        for i, (name, place) in enumerate(zip(features, places))]))).where("value IS NOT NULL")
    values = long.groupBy("part", "value", "month").agg(F.count(F.lit(1)).alias("rows"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Least and greatest lead of the train share within one slice, for every month."""
        feature, place = divmod(int(rows["part"].iloc[0]), width)
        name = features[feature]
        rows, total = rows.sort_values("value"), sizes[name]
        of_train = rows["month"].isna()
        train = rows[of_train]
        upto = np.concatenate([[0], train["rows"].cumsum()])
        months, found = dict(list(rows[~of_train].groupby("month"))), []
        for day, size in total.items():
            if day is None or None not in total:
                continue
            low = high = None
            if (own := months.get(day)) is not None:
                shares = own["rows"].cumsum().to_numpy()
                leads = [upto[np.searchsorted(train["value"], own["value"], side)] / total[None] - share / size
                         for side, share in (("left", shares - own["rows"].to_numpy()), ("right", shares))]
                low, high = np.min(leads), np.max(leads)
            found.append((name, place, day, upto[-1], 0 if own is None else own["rows"].sum(), low, high))
        return pd.DataFrame(found, columns=["feature", "slice", "month", "train", "rows", "low", "high"])

    compared = values.groupBy("part").applyInPandas(
        compare, "feature string, slice int, month date, train long, rows long, low double, high double")
    every = Window.partitionBy("feature", "month")  # at most one row per slice
    earlier = every.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = compared.select(
        "feature", "month", "low", "high", F.sum("train").over(every).alias("train_rows"), F.sum("rows").over(every).alias("month_rows"),
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("train", "rows")])
    lead = F.col("train_before") / F.col("train_rows") - F.col("rows_before") / F.col("month_rows")
    return placed.groupBy("feature", "month", "train_rows", "month_rows").agg(
        F.max(F.greatest(F.abs(lead + F.col("low")), F.abs(lead + F.col("high")))).alias("distance"))
