"""Classification metrics, the exact and binned ROC area, and the ranking primitive."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.types import StructField, StructType
from pyspark.sql import Window
from pyspark.sql import functions as F
from tidemark.operators.ranking import running_totals


def scored(spark, rows):
    return spark.createDataFrame(
        [("m", float(label), float(pred), [-s, s]) for label, pred, s in rows],
        "model string, label double, prediction double, raw_prediction array<double>",
    )


@pytest.mark.parametrize("slices", [1, 3, 8])
def test_running_totals_match_a_window(spark, slices):
    rnd = random.Random(slices)
    rows = [(rnd.choice("abc"), i, rnd.randint(0, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = running_totals(df, ["g"], "o", ["v"], num_slices=slices)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("v_before", F.coalesce(F.sum("v").over(w), F.lit(0)))
    assert sorted(got.collect()) == sorted(want.collect())


def test_a_hot_group_is_spread_over_slices_and_stays_exact(spark):
    from tidemark.operators.ranking import slice_by_order

    rnd = random.Random(9)
    hot = [("hot", i, rnd.randint(0, 3)) for i in range(1000)]
    cold = [(f"g{i % 40}", 1000 + i, rnd.randint(0, 3)) for i in range(2000)]
    df = spark.createDataFrame(hot + cold, "g string, o long, v long")
    slices = slice_by_order(df, "o", 8).where(F.col("g") == "hot").select("_slice").distinct().count()
    assert slices >= 2
    got = running_totals(df, ["g"], "o", ["v"], num_slices=8)
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("v_before", F.coalesce(F.sum("v").over(w), F.lit(0)))
    assert sorted(got.collect()) == sorted(want.collect())
