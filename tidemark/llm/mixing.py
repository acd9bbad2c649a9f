"""Mixing sources to target weights, with a limit on how often a source is repeated."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.ranking import running_totals
from tidemark.sources.tables import read_table, stored_copy

WORD = r"[^\x20\x09-\x0D]++"
WEIGHTS = (3, 1, 2)  # of the sources in order of their names, over and over
SHARE = 1.5  # words in the mix, as a multiple of those in the corpus
EPOCHS = 2.0  # a source is repeated no more often than this


def numbered_by_name(df: DataFrame, name_col: str) -> DataFrame:
    """Add ``number`` from 0 in the order of a text column's code points, null last; each task sorts one range of names."""
    order = F.col(name_col).asc_nulls_last()
    ranged = stored_copy(df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()), "names")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    offsets = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy(order)
    return ranged.withColumn("_place", F.row_number().over(within) - 1).join(offsets, "_range").select(
        *df.columns, (F.col("_before") + F.col("_place")).alias("number"))


def water_level(sources: DataFrame, total: float) -> float:
    """Words for each unit of ``weight`` when ``total`` words are dealt out and no source gets more than its ``cap``.

    Sources that would get more are held at their cap, and what they leave goes
    to the others by weight, until none is above.  Infinite if all are full.
    """
    level = 0.0
    while True:
        full = F.col("weight") * level >= F.col("cap")
        held, weight = sources.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            return math.inf
        higher = (total - (held or 0.0)) / weight
        if higher <= level:
            return level
        level = higher


def mix_sources(docs: DataFrame, sources: DataFrame, total: float, epochs: float = EPOCHS, seed: str = "mix") -> DataFrame:
    """Add ``target`` and ``taken``: the words that a mix of ``total`` words takes of a document's source and of itself.

    ``docs`` has ``id``, ``source`` (a number) and ``size`` in words;
    ``sources`` has one row for each ``source`` with its ``source_size`` and
    ``weight``.  Every document is repeated as often as its whole source fits
    into the target.  The rest goes to documents in an order shuffled by
    ``seed``: each is taken whole once more until the target is reached, and
    the last one in part.  So a source misses its target by less than a word.

    Other columns are kept; equal rows are interchangeable.  Empty documents take nothing, a source
    without weight neither.
    """
    capped = stored_copy(sources.select("source", "source_size", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
                                        (F.col("source_size") * F.lit(float(epochs))).alias("cap")).where("source_size > 0"), "sources")
    level = water_level(capped.where("weight > 0"), total)
    target = F.when(F.col("weight") > 0, F.least(F.col("cap"), F.col("weight") * F.lit(level))).otherwise(0.0)
    goals = capped.select("source", F.col("source_size").alias("_all"), target.alias("_target"))
    docs = docs.drop("target", "taken")
    order = F.xxhash64(F.lit(seed), "id", "size")
    drawn = running_totals(docs.where("size > 0").withColumn("_draw", order), ["source"], "_draw", ["size"])
    whole = F.floor(F.col("_target") / F.col("_all"))
    rest = F.round(F.col("_target") - whole * F.col("_all")).cast("long")
    again = F.greatest(F.least(F.col("size"), rest - F.col("size_before")), F.lit(0))
    taken = drawn.join(goals, "source").withColumn("taken", (whole * F.col("size") + again).cast("long"))
    empty = docs.where("size = 0").join(goals, "source", "left").withColumn("taken", F.lit(0).cast("long"))
    columns = [*docs.columns, F.coalesce("_target", F.lit(0.0)).alias("target"), "taken"]
    return taken.select(*columns).union(empty.select(*columns))


def words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    sized = stored_copy(read_table(spark, data_dir, "documents").select(
        "doc_id", F.col("source").alias("name"), words(F.col("text")).alias("size")), "sizes")
    named = numbered_by_name(sized.groupBy("name").agg(F.sum("size").alias("source_size")), "name")
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), F.pmod("number", F.lit(len(WEIGHTS))))
    sources = stored_copy(named.select("name", F.col("number").alias("source"), "source_size", weight.alias("weight")), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    docs = sized.join(sources.withColumnRenamed("name", "_name"), F.col("name").eqNullSafe(F.col("_name"))).select(
        F.col("doc_id").alias("id"), "source", "size", "source_size")
    return mix_sources(docs, sources, SHARE * total).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
