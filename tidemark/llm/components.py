"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import stored_copy


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (columns ``a``, ``b``); a component is named by its smallest node.

    Each round ties a node's larger neighbours, then its smaller ones, to the
    smallest node it knows, until every node hangs on its component's
    smallest.  The number of rounds grows with the logarithm of the longest
    chain.  Rounds are stored, so lineage stays short; links never reach the
    driver.  A node that is linked with nothing but itself is not returned.
    """
    edges = stored_copy(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("_low")).withColumn("_low", F.least("a", "_low"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("_low").alias("b"))
        larger = larger.where("a > b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("_low"))
        tied = larger.join(lowest, "a").select(F.greatest("b", "_low").alias("a"), F.col("_low").alias("b"))
        edges = stored_copy(tied.union(lowest).where("a > b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
