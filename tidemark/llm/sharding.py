"""Shuffled shards of near-equal row counts, computable from a row's number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.numbering import permuted_number, with_row_number
from tidemark.sources.tables import read_table

SHARDS = 8


def assign_shards(
    df: DataFrame, id_col: str, *tie_cols: str, shards: int = SHARDS, key: str = "shards", rows: int | None = None
) -> DataFrame:
    """Add ``shard`` and ``slot``: a reproducible shuffle of all rows dealt to shards in turn.

    Rows are numbered by ``id_col``, the number is moved by a keyed
    permutation of 0 to n - 1, and the new place p gives shard p mod
    ``shards`` and slot p div ``shards``.  So shard sizes differ by one row at
    most, slots have no gaps, and anyone who knows a row's number, n and the
    key can compute where it lies without reading a table.

    Null ids come last; rows that tie in the id and ``tie_cols`` are
    interchangeable.  An empty table gives an empty table.  ``rows`` may state
    the row count if it is known.  The columns ``shard`` and ``slot`` are replaced.
    """
    if rows is None:
        rows = df.count()
    own = df.drop("shard", "slot")
    numbered = with_row_number(own, id_col, *tie_cols, name="_number")
    place = numbered.withColumn("_place", permuted_number(F.col("_number"), rows, key))
    return place.select(
        *own.columns,
        F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document goes when the corpus is shuffled into eight training shards.

    Only ids, sizes and checksums are shuffled; the texts stay where they are.
    """
    text = F.col("text")
    sized = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(sized, "doc_id", "size", "text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
