"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as it stored them,
and returns documents again; the last returns the places of their pieces in
the training sequences.  Stages decide on rows, not on ids: documents without
an id take part like all others, and of repeated rows each is judged once.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, near_duplicates, packing, pseudonyms, quality
from tidemark.sources.tables import read_table, stored_copy

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without text or letters.  ``lang`` becomes the prediction."""
    others = [c for c in COLUMNS if c != "lang"]
    found = language.identify_languages(docs, others, "text", *language.language_model(docs))
    return found.where(F.col("lang_pred") != language.UNKNOWN).withColumnRenamed("lang_pred", "lang").select(*COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality network scores below its threshold; a null text counts as empty."""
    model = quality.quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, COLUMNS, "text", model).where(F.col("score") >= quality.GOOD).select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row of each group of near duplicates; texts without words are like no other and stay."""
    # Each row gets a number of its own, stored so that it never changes.
    rows = stored_copy(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered")
    kept = near_duplicates.near_duplicate_groups(rows, "row").where("kept").select("row")
    return rows.join(kept, "row", "left_semi").select(*COLUMNS)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal values by pseudonyms under a key that is made for this run; documents without any stay as they are."""
    changed = pseudonyms.pseudonymise(docs, secrets.token_hex(16))
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens; null and empty texts are one end mark each."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("personal data", replace_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is stored and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored_copy(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
