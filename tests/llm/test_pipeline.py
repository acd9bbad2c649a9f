"""The pipeline's stages on odd rows: no id, repeated rows, empty tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tidemark.sources.tables import stored_copy

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents in two languages, half of them deliberately corrupted, with odd rows among them."""
    pick, path = random.Random(1), tmp_path_factory.mktemp("tables")
    words = {"en": ["the", "house", "with", "other", "which", "thing"], "de": ["der", "über", "nicht", "größe", "zwischen", "auch"]}
    rows = []
    for i in range(240):
        lang = "de" if i % 2 else "en"
        text = " ".join(pick.choices(words[lang], k=60))
        rows.append((i, text if i % 4 < 2 else "".join(c if pick.random() < 0.5 else "#%&*"[i % 4] for c in text), lang, "s", len(text)))
    labels = [(r[0], int(r[0] % 4 < 2)) for r in rows]
    odd = [(None, rows[0][1] + " unlike", None, None, None), rows[1], rows[1], (900, None, None, None, None), (901, "", "en", "s", 0), (902, "123 456", "en", "s", 7)]
    spark.createDataFrame(rows + odd, SCHEMA).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_stages_keep_clean_rows_whatever_their_id(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = stored_copy(corpus_pipeline.keep_known_languages(spark, docs, folder), "test")
    assert known.columns == docs.columns and known.count() == 243
    assert known.where("doc_id IS NULL").count() == 1 and known.where("doc_id = 1").count() == 3
    good = stored_copy(corpus_pipeline.keep_good_quality(spark, known, folder), "test")
    assert good.where("doc_id IS NULL").count() == 1 and good.where("doc_id = 1").count() == 3
    assert good.where("doc_id % 4 >= 2").count() <= 6 and good.where("doc_id % 4 < 2").count() >= 115
    unlike = stored_copy(corpus_pipeline.keep_one_of_near_duplicates(spark, good, folder), "test")
    assert unlike.where("doc_id = 1").count() == 1 and unlike.where("doc_id IS NULL OR doc_id = 0").count() == 1
    private = corpus_pipeline.replace_personal_data(spark, unlike, folder)
    assert private.columns == docs.columns and sorted(map(str, private.collect())) == sorted(
        str(r) for r in unlike.selectExpr("doc_id", "text", "lang", "source", "cast(length(text) AS long) n_chars").collect())
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.where("piece = 0").count() == docs.count() and packed.groupBy("sequence_id", "offset").count().where("count > 1").count() == 0


def test_stages_accept_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
