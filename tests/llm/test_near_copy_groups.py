"""Groups of near copies whose similarities lie on both sides of the threshold."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import near_duplicates
from tidemark.llm.near_duplicates import near_duplicate_groups


def test_a_bucket_of_unlike_documents_does_not_compare_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)
    compared, split = [], near_duplicates._split
    monkeypatch.setattr(near_duplicates, "_split", lambda apart: compared.append((apart, split(apart))) or compared[-1][1])
    # Made-up texts that share one passage, a third of their words.
    texts = [" ".join([*(f"p{j}" for j in range(30)), *(f"d{i}w{j}" for j in range(60))]) for i in range(1500)]
    texts += [t.replace("w59", "x") for t in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert got == {i: i if i < 1500 else i - 1500 for i in range(1520)}
    before, after = compared[0]
    pairs = lambda df, *keys: df.groupBy(*keys).agg((F.count_if(~F.col("main")) * F.count(F.lit(1))).alias("n")).agg(F.sum("n")).first()[0] or 0
    assert pairs(after, "bucket", "part") < 0.2 * pairs(before, "bucket")


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 5])
def test_groups_around_the_threshold_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    pick = random.Random(3)
    base = [f"w{i}" for i in range(80)]  # texts made up for the test
    texts = []
    for i in range(160):
        words = list(base)
        for place in pick.sample(range(80), pick.randint(0, 4)):
            words[place] = f"x{i}y{place}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert len(set(component)) > 1
    assert got == dict(enumerate(component))
