"""Whitening, token alignment and source mixing on small made-up tables, against plain versions."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import alignment, mixing, whitening
from tidemark.llm.bpe import byte_characters


def test_packed_bits_give_exact_products():
    for low, high, rows in ((-40, 40, 1000), (-(2**45), 2**45, 70), (7, 8, 3)):
        x = np.random.default_rng(1).integers(low, high, (rows, 5))
        exact = x.astype(object)
        assert (whitening.cross_products(x) == exact.T @ exact).all()


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(300, 8)) @ rng.normal(size=(8, 8))).astype(np.float32)
    x[200:] = x[0]  # one vector holds a third of the rows
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1e300] * 8, [1.0, 2.0], [1.0, 2.0], [0.5]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(1000 + i, v, "x") for i, v in enumerate(odd)] + [(None, x[0].tolist(), "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")
    got = {r.vec_id: r for r in whitening.whiten(df, "vec_id", "embedding", 6).collect()}
    assert set(got) == {*range(300), None, 1006, 1007, 1008}
    whole = np.floor(64 * x.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(whole, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    for i in (0, 5, 250):
        far = len(fit) * whole[i] - fit.sum(axis=0)
        assert got[i].n == len(fit) == 200 and int(got[i].deviation) == int((far * far).sum())
        want = (whole[i] - fit.mean(axis=0)) @ vectors[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
        assert np.allclose(np.abs(got[i].whitened), np.abs(want)) and got[i].identity_error < 1e-9
        assert np.allclose(got[i].explained, values[::-1][:6] / values.sum())
    y = np.array([got[i].whitened for i in range(200)])
    assert np.allclose(y.T @ y / 200, np.eye(6), atol=1e-6)
    assert got[1006].whitened == got[1008].whitened == [] and got[None].whitened == got[0].whitened
    assert whitening.whiten(df.limit(0), "vec_id", "embedding").count() == 0


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Token by token, with offsets in dictionaries."""
    a_model = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    rows, counts = [], collections.Counter()
    for text in texts:
        whole = " " + (text or "")
        a = [(i, bytes(byte_of[c] for c in a_model.id_to_token(i))) for i in a_model.encode(whole, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:-1], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode())
             for i in b_model.encode(text or "") for p in [b_model.id_to_piece(i)]]
        if not text or b"".join(t for _, t in a) != whole.encode() or b"".join(t for _, t in b) != whole.encode():
            a = b = []
        groups, links = [], []
        while a:
            end = [next(i for i, n in enumerate(np.cumsum([len(t) for _, t in side])) if n in common) + 1
                   for common in [set(np.cumsum([len(t) for _, t in a])) & set(np.cumsum([len(t) for _, t in b]))] for side in (a, b)]
            groups.append("|".join(",".join(str(i) for i, _ in side[:n]) for side, n in zip((a, b), end)))
            links.append((a[end[0] - 1][0], b[end[1] - 1][0]))
            a, b = a[end[0]:], b[end[1]:]
        counts.update(links)
        rows.append((groups, links))
    best = {}
    for (_, b_id), n in counts.items():
        best[b_id] = max(best.get(b_id, 0), n)
    return [(len(g), len(x), sum(counts[link] == best[link[1]] for link in x), sum(counts[link] for link in x),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for g, x in rows]


@pytest.mark.parametrize("common", [100_000, 3])
def test_alignment_equals_a_plain_version(spark, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON", common)
    texts = [None, "", " ", "hello world", "Unbelievable tokenisation!", "a▁b", "<s> plain <|endoftext|> <0x41>", "漢字かな🙂 é\n\n  x\t\x00 y", "  two",
             "hello world", " ".join(random.Random(1).choices(["alpha", "straße", "naïveté", "12345", "it's", "(x)"], k=300))]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    got = alignment.align_tokens(df, "doc_id", "text", tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    rows = {r.doc_id: (r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in got.collect()}
    assert [rows[i] for i in range(len(texts))] == plain_alignment(texts)
    twice = got.sparkSession.createDataFrame([(None, "x y"), (None, "x y")], "doc_id long, text string")
    assert alignment.align_tokens(twice, "doc_id", "text", tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).count() == 2
    assert alignment.align_tokens(df.limit(0), "doc_id", "text", tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).count() == 0


def plain_targets(sizes: dict, weights: dict, total: float, epochs: float) -> dict:
    held: dict = {}
    while True:
        free = {s: w for s, w in weights.items() if s not in held}
        share = {s: (total - sum(held.values())) * w / sum(free.values()) for s, w in free.items()}
        above = {s: epochs * sizes[s] for s in free if share[s] > epochs * sizes[s]}
        if not above:
            return held | share
        held |= above


def test_mix_meets_its_capped_targets(spark):
    pick = random.Random(4)
    docs = [(i, pick.choice([0, 0, 0, 1, 2, 3]), pick.choice([0, 1, 5, 900])) for i in range(900)] + [(7, 0, 5)] * 3 + [(None, 1, 5), (8000, 3, 50_000)]
    df = spark.createDataFrame(docs, "id long, source long, size long").withColumn("source_size", F.lit("clashing name"))
    sizes = {s: sum(n for _, t, n in docs if t == s) for s in range(4)}
    weights = {0: 3.0, 1: 20.0, 2: 2.0, 3: 3.0}
    sources = spark.createDataFrame([(s, sizes[s], w) for s, w in weights.items()], "source long, source_size long, weight double")
    total = 1.4 * sum(sizes.values())
    want = plain_targets(sizes, weights, total, 2.0)
    rows = mixing.mix_sources(df, sources, total).collect()
    assert sorted((r.id is None, r.id or 0, r.source, r["size"]) for r in rows) == sorted((i is None, i or 0, s, n) for i, s, n in docs)
    for s in range(4):
        own = [r for r in rows if r.source == s]
        assert all(abs(r.target - want[s]) < 1e-6 * total for r in own)
        assert abs(sum(r.taken for r in own) - want[s]) <= 1 and all(0 <= r.taken <= 2 * r["size"] for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(df.repartition(5), sources, total).collect()))
    assert mixing.mix_sources(df.limit(0), sources, total).count() == 0
    everything = mixing.mix_sources(df, sources, 9.0 * total).collect()
    assert all(r.taken == 2 * r["size"] for r in everything)


def test_documents_are_mixed_by_their_words(spark, data_root):
    rows = mixing.mixed_documents(spark, f"{data_root}/odd").collect()
    texts = spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()
    count = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((r.doc_id, r["size"]) for r in rows) == sorted((t.doc_id, count(t.text)) for t in texts)
    assert abs(sum(r.taken for r in rows) - 1.5 * sum(r["size"] for r in rows)) < 0.5 * len({t.source for t in texts}) + 1


def test_sources_are_numbered_by_name(spark):
    names = [None, "b", "a", "ä", "Z", "", "😀", "￮"]
    got = mixing.numbered_by_name(spark.createDataFrame([(n,) for n in names], "name string"), "name").collect()
    assert [r["name"] for r in sorted(got, key=lambda r: r.number)] == [*sorted(n for n in names if n is not None), None]
