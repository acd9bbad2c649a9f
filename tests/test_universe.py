"""Watch-list resolution."""

from __future__ import annotations

from tidemark.operators import universe as uv


def lines(spark, *texts, list_id=1):
    return spark.createDataFrame(
        [(list_id, i + 1, "lists/a.txt", t) for i, t in enumerate(texts)],
        "list_id long, line_no long, list_name string, line string",
    )


def test_limit_counts_kept_lines_before_dedupe(spark):
    out = uv.resolve_universe(lines(spark, "a", "A", "b"), limit=2).collect()
    assert [(r["position"], r["ticker"]) for r in out] == [(1, "A")]


def test_blank_comment_bom_and_padding(spark):
    out = uv.resolve_universe(lines(spark, "﻿msft", "", "  # note", "\t aapl  ", "MSFT", "   ")).collect()
    assert sorted((r["position"], r["ticker"]) for r in out) == [(1, "MSFT"), (2, "AAPL")]


def test_positions_have_no_gaps_across_slices(spark):
    texts = [f"t{i % 37}" for i in range(500)]
    out = uv.resolve_universe(lines(spark, *texts))
    assert sorted(r["position"] for r in out.collect()) == list(range(1, 38))
