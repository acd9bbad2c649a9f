"""Neighbour search against brute force, and links between made-up tool calls."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import chat, neighbours


def test_hilbert_curve_moves_one_step_at_a_time():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    places = neighbours.hilbert_places(points, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_of_clustered_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 16)).repeat(25, axis=0) + 0.2 * rng.normal(size=(1000, 16))
    x[500:520] = x[500]  # equal vectors tie
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    rows += [(3000 + i, v) for i, v in enumerate([[1.0, 0.0], [0.9, 0.1], [0.0, 1.0], [5.0]])]  # other sizes
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(neighbours.usable_vectors(df, "vec_id", "embedding"), F.col("id") % 50 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1000, 50):
        score = (unit @ unit[q]).round(12)
        score[q] = -2
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in own], [score[r.vec_id] for r in own])
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(1000), -score))[:5]))
    assert hits >= 0.9 * 100
    assert sorted(r.vec_id for r in got if r.query_id == 500) == [501, 502, 503, 504, 505]
    assert [(r.vec_id, r["rank"]) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 3000] == [(3001, 1), (3002, 2)]
    assert neighbours.nearest(neighbours.usable_vectors(df.limit(0), "vec_id", "embedding"), F.lit(True)).count() == 0


def test_windows_of_clustered_vectors_do_not_grow_with_the_table(spark, monkeypatch):
    read, choose = [], neighbours.search_width
    monkeypatch.setattr(neighbours, "search_width", lambda *args: read.append(choose(*args)) or read[-1])
    rng = np.random.default_rng(2)
    for n in (10_000, 20_000):
        x = rng.normal(size=(n // 10, 16)).repeat(10, axis=0) + 0.02 * rng.normal(size=(n, 16))
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
        got = neighbours.nearest(df, F.col("id") % 500 == 0).collect()
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        hits = [r.vec_id in np.argsort(-(unit @ unit[r.query_id]))[1:6] for r in got]
        assert len(hits) == n // 100 and np.mean(hits) >= 0.9
    compared = [share * n for (share, _, _), n in zip(read, (10_000, 20_000))]
    assert read[0][0] < 1 and compared[1] < 1.5 * compared[0]


def test_whole_numbers_have_one_form(spark):
    cases = {'{"b":1.0,"a":"1.0 \\"2.0"}': '{"a":"1.0 \\"2.0","b":1}', "[1, 1.0, 1e0, 1.50, -3.00]": "[1,1,1,1.5,-3]", "1e0": "1", "{": None}
    got = spark.createDataFrame(list(cases.items()), "text string, want string").select("want", chat.canonical_json(F.col("text")).alias("got"))
    assert [r.got for r in got.collect()] == list(cases.values())


def test_tool_calls_are_linked_checked_and_ordered(spark):
    # Made-up messages.
    ok, columns = '{"b": 1, "a": "x"}', "conv_id long, turn long, role string, text string, call_id string, after_id string, name string, arguments string"
    rows = [
        (1, 0, "user", "hi", None, None, None, None), (1, 1, "assistant", None, "c", "b", "f", ok),
        (1, 2, "assistant", None, "b", "a", "f", ok), (1, 3, "assistant", None, "a", None, "f", ok),
        (1, 4, "tool", "done", "a", None, None, None), (1, 5, "tool", "lost", "z", None, None, None),
        (1, 6, "assistant", None, "a", None, "f", '{"a": "again"}'), (1, 7, "assistant", None, "d", None, "f", '{"b": "no"}'),
        (1, 8, "assistant", None, "e", None, "f", "{"), (1, 9, "assistant", None, "g", None, "other", "{}"),
        (2, 0, "assistant", None, "p", "q", "f", ok), (2, 1, "assistant", None, "q", "p", "f", ok),
        (None, None, None, None, None, None, None, None),
    ]
    schemas = {"f": {"a": {"type": "string", "required": True}, "b": {"type": "integer"}}}
    got = {(r.conv_id, r.turn): r for r in chat.format_tool_calls(spark.createDataFrame(rows, columns), schemas).collect()}
    status = {k: r.status for k, r in got.items()}
    assert [status[1, t] for t in range(10)] == [
        "text", "unanswered", "unanswered", "linked", "linked", "orphan", "repeated", "invalid", "invalid", "invalid"]
    assert status[2, 0] == status[2, 1] == "circular" and status[None, None] == "text"
    assert [got[1, t].depth for t in (3, 2, 1)] == [0, 1, 2]
    line = got[1, 3].line
    assert line == json.dumps(json.loads(line), sort_keys=True, separators=(",", ":"))
    assert json.loads(line)["arguments"] == {"a": "x", "b": 1} and json.loads(got[1, 8].line)["arguments"] == {"arguments": "{"}


def test_calls_wait_for_all_results_and_text_keeps_its_place(spark):
    # Made-up messages: d uses b and c, c uses b too, and d was logged before c; x, y and z wait for each other.
    columns = "conv_id long, turn long, role string, text string, call_id string, after_id array<string>, name string, arguments string"
    call = lambda turn, ident, *after: (1, turn, "assistant", None, ident, list(after), "f", "{}")
    said = lambda turn, role, ident=None: (1, turn, role, "text", ident, None, None, None)
    rows = [said(0, "user"), call(1, "a"), said(2, "tool", "a"), call(3, "b", "a"), said(4, "tool", "b"), call(5, "d", "b", "c"),
            call(6, "c", "a", "b"), said(7, "tool", "c"), said(8, "tool", "d"), said(9, "assistant"), said(10, "user"), call(11, "e"),
            call(12, "x", "z", "a"), call(13, "y", "x"), call(14, "z", "y"), call(15, "w", "z", "e")]
    rows += [(2, i, "assistant", None, f"n{i}", [f"n{i - 1}", f"n{i - 2}"], "f", "{}") for i in range(12)]
    got = chat.format_tool_calls(spark.createDataFrame(rows, columns), {"f": {}}).orderBy("conv_id", "ready", "depth", "turn", "line").collect()
    assert [r.turn for r in got if r.conv_id == 1] == [0, 1, 2, 3, 4, 6, 7, 5, 8, 9, 10, 11, 12, 13, 14, 15]
    assert {r.turn: r.depth for r in got if r.conv_id == 1 and r.turn in (1, 3, 5, 6)} == {1: 0, 3: 1, 6: 2, 5: 3}
    assert [r.turn for r in got if r.status == "circular"] == [12, 13, 14, 15]
    assert [r.depth for r in got if r.conv_id == 2] == list(range(12))
