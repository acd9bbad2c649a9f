"""Document quality by a convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import with_computed
from tidemark.llm.language import held_out
from tidemark.llm.sampling import Adam, balanced_sample
from tidemark.sources.tables import read_table

WIDTH, STRIDE, FILTERS = 8, 2, 24  # each filter reads eight bytes at every second place
BLOCK = 128  # bytes; two neighbouring blocks are a chunk, so chunks overlap by half
HIDDEN = 16
SAMPLE = 1500  # texts of each label to learn from
STEPS, BATCH, RATE = 500, 64, 0.01
GOOD = 0.7  # score from which a document counts as good
_STARTS = np.arange(0, BLOCK, STRIDE)


def _blocks(data: bytes) -> np.ndarray:
    """All bytes of a text in rows of a block and the bytes that filters read beyond it; zeros follow the text."""
    rows = max(-(-len(data) // BLOCK), 1)
    padded = np.zeros(rows * BLOCK + WIDTH, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, BLOCK + WIDTH)[::BLOCK][:rows]


class Network:
    """Filters, their maxima over each chunk, a hidden layer, its maxima over the text, one probability."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights

    def filtered(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per block and filter the largest response and its place."""
        total = np.take(self.w["filters"][0], blocks[:, _STARTS], axis=0)
        for i in range(1, WIDTH):
            total += np.take(self.w["filters"][i], blocks[:, _STARTS + i], axis=0)
        place = total.argmax(axis=1)
        return np.take_along_axis(total, place[:, None], axis=1)[:, 0], place

    @staticmethod
    def chunks(starts: np.ndarray, n: int) -> np.ndarray:
        """For each block the next one of the same text, or itself if it is the last."""
        following = np.minimum(np.arange(1, n + 1), n - 1)
        following[np.append(starts[1:], n) - 1] -= np.append(starts[1:], n) - 1 < n - 1
        return following

    def scores(self, blocks: np.ndarray, starts: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One probability for each text; text i has the blocks from ``starts[i]`` on."""
        # A few blocks at a time stay in the processor's cache, however long the texts are.
        parts = [self.filtered(blocks[i : i + 256]) for i in range(0, len(blocks), 256)]
        responses, place = (np.concatenate(x) for x in zip(*parts))
        following = self.chunks(starts, len(blocks))
        chunk = np.maximum(responses, responses[following])
        active = np.maximum(chunk, 0)
        hidden = np.tanh(active @ self.w["hidden"] + self.w["hidden_bias"])
        pooled = np.maximum.reduceat(hidden, starts)
        out = 1 / (1 + np.exp(-(pooled @ self.w["out"] + self.w["out_bias"])))
        if keep is not None:
            keep |= {"responses": responses, "place": place, "following": following, "chunk": chunk,
                     "active": active, "hidden": hidden, "pooled": pooled}
        return out

    def gradients(self, blocks: np.ndarray, starts: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        k: dict = {}
        d_out = ((self.scores(blocks, starts, k) - target) / len(target)).astype(np.float32)
        d_pooled = np.outer(d_out, self.w["out"])
        lengths = np.diff(starts, append=len(blocks))
        largest = k["hidden"] == np.repeat(k["pooled"], lengths, axis=0)
        d_hidden = np.repeat(d_pooled, lengths, axis=0) * largest * (1 - k["hidden"] ** 2)
        d_chunk = (d_hidden @ self.w["hidden"].T) * (k["chunk"] > 0)
        own = k["responses"] >= k["chunk"]
        d_filters = np.zeros_like(self.w["filters"])
        unit = np.broadcast_to(np.arange(FILTERS), d_chunk.shape)
        at = np.where(own, np.arange(len(blocks))[:, None], k["following"][:, None])
        used = d_chunk != 0
        row, unit, value = at[used], unit[used], d_chunk[used]
        first = _STARTS[k["place"][row, unit]]
        for i in range(WIDTH):
            np.add.at(d_filters[i], (blocks[row, first + i], unit), value)
        return {"out": k["pooled"].T @ d_out, "out_bias": d_out.sum(keepdims=True), "filters": d_filters,
                "hidden": k["active"].T @ d_hidden, "hidden_bias": d_hidden.sum(axis=0)}


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(texts), np.cumsum([0, *map(len, texts[:-1])])


def train(texts: list[str], good: list[int], prior: float, seed: int = 1) -> dict[str, np.ndarray]:
    """Learn from texts and 0 or 1; the output is then shifted to the share ``prior`` of good texts."""
    rng = np.random.default_rng(seed)
    new = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[-2] if len(shape) < 3 else WIDTH)).astype(np.float32)
    weights = {"filters": new(WIDTH, 256, FILTERS) * np.float32(0.3), "hidden": new(FILTERS, HIDDEN),
               "hidden_bias": np.zeros(HIDDEN, np.float32), "out": new(HIDDEN, 1)[:, 0], "out_bias": np.zeros(1, np.float32)}
    label, shares = np.array(good, np.float32), np.array([1 - prior, prior])
    if len(set(good)) == 2:
        blocks, optimiser = [_blocks(t.encode("utf-8", "replace")) for t in texts], Adam(weights, RATE)
        sides = [np.flatnonzero(label == x) for x in (0, 1)]
        for step in range(STEPS):
            optimiser.rate = RATE * (1 - step / STEPS)
            chosen = np.concatenate([rng.choice(side, BATCH // 2) for side in sides])
            optimiser.update(Network(weights).gradients(*_joined([blocks[i] for i in chosen]), label[chosen]))
    weights["out_bias"] = weights["out_bias"] + np.float32(np.log(np.clip(shares[1], 0.01, 0.99) / np.clip(shares[0], 0.01, 0.99)))
    return weights


def score_quality(df: DataFrame, keep: str | Sequence[str], text_col: str, weights: dict[str, np.ndarray]) -> DataFrame:
    """The column or columns ``keep`` and ``score``, the probability (0 to 1) that the whole text is good; null counts as empty."""
    def score(texts: list[str | None]) -> tuple[np.ndarray]:
        blocks = [_blocks((t or "").encode("utf-8", "replace")) for t in texts]
        return (Network(weights).scores(*_joined(blocks)).astype(float),)

    return with_computed(df, [keep] if isinstance(keep, str) else keep, [F.col(text_col)], "score double", score)


def quality_model(docs: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """A model learned from about ``SAMPLE`` labelled documents of each quality, held-out documents excepted.

    The sample is drawn from the ids; only its documents are then read, as whole texts.
    """
    usable = labels.where(~held_out("doc_id", 4, 2) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    counts = {r[0]: r[1] for r in usable.groupBy("quality").count().collect()}
    drawn = balanced_sample(usable.join(docs.select("doc_id"), "doc_id", "left_semi"), "quality", "doc_id", SAMPLE)
    ids = docs.sparkSession.createDataFrame([(r["doc_id"], r["quality"]) for r in drawn], usable.schema)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(ids), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["text"]))
    prior = counts.get(1, 0) / max(sum(counts.values()), 1)
    return train([r["text"] for r in rows], [r["quality"] for r in rows], prior)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is, judged by its whole text."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, "doc_id", "text", model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))
