"""Language identification by a bidirectional recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import with_computed
from tidemark.llm.sampling import Adam, balanced_sample
from tidemark.sources.tables import read_table

UNITS = 8  # of each direction
SPAN = 64  # bytes that the network reads in one go
SPANS = 4096  # read side by side
SAMPLE = 500  # texts of each language to learn from
STEPS, BATCH, RATE = 400, 256, 0.02
UNKNOWN = "und"


def _spans(data: bytes) -> np.ndarray:
    """All bytes of a text as rows of ``SPAN``; zeros fill up the last row."""
    padded = np.zeros((-(-len(data) // SPAN), SPAN), np.uint8)
    padded.reshape(-1)[: len(data)] = np.frombuffer(data, np.uint8)
    return padded


class Direction:
    """Gated recurrent units that read spans in one direction; arrays are (units, spans)."""

    def __init__(self, weights: dict[str, np.ndarray], name: str):
        self.table, self.u, self.c = (weights[f"{name}_{k}"] for k in ("table", "u", "c"))
        self.name = name

    def read(self, x: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
        """The state after each byte; ``x`` is (bytes, spans)."""
        n = UNITS
        h = np.zeros((n, x.shape[1]), np.float32)
        for column in x:
            a = np.take(self.table, column, axis=1)
            u = self.u @ h
            a[: 2 * n] += u[: 2 * n]
            gates = np.tanh(a[: 2 * n] * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
            r, z = gates[:n], gates[n:]
            m = u[2 * n :] + self.c
            new = np.tanh(a[2 * n :] + r * m)
            if keep is not None:
                keep.append((column, h, r, z, m, new))
            h = new + z * (h - new)
            yield h

    def learn(self, kept: list, d_states: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Backpropagation through time: gradients from those of the states."""
        d_table, d_u, d_c = np.zeros_like(self.table), np.zeros_like(self.u), np.zeros_like(self.c)
        dh = np.zeros_like(d_states[0])
        for (column, h, r, z, m, new), d_state in zip(reversed(kept), reversed(d_states)):
            dh = dh + d_state
            d_new = dh * (1 - z) * (1 - new * new)
            d_gates = np.concatenate((d_new * m * r * (1 - r), dh * (h - new) * z * (1 - z)))
            d_m = d_new * r
            through = np.concatenate((d_gates, d_m))
            hot = np.zeros((len(column), 256), np.float32)
            hot[np.arange(len(column)), column] = 1
            d_table += np.concatenate((d_gates, d_new)) @ hot
            d_u += through @ h.T
            d_c += d_m.sum(axis=1, keepdims=True)
            dh = dh * z + self.u.T @ through
        return {f"{self.name}_table": d_table, f"{self.name}_u": d_u, f"{self.name}_c": d_c}


def _labels(weights: dict[str, np.ndarray], states: np.ndarray) -> np.ndarray:
    """Language probabilities (languages, ...) at a position from the states of both directions."""
    scores = weights["out"] @ states + weights["bias"]
    scores = np.exp(scores - scores.max(axis=0))
    return scores / scores.sum(axis=0)


def train(texts: list[str], languages: list[str], seed: int = 1) -> tuple[list[str], dict[str, np.ndarray]]:
    """Learn to label every byte of a span with its text's language."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    new = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
    weights = {"out": new(len(names), 2 * UNITS), "bias": np.zeros((len(names), 1), np.float32)}
    for name in ("ahead", "back"):
        weights |= {f"{name}_table": new(3 * UNITS, 256), f"{name}_u": new(3 * UNITS, UNITS), f"{name}_c": new(UNITS, 1)}
    if len(names) < 2:
        return names, weights
    spans = [_spans(t.encode("utf-8", "replace")) for t in texts]
    label = np.array([names.index(x) for x in languages])
    optimiser = Adam(weights, RATE)
    for step in range(STEPS):
        optimiser.rate = RATE * (1 - step / STEPS)
        chosen = rng.integers(0, len(spans), BATCH)
        x = np.stack([spans[i][rng.integers(0, len(spans[i]))] for i in chosen]).T
        ahead, back = Direction(weights, "ahead"), Direction(weights, "back")
        kept: tuple[list, list] = ([], [])
        states = np.concatenate((
            np.stack(list(ahead.read(x, kept[0]))), np.stack(list(back.read(x[::-1], kept[1])))[::-1]), axis=1)
        d_scores = np.stack([_labels(weights, s) for s in states])
        d_scores[:, label[chosen], np.arange(BATCH)] -= 1
        d_scores *= ((x > 0) / max((x > 0).sum(), 1)).astype(np.float32)[:, None, :]
        d_states = np.einsum("lu,tlb->tub", weights["out"], d_scores)
        optimiser.update({
            "out": np.einsum("tlb,tub->lu", d_scores, states), "bias": d_scores.sum(axis=(0, 2))[:, None],
            **ahead.learn(kept[0], list(d_states[:, :UNITS])), **back.learn(kept[1], list(d_states[::-1, UNITS:])),
        })
    return names, weights


def probabilities(weights: dict[str, np.ndarray], texts: list[bytes]) -> np.ndarray:
    """Per text (not empty) the mean of the language probabilities at all of its bytes."""
    spans = np.concatenate([_spans(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), [-(-len(t) // SPAN) for t in texts])
    total = np.zeros((len(texts), len(weights["bias"])))
    for at in range(0, len(spans), SPANS):
        x = np.ascontiguousarray(spans[at : at + SPANS].T)
        behind = list(Direction(weights, "back").read(x[::-1]))[::-1]
        pooled = np.zeros((len(weights["bias"]), x.shape[1]), np.float32)
        for column, a, b in zip(x, Direction(weights, "ahead").read(x), behind):
            pooled += _labels(weights, np.concatenate((a, b))) * (column > 0)
        np.add.at(total, owner[at : at + SPANS], pooled.T)
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def identify_languages(df: DataFrame, keep: str | Sequence[str], text_col: str, names: list[str], weights: dict) -> DataFrame:
    """The column or columns ``keep``, ``lang_pred`` and ``score``, the pooled probability of that language, from whole texts.

    Texts that are null or hold no letter get ``und`` with score 0.
    """
    def predict(texts: list[str | None], letters: list[bool]) -> tuple[list[str], np.ndarray]:
        languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = np.flatnonzero(letters)
        if names and len(known):
            found = probabilities(weights, [texts[i].encode("utf-8", "replace") for i in known])
            scores[known] = found.max(axis=1)
            for i, best in zip(known.tolist(), found.argmax(axis=1).tolist()):
                languages[i] = names[best]
        return languages, scores

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return with_computed(df, [keep] if isinstance(keep, str) else keep, [F.col(text_col), letters], "lang_pred string, score double", predict)


def held_out(id_col: str, parts: int, part: int) -> F.Column:
    """Whether a row belongs to the part of the ids that no model learns from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(parts)) == part


def language_model(docs: DataFrame) -> tuple[list[str], dict[str, np.ndarray]]:
    """A model learned from at most about ``SAMPLE`` texts of each ``lang``, held-out documents excepted."""
    usable = docs.where(~held_out("doc_id", 5, 0) & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    rows = balanced_sample(usable, "lang", "doc_id", SAMPLE)
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its whole text."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, "doc_id", "text", *language_model(docs)).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
