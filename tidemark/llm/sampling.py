"""Bounded training samples of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_sample(df: DataFrame, label_col: str, id_col: str, per_label: int) -> list:
    """About ``per_label`` rows of every label (all, if fewer), chosen by a hash of the id.

    Only counts and the sample reach the driver; rows without label are left
    out.  The order of the returned rows is reproducible.
    """
    df = df.where(F.col(label_col).isNotNull())
    counts = {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(per_label / n, 1.0))])
    draw = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_003)) / 1_000_003
    rows = df.where(draw < F.element_at(share, F.col(label_col))).collect()
    known = sorted((r for r in rows if r[id_col] is not None), key=lambda r: (r[id_col], str(r)))
    return known + sorted((r for r in rows if r[id_col] is None), key=str)


class Adam:
    """Gradient steps with momentum and per-weight scaling, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.first = {k: np.zeros_like(w) for k, w in weights.items()}
        self.second = {k: np.zeros_like(w) for k, w in weights.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for k, g in gradients.items():
            self.first[k] += 0.1 * (g - self.first[k])
            self.second[k] += 0.001 * (g * g - self.second[k])
            self.weights[k] -= scale * self.first[k] / (np.sqrt(self.second[k]) + 1e-7)
