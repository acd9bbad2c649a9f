"""Whether a strategy earns more than its exposure to buy-and-hold explains.

Daily returns are not independent, so the interval comes from resampling
blocks of successive dates.  Each model's series has one row per date: it is
bounded by the calendar, and one task resamples it with numpy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

BLOCK_DATES = 20
# With this many resamples the standard error of a 2.5% tail is about 0.1 percentage points.
RESAMPLES = 20_000
RESAMPLES_AT_ONCE = 1_000
ALPHA_SCHEMA = "model string, periods long, alpha double, beta double, alpha_low double, alpha_high double"


def alpha_and_beta(strategy: np.ndarray, market: np.ndarray) -> tuple[float, float]:
    """Mean return beyond the exposure, and the exposure (0.0 if the market never moves)."""
    spread = market - market.mean()
    beta = 0.0 if market.min() == market.max() else float((spread * (strategy - strategy.mean())).sum() / (spread**2).sum())
    return float(strategy.mean() - beta * market.mean()), beta


def resampled_alphas(strategy: np.ndarray, market: np.ndarray, resamples: int = RESAMPLES, block: int = BLOCK_DATES,
                     seed: int = 42) -> np.ndarray:
    """Alpha of random series of equal length, joined from blocks of successive dates (the first follows the last).

    A resample's sums are those of its blocks, so every block is summed only once.
    """
    n, rng = len(market), np.random.default_rng(seed)
    s0, m0 = np.median(strategy), np.median(market)  # near zero, differences of squares keep their digits
    dates = (np.arange(n)[:, None] + np.arange(block)) % n
    s, m = strategy[dates] - s0, market[dates] - m0
    terms = np.stack([s, m, s * m, m * m], axis=-1)

    def blocks(length: int, shape: tuple[int, int]):
        start = rng.integers(n, size=shape)
        sums, low, high = terms[:, :length].sum(axis=1), m[:, :length].min(axis=1), m[:, :length].max(axis=1)
        return sums[start].sum(axis=1), low[start].min(axis=1), high[start].max(axis=1)

    found = []
    for first in range(0, resamples, RESAMPLES_AT_ONCE):
        size = min(RESAMPLES_AT_ONCE, resamples - first)
        parts = [blocks(length, (size, count)) for length, count in ((block, n // block), (n % block, 1)) if length and count]
        mean_s, mean_m, mean_sm, mean_mm = (sum(p[0] for p in parts) / n).T
        moves = np.min([p[1] for p in parts], axis=0) < np.max([p[2] for p in parts], axis=0)
        variance = np.where(moves, mean_mm - mean_m**2, 1.0)
        beta = np.where(moves, (mean_sm - mean_s * mean_m) / variance, 0.0)
        found.append(mean_s + s0 - beta * (mean_m + m0))
    return np.concatenate(found)


def strategy_alpha(daily: DataFrame) -> DataFrame:
    """Per model: dates, alpha and beta of its daily portfolio, and a 95% interval of alpha from resampled dates."""

    def summarize(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        strategy, market = days["strategy_return"].to_numpy(float), days["buy_hold_return"].to_numpy(float)
        with np.errstate(all="ignore"):  # infinite returns make the result undefined, not the job fail
            alpha, beta = alpha_and_beta(strategy, market)
            low, high = np.percentile(resampled_alphas(strategy, market), [2.5, 97.5])
        return pd.DataFrame([(key[0], len(days), alpha, beta, low, high)],
                            columns=["model", "periods", "alpha", "beta", "alpha_low", "alpha_high"])

    return daily.select("model", "date", "strategy_return", "buy_hold_return").groupBy("model").applyInPandas(summarize, ALPHA_SCHEMA)
