"""Whitening of embeddings: exact covariances of whole numbers from packed bits, then unit eigenvectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table, stored_copy

SCALE, SHIFT = 64, 1_000_000  # an entry c becomes the whole number floor(64 c) + 1,000,000
LARGEST = 2.0**40  # larger entries have no place in the exact sums
COMPONENTS = 16
BLOCK = 8192  # vectors whose bits are packed at a time


def whole_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``x``, the vector in whole numbers.

    Left out are vectors that are null or empty or hold an entry that is null, not finite or beyond 2**40.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda c: F.abs(c) < LARGEST) & (F.size(vector) > 0)
    return df.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).alias("id"), F.transform(vector, lambda c: F.floor(c * SCALE) + F.lit(SHIFT).cast("long")).alias("x"))


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of the products of every two columns, as Python integers.

    Each column is shifted to start at 0 and cut into its binary digits, which
    are packed into words of 64 rows.  Two digits of weights 2**a and 2**b then
    add 2**(a + b) for every row in which both are set: an AND and a bit count.
    """
    rows, dims = x.shape
    low = x.min(axis=0)
    y = np.zeros((dims, -(-rows // 64) * 64), np.int64)
    y[:, :rows] = (x - low).T
    bits = max(int(y.max()).bit_length(), 1)
    planes = np.stack([np.packbits((y >> b & 1).astype(bool), axis=1) for b in range(bits)]).view(np.uint64)
    kind = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    weight = np.array([1 << b for b in range(bits)], kind)
    product = np.zeros((dims, dims), kind)
    for i in range(dims):
        for a in range(bits):
            together = np.bitwise_count(planes[:, i:] & planes[a, i]).sum(axis=2, dtype=np.int64)
            product[i, i:] += weight[a] * (weight @ together.astype(kind))
    product = np.triu(product).astype(object)
    product = product + np.triu(product, 1).T
    low, total = low.astype(object), y.sum(axis=1).astype(object)
    return product + np.outer(low, total) + np.outer(total, low) + rows * np.outer(low, low)


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cross-products of this task's vectors, by vector size; a leading 1 in each vector also gives counts and sums."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for size, part in batch.groupby(batch["x"].map(len)):
            for at in range(0, len(part), BLOCK):
                x = np.stack(part["x"].iloc[at : at + BLOCK])
                totals[size] = totals.get(size, 0) + cross_products(np.column_stack((np.ones(len(x), np.int64), x)))
    for size, total in totals.items():
        i, j = np.triu_indices(size + 1)
        yield pd.DataFrame({"size": size, "i": i, "j": j, "total": [Decimal(int(t)) for t in total[i, j]]})


@dataclass
class Whitening:
    """What centres, turns and scales vectors of one size."""

    rows: int  # distinct vectors it was fitted on
    sums: np.ndarray  # of every dimension, exact
    matrix: np.ndarray  # (dimensions, components): unit eigenvectors over the root of their eigenvalue
    explained: np.ndarray  # share of the variance, by component
    identity_error: float

    @classmethod
    def fitted(cls, moments: np.ndarray, components: int) -> Whitening:
        """From exact cross-products of vectors with a leading 1; directions without variance are left out."""
        rows, sums = int(moments[0, 0]), moments[0, 1:]
        centred = rows * moments[1:, 1:] - np.outer(sums, sums)  # whole numbers: nothing is rounded before this line
        covariance = (centred / (rows * rows)).astype(float)
        values, vectors = np.linalg.eigh(covariance)
        kept = np.argsort(-values, kind="stable")[:components]
        kept = kept[values[kept] > len(values) * np.finfo(float).eps * max(values.max(), 0)]
        matrix = vectors[:, kept] / np.sqrt(values[kept])
        error = np.abs(matrix.T @ covariance @ matrix - np.eye(len(kept))).max(initial=0.0)
        return cls(rows, sums, matrix, values[kept] / np.trace(covariance), float(error))

    def apply(self, x: np.ndarray) -> tuple[list[Decimal], np.ndarray]:
        """Per row the exact sum of (rows * x - sums)**2 and the whitened components."""
        fits = self.rows * int(np.abs(x).max()) + int(np.abs(self.sums).max()) < 2**62
        x = x if fits else x.astype(object)
        far = self.rows * x - (self.sums.astype(np.int64) if fits else self.sums)
        exact = far if x.shape[1] * int(np.abs(far).max()) ** 2 < 2**62 else far.astype(object)
        # Summed in one order for every row, so equal vectors stay equal; a matrix product may round rows differently.
        whitened = np.zeros((len(x), self.matrix.shape[1]))
        for values, weights in zip((far / self.rows).astype(float).T, self.matrix):
            whitened += np.outer(values, weights)
        return [Decimal(int(d)) for d in (exact * exact).sum(axis=1)], whitened


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """A whitening for every vector size in ``x``; repeated vectors count once.

    The driver sees one number for each pair of dimensions, however many vectors there are.
    """
    distinct = stored_copy(vectors.select("x").distinct(), "distinct-vectors")
    sums = distinct.mapInPandas(_moments, "size int, i int, j int, total decimal(38,0)").groupBy("size", "i", "j").agg(
        F.sum("total").alias("total"))
    moments: dict[int, np.ndarray] = {}
    for r in sums.collect():
        own = moments.setdefault(r["size"], np.zeros((r["size"] + 1, r["size"] + 1), object))
        own[r["i"], r["j"]] = own[r["j"], r["i"]] = int(r["total"])
    return {size: Whitening.fitted(m, components) for size, m in moments.items()}


def whiten(df: DataFrame, id_col: str, vector_col: str, components: int = COMPONENTS) -> DataFrame:
    """Embeddings in directions of falling variance, uncorrelated and of variance 1.

    Returns the id, ``n`` (distinct vectors fitted on), ``deviation`` (sum over
    the dimensions of (n x - sum)**2, exact), ``whitened`` and ``explained``
    (arrays with a value for each component) and ``identity_error``.  Which rows
    are left out says ``whole_vectors``.  Vectors of different sizes are
    whitened apart.  There are fewer components where vectors vary in fewer
    directions, none if all are equal.  Repeated ids and null ids are kept.
    """
    vectors = whole_vectors(df, id_col, vector_col)
    fitted = fit_whitening(vectors, components)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["x"].map(len)):
                own = fitted[size]
                deviation, whitened = own.apply(np.stack(part["x"]))
                yield pd.DataFrame({
                    "id": part["id"].to_numpy(), "n": own.rows, "deviation": deviation, "whitened": list(whitened),
                    "explained": [own.explained] * len(part), "identity_error": own.identity_error})

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInPandas(run, f"id {kind}, n long, deviation decimal(38,0), whitened array<double>, "
                                    "explained array<double>, identity_error double").withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first sixteen whitened components of every embedding, a row for each."""
    found = whiten(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    part = F.posexplode("whitened").alias("_place", "whitened")
    return found.select("vec_id", "n", "deviation", "explained", "identity_error", part).select(
        "vec_id", (F.col("_place") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"), "whitened",
        F.get("explained", F.col("_place")).alias("explained"), "identity_error")
