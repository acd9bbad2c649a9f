"""Nearest vectors by cosine, searched in neighbouring windows of shifted Hilbert curves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table, stored_copy

CURVES, DIMENSIONS, BITS = 6, 4, 8
STEP = 256  # vectors between two marks on a curve, by which distances along it are measured
MARKS = 1 << 16  # most marks on a curve
SAMPLE = 4000  # vectors that the curves are laid out on
PROBES = 400  # sampled vectors whose true neighbours choose how far to search
RECALL = 0.97  # share of these neighbours that the search must reach
BLOCK = 5000  # vectors or queries of one window that meet in one place


def hilbert_places(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of integer points (rows) with coordinates of ``bits`` bits.

    The coordinates are turned, from the highest bit down, into those of the
    curve's own frame, and their bits are then woven into one number.
    """
    x = points.astype(np.int64).T.copy()
    for bit in (1 << i for i in reversed(range(1, bits))):
        for axis in range(len(x)):
            high = (x[axis] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[axis]) & (bit - 1))
            x[0] ^= np.where(high, bit - 1, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in (1 << i for i in reversed(range(1, bits))):
        flip ^= np.where((x[-1] & bit) > 0, bit - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for i in reversed(range(bits)):
        for row in x:
            place = place << 1 | (row >> i & 1)
    return place


class Curves:
    """Projections and shifts, laid out on a sample, that give every vector a place on each curve."""

    def __init__(self, sample: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.axes = rng.normal(size=(CURVES, sample.shape[1], DIMENSIONS))
        self.shifts = rng.random((CURVES, DIMENSIONS))
        spread = np.stack([_unit(sample) @ a for a in self.axes])
        self.low, self.high = spread.min(axis=1), spread.max(axis=1) + 1e-9

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """(vectors, curves)"""
        unit, found = _unit(vectors), []
        for axes, low, high, shift in zip(self.axes, self.low, self.high, self.shifts):
            cells = (np.clip((unit @ axes - low) / (high - low), 0, 1) + shift) / 2 * (1 << BITS)
            found.append(hilbert_places(np.minimum(cells, (1 << BITS) - 1)))
        return np.stack(found, axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def search_width(apart: np.ndarray, marks: int) -> tuple[float, int, int]:
    """The cheapest search that reaches enough neighbours: ``(share of the vectors it reads, curves, width in marks)``.

    ``apart`` holds, for each curve, how many marks lie between probes and
    their neighbours.  A query reads its own window and those beside it.
    Searching one curve as a whole reads every vector once and misses none.
    """
    options = [(1.0, 1, marks + 1)]
    for used in range(1, len(apart) + 1):
        closest = np.sort(apart[:used].min(axis=0))
        if len(closest):
            width = max(int(closest[min(int(RECALL * len(closest)), len(closest) - 1)]), 1)
            options.append((3 * used * width / (marks + 1), used, width))
    return min(options, key=lambda o: (o[0], o[1]))


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that have a direction: no null, infinite or undefined part, not all zero."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))


def _best(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, -k)[-k] if len(scores) > k else -np.inf


def _searcher(k: int):
    def search(part: pd.DataFrame) -> pd.DataFrame:
        queries, rows = part[part["query"]], part[~part["query"]]
        found = []
        if len(queries) and len(rows):
            rows = rows.sort_values("id")
            ids, x = rows["id"].to_numpy(), np.stack(rows["vector"])
            norms = np.sqrt((x * x).sum(axis=1))
            q = np.stack(queries["vector"])
            for own, vector, scores in zip(queries["id"], q, (q @ x.T) / norms):
                norm = np.sqrt((vector * vector).sum())
                scores[ids == own] = -np.inf
                # The matrix product rounds by position; near its cut the scores are computed again, alike for equal vectors.
                near = np.flatnonzero((scores >= _best(scores, k) - 1e-9 * norm) & (scores > -np.inf))
                exact = (x[near] * vector).sum(axis=1) / (norms[near] * norm)
                top = np.lexsort((ids[near], -exact))[:k]
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[near][top], "score": exact[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def _true_neighbours(placed: DataFrame, probes: np.ndarray, k: int) -> list:
    """``probe`` and the ``places`` of each of its ``k`` nearest other vectors, found among all rows."""
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                scores = probes @ _unit(np.stack(batch["vector"])).T
                scores[scores > 1 - 1e-12] = -2  # the probe itself and its copies
                top = np.argsort(-scores, axis=1)[:, :k]
                probe = np.repeat(np.arange(len(probes)), top.shape[1])
                yield pd.DataFrame({"probe": probe, "score": scores[probe, top.ravel()], "places": batch["places"].to_numpy()[top.ravel()]})

    order = Window.partitionBy("probe").orderBy(F.col("score").desc(), "places")
    return placed.select("vector", "places").mapInPandas(best, "probe int, score double, places array<long>").where("score > -2").withColumn(
        "nth", F.row_number().over(order)).where(F.col("nth") <= k).select("probe", "places").collect()


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of each query by cosine: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``id`` (unique) and ``vector``, as from ``usable_vectors``.
    Vectors of different sizes are searched apart, each size with curves of its
    own.  Every vector is projected to a few dimensions and gets a place on
    several shifted Hilbert curves.  A query looks into its own window of each
    curve and into the two beside it, and the candidates of all curves are
    ranked together.

    How many curves that takes, and how wide their windows are, follows from
    the true neighbours of a few hundred probes.  Where vectors form clusters,
    a window holds about as many vectors in a large table as in a small one.
    Where neighbours are hardly closer than other vectors, one curve searched
    as a whole is cheapest, and the result is then exact.
    """
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = sorted(r[0] for r in vectors.select(F.size("vector")).distinct().collect())
    for size in sizes:
        empty = empty.union(_nearest_of_one_size(vectors.where(F.size("vector") == size), is_query, k))
    return empty


def _nearest_of_one_size(vectors: DataFrame, is_query: F.Column, k: int) -> DataFrame:
    n = vectors.count()
    draw = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1_000_003)) / 1_000_003
    drawn = vectors.where(draw < SAMPLE / n) if n > SAMPLE else vectors
    sample = np.array([r["vector"] for r in drawn.orderBy(F.xxhash64("id"), "id").collect()])
    curves = Curves(sample)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(places=list(curves.places(np.stack(batch["vector"]))))

    placed = stored_copy(vectors.withColumn("query", is_query).mapInPandas(
        place, "id long, vector array<double>, query boolean, places array<long>"), "placed")
    count = min(n // STEP, MARKS)
    shares = [i / (count + 1) for i in range(1, count + 1)]
    by_curve = placed.select(*[F.col("places")[c].cast("double").alias(str(c)) for c in range(CURVES)])
    marks = [np.array(m) for m in by_curve.approxQuantile(by_curve.columns, shares, 0.25 / (count + 1))] if count else [np.empty(0)] * CURVES
    at = lambda places: np.stack([np.searchsorted(marks[c], places[:, c], side="right") for c in range(CURVES)])
    probes = sample[:PROBES]
    found = _true_neighbours(placed, _unit(probes), k)
    apart = np.empty((CURVES, 0))
    if found:
        apart = np.abs(at(curves.places(probes))[:, [r["probe"] for r in found]] - at(np.array([r["places"] for r in found])))
    _, used, width = search_width(apart, count)
    last = count // width

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = at(np.stack(batch.pop("places"))) // width
                for curve in range(used):
                    yield batch.assign(curve=curve, window=own[curve])

    rows = stored_copy(placed.mapInPandas(windows, "id long, vector array<double>, query boolean, curve int, window int"), "vectors")
    reach = F.sequence(F.greatest(F.col("window") - 1, F.lit(0)), F.least(F.col("window") + 1, F.lit(last)))
    asking = rows.where("query").withColumn("window", F.explode(reach))
    count = lambda df, name: df.groupBy("curve", "window").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    blocks = count(rows, "row_blocks").join(count(asking, "query_blocks"), ["curve", "window"])  # a row for each window
    own = lambda name: F.pmod(F.xxhash64("id"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    keys = ["curve", "window", "rows", "queries"]
    sides = [
        df.join(F.broadcast(blocks), ["curve", "window"])
        .withColumn("rows", a).withColumn("queries", b).select(*keys, "id", "vector", F.lit(query).alias("query"))
        for df, a, b, query in ((rows, own("row_blocks"), every("query_blocks"), False),
                                (asking, every("row_blocks"), own("query_blocks"), True))
    ]
    found = sides[0].union(sides[1]).groupBy(*keys).applyInPandas(_searcher(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return nearest(vectors, F.col("id") % 50 == 0)
