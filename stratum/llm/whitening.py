"""Whitening of embeddings: a change of axes after which all components are uncorrelated with variance one.

The scatter of the centred vectors is factored by Cholesky with pivots. One-sided Jacobi then turns the columns of
the triangular factor until they are orthogonal: their squared lengths are the eigenvalues, their directions the
components. The scatter itself is never decomposed, which keeps small eigenvalues accurate.

Vectors are whole numbers, so their sums and products are added without rounding, whatever order tasks end in."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Entries beyond this count as this.
LARGEST = 2.0 ** 20
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def fixed_point(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """floor(scale * c) + offset for each entry c; null for a null vector and for one with a null, NaN or infinite
    entry."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    within = F.transform(vector, lambda c: F.least(F.greatest(c.cast("double"), F.lit(-LARGEST)), F.lit(LARGEST)))
    return F.when(~bad, F.transform(within, lambda c: (F.floor(c * scale) + offset).cast("bigint")))


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _whole_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two matrices of whole numbers, exact: in floating point where no sum can pass 2^53."""
    if int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1] < 1 << 53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64).astype(object)
    return a.astype(object) @ b.astype(object)


def _summed(vectors: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], kind: str = "decimal(38,0)") -> np.ndarray:
    """The sum of ``of(rows)`` over all rows. Each task adds up its own; Spark adds one row per task and cell."""
    whole = kind.startswith("decimal")

    def run(batches):
        total = sum(of(rows) for _, rows in _matrices(batches, width))
        if isinstance(total, np.ndarray):
            flat = total.ravel().tolist()
            values = pa.array([Decimal(int(v)) for v in flat], pa.decimal128(38, 0)) if whole else pa.array(flat, pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(range(len(flat)), pa.int32()), values], ["cell", "value"])

    cells = vectors.select("x").mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    by_cell = {r.cell: r.value for r in cells.collect()}  # one row per pair of dimensions, however many vectors
    return np.array([int(by_cell[i]) if whole else by_cell[i] for i in range(len(by_cell))], object if whole else float)


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """L with L L' = ``a``, one column per rank. Each column takes the largest variance left; what rounding alone can
    have left ends it. Rows are in the order of ``a``."""
    rest, least, columns = a.astype(float), len(a) * np.finfo(float).eps * np.diag(a).max(initial=0), []
    for _ in range(len(a)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest = rest - np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).T.reshape(len(a), -1)


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns turned pair by pair until all are orthogonal (one-sided Jacobi).

    A round turns disjoint pairs at once; the rounds of a sweep meet every pair."""
    g, k = factor.copy(), factor.shape[1]
    seats, small = list(range(k + k % 2)), 1e-15 * np.sqrt(max(len(factor), 1))
    for _ in range(sweeps):
        turned = False
        for _ in range(len(seats) - 1):
            half = len(seats) // 2
            pairs = [(p, q) for p, q in zip(seats[:half], seats[half:][::-1]) if max(p, q) < k]
            p, q = np.array(pairs, int).reshape(-1, 2).T
            a, b, c = (g[:, p] ** 2).sum(0), (g[:, q] ** 2).sum(0), (g[:, p] * g[:, q]).sum(0)
            open_ = np.abs(c) > small * np.sqrt(a * b)
            if open_.any():
                turned = True
                p, q, a, b, c = p[open_], q[open_], a[open_], b[open_], c[open_]
                z = (b - a) / (2 * c)
                t = np.where(z < 0, -1.0, 1.0) / (np.abs(z) + np.hypot(1, z))
                cos = 1 / np.hypot(1, t)
                g[:, p], g[:, q] = cos * (g[:, p] - t * g[:, q]), cos * (g[:, q] + t * g[:, p])
            seats = [seats[0], seats[-1], *seats[1:-1]]
        if not turned:
            break
    return g


class Whitening(NamedTuple):
    """Fitted to ``n`` vectors with sums ``totals``. Rows of ``components`` are unit vectors by falling ``values``."""

    n: int
    totals: np.ndarray
    components: np.ndarray
    values: np.ndarray
    trace: float

    @property
    def centre(self) -> np.ndarray:
        """The means, rounded down: small whole numbers are left when it is taken off."""
        return (self.totals // self.n).astype(np.int64)

    @property
    def remainder(self) -> np.ndarray:
        return self.totals - self.n * self.centre.astype(object)

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        centred = (rows - self.centre) - (self.remainder / self.n).astype(float)
        return centred @ self.components.T / np.sqrt(self.values)

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Sum of (n x - totals)^2 for each row, exact; None beyond 64 bits."""
        y, rest = rows - self.centre, self.remainder
        squares = (y * y).sum(1).astype(object)
        mixed = _whole_product(y, rest.reshape(-1, 1)).ravel()
        exact = squares * self.n ** 2 - 2 * self.n * mixed + int((rest * rest).sum())
        return [v if v < 1 << 63 else None for v in exact.tolist()]


def fit(vectors: DataFrame, width: int, n: int, keep: int = 32) -> Whitening:
    """Components of the ``n`` rows of ``x``, all with ``width`` entries. Only directions with variance count."""
    totals = _summed(vectors, width, lambda rows: _whole_product(np.ones((1, len(rows)), np.int64), rows))
    centre = (totals // n).astype(np.int64)
    products = _summed(vectors, width, lambda rows: _whole_product((rows - centre).T, rows - centre)).reshape(width, width)
    rest = totals - n * centre.astype(object)
    covariance = ((n * products - np.outer(rest, rest)) / (n * n)).astype(float)  # whole numbers up to the division
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    values = (turned ** 2).sum(0)
    order = np.argsort(-values, kind="stable")[:keep]
    components = (turned[:, order] / np.sqrt(values[order])).T
    signs = np.sign(components[np.arange(len(order)), np.abs(components).argmax(1)]) if len(order) else np.ones(0)
    return Whitening(n, totals, components * signs[:, None], values[order], float(np.trace(covariance)))


def whiten(vectors: DataFrame, keep: int = 32) -> DataFrame:
    """Each vector (``vec_id``, ``x`` array of whole numbers) on up to ``keep`` whitened components.

    All vectors count in the fit. Null vectors are left out, and so are those whose length is not the commonest one
    (of equally common ones the longest). Repeated rows count each time. Fewer components come back where
    the vectors vary in fewer directions, and no rows at all where they don't vary or there are none."""
    vectors = vectors.where("x IS NOT NULL").select("vec_id", "x")
    widths = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).limit(1).collect()
    if not widths or not widths[0]["width"]:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    width, n = widths[0]["width"], widths[0]["count"]
    vectors = vectors.where(F.size("x") == width)
    model = fit(vectors, width, n, keep)
    kept = len(model.values)
    if not kept:
        return vectors.sparkSession.createDataFrame([], WHITENED)

    def square(rows: np.ndarray) -> np.ndarray:
        w = model.whitened(rows)
        return w.T @ w

    error = float(np.abs(_summed(vectors, width, square, "double").reshape(kept, kept) / n - np.eye(kept)).max())
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch, rows in _matrices(batches, width):
            places = pa.array(np.repeat(np.arange(len(rows)), kept))
            m = len(places)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(places), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(m, n)), pa.array(model.deviations(rows), pa.int64()).take(places),
                pa.array(model.whitened(rows).ravel()), pa.array(np.tile(model.values / model.trace, len(rows))),
                pa.array(np.full(m, error))], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, WHITENED)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All vectors of the ``embeddings`` table, in steps of 1/64, on their 32 strongest whitened components."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return whiten(rows.select("vec_id", fixed_point(F.col("embedding")).alias("x")))
